"""From raw documents to token ids for training a language model.

Each stage takes the documents that the stage before it kept, as a stored
table, and returns the documents that go on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridgeline.llm.minhash import without_copies
from ridgeline.llm.mixing import mixed_documents
from ridgeline.llm.quality import good_documents
from ridgeline.llm.sentencepiece_ids import encode, model_bytes
from ridgeline.llm.tables import scan
from ridgeline.sources.storage import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts, learned from the labels table."""
    return good_documents(docs, scan(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights, some repeated."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode(docs, model_bytes())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents table of ``sf_dir``.

    Every stage writes its result as Parquet under the session's shared folder.
    """
    docs = scan(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
