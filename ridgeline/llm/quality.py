"""Quality scores of documents, learned from labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.additive_model import AdditiveModel, fit
from ridgeline.llm.tables import scan

#: About as many labelled documents at most are used to fit the model.
LABELLED_ROWS = 20_000

#: Kinds of ASCII characters that are counted.
KINDS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "mark": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t\n\r\x0b\x0c",
}
_KIND = np.zeros((256, len(KINDS)))
for _i, _chars in enumerate(KINDS.values()):
    _KIND[list(_chars), _i] = 1
N_FEATURES = len(KINDS) + 8


def features(text: bytes | None) -> np.ndarray:
    """Measures of a whole UTF-8 text; null counts as empty, all are finite."""
    text = text or b""
    words, lines = text.split(), text.splitlines()
    n_words, n_lines, n_bytes = max(1, len(words)), max(1, len(lines)), max(1, len(text))
    codes = np.frombuffer(text, np.uint8)
    kinds = np.bincount(codes, minlength=256) @ _KIND
    ends = _KIND[codes[:-1]][_KIND[codes[1:], 5] > 0] if len(codes) > 1 else _KIND[:0]
    pairs = len(set(zip(words, words[1:])))
    return np.array(
        [
            *(kinds / n_bytes),
            np.log1p(len(words)),
            (n_bytes - kinds[5]) / n_words,
            len(set(words)) / n_words,
            pairs / max(1, len(words) - 1),
            len(set(lines)) / n_lines,
            len(words) / n_lines,
            ends[:, 4].sum() / n_words,
            ends[:, 3].sum() / n_words,
        ]
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [features(t).tolist() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array(values, pa.list_(pa.float64()))], ["quality", "features"]
        )


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Model of ``labels.quality`` from the texts of labelled documents.

    Uses all labels that are 0 or 1 up to ``most_rows``, and of more an even
    sample of about that size, drawn by document id.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int"))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    # at most about most_rows ids and labels, so every executor can hold them
    rows = texts.join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = rows.mapInArrow(_measured, "quality int, features array<double>").toArrow()
    values = np.array(found.column("features").to_pylist(), float).reshape(-1, N_FEATURES)
    return fit(values, np.array(found.column("quality").to_pylist(), float))


def score_quality(documents: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``documents`` with the probability of good quality in ``column``.

    Every text is scored whole; null and empty texts have the score of an
    empty text. A column of the same name is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(t and t.encode()) for t in batch.column("text").to_pylist()]
            scores = model.score(np.array(values).reshape(-1, N_FEATURES))
            yield batch.append_column(column, pa.array(scores, pa.float64()))

    documents = documents.drop(column)
    schema = T.StructType([*documents.schema.fields, T.StructField(column, T.DoubleType())])
    return documents.mapInArrow(run, schema)


def _third(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model that has not seen a third of the ids.

    ``held_out`` marks that third, on which accuracy can be measured.
    """
    documents = scan(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_third("doc_id") == 1, F.lit(False))
    model = fit_quality(documents, scan(spark, tables_dir, "labels").filter(~held_out))
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that are more likely of poor quality."""
    scored = score_quality(documents, fit_quality(documents, labels), "_quality_score")
    return scored.filter("_quality_score >= 0.5").select(*documents.columns)
