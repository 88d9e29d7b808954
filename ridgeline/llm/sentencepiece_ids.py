"""Token ids of documents under a SentencePiece model, and back.

Texts of usual length are encoded whole where they lie. A giant text is split
into chunks that are spread over the cluster, see ``piece_scan``: each chunk
gives a small transfer matrix, the matrices of a text are combined, and every
chunk is then encoded by itself between its two boundary states.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.piece_scan import SPACE, Pieces, boundary_states
from ridgeline.llm.tables import scan
from ridgeline.sources.storage import cut_lineage

#: Characters of a chunk; longer texts are split.
CHUNK = 32_768
#: Characters that a chunk shows beyond its two ends, above any piece's length.
MARGIN = 64

#: Rows whose token ids are held as Python numbers at a time.
ROWS = 128

STATE = "struct<offset:int,piece:string>"
IDS = T.ArrayType(T.IntegerType())


@cache
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content, by default of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ids take little memory as Python numbers."""
    for batch in batches:
        yield from (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS))


def encode(documents: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """``documents`` with ``token_ids``, the model's own encoding of the text.

    The ids are those of the SentencePiece library for the whole text. A null
    text has null ids and an empty one an empty list. A column of the same
    name is replaced; the others stay, and so do repeated rows.
    """
    documents = documents.drop("token_ids")
    long = F.coalesce(F.length("text") > chunk, F.lit(False))
    schema = T.StructType([*documents.schema.fields, T.StructField("token_ids", IDS)])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(model).model
        for batch in _small(batches):
            ids = [None if t is None else library.encode(t) for t in batch.column("text").to_pylist()]
            yield batch.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))

    short = documents.filter(~long).mapInArrow(whole, schema)
    return short.union(_encode_long(documents.filter(long), model, chunk))


def _encode_long(documents: DataFrame, model: bytes, chunk: int) -> DataFrame:
    # the random names are fixed by the checkpoint
    named = cut_lineage(documents.select(F.struct("*").alias("row"), F.uuid().alias("name")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist()):
                written = SPACE + text.replace(" ", SPACE)
                for number, begin in enumerate(range(0, len(written), chunk)):
                    left, end = max(0, begin - MARGIN), min(begin + chunk, len(written))
                    yield pa.RecordBatch.from_pylist(
                        [{"name": name, "number": number, "begin": begin - left, "end": end - left, "shown": written[left : end + MARGIN]}]
                    )

    chunks = named.select("name", "row.text").mapInArrow(
        split, "name string, number long, begin long, end long, shown string"
    )
    chunks = cut_lineage(chunks.repartition("name", "number"))
    ways = f"array<struct<before:{STATE},behind:array<{STATE}>>>"

    @F.pandas_udf(ways)
    def transfers(shown: pd.Series, begin: pd.Series, end: pd.Series) -> pd.Series:
        found = (_pieces(model).transfer(*c) for c in zip(shown, begin, end))
        return pd.Series([[(a, list(b)) for a, b in transfer.items()] for transfer in found])

    def boundaries(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("number")
        state = lambda s: (int(s["offset"]), s["piece"])
        matrices = [{state(w["before"]): {state(s) for s in w["behind"]} for w in ways} for ways in one["ways"]]
        states = boundary_states(matrices)
        return pd.DataFrame(
            {"name": one["name"], "number": one["number"], "before": states[:-1], "behind": states[1:]}
        )

    matrices = chunks.select("name", "number", transfers("shown", "begin", "end").alias("ways"))
    states = matrices.groupBy("name").applyInPandas(
        boundaries, f"name string, number long, before {STATE}, behind {STATE}"
    )

    @F.pandas_udf("array<int>")
    def traced(shown: pd.Series, begin: pd.Series, end: pd.Series, states: pd.DataFrame) -> pd.Series:
        both = ([(int(s["offset"]), s["piece"]) for s in pair] for pair in zip(states["before"], states["behind"]))
        return pd.Series([_pieces(model).trace(*c, *s) for *c, s in zip(shown, begin, end, both)])

    ids = chunks.join(states, ["name", "number"]).select(
        "name", "number", traced("shown", "begin", "end", F.struct("before", "behind")).alias("ids")
    )
    texts = ids.groupBy("name").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("number", "ids")))["ids"]).alias("token_ids")
    )
    return named.join(texts, "name").select("row.*", "token_ids")


def decode(tokens: DataFrame, model: bytes, column: str = "text") -> DataFrame:
    """``tokens`` with the text of ``token_ids`` in ``column``; null stays null.

    Restores every text except that the model writes a lower one eighth block
    (U+2581) as a space.
    """
    tokens = tokens.drop(column)
    schema = T.StructType([*tokens.schema.fields, T.StructField(column, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _pieces(model).model
        for batch in _small(batches):
            lists = (ids.values if ids.values is None else ids.values.to_numpy().tolist() for ids in batch.column("token_ids"))
            texts = [None if ids is None else library.decode(ids) if ids else "" for ids in lists]
            yield batch.append_column(column, pa.array(texts, pa.string()))

    return tokens.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the checksum of the text they restore."""
    model = model_bytes()
    tokens = encode(scan(spark, tables_dir, "documents").select("doc_id", "text"), model).drop("text")
    return decode(tokens, model, "restored").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.crc32(F.col("restored").cast("binary")).alias("restored_crc32"),
    )
