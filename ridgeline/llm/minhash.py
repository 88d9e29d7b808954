"""Near-duplicate documents by circulant MinHash.

One permutation scatters a document's shingles, a second one ranks them, and
each coordinate of the signature shifts the second permutation by one place.
Documents that agree on a whole band of the signature are candidates, and a
link is made only where the full shingle sets are similar enough.

Texts with equal shingle sets stand for one vertex. Within a bucket, vertices
are first compared with one centre, as most of a group of copies links to it.
What is left apart is compared with everything else in the bucket, block by
block, so no candidate pair from different components stays unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.shingles import shingles
from ridgeline.llm.tables import file_order, scan
from ridgeline.llm.vertices import name_components
from ridgeline.operators.components import connected_components
from ridgeline.operators.joins import broadcast_if_small, skew_safe_join
from ridgeline.sources.storage import cut_lineage

#: Signature bands and the coordinates in each. Documents as similar as 0.8
#: miss each other in all bands about once in 17,000 pairs.
BANDS, ROWS = 32, 6
#: Places that the permutations order.
PLACES = 1 << 20
#: Turns of comparing members with centres before all that is left is compared.
#: Each turn takes twice as many centres, so few members of a group stay apart.
TURNS = 2
#: Members of a bucket that one comparison takes from each side, and about how
#: many rows with texts a task holds at a time.
PART, ROWS_PER_CELL = 512, 2048


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and all shifts of the ranking one as a view."""
    draw = np.random.default_rng(9)
    scatter = draw.permutation(PLACES).astype(np.int32)
    ranks = draw.permutation(PLACES).astype(np.int32)
    around = np.concatenate([ranks, ranks[: BANDS * ROWS]])
    return scatter, np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least shifted rank of a non-empty shingle set, for every shift."""
    scatter, shifts = _permutations()
    places = scatter[(hashes % np.uint64(PLACES)).astype(np.int64)]
    least = [shifts[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
    return np.minimum.reduce(least)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, width)
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                rows = signature(found).reshape(BANDS, ROWS) if len(found) else []
                bands.append([xxhash.xxh3_64_intdigest(r.tobytes(), i) - (1 << 63) for i, r in enumerate(rows)])
            added = {
                "n_shingles": pa.array(counts, pa.int64()),
                "vertex": pa.array(keys, pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            }
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *added.values()], [*kept.schema.names, *added])

    return run


def _similar(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, centre, known = [], None, None
            for one, other in zip(batch.column("text_a"), batch.column("text_b")):
                if centre != (centre := other.as_py()) or known is None:
                    known = shingles(centre, width)
                own = shingles(one.as_py(), width)
                both = len(np.intersect1d(own, known, assume_unique=True))
                linked.append(100 * both >= percent * (len(own) + len(known) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without text, with ``n_shingles``, ``vertex`` and ``component_id``.

    Two documents are linked where the intersection of their sets of
    ``width``-word shingles is at least ``percent`` hundredths of the union.
    ``component_id`` is the smallest doc_id that links reach, and ``vertex``
    names the component; it is null without words.

    Texts that are null or have no words have no shingles and link with
    nothing. Rows with the same doc_id count separately. A null doc_id gives
    way to any other as component_id. Other columns stay, but those of the new
    names are replaced.
    """
    new = ["n_shingles", "vertex", "component_id"]
    texts = documents.select(
        "doc_id",
        F.struct(*[c for c in documents.columns if c not in ("text", *new)]).alias("kept"),
        F.col("text").cast("binary").alias("text"),
        F.xxhash64(F.col("text").cast("binary")).alias("text_hash"),
    )
    schema = texts.drop("text").schema.add("n_shingles", "long").add("vertex", "binary")
    schema = schema.add("bands", T.ArrayType(T.LongType()))
    sketches = cut_lineage(texts.mapInArrow(_sketches(width), schema))
    with_words = sketches.filter("n_shingles > 0")
    edges = _links(texts.drop("kept"), with_words.drop("kept"), width, percent)
    least = with_words.groupBy("vertex").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    named = name_components(least, connected_components(edges))
    found = skew_safe_join(with_words.drop("bands"), named, "vertex", "copies", "doc_id")
    alone = sketches.filter("n_shingles = 0")
    return found.select("kept.*", "n_shingles", F.col("component").alias("vertex"), "component_id").union(
        alone.select("kept.*", "n_shingles", "vertex", F.col("doc_id").alias("component_id"))
    )


def _links(texts: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified edges (a, b) that connect all vertices whose bands meet."""
    vertices = sketches.groupBy("vertex").agg(
        F.min(F.struct("text_hash", "doc_id", "n_shingles", "bands")).alias("row")
    )
    banded = vertices.select("vertex", "row.n_shingles", F.explode("row.bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = cut_lineage(banded.join(shared.select("bucket"), "bucket"))
    wanted = members.select("vertex").distinct().join(vertices, "vertex")
    wanted = broadcast_if_small(cut_lineage(wanted.select("vertex", "row.text_hash", "row.doc_id")))
    known = cut_lineage(
        texts.join(wanted, (texts.text_hash == wanted.text_hash) & texts.doc_id.eqNullSafe(wanted.doc_id))
        .select("vertex", "text")
        .dropDuplicates(["vertex"])
    )
    edges = None
    placed = members.withColumn("component", F.col("vertex"))
    for turn in range(TURNS):
        found = _parted(placed, turn)
        # either member of a pair may be its centre, so the first turn takes both, and no later one takes any
        asked = "component != main and members > 2" if turn else "component != main or members = 2"
        centres = found.filter(F.array_contains("centres", F.col("vertex")))
        centres = centres.select("bucket", *[F.col(c).alias(f"{c}_b") for c in ("vertex", "n_shingles", "component")])
        # sets of too different sizes cannot be similar enough
        smaller, larger = (f("n_shingles", "n_shingles_b") for f in (F.least, F.greatest))
        pairs = (
            found.filter(asked)
            .join(centres, "bucket")
            .filter((F.col("component") != F.col("component_b")) & (100 * smaller >= percent * larger))
            .select(F.greatest("vertex", "vertex_b").alias("a"), F.least("vertex", "vertex_b").alias("b"))
            .distinct()
        )
        with_texts = pairs.join(known.toDF("a", "text_a"), "a").join(known.toDF("b", "text_b"), "b")
        linked = cut_lineage(with_texts.mapInArrow(_similar(width, percent), "a binary, b binary"))
        edges = linked if edges is None else edges.union(linked)
        components = connected_components(edges).withColumnRenamed("node", "vertex")
        placed = members.join(components, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))
        placed = cut_lineage(placed)
    # the first turn has compared the two members of a pair
    return edges.union(_links_left(_parted(placed, TURNS).filter("members > 2"), known, width, percent))


def _links_left(found: DataFrame, known: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges between members outside their bucket's main component and all others.

    Both sides are cut into parts, and every two parts meet in one cell.
    """
    part = lambda n: F.pmod(F.xxhash64("vertex"), F.ceil(F.col(n) / PART))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(n) / PART) - 1))
    columns = ["bucket", "vertex", "component"]
    outside = found.filter("component != main").select(
        *columns, F.lit(True).alias("outside"), part("apart").alias("row"), every("members").alias("column")
    )
    others = found.select(
        *columns, F.lit(False).alias("outside"), every("apart").alias("row"), part("members").alias("column")
    )
    rows = cut_lineage(outside.union(others))
    cells = max(16, rows.count() // ROWS_PER_CELL)
    return cut_lineage(
        rows.join(known, "vertex")
        .withColumn("cell", F.pmod(F.xxhash64("bucket", "row", "column"), F.lit(cells)))
        .groupBy("cell")
        .applyInPandas(_compared(width, percent), "a binary, b binary")
    )


def _compared(width: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """One edge for any two components that similar texts of a cell connect."""
        found = {}
        for _, met in rows.groupby(["bucket", "row", "column"], sort=False):
            outside, others = met[met["outside"]], met[~met["outside"]]
            if outside.empty or others.empty:
                continue
            sets = [shingles(text, width) for text in outside["text"]]
            sizes, values = np.array([len(s) for s in sets]), np.concatenate(sets)
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
            names, components = outside["vertex"].tolist(), outside["component"].tolist()
            for vertex, component, text in zip(others["vertex"], others["component"], others["text"]):
                own = shingles(text, width)
                low, high = (np.searchsorted(values, own, side) for side in ("left", "right"))
                n = high - low
                places = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
                both = np.bincount(owners[places], minlength=len(sets))
                for i in np.flatnonzero(100 * both >= percent * (sizes + len(own) - both)):
                    if components[i] != component:
                        found.setdefault((components[i], component), (names[i], vertex))
        return pd.DataFrame(list(found.values()), columns=["a", "b"])

    return run


def _parted(placed: DataFrame, turn: int) -> DataFrame:
    """Members of the buckets that hold several components.

    ``main`` is the component that most members of the bucket belong to, and
    ``apart`` of all its ``members`` are outside of it. ``centres`` are the
    members with the least hashes, others each turn and mostly the same in all
    buckets of a group.
    """
    ranks = [F.struct(F.xxhash64("vertex", F.lit(turn), F.lit(i)), "vertex") for i in range(2**turn)]
    parts = placed.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), *[F.min(rank).alias(f"first_{i}") for i, rank in enumerate(ranks)]
    )
    buckets = parts.groupBy("bucket").agg(
        F.array(*[F.min(f"first_{i}") for i in range(len(ranks))])["vertex"].alias("centres"),
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("apart"),
    )
    return cut_lineage(placed.join(buckets.filter("apart > 0"), "bucket"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document by its word pairs."""
    documents = scan(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return near_duplicates(documents, width=2).select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents``, a table read from Parquet files, without near copies.

    Of each component of near duplicates, the row with the smallest doc_id
    stays, the first such row in file order. Documents without words are no
    copies of each other and all stay. Rows stay in file order.
    """
    placed = file_order(documents)
    found = near_duplicates(placed.select("doc_id", "text", "_file", "_row"))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "_file", "_row")
    first = found.filter("n_shingles > 0").groupBy("vertex").agg(F.min(rank).alias("first"))
    kept = first.select("first._file", "first._row").union(found.filter("n_shingles = 0").select("_file", "_row"))
    return placed.join(kept, ["_file", "_row"]).orderBy("_file", "_row").select(*documents.columns)
