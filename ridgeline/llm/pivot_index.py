"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by the reference vectors (pivots) nearest to it.
Close vectors share most of them, so the inverted lists are kept for every
choice of ``SHARED`` out of a vector's ``NEAREST`` pivots: two vectors meet in
a list exactly if they share that many. Their cosine is then computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.tables import scan
from ridgeline.llm.vectors import is_whole
from ridgeline.llm.vertices import name_components
from ridgeline.operators.components import connected_components
from ridgeline.operators.joins import skew_safe_join
from ridgeline.sources.storage import cut_lineage

#: Pivots, at most 64 so that a set of them is one long; the nearest ones that
#: describe a vector; and how many of these a candidate shares. Of pairs with
#: a cosine of just 0.98 in 64 dimensions, 99.7 % share that many.
PIVOTS, NEAREST, SHARED = 64, 8, 5
#: Vectors from which the pivots are chosen.
SAMPLE = 2048
#: Rows of a list that one comparison takes; longer lists are cut into parts
#: of this size, and every two parts are compared by a task of their own.
PART = 1024
#: List rows that a task compares at a time, about.
ROWS_PER_CELL = 16_384


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Unit vectors far from each other: each is the farthest from those before.

    So a large group of near copies gives one pivot, not most of them.
    """
    chosen = [0] if len(sample) else []
    closest = sample @ sample[0] if len(sample) else np.empty(0)
    while chosen and len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, sample @ sample[chosen[-1]])
    return sample[chosen]


def _unit(vectors: np.ndarray) -> np.ndarray:
    # dividing by the largest component first keeps the squares in range
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _described(pivots: dict[int, np.ndarray]):
    """Adds ``vertex``, ``near`` (the set of nearest pivots) and ``lists``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, lists, keys = [], [], []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector").to_pylist()):
                unit = _unit(np.array([vector]))[0]
                known = pivots.get(len(vector), np.empty((0, len(vector))))
                order = np.argsort(-(known @ unit), kind="stable")[:NEAREST]
                bits = [1 << int(i) for i in order]
                near.append(_signed(sum(bits)))
                lists.append([_signed(sum(c)) for c in combinations(bits, min(SHARED, len(bits)))])
                keys.append(xxhash.xxh3_128_digest(np.array([label, *vector], float).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys, pa.binary()), pa.array(near, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                [*batch.schema.names, "vertex", "near", "lists"],
            )

    return run


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _first_shared(near: np.ndarray, other: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The lowest pivots that two sets share, ``counts`` of them: the one list where a pair counts."""
    rest, first = near & other, np.zeros_like(near)
    for taken in range(counts.max(initial=0)):
        low = np.where(taken < counts, rest & -rest, 0)
        first, rest = first | low, rest ^ low
    return first


def _compared(least: float, shared: dict[int, int]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector and its component, over the lists of one cell."""
        rows = rows.sort_values(["list", "label", "one", "two"], ignore_index=True)
        group = (rows[["list", "label", "one", "two"]].diff() != 0).any(axis=1).cumsum().to_numpy()
        near, listed, part = (rows[c].to_numpy() for c in ("near", "list", "part"))
        crossed = (rows["one"] != rows["two"]).to_numpy()
        copies, n = rows["copies"].to_numpy(), len(rows)
        lengths = rows["vector"].str.len().to_numpy()
        # vectors of a length without pivots all meet in one list
        counts = np.array([shared.get(length, 0) for length in lengths])
        wide = np.zeros((n, lengths.max()))
        for i, vector in enumerate(rows["vector"]):
            wide[i, : len(vector)] = vector
        units = _unit(wide)
        links, roots, shift = np.zeros(n, np.int64), np.arange(n), 1
        pairs = []
        while shift < n and (group[shift:] == group[:-shift]).any():
            a = np.flatnonzero(group[shift:] == group[:-shift])
            b = a + shift
            # of a list cut into parts, pairs within a part count once
            fit = (~crossed[a] | (part[a] != part[b])) & (lengths[a] == lengths[b])
            fit &= _first_shared(near[a], near[b], counts[a]) == listed[a]
            a, b = a[fit], b[fit]
            close = np.einsum("ij,ij->i", units[a], units[b]) >= least
            a, b = a[close], b[close]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            pairs.append((a, b))
            shift += 1
        a, b = (np.concatenate([p[i] for p in pairs] or [np.empty(0, int)]) for i in (0, 1))
        while (roots[a] != roots[b]).any():
            low = np.minimum(roots[a], roots[b])
            np.minimum.at(roots, a, low)
            np.minimum.at(roots, b, low)
            roots = roots[roots]
        vertex = rows["vertex"].to_numpy()
        found = pd.DataFrame({"vertex": vertex, "root": vertex[roots], "links": links})
        return found[found["links"] > 0]

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vectors`` (id, label, vector) with ``n_links`` and ``component_id``.

    Two vectors of the same length and label are linked where their cosine is
    at least ``least``. ``n_links`` counts a vector's links, to copies too, and
    ``component_id`` is the smallest id that links reach. A vector that is
    null, zero, or holds null or non-finite components links with nothing, as
    does one without label. Repeated ids are separate vectors. Every vector is
    indexed; only pivots come from a sample of ``SAMPLE`` vectors. Other columns
    stay, but those of the new names are replaced.
    """
    columns = [c for c in vectors.columns if c not in ("n_links", "component_id")]
    others = F.struct(*[c for c in columns if c not in ("label", "vector")]).alias("kept")
    norm = F.exists("vector", lambda x: x != 0)
    sound = is_whole("vector") & norm & F.col("label").isNotNull()
    whole = vectors.filter(sound).select("id", "label", "vector", others)
    share = min(1.0, SAMPLE / max(1, whole.count()))
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < share * 1_000_000
    sample = whole.filter(drawn).select("vector").distinct().toArrow().column("vector").to_pylist()
    lengths = {len(v) for v in sample}
    pivots = {n: choose_pivots(_unit(np.array(sorted(v for v in sample if len(v) == n), float))) for n in lengths}
    shared = {n: min(SHARED, len(known)) for n, known in pivots.items()}

    schema = T.StructType(list(whole.schema)).add("vertex", "binary").add("near", "long").add("lists", T.ArrayType(T.LongType()))
    described = cut_lineage(whole.mapInArrow(_described(pivots), schema))
    vertices = described.groupBy("vertex").agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.min(F.struct("label", "near", "vector", "lists")).alias("row")
    )
    vertices = cut_lineage(vertices.select("vertex", "copies", "least", "row.*"))
    listed = vertices.select("vertex", "label", F.explode("lists").alias("list"))
    parts = listed.groupBy("label", "list").agg(F.ceil(F.count("*") / PART).alias("parts"), F.count("*").alias("n"))
    members = listed.join(parts.filter("n > 1"), ["label", "list"])
    part = F.pmod(F.xxhash64("vertex"), F.col("parts"))
    members = members.withColumn("part", part).withColumn("with", F.explode(F.expr("sequence(0L, parts - 1)")))
    members = cut_lineage(
        members.select(
            "vertex", "list", "part", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("two")
        )
    )
    cells = max(1, members.count() // ROWS_PER_CELL)
    compared = (
        members.join(vertices.drop("lists", "least"), "vertex")
        .withColumn("cell", F.pmod(F.xxhash64("label", "list", "one", "two"), F.lit(max(cells, 16))))
        .groupBy("cell")
        .applyInPandas(_compared(least, shared), "vertex binary, root binary, links long")
    )
    compared = cut_lineage(compared)
    links = compared.groupBy("vertex").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("vertex").alias("a"), F.col("root").alias("b")))
    linked = vertices.select("vertex", "copies", "least").join(links, "vertex", "left")
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    known = name_components(linked.withColumn("n_links", n_links).drop("links"), components)
    found = skew_safe_join(described.drop("near", "lists"), known, "vertex", "copies", "id")
    place = lambda c: F.col(c) if c in ("label", "vector") else F.col("kept")[c].alias(c)
    alone = vectors.filter(~F.coalesce(sound, F.lit(False)))
    return found.select(*map(place, columns), "n_links", "component_id").union(
        alone.select(*columns, F.lit(0).cast("long"), F.col("id"))
    )


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the embeddings of each label."""
    vectors = scan(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector")
    )
    return near_duplicate_vectors(vectors).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
