"""Exact search of the highest inner products with vector-approximation files.

Vectors lie in blocks, of which only an approximation is scanned: it gives every
component one of 256 cells, from which follow bounds on an inner product. A
vector whose upper bound is below the k-th best lower bound of a query cannot be
among its results. Only for the few others are exact vectors read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridgeline.llm.tables import scan
from ridgeline.llm.vectors import is_whole
from ridgeline.sources.storage import cut_lineage

#: Vectors in a block, queries in a block, and blocks that meet in one group.
BLOCK, QUERIES, GROUP = 4096, 512, 64


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Up to ``size`` vectors of one length at a time: their rows, ids and components."""
    for batch in batches:
        names = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "id")])
        vectors = batch.column("vector")
        lengths = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths):
            matrix = values[np.repeat(lengths == dims, lengths)].reshape(-1, dims)
            own = names[:, lengths == dims]
            for i in range(0, len(matrix), size):
                yield *own[:, i : i + size], matrix[i : i + size]


def _packed(size: int, approximate: bool):
    """Blocks of vectors as one row each, with their cells or as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, exact in _matrices(batches, size):
            block = {"rows": rows, "ids": ids, "exact": exact}
            if approximate:
                low = exact.min(axis=0)
                # without a sign, differences of any two numbers fit
                above = exact.astype(np.uint64) - low.astype(np.uint64)
                width = above.max(axis=0) // np.uint64(256) + np.uint64(1)
                block = {"rows": rows, "ids": ids, "low": low, "width": width, "cells": (above // width).astype(np.uint8)}
            row = {"n": len(rows), "dims": exact.shape[1]} | {name: part.tobytes() for name, part in block.items()}
            kinds = [(name, pa.binary() if name in block else pa.int32()) for name in row]
            yield pa.RecordBatch.from_pylist([row], pa.schema(kinds))

    return run


def candidates(queries: np.ndarray, own: np.ndarray, block: dict, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query, the vectors of a block that can be among its ``k`` best.

    Gives their places in the block with lower and upper bounds of the inner
    product. ``own`` holds the queries' ids, which are left out.
    """
    ids = np.frombuffer(block["ids"], np.int64)
    low = np.frombuffer(block["low"], np.int64).astype(float)
    width = np.frombuffer(block["width"], np.uint64).astype(float)
    cells = np.frombuffer(block["cells"], np.uint8).reshape(len(ids), -1)
    queries = queries.astype(float)
    corner = queries @ (low + cells * width).T
    # more than rounding can change, however large the components are
    slack = np.abs(queries) @ (np.abs(low) + 256 * width) * (len(low) + 8) * 2.0**-52
    below = np.minimum(queries, 0) @ (width - 1) - slack
    above = np.maximum(queries, 0) @ (width - 1) + slack
    for number, name in enumerate(own):
        places = np.flatnonzero(ids != name)
        floor = corner[number, places] + below[number]
        ceiling = corner[number, places] + above[number]
        if len(places) > k:
            kept = ceiling >= np.partition(floor, -k)[-k]
            places, floor, ceiling = places[kept], floor[kept], ceiling[kept]
        yield places, floor, ceiling


def _inner_product(a: Column, b: Column) -> Column:
    """Exact, as a decimal; null beyond 38 digits."""
    found = []
    for kind in ("long", "decimal(38,0)"):
        products = F.zip_with(a, b, lambda x, y: F.try_multiply(x.cast(kind), y.cast(kind)).cast(kind))
        total = F.aggregate(products, F.lit(0).cast(kind), lambda total, x: F.try_add(total, x).cast(kind))
        found.append(total.cast("decimal(38,0)"))
    return F.coalesce(*found)


def top_inner_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` highest inner products of each query.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long, no nulls).
    Rows for which ``queries`` holds are the queries, all rows are candidates
    but those with the query's own id, and only vectors of one length are
    compared. Ties go to the smaller id. Repeated query rows each have their
    results. With fewer candidates than ``k``, all are returned. Ranks are right
    for components of any size; a score that exceeds a long is null.
    """
    exact = cut_lineage(vectors.select("id", "vector", F.monotonically_increasing_id().alias("row")))
    asking = exact.filter(queries)
    tasks = 1 + asking.count() // QUERIES
    # both sides are stored, as groups are made from the number of blocks
    cells = "n int, dims int, rows binary, ids binary, low binary, width binary, cells binary"
    stored = cut_lineage(exact.mapInArrow(_packed(BLOCK, True), cells))
    packed = asking.coalesce(tasks).mapInArrow(_packed(QUERIES, False), "n int, dims int, rows binary, ids binary, exact binary")
    asked = cut_lineage(packed)

    def groups(blocks: DataFrame) -> Column:
        n = blocks.count()
        return F.lit(max(1, min(n, 64), n // GROUP))

    n_stored, n_asked = groups(stored), groups(asked)
    # blocks meet on a grid, so each side is copied once for every group of the other
    left = stored.select(
        "*",
        F.pmod(F.xxhash64("rows"), n_stored).alias("line"),
        F.explode(F.sequence(F.lit(0), n_asked - 1)).alias("column"),
    )
    right = asked.select(
        "dims",
        F.col("rows").alias("query_rows"),
        F.col("ids").alias("query_ids"),
        F.col("exact").alias("queries"),
        F.pmod(F.xxhash64("rows"), n_asked).alias("column"),
        F.explode(F.sequence(F.lit(0), n_stored - 1)).alias("line"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                rows, query_rows, own = (np.frombuffer(pair[c], np.int64) for c in ("rows", "query_rows", "query_ids"))
                asked = np.frombuffer(pair["queries"], np.int64).reshape(-1, pair["dims"])
                for query, (places, floor, ceiling) in zip(query_rows, candidates(asked, own, pair, k)):
                    yield pa.RecordBatch.from_pydict(
                        {"query": np.full(len(places), query), "row": rows[places], "floor": floor, "ceiling": ceiling}
                    )

    met = left.join(right, ["line", "column", "dims"])
    bounds = cut_lineage(met.mapInArrow(run, "query long, row long, floor double, ceiling double"))
    highest = F.row_number().over(W.partitionBy("query").orderBy(F.desc("floor")))
    limits = bounds.withColumn("place", highest).filter(F.col("place") <= k).groupBy("query")
    limits = limits.agg(F.min("floor").alias("least"), F.count("*").alias("n"))
    possible = bounds.join(limits, "query").filter((F.col("n") < k) | (F.col("ceiling") >= F.col("least")))
    scored = (
        possible.select("query", "row")
        .join(exact, "row")
        .join(asking.select(F.col("row").alias("query"), F.col("id").alias("query_id"), F.col("vector").alias("asked")), "query")
        .select("query", "query_id", "row", "id", _inner_product(F.col("vector"), F.col("asked")).alias("score"))
    )
    best_first = W.partitionBy("query", "query_id").orderBy(F.desc("score"), "id", "row")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", F.col("score").try_cast("long").alias("score"))
    )


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others.

    Components count as whole 256ths, rounded down.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = scan(spark, tables_dir, "embeddings").filter(is_whole("embedding") & F.col("vec_id").isNotNull())
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return top_inner_products(vectors, F.col("id") % 50 == 0, 5).withColumnRenamed("id", "vec_id")
