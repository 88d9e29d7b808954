"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.storage import cut_lineage

#: Edges, about, that one task reduces to trees.
EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b).

    A component is named by its smallest node. Edges have no direction and may
    repeat; an edge from a node to itself, or with a null end, adds nothing.

    Each task first hangs the nodes of its own edges on the smallest one that
    these reach. Where all edges fit one task, that is the result. Otherwise
    every pass hangs the neighbours of each node on the smallest of them,
    first the larger neighbours and then the smaller ones, until nothing
    moves. This takes about as many passes as the logarithm of the longest
    path. Both steps are joins with per-node minimums, so a node with very
    many neighbours is spread over tasks.
    """
    links = cut_lineage(_distinct(edges.select("a", "b")))
    tasks = 1 + links.count() // EDGES_PER_TASK
    links = cut_lineage(links.coalesce(tasks).mapInArrow(_trees, links.schema))
    state, before = _state(links), None
    while tasks > 1 and state != before:
        links = cut_lineage(_smaller_star(_larger_star(links)))
        state, before = _state(links), state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from every node of a task to the smallest node it reaches there."""
    above, kind = {}, None

    def root(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        kind = batch.schema
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((root(a), root(b)))
            above[high] = low
    if moved := [(node, root(node)) for node in list(above) if above[node] != node]:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*moved), kind.types)], kind.names)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _distinct(links: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller end, each once."""
    return (
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _larger_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min(F.least("a", "b")).alias("least"))
    larger = links.join(least, links.b == least.hub).select(links.a.alias("a"), "least")
    return _distinct(larger.toDF("a", "b"))


def _smaller_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("least"))
    smaller = links.join(least, links.a == least.hub).select(links.b.alias("a"), "least")
    return _distinct(smaller.union(least.select("hub", "least")).toDF("a", "b"))
