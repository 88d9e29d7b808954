"""Merkle manifests of datasets: one digest for all rows, and a proof for each.

Rows are the leaves of a tree per group, and the trees' roots are the leaves of
one more tree. Every run of ``FAN`` neighbours is hashed into one node above.
A manifest stores only every few levels. The nodes between two stored
levels form small subtrees: a proof needs siblings from within them, which are
computed again from the stored level below and then dropped.
"""

from __future__ import annotations

import string
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.tables import scan
from ridgeline.operators.joins import broadcast_if_small
from ridgeline.sources.storage import run_folder

#: Nodes that are hashed into one.
FAN = 8
#: Levels from one stored level to the next.
LEVELS = 4

#: Siblings of a node and of those above it: what stands left and right of each.
PROOF = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def leaf(*columns: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 size, a colon and its text, or - if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256)
    )


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "").cast("binary"), 256)


def _levels(nodes: list[str], subtree: int, levels: int) -> list[list[str]]:
    """Some nodes and the levels above them, up to the top of their subtree.

    The first subtree of a tree ends at its root, which may come early. Others
    are never alone, so they have all levels.
    """
    found = [nodes]
    while len(found) <= levels and (subtree or len(found[-1]) > 1):
        below = found[-1]
        runs = ("".join(below[i : i + FAN]) for i in range(0, len(below), FAN))
        found.append([sha256(run.encode()).hexdigest() for run in runs])
    return found


def _top(key: tuple, nodes: pa.Table, levels: int) -> pa.Table:
    ordered = nodes.column("node").take(pa.array(np.argsort(nodes.column("place").to_numpy())))
    top = _levels(ordered.to_pylist(), key[1].as_py(), levels)[-1]
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "node": top})


def _proved(key: tuple, nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """``nodes`` of a subtree with their proofs, given what its top has above."""
    nodes = nodes.take(pa.array(np.argsort(nodes.column("place").to_numpy())))
    n, before, after = nodes.num_rows, [], []
    for level, below in enumerate(_levels(nodes.column("node").to_pylist(), key[1].as_py(), levels)[:-1]):
        for i in range(n):
            at = i // FAN**level
            first = at - at % FAN
            before.append("".join(below[first:at]))
            after.append("".join(below[at + 1 : first + FAN]))
    shared = above.column("proof")[0].as_py() if above.num_rows else []
    subroot = above.column("subroot")[0].as_py() if above.num_rows else None
    # every node's own siblings level by level, and then the shared ones
    own = np.arange(len(before)).reshape(-1, n).T
    wanted = np.hstack([own, np.tile(np.arange(len(shared)) + own.size, (n, 1))])
    sides = [
        pa.array(side + [level[name] for level in shared], pa.string()).take(pa.array(wanted.ravel().astype(np.int64)))
        for name, side in (("before", before), ("after", after))
    ]
    ends = pa.array(np.arange(n + 1) * wanted.shape[1], pa.int32())
    proofs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
    nodes = nodes.drop_columns(["subtree"]).append_column("proof", proofs)
    return nodes.append_column("subroot", pa.array([subroot] * n, pa.string()))


def _store(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _store_levels(leaves: DataFrame, order: list[str], folder: str, levels: int) -> tuple[int, DataFrame]:
    """Stores every few ``levels`` of some trees; how many, and the trees' roots.

    ``leaves`` (tree, node and other columns) are sorted over all tasks.
    """
    rows = _store(
        leaves.orderBy("tree", *order).select(
            "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
        ),
        f"{folder}/sorted",
    )
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = W.partitionBy("tree").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = broadcast_if_small(parts.select("tree", "part", (before - F.col("first")).alias("shift")))
    placed = rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    nodes, stored = _store(placed.drop("part", "row", "shift"), f"{folder}/level=0"), 1
    while nodes.agg(F.max("place")).first()[0]:
        tops = _in_subtrees(nodes.select("tree", "place", "node"), levels).groupBy("tree", "subtree")
        tops = tops.applyInArrow(lambda key, below: _top(key, below, levels), "tree string, place long, node string")
        nodes, stored = _store(tops, f"{folder}/level={stored * levels}"), stored + 1
    return stored, nodes.select("tree", "node")


def _in_subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("place") / FAN**levels))


def write_manifest(rows: DataFrame, group: str, key: str, digest: str, folder: str, levels: int = LEVELS) -> None:
    """Stores the manifest of ``rows`` in ``folder``, which must not exist.

    Of the trees' levels, it keeps the leaves and every ``levels``-th one above.

    The column ``digest`` holds every row's leaf. Rows with the same ``group``
    form a tree in ascending order of ``key``, null first, and the trees follow
    each other in byte order of ``group``, null first; null and empty are
    different groups. Rows with equal keys are ordered by their leaves, so
    repeated rows are leaves of their own. An empty table has a null root. All
    columns are stored with the leaves. Leave out texts, which the leaves
    stand for.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        F.struct("*").alias("kept"), tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("node")
    )
    # sorting reads its rows twice, and whatever they are made from should be read once
    leaves = _store(leaves, f"{folder}/leaves")
    stored, subroots = _store_levels(leaves, ["key", "node"], f"{folder}/rows", levels)
    of_trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "node")
    stored_over, roots = _store_levels(of_trees, ["of"], f"{folder}/groups", levels)
    numbers = {"levels": levels, "rows": stored, "groups": stored_over}
    summary = roots.agg(F.max("node").alias("root"), *[F.lit(n).alias(name) for name, n in numbers.items()])
    summary.write.parquet(f"{folder}/summary")


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a stored manifest with ``subroot``, ``root`` and ``proof``.

    ``subroot`` is the root of the row's group and ``proof`` is made as ``PROOF``
    says. Columns of these names are replaced.
    """
    summary = spark.read.parquet(f"{folder}/summary").first()
    levels = summary["levels"]
    nothing = T.StructType().add("tree", "string").add("place", "long").add("proof", PROOF).add("subroot", "string")

    def proved(part: str, above: DataFrame) -> DataFrame:
        for number in reversed(range(summary[part])):
            nodes = _in_subtrees(spark.read.parquet(f"{folder}/{part}/level={number * levels}"), levels)
            schema = T.StructType([f for f in nodes.schema.fields if f.name != "subtree"])
            schema = schema.add("proof", PROOF).add("subroot", "string")
            above = above.select("tree", F.col("place").alias("subtree"), "proof", "subroot").groupBy("tree", "subtree")
            above = nodes.groupBy("tree", "subtree").cogroup(above).applyInArrow(
                lambda key, own, over: _proved(key, own, over, levels), schema
            )
        return above

    groups = proved("groups", spark.createDataFrame([], nothing)).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot")
    )
    rows = proved("rows", groups)
    new = ["subroot", "root", "proof"]
    kept = [f"kept.`{c}`" for c in rows.select("kept.*").columns if c not in new]
    return rows.select(*kept, "subroot", F.lit(summary["root"]).alias("root"), "proof")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof, and whether a copy that may have been changed passes it.

    The copies of about a third of the documents have A-Z in lower case. A
    copy's leaf and the original siblings lead to ``folded_root``.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = (
        scan(spark, tables_dir, "documents")
        .withColumn("leaf", leaf(*fields, "text"))
        .select("doc_id", "lang", "leaf", F.when(changed, leaf(*fields, lowered)).otherwise(F.col("leaf")).alias("copy"))
    )
    folder = run_folder(spark, "manifest")
    write_manifest(leaves, "lang", "doc_id", "leaf", folder)
    found = proofs(spark, folder).withColumn("folded_root", folded(F.col("copy"), F.col("proof")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
