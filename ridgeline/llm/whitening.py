"""Whitening of embeddings through repeated, shifted Cholesky QR.

The centred vectors Y are split as Y = QR without ever gathering them. Each pass
adds up the Gram matrix of the rows over all tasks, after solving them by the
triangular factors found so far, and factors that small matrix. The first pass
shifts it, so that its factor exists however unevenly the vectors spread; the
next ones remove what the shift and rounding left. The product of the factors
is R, whose singular vectors are the principal components of the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridgeline.llm.tables import scan
from ridgeline.llm.vectors import is_whole
from ridgeline.sources.storage import cut_lineage

#: Passes over the vectors that make up one factorisation.
PASSES = 3
#: A component that spreads less than this share of the first one is a rounding error.
FLAT = 1e-11
#: Numbers that are worked on at a time.
NUMBERS = 1 << 20


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """Vectors of one length as matrices of a bounded size."""
    step = max(1, NUMBERS * len(column) // max(1, len(column.flatten())))
    for i in range(0, len(column), step):
        part = column.slice(i, step)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of a matrix that is measured on every part of ``vectors`` (one column).

    Each task adds up its own parts. Rows of the matrix are then added up apart
    from each other, so nothing ever holds the matrices of all tasks.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(part) for batch in batches for part in _matrices(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "numbers": total.tolist()})

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        # always in the same order, as rounding depends on it
        numbers = rows.sort_by("task").column("numbers").combine_chunks()
        total = sum(part.sum(axis=0) for part in _matrices(numbers))
        return pa.table({"row": pa.array([key[0].as_py()], pa.int32()), "numbers": [total.tolist()]})

    schema = f"row int, numbers array<{kind}>"
    parts = vectors.mapInArrow(add, schema).withColumn("task", F.spark_partition_id())
    return np.array([r.numbers for r in parts.groupBy("row").applyInArrow(merge, schema).orderBy("row").collect()])


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor, shifted further if rounding left it without one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def _principal(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components as columns, and the deviation along each, from the largest down."""
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = ((n * x - sums) / n).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    dims = len(sums)
    for number in range(PASSES):
        found = _total(vectors, gram)
        if not found.any():
            return np.empty((dims, 0)), np.empty(0)
        rounding = 11 * dims * (n + dims + 1) * np.finfo(float).eps * np.trace(found)
        factors = [*factors, _factor(found, 0 if number else rounding)]
    _, values, rows = np.linalg.svd(reduce(lambda r, factor: factor @ r, factors))
    signs = np.sign(rows[np.arange(dims), np.abs(rows).argmax(axis=1)])
    kept = values > FLAT * values[0]
    return (rows * signs[:, None])[kept].T, values[kept] / np.sqrt(n)


def whiten(rows: DataFrame, column: str, k: int) -> DataFrame:
    """``rows`` with the whitened form of a vector of whole numbers (array of long).

    New columns: ``whitened`` (array of double) has the first ``k`` principal
    components, each divided by its standard deviation; ``explained`` (array of
    double) is each one's share of all variance; ``n`` is the number of different
    vectors, ``sums`` (array of long) their sum, and ``identity_error`` how far
    the covariance of their whitened forms is from the identity.

    Repeated vectors count once in the fit and are all returned. There are fewer
    than ``k`` components where the vectors spread in fewer directions, and none
    where all are equal. Vectors of each length are whitened by themselves. Rows
    whose vector is null or empty are left out. Other columns stay, but those of
    the new names are replaced.
    """
    new = {"whitened": "array<double>", "explained": "array<double>", "n": "long", "sums": "array<long>", "identity_error": "double"}
    rows = rows.drop(*new).filter(F.size(column) > 0)
    schema = T.StructType(rows.schema.fields).add("whitened", T.ArrayType(T.DoubleType()))
    different = cut_lineage(rows.select(F.col(column).alias("vector")).distinct())
    lengths = {r["dims"]: r["count"] for r in different.groupBy(F.size("vector").alias("dims")).count().collect()}
    found = [rows.limit(0).select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()])]
    for dims, n in sorted(lengths.items()):
        vectors = different.filter(F.size("vector") == dims)
        sums = _total(vectors, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
        components, deviations = _principal(vectors, n, sums)
        explained = deviations[:k] ** 2 / (deviations**2).sum()
        scaled = components[:, :k] / deviations[:k]

        def white(x: np.ndarray, n=n, sums=sums, scaled=scaled) -> np.ndarray:
            return (n * x - sums) / n @ scaled

        def moments(x: np.ndarray, white=white) -> np.ndarray:
            found = white(x)
            return np.vstack([found.sum(axis=0), found.T @ found])

        def run(batches: Iterator[pa.RecordBatch], white=white) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [row for part in _matrices(batch.column(column)) for row in white(part)]
                yield batch.append_column("whitened", pa.array(found, pa.list_(pa.float64())))

        error = 0.0
        if len(explained):
            mean, *squares = _total(vectors, moments) / n
            error = float(np.abs(squares - np.outer(mean, mean) - np.eye(len(mean))).max())
        constants = {"explained": explained.tolist(), "n": n, "sums": sums.tolist(), "identity_error": error}
        found.append(
            rows.filter(F.size(column) == dims)
            .mapInArrow(run, schema)
            .select("*", *[F.lit(value).cast(new[name]).alias(name) for name, value in constants.items()])
        )
    return reduce(DataFrame.union, found)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 first whitened components of every embedding, one row for each.

    Entries count as whole 64ths, moved up by a million. ``deviation`` is the
    squared distance of n times the vector from the sum of all different ones,
    and null where it exceeds a long.
    """
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = scan(spark, tables_dir, "embeddings").filter(is_whole("embedding")).select("vec_id", whole.alias("x"))
    apart = F.zip_with("x", "sums", lambda x, total: F.try_subtract(F.try_multiply("n", x), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = whiten(vectors, "x", 16).withColumn("deviation", deviation)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        "n",
        "deviation",
        "part.whitened",
        "part.explained",
        "identity_error",
    )
