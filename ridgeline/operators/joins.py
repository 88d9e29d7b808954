"""Join helpers: a broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension shipped whole to every executor: rows, and bytes of its
# rows written as JSON text (an upper bound on their size in memory, give or
# take a small constant per field).
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven to hold at most ``max_rows``
    rows and ``max_bytes`` bytes.

    The check is one small job that reads at most ``max_rows + 1`` rows of
    the dimension side. Above either bound the frame is returned unchanged
    and Spark plans a shuffled join instead.
    """
    rows, size = (
        df.limit(max_rows + 1)
        .agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)))
        .first()
    )
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df


def skew_safe_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    rows_per_key: str,
    spread_by: str,
    hot_share: float = 0.001,
    salts: int = 32,
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``dims`` (one row per ``key``) onto ``facts`` without hot-key stragglers.

    A small ``dims`` is simply broadcast. Otherwise rows of a key holding
    more than ``hot_share`` of all fact rows (``rows_per_key`` counts them)
    are spread over ``salts`` tasks by a hash of ``spread_by``, and only the
    dimension rows of those keys are copied once per salt. At most
    ``1 / hot_share`` keys can be hot, so their list is broadcast with a
    proven bound.
    """
    small = broadcast_if_small(dims, max_broadcast_rows)
    if small is not dims:
        return facts.join(small, key, how)
    total = dims.agg(F.sum(rows_per_key)).scalar()
    hot = F.broadcast(
        dims.where(F.col(rows_per_key) > total * hot_share).select(key, F.lit(True).alias("_hot"))
    )
    salted_facts = facts.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(salts))).otherwise(F.lit(0)),
    ).drop("_hot")
    salted_dims = dims.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ),
    ).drop("_hot")
    return salted_facts.join(salted_dims, [key, "_salt"], how).drop("_salt")
