"""Exact nearest target for each query point, without comparing all pairs.

Targets are placed in a latitude/longitude grid and copied into the 3x3
block of cells around their own, so a query meets only the targets of its
neighbourhood through an equi-join on the cell. The nearest candidate is
final when it lies within the query's safe radius: the smallest great-circle
distance from the query to any point outside its 3x3 block. Queries left
unresolved (no candidate, or the best one beyond the safe radius) go on to a
coarser grid. Those far from all targets are last: their distances to the
occupied cells tell which few cells can hold the nearest target.
The answer is the same as a full search, ties going to the smaller target id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ridgeline.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridgeline.operators.joins import broadcast_if_small
from ridgeline.sources.storage import cut_lineage

# Grid cell sizes in degrees, finest first; each divides 360.
DEFAULT_CELL_DEGREES: tuple[float, ...] = (0.5, 4.0, 30.0)
# Cell size of the last pass; there are at most 4,050 such cells on Earth.
FAR_CELL_DEGREES = 4.0


def _safe_radius_km(lat: Column, lng: Column, cell: float) -> Column:
    """Smallest distance from (lat, lng) to any point outside its 3x3 block."""
    row = F.floor(lat / cell)
    col = F.floor(lng / cell)
    dlat = F.least(lat - (row - 1) * cell, (row + 2) * cell - lat)
    dlng = F.least(lng - (col - 1) * cell, (col + 2) * cell - lng)
    across = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(F.least(dlng, F.lit(90.0)))))
    return F.lit(EARTH_RADIUS_KM) * F.least(F.radians(dlat), across)


def _cells_around(targets: DataFrame, lat: str, lng: str, cell: float) -> DataFrame:
    columns = round(360 / cell)
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        targets.withColumn("_row", F.floor(F.col(lat) / cell))
        .withColumn("_col", F.floor(F.col(lng) / cell))
        .withColumn("_dr", F.explode(steps))
        .withColumn("_dc", F.explode(steps))
        .select(
            "*",
            (F.col("_row") + F.col("_dr")).alias("_cell_row"),
            F.pmod(F.col("_col") + F.col("_dc"), F.lit(columns)).alias("_cell_col"),
        )
        .drop("_row", "_col", "_dr", "_dc")
    )


def _possible_cells(occupied: list[Row], lat: Column, lng: Column) -> Column:
    """The cells (_cell_row, _cell_col) that can hold the target nearest to a point.

    No point of a cell is farther from its centre than the cell is long. So the
    cell with the nearest centre bounds the distance to the nearest target, and
    cells that lie wholly beyond that bound are out.
    """
    cell = FAR_CELL_DEGREES
    reach = math.radians(cell) * EARTH_RADIUS_KM
    away = [
        F.struct(
            F.lit(c["_cell_row"]).alias("_cell_row"),
            F.lit(c["_cell_col"]).alias("_cell_col"),
            haversine_km(
                lat, lng, F.lit((c["_cell_row"] + 0.5) * cell), F.lit((c["_cell_col"] + 0.5) * cell)
            ).alias("km"),
        )
        for c in occupied
    ]
    cells = F.array(*away)
    closest = F.array_min(F.transform(cells, lambda c: c["km"]))
    return F.filter(cells, lambda c: c["km"] <= closest + 2 * reach)


def nearest_target(
    queries: DataFrame,
    targets: DataFrame,
    query_id: str,
    query_lat: str,
    query_lng: str,
    target_id: str,
    target_lat: str,
    target_lng: str,
    target_columns: Sequence[str] = (),
    cell_degrees: Sequence[float] = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """One row per query with a position: ``query_id``, target id and columns, distance_km.

    Queries are distinct (id, lat, lng) rows; one with a null coordinate is
    left out. ``targets`` is broadcast only after its size check.
    """
    keep = [target_id, target_lat, target_lng, *target_columns]
    t = targets.where(F.col(target_lat).isNotNull() & F.col(target_lng).isNotNull()).select(
        *[F.col(c).alias(f"_t_{c}") for c in keep]
    )
    pending = (
        queries.where(F.col(query_lat).isNotNull() & F.col(query_lng).isNotNull())
        .select(query_id, query_lat, query_lng)
        .distinct()
    )
    resolved: list[DataFrame] = []
    out_cols = [
        F.col(query_id),
        F.col(f"_t_{target_id}").alias(target_id),
        *[F.col(f"_t_{c}").alias(c) for c in target_columns],
        F.col("distance_km"),
    ]
    # Partitioning by all query columns matches the distinct queries' layout,
    # so ranking candidates needs no shuffle of its own.
    best_order = Window.partitionBy(query_id, query_lat, query_lng).orderBy(
        F.col("distance_km").asc_nulls_last(), F.col(f"_t_{target_id}").asc_nulls_last()
    )
    for cell in cell_degrees:
        columns = round(360 / cell)
        grid = broadcast_if_small(_cells_around(t, f"_t_{target_lat}", f"_t_{target_lng}", cell))
        probe = pending.select(
            "*",
            F.floor(F.col(query_lat) / cell).alias("_cell_row"),
            F.pmod(F.floor(F.col(query_lng) / cell), F.lit(columns)).alias("_cell_col"),
            _safe_radius_km(F.col(query_lat), F.col(query_lng), cell).alias("_safe_km"),
        )
        candidates = probe.join(grid, ["_cell_row", "_cell_col"], "left").withColumn(
            "distance_km",
            haversine_km(
                F.col(query_lat),
                F.col(query_lng),
                F.col(f"_t_{target_lat}"),
                F.col(f"_t_{target_lng}"),
            ),
        )
        # Each pass's winners are checkpointed so later passes and the final
        # union read them instead of recomputing the joins above.
        best = cut_lineage(
            candidates.withColumn("_rank", F.row_number().over(best_order)).where(
                F.col("_rank") == 1
            )
        )
        final = F.col("distance_km") <= F.col("_safe_km")
        resolved.append(best.where(final).select(*out_cols))
        pending = best.where(~F.coalesce(final, F.lit(False))).select(
            query_id, query_lat, query_lng
        )
        # reading the checkpointed leftovers is cheap; stop when none remain
        if pending.isEmpty():
            return _union(resolved)
    far = t.select(
        "*",
        F.floor(F.col(f"_t_{target_lat}") / FAR_CELL_DEGREES).alias("_cell_row"),
        F.floor(F.col(f"_t_{target_lng}") / FAR_CELL_DEGREES).alias("_cell_col"),
    )
    occupied = far.select("_cell_row", "_cell_col").distinct().collect()
    if not occupied:
        return _union(resolved)
    cells = _possible_cells(occupied, F.col(query_lat), F.col(query_lng))
    candidates = pending.select("*", F.inline(cells)).join(broadcast_if_small(far), ["_cell_row", "_cell_col"])
    last = (
        candidates.withColumn(
            "distance_km",
            haversine_km(
                F.col(query_lat),
                F.col(query_lng),
                F.col(f"_t_{target_lat}"),
                F.col(f"_t_{target_lng}"),
            ),
        )
        .withColumn("_rank", F.row_number().over(best_order))
        .where(F.col("_rank") == 1)
        .select(*out_cols)
    )
    return _union(resolved + [last])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
