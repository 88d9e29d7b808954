"""Joins by closeness in space and by overlap in time, as joins on equal keys.

Space: points of the globe lie in a grid of cubes. A straight line is shorter than
the way over the ground, so whatever is within reach of a point lies in the few
cubes that its surroundings touch, at the poles and the date line too.

Time: slices are eight times as long from level to level. A period is covered by
few slices, however long it is, and a moment lies in one slice of each level. So a
period and a moment within it share exactly one slice. Longer steps between levels
mean fewer copies of each moment, and there are mostly far more moments than long
periods.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions.geo import EARTH_RADIUS_KM


#: Binary digits of the number of slices that make one of the next level.
STEP = 3


def _axes(lat: Column, lng: Column) -> list[Column]:
    """Coordinates in km from the centre of the Earth."""
    level = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return [level * F.cos(F.radians(lng)), level * F.sin(F.radians(lng)), F.sin(F.radians(lat)) * EARTH_RADIUS_KM]


def _side(reach_km: float) -> float:
    return max(4 * reach_km, 0.001)


def own_cube(lat: Column, lng: Column, reach_km: float) -> Column:
    """The cube of a point in the grid made for ``reach_km``, as a hash of its place.

    Two cubes may share a hash, so whoever meets in one still has to be compared.
    """
    return F.xxhash64(*[F.floor(axis / _side(reach_km)) for axis in _axes(lat, lng)])


def cubes_within(lat: Column, lng: Column, reach_km: float) -> Column:
    """The cubes that can hold a point at most ``reach_km`` away: one to eight, each hash once."""
    pad = reach_km + 1e-6
    x, y, z = (
        F.array_distinct(F.array(*[F.floor((axis + way) / _side(reach_km)) for way in (-pad, pad)]))
        for axis in _axes(lat, lng)
    )
    cubes = F.transform(x, lambda a: F.flatten(F.transform(y, lambda b: F.transform(z, lambda c: F.xxhash64(a, b, c)))))
    return F.array_distinct(F.flatten(cubes))


def slices_at(moment: Column, levels: int) -> Column:
    """The slices that hold a moment (whole number), one of each level."""
    return F.array(*[_slice(k, F.shiftright(moment, STEP * k)) for k in range(levels)])


def slices_over(first: Column, last: Column, levels: int) -> Column:
    """The fewest slices that cover the moments from ``first`` to ``last``.

    ``levels`` has to be at least ``levels_for`` their number.
    """
    found = []
    for k in range(levels):
        begin, end = _whole(first, last, k)
        # whole slices of this level within the period, those of the next level left out
        next_begin, next_end = (F.shiftleft(edge, STEP) for edge in _whole(first, last, k + 1))
        left = F.least(next_begin, end)
        for a, b in ((begin, left), (F.greatest(next_end, left), end)):
            found.append(F.when((begin < end) & (a < b), _slices(k, a, b)))
    return F.flatten(F.array_compact(F.array(*found)))


def levels_for(moments: int) -> int:
    """How many levels a period of so many moments needs."""
    return max(1, -(-moments.bit_length() // STEP))


def _slice(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.alias("slice"))


def _slices(level: int, begin: Column, end: Column) -> Column:
    return F.transform(F.sequence(begin, end - 1), lambda number: _slice(level, number))


def _whole(first: Column, last: Column, level: int) -> tuple[Column, Column]:
    """The first slice of a level that lies whole within the period, and the one after the last."""
    return F.shiftright(first + (2 ** (STEP * level) - 1), STEP * level), F.shiftright(last + 1, STEP * level)
