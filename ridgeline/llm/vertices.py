"""Components of vertices that each stand for any number of equal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.joins import skew_safe_join
from ridgeline.sources.storage import cut_lineage


def name_components(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """``vertices`` with their ``component`` and its smallest id, ``component_id``.

    ``vertices`` has one row per ``vertex``, with ``least``, the smallest id of
    its rows. ``components`` (node, component) may lack vertices without links.
    Rows with ids never meet by component, and the vertices of a large
    component are spread over tasks.
    """
    placed = cut_lineage(
        vertices.join(components.withColumnRenamed("node", "vertex"), "vertex", "left").withColumn(
            "component", F.coalesce("component", "vertex")
        )
    )
    ids = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("_vertices"))
    named = skew_safe_join(placed, cut_lineage(ids), "component", "_vertices", "vertex")
    return cut_lineage(named.drop("_vertices", "least"))
