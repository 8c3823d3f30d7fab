"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import saved


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()


def components(edges: DataFrame) -> DataFrame:
    """Each linked node and the smallest node of its component: (node, component).

    ``edges`` has two integer columns, in any order and with repeats; edges
    with a null end or from a node to itself link nothing. Alternates two
    steps until nothing changes: the larger neighbours of every node move to
    its smallest neighbour, then the smaller ones do. Only minima per node are
    aggregated, so a node with very many links is never gathered in one place.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where((a != b) & a.isNotNull() & b.isNotNull())
    edges = saved(edges.distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        larger = saved(larger, "edges")
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = saved(smaller.union(least).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
