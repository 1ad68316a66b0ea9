"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import fresh_path
from recordflow.sources.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``node`` and ``component``; the smallest node of each component is
    left out, as are nodes without an edge. Each round hangs a node's
    neighbours on the smallest of them, first the larger neighbours and then
    the smaller ones, until every component is a star. Each round is stored, so a
    lost executor costs one round at most, and minima are pre-aggregated, so a
    node with very many neighbours is no trouble.
    """
    spark, before = edges.sparkSession, None
    links = edges.select(F.greatest("a", "b").alias("node"),
                         F.least("a", "b").alias("component")).where("node <> component")
    while True:
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        larger = (both.join(least, "node").where("component > node")
                  .select(F.col("component").alias("node"),
                          F.least("least", "node").alias("component")))
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = (larger.join(least, "node").select("component", "least").union(least)
                   .toDF("node", "component").where("node <> component").distinct())
        links = store(smaller, fresh_path(spark, "components"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
                        ).first()
        if now == before:
            return links
        before = now
