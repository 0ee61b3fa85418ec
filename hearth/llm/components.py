"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, join_groups


def _least_neighbours(links: DataFrame) -> tuple[DataFrame, int]:
    """Per node ``a`` its least neighbour ``least`` and its number of links, and the sum of these."""
    least = cut(links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("degree")))
    return least, least.agg(F.coalesce(F.sum("degree"), F.lit(0))).first()[0]


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for all nodes but the roots.

    ``links`` has two columns ``a`` and ``b`` of one orderable type.  Every node hands its
    larger neighbours, then its smaller ones, to the least node it knows; the links
    shrink to stars around the roots after a number of rounds that grows with the
    logarithm of the longest chain.  Nodes with very many links are spread over tasks.
    """
    links = cut(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = cut(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        least, total = _least_neighbours(both)
        larger = join_groups(both, least, ["a"], "degree", total).filter("b > a")
        links = cut(larger.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least, total = _least_neighbours(links)
        smaller = join_groups(links, least, ["a"], "degree", total).filter("b != least")
        links = cut(
            least.select("a", F.col("least").alias("b"))
            .unionByName(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
