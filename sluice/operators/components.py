"""Connected components of links between ids, on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sinks.files import materialize


def is_settled(links: DataFrame) -> bool:
    """Whether every id has one link, to an id without links of its own."""
    rows, ids = links.agg(F.count("*"), F.count_distinct("id")).first()
    return rows == ids and links.join(links.select(F.col("component").alias("id")), "id", "left_semi").isEmpty()


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, of all ids that have a link and aren't the smallest.

    Ids are of any type with an order; links with a null id are left out.  Each round links
    the neighbours of every id to the smallest among them, first those above the id and then
    those below, until all links of a component lead to one id; the number of rounds grows
    with the logarithm of the longest chain.  Each round's links are a table in the shared
    folder.
    """
    links = links.select(F.greatest(one, other).alias("id"), F.least(one, other).alias("component"))
    links = materialize(links.where("id <> component").distinct(), "links")
    while not is_settled(links):
        both = links.union(links.select("component", "id")).toDF("id", "near")
        smallest = both.groupBy("id").agg(F.least("id", F.min("near")).alias("low"))
        above = both.join(smallest, "id").where("near > id").select(F.col("near").alias("id"), F.col("low").alias("near")).distinct()
        smallest = above.groupBy("id").agg(F.min("near").alias("low"))
        below = above.join(smallest, "id").where("near > low").select(F.col("near").alias("id"), "low")
        links = materialize(below.union(smallest).distinct().toDF("id", "component"), "links")
    return links
