"""Connected components of a link table, with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def _hang_on_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (the node included): all that are larger than the
    node, or the node itself and all that are smaller."""
    if only_larger:
        sides = links.select("a", "b").union(links.select("b", "a"))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    near = sides.join(smallest, "a")
    if only_larger:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = near.where(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.union(smallest.select("a", F.col("root").alias("b")))
    return moved.distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that has a link to another one.

    ``links`` has two id columns. Null ends and links of an id to itself are ignored. Each round replaces links by
    links to smaller ids, so a component's links shrink to a star around its smallest id in about as many rounds as
    its diameter has binary digits. A round's links are written to ``folder``, and only their count and checksum
    reach the driver.
    """
    links = links.toDF("a", "b").where(F.col("a") != F.col("b")).distinct()
    links, before, turn = stored(links, folder, "links_0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
        before, turn = state, turn + 1
        links = stored(_hang_on_smallest(_hang_on_smallest(links, True), False), folder, f"links_{turn}")
