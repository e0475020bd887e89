"""Connected components of a link table, as repeated joins and aggregates.

Each round hangs every node's neighbours on the least of them: first the
larger ones, then the smaller ones.  The links stay as many or become fewer,
no round gathers a node's neighbours in one place, and each round is written
to the shared folder, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.lineage import cut_lineage


def least_neighbours(links: DataFrame) -> DataFrame:
    """For directed links a -> b: a, and the least of a and all b.

    It is stored, so that a join with it deals the links out anew and Spark can
    split those of a node that has very many.
    """
    return cut_lineage(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))


def hang_larger(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(least_neighbours(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def hang_smaller(links: DataFrame) -> DataFrame:
    least = least_neighbours(links)
    down = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return down.union(least.select("a", F.col("least").alias("b"))).filter("a > b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node reachable from it, for every
    node that isn't the least of its component.

    ``links`` has long columns ``a`` and ``b``; order, repeats and loops don't
    matter.
    """
    links = cut_lineage(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = cut_lineage(hang_smaller(hang_larger(links).distinct()).distinct())
