"""Mixing sources to target weights by Poisson replication.

A source's target weight over its present share is the mean number of times
its documents should occur.  Each document's count is drawn from the Poisson
distribution of that mean, by inverting it at a number hashed from the
document's id.  So a document's count depends on nothing but its id, its
source's mean and the seed, and no source is gathered or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames

#: Without given weights, a source gets its share to this power: large
#: sources shrink and small ones grow.
TEMPER = 0.7
SEED = 20


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that looks random but depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def poisson_count(mean: Column, at: Column) -> Column:
    """The least count whose cumulative Poisson probability exceeds ``at``.

    Adds up probabilities from 0 on, in logarithms so that large means don't
    vanish.  What lies beyond twelve deviations is less than doubles resolve.
    """
    longest = F.ceil(mean + 12 * F.sqrt(mean) + 12)
    start = F.struct((-mean).alias("log_p"), F.exp(-mean).alias("below"), (F.exp(-mean) <= at).cast("long").alias("n"))

    def add(so_far: Column, k: Column) -> Column:
        log_p = so_far["log_p"] + F.log(mean / k)
        below = so_far["below"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), below.alias("below"), (so_far["n"] + (below <= at).cast("long")).alias("n"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1).cast("long"), longest), start, add, lambda s: s["n"])).otherwise(0)


def repetition_rates(docs: DataFrame, source: str = "source", weights: DataFrame | None = None, temper: float = TEMPER) -> DataFrame:
    """``source`` and ``mean``, the expected copies of each of its documents.

    ``weights`` has ``source`` and a positive ``weight``; sources that it
    lacks get none.  The means keep the expected number of documents as it is.
    Documents without a source form one of their own.
    """
    counts = cut_lineage(docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n")))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("n"), F.lit(temper)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double"))
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("given")))
    total = weighted.agg(F.sum("weight")).first()[0] or 1.0
    n = counts.agg(F.sum("n")).first()[0] or 0
    return weighted.select("source", (F.col("weight") / F.lit(total) * F.lit(float(n)) / F.col("n")).alias("mean"))


def mix(
    docs: DataFrame,
    weights: DataFrame | None = None,
    source: str = "source",
    doc_id: str = "doc_id",
    temper: float = TEMPER,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with each row repeated by its count, in random order.

    Rows that repeat an id get the same count, and rows without an id share
    one per source.  The order depends on ids and seed alone, copies apart.
    """
    rates = cut_lineage(repetition_rates(docs, source, weights, temper).withColumnRenamed("source", "of"))
    rows = docs.select(F.col(source).alias("from"), F.col(doc_id).alias("id"), frames.as_row(docs))
    joined = frames.join_lookup(rows, rates, F.col("from").eqNullSafe(F.col("of")), "inner")
    times = poisson_count(F.col("mean"), unit_hash(seed, F.col("id"), F.col("from")))
    copies = joined.select("id", "row", times.alias("times")).filter("times > 0")
    copies = copies.select("row", "id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "id", "copy")
    return copies.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place").select("row.*")


def tempered_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated or left out so that sources meet their tempered weights."""
    return mix(frames.documents(spark, root))
