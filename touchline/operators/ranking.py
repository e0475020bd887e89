"""Distributed ranks within cohorts.

``percent_rank`` over a window partitioned by cohort would send a whole cohort
(every midfielder of every league, say) to one task.  Instead values are
first collapsed to ``(cohort, value, count)``, so a hot value becomes one
row.  A mergeable quantile sketch of each cohort's distinct values gives cut
points that split it into buckets of similar size; values are ranked inside
their bucket (a window over one bucket), and shifted by the counts of the
buckets below.  Only a table of ``cohorts x buckets`` counts is combined
across buckets, and the bucket of a value depends on the data alone, not on
how tasks were scheduled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import round_double
from touchline.functions.lineage import cut_lineage

# Cut points per cohort; a cohort's distinct values are split into this many
# buckets plus one.
RANK_BUCKETS = 256


def value_counts(values: DataFrame, cohort: list[str], value: str = "v") -> DataFrame:
    """How many rows ``c`` hold each distinct ``(cohort, value)``."""
    return values.groupBy(*cohort, value).agg(F.count("*").alias("c"))


def revise_counts(counts: DataFrame, before: DataFrame, after: DataFrame, cohort: list[str], value: str = "v") -> DataFrame:
    """``counts`` after the rows ``before`` were replaced by the rows ``after``.

    All other rows are only in the counts, so they aren't read again.
    """
    gone = value_counts(before, cohort, value).withColumn("c", -F.col("c"))
    changed = counts.unionByName(gone).unionByName(value_counts(after, cohort, value))
    return changed.groupBy(*cohort, value).agg(F.sum("c").alias("c")).filter("c <> 0")


def value_counts_ranked(values: DataFrame, cohort: list[str], value: str = "v", buckets: int = RANK_BUCKETS) -> DataFrame:
    """The ranks of ``rank_counts`` for rows that aren't counted yet."""
    # Cut points and ranks both read the counts; written once, they spare the
    # values a second pass.
    return rank_counts(cut_lineage(value_counts(values, cohort, value)), cohort, value, buckets)


def rank_counts(counts: DataFrame, cohort: list[str], value: str = "v", buckets: int = RANK_BUCKETS) -> DataFrame:
    """For each distinct ``(cohort, value)``: ``c`` rows holding it, ``lt`` rows of
    the cohort with a smaller value (NULL sorts last, so it is larger than every
    value) and ``n`` rows in the cohort."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*cohort).agg(
        F.percentile_approx(value, probs, 10 * buckets).alias("_cuts"), F.sum("c").alias("n")
    )
    cuts = cuts.select(*[F.col(c).alias(f"_k_{c}") for c in cohort], "_cuts", "n")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cohort]
    v = F.col(value)
    bucket = F.when(v.isNull(), F.lit(buckets)).otherwise(
        F.size(F.coalesce(F.filter("_cuts", lambda x: x < v), F.array().cast("array<double>")))
    )
    placed = counts.join(cuts, cond, "inner").select(*cohort, value, "c", "n", bucket.alias("_b"))
    per_bucket = placed.groupBy(*cohort, "_b").agg(F.sum("c").alias("_bn"))
    below = Window.partitionBy(*cohort).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *[F.col(c).alias(f"_o_{c}") for c in cohort],
        F.col("_b").alias("_o_b"),
        F.coalesce(F.sum("_bn").over(below), F.lit(0)).alias("_offset"),
    )
    local = Window.partitionBy(*cohort, "_b").orderBy(v.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("_local_lt", F.coalesce(F.sum("c").over(local), F.lit(0)))
    cond2 = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in cohort] + [F.col("_b") == F.col("_o_b")]
    return ranked.join(offsets, cond2, "inner").select(
        *cohort, value, "c", (F.col("_offset") + F.col("_local_lt")).alias("lt"), "n"
    )


def percent_ranks(
    df: DataFrame,
    key: list[str],
    cohort: list[str],
    metrics: dict[str, Column],
    digits: int = 1,
) -> DataFrame:
    """``round(percent_rank() * 100, digits)`` of every metric within its cohort,
    ascending with NULL last and ties sharing the lowest rank; a cohort of one
    gets 0.  A metric whose expression is NULL for a row because the row is not
    in that metric's population must be passed as ``(expr, include)`` instead;
    see ``percent_ranks_masked``.

    Returns one row per input row that is in at least one metric's population:
    ``key + cohort + one column per metric``.
    """
    return percent_ranks_masked(df, key, cohort, {m: (e, F.lit(True)) for m, e in metrics.items()}, digits)


def percent_ranks_masked(
    df: DataFrame,
    key: list[str],
    cohort: list[str],
    metrics: dict[str, tuple[Column, Column]],
    digits: int = 1,
) -> DataFrame:
    """As ``percent_ranks``; each metric is ``(value, include)`` and rows where
    ``include`` is false are left out of that metric's ranking and get NULL."""
    names = list(metrics)
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), v.cast("double").alias("v"), inc.alias("inc"))
            for m, (v, inc) in metrics.items()
        ]
    )
    long = (
        df.select(*key, *cohort, F.explode(entries).alias("_e"))
        .select(*key, *cohort, "_e.metric", "_e.v", "_e.inc")
        .filter(F.col("inc"))
        .drop("inc")
    )
    groups = [*cohort, "metric"]
    ranked = value_counts_ranked(long, groups, "v")
    pct = F.when(F.col("n") > 1, F.col("lt") / (F.col("n") - F.lit(1))).otherwise(F.lit(0.0))
    ranked = ranked.select(
        *[F.col(g).alias(f"_r_{g}") for g in groups],
        F.col("v").alias("_r_v"),
        round_double(pct * F.lit(100.0), digits).alias("pct"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_r_{g}")) for g in groups + ["v"]]
    joined = long.join(ranked, cond, "inner").select(*key, *cohort, "metric", "pct")
    return joined.groupBy(*key, *cohort).agg(
        *[F.max(F.when(F.col("metric") == m, F.col("pct"))).alias(m) for m in names]
    )


def exact_quantiles(
    df: DataFrame, group: list[str], value: str, probs: dict[str, float], ranked: DataFrame | None = None
) -> DataFrame:
    """Linear-interpolation quantiles at position ``p * (n - 1)`` of each group's
    sorted non-NULL values, computed without gathering a group in one task.

    Each distinct value knows how many values lie below it (``lt``) and how
    often it occurs (``c``); the value at rank ``r`` is the one with
    ``lt <= r < lt + c``.  Only the few rows that hold a wanted rank survive
    the filter, so no join against the values is needed.  ``ranked`` may pass
    the output of ``value_counts_ranked`` when it is already at hand.
    """
    if ranked is None:
        vals = df.filter(F.col(value).isNotNull()).select(*group, F.col(value).alias("v"))
        ranked = value_counts_ranked(vals, group, "v")
    picks = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covers = (F.col("lt") <= rank) & (rank < F.col("lt") + F.col("c"))
            picks.append(F.when(covers, F.struct(F.lit(f"{name}_{side}").alias("k"), F.col("v").alias("v"))))
    hits = (
        ranked.select(*group, "n", F.explode(F.array_compact(F.array(*picks))).alias("_h"))
        .select(*group, "n", "_h.k", "_h.v")
    )
    wide = hits.groupBy(*group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("k") == f"{name}_{side}", F.col("v"))).alias(f"{name}_{side}")
          for name in probs for side in ("lo", "hi")],
    )
    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double")
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return wide.select(*group, *out)


def approx_percent_ranks(
    df: DataFrame,
    cohort: list[str],
    metrics: dict[str, Column],
    accuracy: int = 10000,
    edges: int = 1000,
    digits: int = 1,
) -> DataFrame:
    """Approximate ``percent_rank * 100`` within cohorts, for cohorts too large
    to rank exactly.

    A mergeable quantile sketch per cohort gives ``edges - 1`` cut points; the
    share of cut points below a value estimates the share of values below it,
    within about ``1 / edges + 1 / accuracy`` of the cohort size.  NULL ranks
    last and a cohort of one gets 0, exactly.  Adds one column per metric.
    """
    probs = [i / edges for i in range(1, edges)]
    sketch_aggs = []
    for m, e in metrics.items():
        sketch_aggs += [
            F.count(F.lit(1)).alias(f"_n_{m}"),
            F.count(e).alias(f"_nn_{m}"),
            F.percentile_approx(e, probs, accuracy).alias(f"_q_{m}"),
        ]
    sketches = df.groupBy(*cohort).agg(*sketch_aggs)
    sk = sketches.select(*[F.col(c).alias(f"_s_{c}") for c in cohort], *[c for c in sketches.columns if c.startswith("_")])
    cond = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in cohort]
    j = df.join(sk, cond, "inner")
    out = {}
    for m, e in metrics.items():
        n, nn, q = F.col(f"_n_{m}"), F.col(f"_nn_{m}"), F.col(f"_q_{m}")
        below = F.size(F.filter(q, lambda x: x < e)).cast("double") / F.lit(float(edges)) * nn
        lt = F.when(e.isNull(), nn.cast("double")).otherwise(below)
        pct = F.when(n > 1, lt / (n - F.lit(1)).cast("double")).otherwise(F.lit(0.0))
        out[m] = round_double(pct * F.lit(100.0), digits)
    return j.withColumns(out).drop(*sk.columns)


def prefix_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows with a smaller ``order``
    (NULL for the first row), without a single-task global window.

    Rows are range partitioned by ``order``; each partition's maximum is
    combined over the partitions before it (a table of one row per
    partition), then finished inside each partition.  ``order`` must be
    unique per row.
    """
    ordered = cut_lineage(df.repartitionByRange(F.col(order)).withColumn("_pid", F.spark_partition_id()))
    part_max = ordered.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(F.col("_pid").alias("_k_pid"), F.max("_pmax").over(before).alias("_carry"))
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ordered.withColumn("_local", F.max(value).over(local))
    j = with_local.join(carry, F.col("_pid") == F.col("_k_pid"), "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return j.withColumn(out, best).drop("_pid", "_k_pid", "_local", "_carry")
