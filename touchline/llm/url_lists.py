"""URL filters by dated lists.

Lists of blocked or allowed sites change over time, and a page is judged by
what was listed on the day it was fetched.  Each dated entry holds until the
next one for the same pattern, so the entries become validity intervals, and
every capture is joined to the intervals that cover its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames

#: Longest host name there can be.
HOST_CHARS = 253


def host(url: Column) -> Column:
    """Lower-case host without port and ``www.``; NULL if there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    found = F.regexp_replace(found, r"^www\.|\.$", "")
    return F.when(F.length(found).between(1, HOST_CHARS), found)


def folders(url: Column, depth: int) -> Column:
    """The first ``depth`` segments of the path."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, depth)


def patterns(host: Column, folders: Column) -> Column:
    """All list patterns that match: the host, the domains above it, and its leading folders."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    deeper = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.slice(folders, F.lit(1), i + 1)))
    return F.concat(domains, deeper)


def validity(entries: DataFrame) -> DataFrame:
    """``pattern``, ``blocked``, ``since`` and ``until`` (exclusive), one row per month that an interval meets.

    ``entries`` has ``pattern``, ``listed_on`` and ``verdict``: block, allow,
    or NULL to take the pattern off.  Of several entries for a pattern and
    day, block wins over allow and both over removal.  Months bound the
    intervals that share a join key, however often a pattern changes.  Case
    counts in folders, not in hosts, and ``www.`` before a host is left out.
    """
    rank = F.when(F.col("verdict") == "block", 2).when(F.col("verdict") == "allow", 1).otherwise(0)
    site = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.regexp_replace(F.lower(site), r"^www\.", ""), F.substr("pattern", F.length(site) + 1))
    days = (
        entries.filter("pattern is not null and listed_on is not null")
        .groupBy(pattern.alias("pattern"), F.col("listed_on").cast("date").alias("since"))
        .agg(F.max(rank).alias("rank"))
    )
    until = F.expr("lead(since) over (partition by pattern order by since)")
    return days.withColumn("until", until).filter("rank > 0").select("pattern", (F.col("rank") == 2).alias("blocked"), "since", "until")


def by_month(intervals: DataFrame, last: Column) -> DataFrame:
    """One row for each month that an interval meets, up to ``last``."""
    end = F.greatest(F.col("since"), F.coalesce(F.date_sub("until", 1), last))
    months = F.sequence(F.trunc("since", "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    return intervals.withColumn("month", F.explode(months))


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_as``, the pattern that decides, and ``blocked``.

    The longest pattern in force on the day of the fetch decides.  Captures
    without a URL, host or date match nothing and aren't blocked.  Every row
    stays, repeated ones too.  Input columns named ``listed_as`` or ``blocked``
    are replaced.
    """
    intervals = cut_lineage(validity(entries))
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/"))) - 1).first()[0] or 0
    place = F.struct(host(F.col(url)).alias("host"), folders(F.col(url), depth).alias("folders"), F.to_date(fetched).alias("day"))
    rows = captures.select(frames.as_row(captures.drop("listed_as", "blocked")), place.alias("place"))
    # A site fetched often in a day is looked up once.
    visits = rows.select("place.*").filter("host is not null and day is not null").distinct()
    last = F.lit(visits.agg(F.max("day")).first()[0]).cast("date")
    asked = visits.withColumn("pattern", F.explode(patterns(F.col("host"), F.col("folders")))).withColumn("month", F.trunc("day", "month"))
    active = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    # Stored, so that Spark can split the rows of a place fetched very often.
    verdicts = cut_lineage(
        asked.join(by_month(intervals, last), ["pattern", "month"])
        .filter(active)
        .groupBy(F.struct("host", "folders", "day").alias("place"))
        .agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "blocked")).alias("v"))
    )
    return rows.join(verdicts, "place", "left").select(
        "row.*", F.col("v.pattern").alias("listed_as"), F.coalesce("v.blocked", F.lit(False)).alias("blocked")
    )
