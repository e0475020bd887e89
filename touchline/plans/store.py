"""Versioned Parquet tables in a shared folder.

A table is a folder of versions.  Replacing a table writes a new version
folder and readers take the newest complete one, so a table is never
overwritten while something reads it, and nothing is deleted.  Appends add
files to an ``appended`` folder beside the versions.

Tables of match rows can be laid out by match instead: every match belongs to a
bucket, and a write adds to some buckets or replaces them.  Whoever needs a few
matches reads and rewrites their buckets only.
"""

from __future__ import annotations

import time
import uuid

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Buckets of a table laid out by match.  All runs on one store must agree on it.
MATCH_BUCKETS = 64
BUCKET = "match_bucket"
COMMITS = f"version string, {BUCKET} int, replaces boolean, empty boolean"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _complete(spark: SparkSession, path: str) -> bool:
    fs, _, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


class TableStore:
    """Tables under one shared root."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = MATCH_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        base = f"{self.root}/{name}"
        names = sorted(v for v in _children(self.spark, base) if v.startswith("v"))
        return [f"{base}/{v}" for v in names if _complete(self.spark, f"{base}/{v}")]

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the newest version of ``name`` and return it read back."""
        path = f"{self.root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def current(self, name: str) -> DataFrame | None:
        v = self._versions(name)
        return self.spark.read.parquet(v[-1]) if v else None

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(f"{self.root}/{name}/appended")

    def appended(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}/appended"
        fs, hpath, _ = _fs(self.spark, path)
        if not fs.exists(hpath):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # ------------------------------------------------- tables laid out by match

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("match_id"), F.lit(self.buckets)).cast("int")

    def buckets_of(self, matches: DataFrame) -> list[int]:
        """The buckets that hold some matches; their number is bounded by ``buckets``."""
        return sorted(r[0] for r in matches.select(self.bucket()).distinct().collect())

    def write_matches(self, df: DataFrame, name: str, replacing: Iterable[int] | None = ()) -> None:
        """Add rows to a table laid out by match, or replace buckets with them.

        ``replacing`` names the buckets whose rows ``df`` holds in full; None
        replaces the whole table.  The write counts once its last step, the
        commit, is done, so one that stops midway changes nothing.
        """
        replaced = set(range(self.buckets) if replacing is None else replacing)
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/by_match/version={version}"
        # Rebalancing joins small buckets and splits large ones into files of even size.
        df.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        filled = {int(c.split("=")[1]) for c in _children(self.spark, path) if c.startswith(BUCKET)}
        commits = [(version, b, b in replaced, b not in filled) for b in sorted(filled | replaced)]
        if commits:
            self.append(self.spark.createDataFrame(commits, COMMITS).coalesce(1), f"{name}/commits")

    def has_matches(self, name: str) -> bool:
        """Whether the table as a whole was laid out by match, not just added to."""
        return not self.appended(f"{name}/commits", COMMITS).filter("replaces").isEmpty()

    def read_matches(self, name: str, schema: StructType, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows of a table laid out by match, or of some of its buckets."""
        commits = self.appended(f"{name}/commits", COMMITS)
        if buckets is not None:
            commits = commits.filter(F.col(BUCKET).isin(*buckets))
        newest = commits.filter("replaces").groupBy(BUCKET).agg(F.max("version").alias("newest"))
        current = commits.join(newest, BUCKET, "left").filter("NOT empty AND (newest IS NULL OR version >= newest)")
        base = f"{self.root}/{name}/by_match"
        paths = [f"{base}/version={r.version}/{BUCKET}={r[BUCKET]}" for r in current.select("version", BUCKET).collect()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
