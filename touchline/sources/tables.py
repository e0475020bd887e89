"""Stored tables: declared schemas and Parquet readers.

Every stored table lives as ``<root>/<name>.parquet`` (a file or a folder of
part files).  Readers take the root as an argument; nothing here names a
concrete location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])

FIXTURES = StructType(
    [
        StructField("match_id", LongType()),
        StructField("tournament_id", IntegerType()),
        StructField("season_id", IntegerType()),
        StructField("round", IntegerType()),
        StructField("home_team", StringType()),
        StructField("away_team", StringType()),
        StructField("status", StringType()),
        StructField("start_timestamp", LongType()),
        StructField("fetched_at", TimestampType()),
    ]
)

MATCH_LINEUPS = StructType(
    [
        StructField("match_id", LongType()),
        StructField("round", IntegerType()),
        StructField("team_side", StringType()),
        StructField("player_id", LongType()),
        StructField("player_name", StringType()),
        StructField("position", StringType()),
        StructField("is_starter", BooleanType()),
        StructField("minutes_played", IntegerType()),
    ]
)

MATCH_ACTIONS = StructType(
    [
        StructField("match_id", LongType()),
        StructField("player_id", LongType()),
        StructField("event_category", StringType()),
        StructField("event_action_type", StringType()),
        StructField("outcome", BooleanType()),
        StructField("keypass", BooleanType()),
        StructField("is_assist", BooleanType()),
        StructField("is_long_ball", BooleanType()),
        StructField("player_coordinates", POINT),
        StructField("pass_end_coordinates", POINT),
    ]
)

SHOT_EVENTS = StructType(
    [
        StructField("shot_id", LongType()),
        StructField("match_id", LongType()),
        StructField("minute", IntegerType()),
        StructField("player_id", LongType()),
        StructField("player_name", StringType()),
        StructField("player_position", StringType()),
        StructField("is_home", BooleanType()),
        StructField("shot_type", StringType()),
        StructField("goal_type", StringType()),
        StructField("situation", StringType()),
        StructField("body_part", StringType()),
        StructField("player_coordinates", POINT),
        StructField("xg", DoubleType()),
        StructField("xgot", DoubleType()),
        StructField("player_slug", StringType()),
        StructField("player_user_count", LongType()),
        StructField("field_translations", StringType()),
    ]
)

LANDING_RESPONSES = StructType(
    [
        StructField("response_id", LongType()),
        StructField("kind", StringType()),
        StructField("tournament_id", IntegerType()),
        StructField("season_id", IntegerType()),
        StructField("round", IntegerType()),
        StructField("match_id", LongType()),
        StructField("player_id", LongType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

LANDED_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

SCHEMAS = {
    "fixtures": FIXTURES,
    "match_lineups": MATCH_LINEUPS,
    "match_actions": MATCH_ACTIONS,
    "shot_events": SHOT_EVENTS,
    "landing_responses": LANDING_RESPONSES,
    "landed_files": LANDED_FILES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; a missing table reads as empty with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    path = table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # a table that was never written
        if schema is None or "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    if schema is None:
        return df
    # Conform to the declared column order and types; unknown columns pass through.
    known = [f.name for f in schema.fields]
    cols = [
        (df[f.name].cast(f.dataType) if f.name in df.columns else _null(f)).alias(f.name)
        for f in schema.fields
    ]
    extra = [df[c] for c in df.columns if c not in known]
    return df.select(*cols, *extra)


def _null(field: StructField):
    from pyspark.sql import functions as F

    return F.lit(None).cast(field.dataType)


class Tables:
    """Lazy accessor for the stored tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
