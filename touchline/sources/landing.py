"""Landed feed responses: declared payload schemas and parsers.

Bodies are parsed on the executors with ``from_json`` and declared schemas.
Where a payload's keys are open-ended (action categories) or where an absent
key must be told apart from an explicit ``null`` (lineup positions and
minutes), the object is first read as ``map<string, string>``: nested values
arrive as their JSON text, a ``null`` is a NULL value under a present key,
and an absent key is simply missing from the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

JSON_OBJECT = MapType(StringType(), StringType())

NAMED = StructType([StructField("name", StringType()), StructField("slug", StringType())])

CALENDAR_BODY = StructType(
    [
        StructField(
            "events",
            ArrayType(
                StructType(
                    [
                        StructField("id", LongType()),
                        StructField("customId", StringType()),
                        StructField("homeTeam", NAMED),
                        StructField("awayTeam", NAMED),
                        StructField(
                            "status",
                            StructType([StructField("description", StringType()), StructField("type", StringType())]),
                        ),
                        StructField("startTimestamp", LongType()),
                        StructField("roundInfo", StructType([StructField("round", IntegerType())])),
                        StructField("hasXg", BooleanType()),
                    ]
                )
            ),
        )
    ]
)

LINEUP_SIDE = StructType(
    [StructField("players", ArrayType(JSON_OBJECT)), StructField("formation", StringType())]
)
LINEUPS_BODY = StructType(
    [
        StructField("confirmed", BooleanType()),
        StructField("home", LINEUP_SIDE),
        StructField("away", LINEUP_SIDE),
    ]
)
LINEUP_PLAYER = StructType([StructField("id", LongType()), StructField("name", StringType())])

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
ACTION_ITEM = StructType(
    [
        StructField("eventActionType", StringType()),
        StructField("outcome", BooleanType()),
        StructField("keypass", BooleanType()),
        StructField("isAssist", BooleanType()),
        StructField("isLongBall", BooleanType()),
        StructField("playerCoordinates", POINT),
        StructField("passEndCoordinates", POINT),
        StructField("timeSeconds", IntegerType()),
    ]
)

SHOT_ITEM = StructType(
    [
        StructField("id", LongType()),
        StructField("time", IntegerType()),
        StructField("isHome", BooleanType()),
        StructField("shotType", StringType()),
        StructField("goalType", StringType()),
        StructField("situation", StringType()),
        StructField("bodyPart", StringType()),
        StructField("xg", DoubleType()),
        StructField("xgot", DoubleType()),
        StructField(
            "player",
            StructType(
                [
                    StructField("id", LongType()),
                    StructField("name", StringType()),
                    StructField("slug", StringType()),
                    StructField("position", StringType()),
                    StructField("userCount", LongType()),
                    StructField("fieldTranslations", StringType()),
                ]
            ),
        ),
        StructField(
            "playerCoordinates",
            StructType(
                [StructField("x", DoubleType()), StructField("y", DoubleType()), StructField("z", DoubleType())]
            ),
        ),
    ]
)
SHOTS_BODY = StructType([StructField("shotmap", ArrayType(SHOT_ITEM))])

# Substrings that mark feed noise in shot payload field paths.
NOISE_NEEDLES = ("fieldTranslations", "slug", "userCount")

KINDS = ("calendar", "lineups", "actions", "shots")


def unique_responses(landing: DataFrame) -> DataFrame:
    """Rows that repeat a ``response_id`` are copies; keep one."""
    return landing.dropDuplicates(["response_id"])


def parse_body(schema: DataType = JSON_OBJECT, body: str | Column = "body") -> Column:
    """The body in a declared form; NULL when it is not one JSON object.

    The parser stops after the first value, so the body is read as the only
    item of a list: text behind the closing brace then makes it invalid.
    """
    text = F.col(body) if isinstance(body, str) else body
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema))
    # The lambda names the parsed list, so that using it twice doesn't parse twice.
    only = F.transform(F.array(items), lambda i: F.when(F.size(i) == 1, F.get(i, F.lit(0))))
    return F.get(only, F.lit(0))


def body_object(body: str | Column = "body") -> Column:
    """The body as ``map<string,string>``; NULL when it is not one JSON object."""
    return parse_body(JSON_OBJECT, body)


def is_json_list(text: Column) -> Column:
    return F.coalesce(text.startswith("["), F.lit(False))


def is_non_empty_list(text: Column) -> Column:
    return is_json_list(text) & ~text.rlike(r"\A\[\s*\]\s*\z")


def successful(landing: DataFrame, kind: str) -> DataFrame:
    return unique_responses(landing.filter((F.col("kind") == kind) & (F.col("http_status") == 200)))


# ---------------------------------------------------------------- calendar

def calendar_events(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``events`` list, with the request keys."""
    parsed = pages.withColumn("_b", parse_body(CALENDAR_BODY))
    ev = parsed.select(
        "response_id", "tournament_id", "season_id", "round", "fetched_at", F.explode("_b.events").alias("e")
    )
    return ev.select(
        "response_id",
        "tournament_id",
        "season_id",
        "round",
        F.col("e.id").alias("match_id"),
        F.col("e.customId").alias("custom_id"),
        F.col("e.homeTeam.name").alias("home_team"),
        F.col("e.awayTeam.name").alias("away_team"),
        F.col("e.status.description").alias("status"),
        F.col("e.status.type").alias("status_type"),
        F.col("e.startTimestamp").alias("start_timestamp"),
        F.col("e.hasXg").alias("has_xg"),
        "fetched_at",
    )


def parse_calendar_pages(landing: DataFrame) -> DataFrame:
    """Every successful calendar page flattened to one row per listed event."""
    return calendar_events(successful(landing, "calendar"))


# ----------------------------------------------------------------- lineups

def lineup_players(responses: DataFrame, null_statistics_minutes: int | None = 0) -> DataFrame:
    """One row per element of ``home.players`` and ``away.players``.

    A player's ``position`` key absent gives ``'N/A'``, an explicit null gives
    NULL.  Minutes: no ``statistics`` or no ``minutesPlayed`` key gives 0, an
    explicit null value gives NULL; ``statistics: null`` gives
    ``null_statistics_minutes``.
    """
    b = parse_body(LINEUPS_BODY)
    sides = F.array(
        F.struct(F.lit("home").alias("side"), b["home"]["players"].alias("players"), b["home"]["formation"].alias("formation")),
        F.struct(F.lit("away").alias("side"), b["away"]["players"].alias("players"), b["away"]["formation"].alias("formation")),
    )
    per_side = responses.select(
        "response_id", "match_id", "fetched_at", b["confirmed"].alias("confirmed"), F.explode(sides).alias("s")
    )
    per_player = per_side.select(
        "response_id",
        "match_id",
        "fetched_at",
        "confirmed",
        F.col("s.side").alias("team_side"),
        F.col("s.formation").alias("formation"),
        F.explode("s.players").alias("p"),
    )
    p = F.col("p")
    player = F.from_json(p["player"], LINEUP_PLAYER)
    stats = F.from_json(p["statistics"], JSON_OBJECT)
    has_stats_key = F.map_contains_key(p, "statistics")
    minutes = (
        F.when(~has_stats_key, F.lit(0))
        .when(p["statistics"].isNull(), F.lit(null_statistics_minutes))
        .when(~F.map_contains_key(stats, "minutesPlayed"), F.lit(0))
        .otherwise(stats["minutesPlayed"].try_cast("int"))
    )
    return per_player.select(
        "response_id",
        "match_id",
        "fetched_at",
        "confirmed",
        "team_side",
        "formation",
        player["id"].alias("player_id"),
        player["name"].alias("player_name"),
        p["shirtNumber"].try_cast("int").alias("shirt_number"),
        F.when(F.map_contains_key(p, "position"), p["position"]).otherwise(F.lit("N/A")).alias("position"),
        (~F.coalesce(p["substitute"].try_cast("boolean"), F.lit(False))).alias("is_starter"),
        minutes.cast("int").alias("minutes_played"),
        stats["rating"].try_cast("double").alias("rating"),
    )


def parse_lineup_payloads(landing: DataFrame) -> DataFrame:
    """Every successful lineups response flattened to one row per listed player."""
    return lineup_players(successful(landing, "lineups"), null_statistics_minutes=0)


# ----------------------------------------------------------------- actions

def action_rows(responses: DataFrame, category: str | None = None) -> DataFrame:
    """One row per element of every top-level list in an actions body; the
    list's key is the ``event_category``.  Non-list keys are ignored."""
    top = responses.select(
        "response_id", "match_id", "player_id", "fetched_at", F.explode(body_object()).alias("event_category", "_v")
    ).filter(is_json_list(F.col("_v")))
    if category is not None:
        top = top.filter(F.col("event_category") == category)
    items = top.select(
        "response_id",
        "match_id",
        "player_id",
        "fetched_at",
        "event_category",
        F.explode(F.from_json("_v", ArrayType(ACTION_ITEM))).alias("a"),
    )
    return items.select(
        "response_id",
        "match_id",
        "player_id",
        "fetched_at",
        "event_category",
        F.col("a.eventActionType").alias("event_action_type"),
        F.col("a.outcome").alias("outcome"),
        F.col("a.keypass").alias("keypass"),
        F.col("a.isAssist").alias("is_assist"),
        F.col("a.isLongBall").alias("is_long_ball"),
        F.col("a.timeSeconds").alias("time_seconds"),
        F.col("a.playerCoordinates").alias("player_coordinates"),
        F.col("a.passEndCoordinates").alias("pass_end_coordinates"),
    )


def parse_action_payloads(landing: DataFrame, category: str | None = None) -> DataFrame:
    """Every successful actions response flattened to one row per action."""
    return action_rows(successful(landing, "actions"), category)


# ------------------------------------------------------------------- shots

def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their path;
    arrays stay whole.  Built as one ``select`` from the schema."""
    cols = []

    def walk(dtype, path, expr):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name], expr[f.name])
        else:
            cols.append(expr.alias(sep.join(path)))

    for f in df.schema.fields:
        walk(f.dataType, [f.name], F.col(f"`{f.name}`"))
    return df.select(*cols)


def drop_noise_columns(df: DataFrame, needles=NOISE_NEEDLES) -> DataFrame:
    """Drop every column whose name contains one of ``needles`` (case-sensitive)."""
    return df.drop(*[c for c in df.columns if any(n in c for n in needles)])


def shot_items(responses: DataFrame) -> DataFrame:
    """One flat row per ``shotmap`` element, noise fields dropped by name."""
    b = parse_body(SHOTS_BODY)
    items = responses.select("response_id", "match_id", "fetched_at", F.explode(b["shotmap"]).alias("s"))
    flat = flatten_structs(items.select("response_id", "match_id", "fetched_at", "s.*"))
    return drop_noise_columns(flat)


def parse_shot_payloads(landing: DataFrame) -> DataFrame:
    """Every successful shot map flattened to one row per shot."""
    flat = shot_items(successful(landing, "shots"))
    return flat.select(
        "response_id",
        "match_id",
        "fetched_at",
        F.col("id").alias("shot_id"),
        F.col("time").alias("minute"),
        F.col("isHome").alias("is_home"),
        F.col("shotType").alias("shot_type"),
        F.col("goalType").alias("goal_type"),
        "situation",
        F.col("bodyPart").alias("body_part"),
        "xg",
        "xgot",
        F.col("`player.id`").alias("player_id"),
        F.col("`player.name`").alias("player_name"),
        F.col("`player.position`").alias("player_position"),
        F.col("`playerCoordinates.x`").alias("x"),
        F.col("`playerCoordinates.y`").alias("y"),
        F.col("`playerCoordinates.z`").alias("z"),
    )


def has_rows() -> Column:
    """Whether an actions body has a non-empty list under any key, or a shots body
    under ``shotmap``; NULL when the body is not one JSON object."""
    lists = F.map_filter(body_object(), lambda key, _: (F.col("kind") == "actions") | (key == "shotmap"))
    return F.exists(F.map_values(lists), is_non_empty_list)


# DuckDB statements of the parsers over a view named ``landing_responses``;
# tests compare the Spark parsers with them.
_OBJECT = "(json_valid(body) AND json_type(body) = 'OBJECT')"


def _ok(kind: str) -> str:
    return f"""ok AS (
    SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM landing_responses)
    WHERE kind = '{kind}' AND http_status = 200 AND {_OBJECT}
)"""


PARSE_CALENDAR_PAGES_SQL = f"""WITH {_ok("calendar")},
ev AS (
    SELECT response_id, tournament_id, season_id, round, fetched_at, unnest(json_extract(body, '$.events[*]')) AS e
    FROM ok WHERE json_type(body, '$.events') = 'ARRAY'
)
SELECT response_id, tournament_id, season_id, round, CAST(e->>'$.id' AS BIGINT) AS match_id,
    e->>'$.customId' AS custom_id, e->>'$.homeTeam.name' AS home_team, e->>'$.awayTeam.name' AS away_team,
    e->>'$.status.description' AS status, e->>'$.status.type' AS status_type,
    CAST(e->>'$.startTimestamp' AS BIGINT) AS start_timestamp, CAST(e->>'$.hasXg' AS BOOLEAN) AS has_xg, fetched_at
FROM ev"""

PARSE_SHOT_PAYLOADS_SQL = f"""WITH {_ok("shots")},
sh AS (
    SELECT response_id, match_id, fetched_at, unnest(json_extract(body, '$.shotmap[*]')) AS s
    FROM ok WHERE json_type(body, '$.shotmap') = 'ARRAY'
)
SELECT response_id, match_id, fetched_at, CAST(s->>'$.id' AS BIGINT) AS shot_id, CAST(s->>'$.time' AS INT) AS minute,
    CAST(s->>'$.isHome' AS BOOLEAN) AS is_home, s->>'$.shotType' AS shot_type, s->>'$.goalType' AS goal_type,
    s->>'$.situation' AS situation, s->>'$.bodyPart' AS body_part, CAST(s->>'$.xg' AS DOUBLE) AS xg,
    CAST(s->>'$.xgot' AS DOUBLE) AS xgot, CAST(s->>'$.player.id' AS BIGINT) AS player_id,
    s->>'$.player.name' AS player_name, s->>'$.player.position' AS player_position,
    CAST(s->>'$.playerCoordinates.x' AS DOUBLE) AS x, CAST(s->>'$.playerCoordinates.y' AS DOUBLE) AS y,
    CAST(s->>'$.playerCoordinates.z' AS DOUBLE) AS z
FROM sh"""


def _point(expr: str) -> str:
    return (
        f"CASE WHEN json_type({expr}) = 'OBJECT' THEN struct_pack(x := CAST({expr}->>'$.x' AS DOUBLE), "
        f"y := CAST({expr}->>'$.y' AS DOUBLE)) END"
    )


PARSE_ACTION_PAYLOADS_SQL = f"""WITH {_ok("actions")},
keyed AS (SELECT response_id, match_id, player_id, fetched_at, body, unnest(json_keys(body)) AS k FROM ok),
lists AS (
    SELECT response_id, match_id, player_id, fetched_at, k AS event_category, json_extract(body, '$."' || k || '"') AS v
    FROM keyed
),
items AS (
    SELECT response_id, match_id, player_id, fetched_at, event_category, unnest(json_extract(v, '$[*]')) AS a
    FROM lists WHERE json_type(v) = 'ARRAY'
)
SELECT response_id, match_id, player_id, fetched_at, event_category, a->>'$.eventActionType' AS event_action_type,
    CAST(a->>'$.outcome' AS BOOLEAN) AS outcome, CAST(a->>'$.keypass' AS BOOLEAN) AS keypass,
    CAST(a->>'$.isAssist' AS BOOLEAN) AS is_assist, CAST(a->>'$.isLongBall' AS BOOLEAN) AS is_long_ball,
    CAST(a->>'$.timeSeconds' AS INT) AS time_seconds,
    {_point("json_extract(a, '$.playerCoordinates')")} AS player_coordinates,
    {_point("json_extract(a, '$.passEndCoordinates')")} AS pass_end_coordinates
FROM items"""

PARSE_LINEUP_PAYLOADS_SQL = f"""WITH {_ok("lineups")},
sides AS (
    SELECT response_id, match_id, fetched_at, CAST(body->>'$.confirmed' AS BOOLEAN) AS confirmed, s.side,
           json_extract(body, '$.' || s.side) AS t
    FROM ok, (VALUES ('home'), ('away')) AS s(side)
),
players AS (
    SELECT response_id, match_id, fetched_at, confirmed, side AS team_side, t->>'$.formation' AS formation,
           unnest(json_extract(t, '$.players[*]')) AS p
    FROM sides WHERE json_type(t, '$.players') = 'ARRAY'
)
SELECT response_id, match_id, fetched_at, confirmed, team_side, formation,
    CAST(p->>'$.player.id' AS BIGINT) AS player_id, p->>'$.player.name' AS player_name,
    CAST(p->>'$.shirtNumber' AS INT) AS shirt_number,
    CASE WHEN json_exists(p, '$.position') THEN p->>'$.position' ELSE 'N/A' END AS position,
    NOT coalesce(CAST(p->>'$.substitute' AS BOOLEAN), false) AS is_starter,
    CASE WHEN NOT json_exists(p, '$.statistics') THEN 0
         WHEN json_type(p, '$.statistics') = 'NULL' THEN 0
         WHEN NOT json_exists(p, '$.statistics.minutesPlayed') THEN 0
         ELSE CAST(p->>'$.statistics.minutesPlayed' AS INT) END AS minutes_played,
    CAST(p->>'$.statistics.rating' AS DOUBLE) AS rating
FROM players"""
