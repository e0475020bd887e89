"""Secret scans that link the parts of a credential.

Some strings are secrets by their form alone: assigned passwords and tokens,
access key ids, long hex runs.  Others are weak signs: a user name, a host, a
short password, a mixed run of letters and digits.  A weak part is reported only
where parts that complete it stand in the same section of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import frames

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())])
)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")  # 18 characters in all
HEX = re.compile(r"[0-9a-f]{16,}")

IDENTIFIER = re.compile(
    r"""(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
IDENTIFIER_WORDS = (b"user", b"login", b"client", b"account", b"access")
SECRET = re.compile(
    r"""(?i:(?<![a-z0-9])(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[^\s"'<>,;&]+"""
    r"|(?<![\w+/=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[\w+/=-]{20,}",
    re.ASCII,
)
ENDPOINT = re.compile(r"""[a-zA-Z][a-zA-Z0-9+.-]{1,20}://[^\s"'<>]+|(?i:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:-]{4,}""", re.ASCII)
#: What follows a value that is set, not talked about: the end of the line or the next name.
NEXT = re.compile(r"""["']?[,;&]?[^\S\n]*(?:[\n})\]]|\Z|["']?[\w-]+["']?[^\S\n]*[:=](?!//))""")
#: A blank line parts sections.
BLANK = re.compile(r"\n[^\S\n]*\n")

HEX_BYTES = re.compile(HEX.pattern.encode())


def strong_spans(text: str, low: bytes) -> list[tuple[int, str, int]]:
    """Secrets by their form alone, leftmost and without overlaps for each kind."""
    found = []
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if b"akia" in low:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def is_set(text: str, start: int, end: int) -> bool:
    """Whether a named value is set, as in ``user=ann``, and not a part of a
    sentence such as "her secret: chocolate"."""
    name, colon, value = text[start:end].partition(":")
    if not colon or "=" in name or re.search(r"[0-9]", value):
        return True
    return value[-1:] not in (".", "!", "?") and bool(NEXT.match(text, end))


def linked_spans(text: str, strong: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Weak parts with their complements in the same section: an identifier and a
    secret need each other, an endpoint needs both."""
    taken = sorted((s, e) for s, _, e in strong)
    starts = [s for s, _ in taken]

    def free(pattern: re.Pattern, kind: str) -> list[tuple[int, str, int]]:
        spans = [(m.start(), kind, m.end()) for m in pattern.finditer(text) if kind == "endpoint" or is_set(text, *m.span())]
        return [s for s in spans if all(e <= s[0] or b >= s[2] for b, e in taken[max(bisect_left(starts, s[0]) - 2, 0) : bisect_left(starts, s[2])])]

    identifiers = free(IDENTIFIER, "identifier")
    secrets = [s for s in free(SECRET, "secret") if text[s[2] - 1] != ":"]  # else the name of another value
    sections = [m.end() for m in BLANK.finditer(text)]
    section = lambda span: bisect_right(sections, span[0])
    with_identifier = {section(s) for s in identifiers + [s for s in strong if s[1] == "access"]}
    with_secret = {section(s) for s in secrets + [s for s in strong if s[1] != "access"]}
    with_both = with_identifier & with_secret
    return (
        [s for s in identifiers if section(s) in with_secret]
        + [s for s in secrets if section(s) in with_identifier]
        + [s for s in free(ENDPOINT, "endpoint") if section(s) in with_both]
    )


def scan(text: bytes) -> list[tuple[int, str, int]]:
    """All spans of a UTF-8 text by start and kind; positions count code points."""
    low = text.lower()
    weak = (b"=" in low or b":" in low) and any(w in low for w in IDENTIFIER_WORDS) or b"akia" in low
    if not weak and not any(w in low for w in ASSIGN_WORDS) and not HEX_BYTES.search(text):
        return []
    whole = text.decode("utf-8", "replace")
    found = strong_spans(whole, low)
    if weak:
        found += linked_spans(whole, found)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Column function: the spans of each text; none for NULL."""
    found = [[dict(zip(("start", "kind", "end"), s)) for s in scan(t or b"")] for t in texts.cast(pa.large_binary()).to_pylist()]
    return pa.array(found, pa.list_(pa.struct({"start": pa.int64(), "kind": pa.string(), "end": pa.int64()})))


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``spans`` of every document, also of those without any."""
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text)).alias("spans"))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, counted and listed."""
    found = find_secrets(frames.documents(spark, root))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(of(*KINDS[:3])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
