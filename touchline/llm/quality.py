"""Quality rules judged per document and per host.

A document fails on its own when it is very short or mostly repeats itself.
Weaker signs (symbols, repeated lines, odd word lengths) say little about one
document but much about a host that shows them throughout.  So rule failures
are counted per host, the rates are shrunk towards the corpus-wide rate by a
beta prior fitted to all hosts, and the documents of a host whose shrunk rate
is too high are rejected with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames

STATS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
)
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))

#: Shrunk failure rate from which a host's documents are rejected.
MAX_HOST_RATE = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds more than once."""
    if len(words) < 4:
        return 0
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    pairs = codes[:-1] * len(ids) + codes[1:]
    if len(ids) > 2**20:  # three codes no longer fit into 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(ids) + codes[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    hit = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(hit)] |= hit
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of STATS for one UTF-8 text."""
    words = text.split()  # bytes split at exactly the six ASCII white-space characters
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.arrow_udf(STATS)
def text_stats(texts: pa.Array) -> pa.Array:
    rows = [measure(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()]
    columns = np.array(rows, np.int64).reshape(-1, len(STATS)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=STATS.names)


def base_failed(stats: str = "stats"):
    """Fewer than 50 words, or over half of the words in repeated windows."""
    n, repeated = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (n < 50) | (100 * repeated > 50 * n)


def any_failed(stats: str = "stats"):
    """Any rule at all: a base rule, many symbols, many repeated lines, or odd word lengths."""
    s = {c: F.col(f"{stats}.{c}") for c in STATS.names}
    return (
        base_failed(stats)
        | (10 * s["n_symbols"] > s["n_words"])
        | (10 * s["n_dup_lines"] > s["n_words"])
        | ~(s["word_chars"] / F.greatest(s["n_words"], F.lit(1))).between(2.5, 12)
    )


def host_rates(failures: DataFrame, host: str) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to the hosts' rates.

    ``failures`` has the host and a boolean ``failed``.  The prior has the mean
    failure rate of all documents and, by the method of moments, the variance
    between hosts that binomial noise doesn't explain.  With no such variance
    every host gets nearly the common rate.  Documents without a host count
    for the mean alone.
    """
    counts = cut_lineage(
        failures.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
        )
    )
    total = counts.agg(F.sum("n_docs"), F.sum("n_failed")).first()
    mean = (total[1] or 0) / max(total[0] or 0, 1)
    known = counts.filter(F.col("host").isNotNull())
    rate, noise = F.col("n_failed") / F.col("n_docs"), mean * (1 - mean) / F.col("n_docs")
    spread = known.agg(F.avg((rate - mean) ** 2 - noise)).first()[0] or 0.0
    # Bounds keep the prior proper: at least two, at most a million documents' worth.
    strength = min(max(mean * (1 - mean) / max(spread, 1e-12) - 1, 2.0), 1e6)
    return known.withColumn("rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, text: str = "text", host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """All columns of ``docs`` as ``row``, with ``stats``, ``base_failed`` and ``kept``.

    NULL texts count as empty and fail.  Documents without a host are judged on
    their own text.  Repeated rows are judged alike, each on its own.
    """
    scored = docs.select(frames.as_row(docs), text_stats(F.col(text)).alias("stats"), F.col(host).alias("host"))
    failures = scored.select("host", any_failed().alias("failed"))
    return with_verdicts(scored, host_rates(failures, "host"), max_rate)


def with_verdicts(scored: DataFrame, rates: DataFrame, max_rate: float) -> DataFrame:
    rejected = rates.filter(F.col("rate") > max_rate).select("host", F.lit(True).alias("host_rejected"))
    return (
        frames.join_lookup(scored, rejected, ["host"], "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull())
    )


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    return judge(docs, **options).filter("kept").select("row.*")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and verdict of every document."""
    docs = frames.documents(spark, root)
    # The measures are small beside the texts: storing them saves a second reading.
    scored = cut_lineage(docs.select("doc_id", F.col("source").alias("host"), text_stats("text").alias("stats")))
    rates = host_rates(scored.select("host", any_failed().alias("failed")), "host")
    return with_verdicts(scored, rates, MAX_HOST_RATE).select("doc_id", "stats.*", "base_failed", "kept")
