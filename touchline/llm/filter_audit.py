"""How a chain of filters interacts: what each one removes, in every order.

A filter that comes late removes little, because earlier ones took its
documents.  Only a comparison of all orders tells what a filter is worth.

Each document is reduced to a mask of the filters it fails, and the masks are
counted per part of the corpus.  The counts of a part form a decision diagram:
each level asks one filter, and every node holds how many documents reach it.
Exchanging two neighbouring levels turns it into the diagram of another order,
so all orders follow one from the other without going back to the documents.
The path on which every filter is passed holds the steps of an order.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))
MARKS = b"#$%&*|"

STATS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("n_words", "n_distinct", "n_capitals", "n_chars", "n_marks")]
)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

#: Decision diagram: None if no document gets here, else the counts of those
#: that do, followed above the last level by the diagrams of those that pass
#: and of those that fail.
Diagram = tuple | None


def diagram(masks: dict[int, tuple], order: list[int]) -> Diagram:
    """The diagram of counted failure masks; ``order`` names the bit of each level."""
    if not masks:
        return None
    counts = tuple(map(sum, zip(*masks.values())))
    if not order:
        return (counts,)
    passed = {m: n for m, n in masks.items() if not m >> order[0] & 1}
    failed = {m: n for m, n in masks.items() if m >> order[0] & 1}
    return counts, diagram(passed, order[1:]), diagram(failed, order[1:])


def _node(passed: Diagram, failed: Diagram) -> Diagram:
    below = [d[0] for d in (passed, failed) if d]
    return (tuple(map(sum, zip(*below))), passed, failed) if below else None


def exchange(node: Diagram, level: int) -> Diagram:
    """The same diagram with ``level`` and the one below it exchanged."""
    if node is None:
        return None
    counts, passed, failed = node
    if level:
        return counts, exchange(passed, level - 1), exchange(failed, level - 1)
    (both, second), (first, neither) = (half[1:] if half else (None, None) for half in (passed, failed))
    return counts, _node(both, first), _node(second, neither)


def exchanges(n: int) -> Iterator[int]:
    """Levels to exchange with the next, so that all orders of ``n`` come up once.

    The last item walks through the others from end to end; each time it
    arrives, the others take their own next order.
    """
    if n < 2:
        return
    others = exchanges(n - 1)
    for turn in range(factorial(n - 1)):
        leftwards = turn % 2 == 0
        yield from reversed(range(n - 1)) if leftwards else range(n - 1)
        if turn < factorial(n - 1) - 1:
            yield next(others) + leftwards


def steps(node: Diagram, width: int) -> list[tuple]:
    """Counts kept and counts removed at each level of the all-pass path."""
    path, zero = [], (0,) * width
    while node is None or len(node) > 1:
        _, passed, failed = node or (None, None, None)
        path.append((passed[0] if passed else zero, failed[0] if failed else zero))
        if passed is None:
            break
        node = passed
    return path


def audit_masks(masks: dict[int, tuple], names: str) -> Iterator[tuple]:
    """``filter_order``, ``step`` and COUNTS for all orders of one part.

    ``masks`` maps each failure mask to its documents, and how many of them are
    good and toxic.
    """
    n, zero = len(names), (0, 0, 0)
    order = list(range(n))
    node = diagram(masks, order)
    fails = [sum(c[0] for m, c in masks.items() if m >> f & 1) for f in order]
    unique = [masks.get(1 << f, zero)[0] for f in order]
    shapley, found = [0] * n, []
    swaps = exchanges(n)
    while True:
        path = steps(node, 3)
        path += [(zero, zero)] * (n - len(path))
        for step, (f, (kept, removed)) in enumerate(zip(order, path), 1):
            shapley[f] += removed[0]
            found.append(("".join(names[i] for i in order), step, f, kept[0], removed))
        level = next(swaps, None)
        if level is None:
            break
        order[level : level + 2] = reversed(order[level : level + 2])
        node = exchange(node, level)
    for filter_order, step, f, kept, removed in found:
        yield filter_order, step, kept, removed[0], fails[f] - removed[0], unique[f], *removed[1:], shapley[f]


def audit(decisions: DataFrame, filters: dict[str, Column], part: str, good: Column, toxic: Column, n: Column) -> DataFrame:
    """What each filter removes in each part, for all orders of the filters.

    ``filters`` maps a one-letter name to the condition on which its filter
    fails a row of ``decisions``; NULL counts as passed.  A row stands for ``n``
    documents.  A NULL part counts as the empty one.  All documents of a part
    are counted, in at most 2 to the number of filters groups.  Without rows
    there are no parts, so the result is empty.
    """
    names = "".join(filters)
    mask = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    counted = decisions.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        mask.alias("mask"),
        n.alias("n"),
        F.when(good, n).otherwise(0).alias("good"),
        F.when(toxic, n).otherwise(0).alias("toxic"),
    )
    sums = counted.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    parts = sums.filter("n > 0").groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                masks = {m["mask"]: (m["n"], m["good"], m["toxic"]) for m in row["masks"]}
                columns = zip(*((row["part"], *r) for r in audit_masks(masks, names)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["part", "filter_order", "step", *COUNTS]
                ).cast(schema)

    schema = pa.schema(
        [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in COUNTS)]
    )
    return parts.mapInArrow(run, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}")


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of STATS for one UTF-8 text."""
    words = text.split()  # bytes split at exactly the six ASCII white-space characters
    return (
        len(words),
        len(set(words)),
        len(text) - len(text.translate(None, CAPITALS)),
        len(text.translate(None, CONTINUATION)),
        len(text) - len(text.translate(None, MARKS)),
    )


@F.arrow_udf(STATS)
def text_stats(texts: pa.Array) -> pa.Array:
    columns = zip(*(measure(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 5, names=STATS.names)


def corpus_filters() -> dict[str, Column]:
    """Conditions on which a text fails: short, repetitive, capitals, symbols."""
    s = {c: F.col(f"stats.{c}") for c in STATS.names}
    return {
        "A": s["n_words"] < 50,
        "B": 100 * s["n_distinct"] < 65 * s["n_words"],
        "C": 100 * s["n_capitals"] > 5 * s["n_chars"],
        "D": s["n_marks"] > 0,
    }


def audit_corpus(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """Audit of the four text filters and of exact dedup (E), which fails every
    copy of a text but the one with the smallest id.

    Every document counts, NULL texts as empty.  Labels may cover some of the
    documents; of repeated labels the higher counts.  Rows that repeat an id
    and its text count as copies.  A row without an id goes before all others.
    """
    rated = labels.groupBy(F.col("doc_id").alias("rated")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    measured = docs.select(
        F.col(doc_id).alias("id"),
        F.col(part).alias("part"),
        text_stats(F.col(text)).alias("stats"),
        F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest"),
    )
    conditions = corpus_filters()
    facts = ["part", *conditions, "good", "toxic"]
    # Some bytes per document, which the counts of all documents and of the first copies both read.
    judged = cut_lineage(
        measured.join(rated, F.col("id") == F.col("rated"), "left").select(
            "id",
            "digest",
            "part",
            *[c.alias(name) for name, c in conditions.items()],
            F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
            F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
        )
    )
    # Copies share their digest, so one of them per digest is taken out of those that fail E.
    # Aggregates alone do this: a text with very many copies is never gathered.
    first = judged.groupBy("digest").agg(F.min(F.struct("id", *facts)).alias("first")).select("first.*")
    counts = {(False, 1): first, (True, 1): judged, (True, -1): first}
    rows = [
        df.select(*facts, F.lit(copy).alias("E"), F.lit(n).cast("long").alias("n")) for (copy, n), df in counts.items()
    ]
    decisions = rows[0].union(rows[1]).union(rows[2])
    return audit(decisions, {f: F.col(f) for f in [*conditions, "E"]}, "part", F.col("good"), F.col("toxic"), F.col("n"))


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the five filters over every source of the documents."""
    return audit_corpus(frames.documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
