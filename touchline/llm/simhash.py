"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint has the majority bit of the hashes of all word shingles.  Links
are searched exactly.  If two fingerprints of six blocks differ in at most four
bits, two blocks at least are equal, so every pair meets in one of the fifteen
tables that group fingerprints by two blocks.  Inside a group fingerprints are
sorted by Gray rank, which puts those with common bits side by side, and a tree
is built over them whose nodes hold the bits that all below share.  Comparing
two nodes counts the shared bits in which they differ; above the limit, both
whole groups are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames
from touchline.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Children of a node of the tree, and node pairs that are compared at once.
FAN = 8
PAIRS_AT_ONCE = 1 << 20
#: Groups with more fingerprints are compared slice by slice, in several tasks.
SLICE = 50_000


def fingerprint(text: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingles' XXH64, as unsigned integer; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(islice(words, i, None) for i in range(min(words_each, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    # Count each byte value once and then its bits: far fewer steps than bit by bit.
    seen = np.stack([np.bincount(octets[:, i], minlength=256) for i in range(8)])
    ones = seen @ ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), axis=1, bitorder="little").tobytes(), "little")


def fingerprints(words_each: int):
    @F.arrow_udf(T.LongType())
    def run(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", words_each) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return run


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def table_masks(max_bits: int, blocks_equal: int = 2) -> list[int]:
    """Bit masks such that any two patterns within ``max_bits`` agree on one of them."""
    n = max_bits + blocks_equal
    cuts = [round(64 * i / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(c) - (sum(c) >> 63 << 64) for c in combinations(blocks, blocks_equal)]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of each pair, and all that shared their labels, the least label."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def near_links(bits: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all patterns of a group within ``max_bits`` of each other.

    ``bits`` holds groups one after another, each in Gray order; ``starts``
    where they begin.  Returns one link per pattern at most, not all pairs.
    """
    # levels[0]: the patterns; above, nodes with the ones and zeros that all below share.
    levels = [(bits, ~bits, None)]
    first, sizes = starts, np.diff(np.append(starts, len(bits)))
    while True:
        ones, zeros, _ = levels[-1]
        counts = -(-sizes // FAN)
        group = np.repeat(np.arange(len(sizes)), counts)
        below = first[group] + FAN * (np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts))
        levels.append((np.bitwise_and.reduceat(ones, below), np.bitwise_and.reduceat(zeros, below), np.append(below, len(ones))))
        first, sizes = np.cumsum(counts) - counts, counts
        if (counts == 1).all():
            break
    labels = np.arange(len(bits))
    roots = np.arange(len(starts))[np.diff(np.append(starts, len(bits))) > 1]
    todo = [(len(levels) - 1, roots, roots)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        ones, zeros, below = levels[level]
        apart = np.bitwise_count(ones[a] & zeros[b]) + np.bitwise_count(zeros[a] & ones[b])
        near = apart <= max_bits
        a, b = a[near], b[near]
        if below is None:
            labels = join_labels(labels, a, b)
            continue
        wide_a, wide_b = below[a + 1] - below[a], below[b + 1] - below[b]
        if len(a) > 1 and (wide_a * wide_b).sum() > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        pairs = np.repeat(np.arange(len(a)), wide_a * wide_b)
        step = np.arange(len(pairs)) - np.repeat(np.cumsum(wide_a * wide_b) - wide_a * wide_b, wide_a * wide_b)
        a, b = below[a][pairs] + step // wide_b[pairs], below[b][pairs] + step % wide_b[pairs]
        once = a <= b if level > 1 else a < b
        todo.append((level - 1, a[once], b[once]))
    linked = np.flatnonzero(labels != np.arange(len(bits)))
    return bits[linked], bits[labels[linked]]


def links_of_batches(max_bits: int):
    """Over rows sorted by group and Gray rank: links inside each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.append(True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))
            ends = near_links(np.ascontiguousarray(rows[:, -1]), np.flatnonzero(new), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            # The last group may go on in the next batch.
            last = int(np.flatnonzero((rows[:, :-1] != rows[-1, :-1]).any(axis=1))[-1] + 1) if (rows[:, :-1] != rows[-1, :-1]).any() else 0
            if held and (last or (held[-1][-1, :-1] != rows[0, :-1]).any()):
                yield links(np.concatenate([*held, rows[:last]]))
                held = []
            elif last:
                yield links(rows[:last])
            held.append(rows[last:])
        if held:
            yield links(np.concatenate(held))

    return run


def near_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct long ``bits`` within ``max_bits``.

    Groups above SLICE patterns are cut into slices, and each pair of slices
    is a group of its own, so that none becomes one task's work.
    """
    masks = [F.struct(F.lit(i).cast("long").alias("t"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(table_masks(max_bits))]
    keyed = distinct.select("bits", F.explode(F.array(*masks)).alias("k")).select("k.*", "bits")
    large = cut_lineage(keyed.groupBy("t", "shared").count().filter(F.col("count") > SLICE))
    cell = F.lit(0).cast("long")
    if not large.isEmpty():
        slices = F.coalesce(F.ceil(F.col("count") / SLICE), F.lit(1)).cast("long")
        keyed = keyed.join(large, ["t", "shared"], "left").withColumn("n", slices)
        own = F.pmod(F.xxhash64("bits"), F.col("n"))
        cells = F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("n") - 1),
            lambda i: F.least(i, own) * F.col("n") + F.greatest(i, own),
        )
        keyed, cell = keyed.withColumn("cell", F.explode(cells)), F.col("cell")
    grouped = keyed.select("t", "shared", cell.alias("cell"), gray_rank(F.col("bits")).alias("rank"), "bits")
    return (
        grouped.repartition("t", "shared", "cell")
        .sortWithinPartitions("t", "shared", "cell", "rank")
        .select("t", "shared", "cell", "bits")
        .mapInArrow(links_of_batches(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the least id reachable over
    fingerprints that differ in ``max_bits`` bits or fewer.

    NULL texts count as empty; texts without words have fingerprint zero and
    are linked like others.  Repeated rows stay repeated.  ``component_id`` is
    NULL only if all of a group's ids are.
    """
    marked = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(words_each)(F.col(text)).alias("bits")))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("least_id")))
    hung = components(near_pairs(distinct.select("bits"), max_bits))
    named = distinct.join(hung, F.col("bits") == F.col("node"), "left").withColumn("component", F.coalesce("component", "bits"))
    # Stored, so that Spark can split the fingerprints of a very large group.
    least = cut_lineage(named.groupBy("component").agg(F.min("least_id").alias("component_id")))
    groups = cut_lineage(named.join(least, "component").select("bits", "component_id"))
    return marked.join(groups, "bits").select("doc_id", "bits", "component_id")


def keep_one_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id.

    Of rows that repeat an id, one stays.  Documents without an id stay unless
    their group has an identified one.
    """
    found = near_duplicates(docs, text, doc_id, **options)
    winners = found.filter("doc_id = component_id").select(F.col("doc_id").alias("winner")).distinct()
    rows = docs.select(F.col(doc_id).alias("id"), frames.as_row(docs))
    kept = rows.join(winners, F.col("id") == F.col("winner"), "left_semi")
    # The join leaves equal ids in one sorted partition: numbering them moves nothing.
    kept = kept.withColumn("nth", F.expr("row_number() over (partition by id order by id)")).filter("nth = 1")
    nameless = found.filter("doc_id is null and component_id is null").select("bits").distinct()
    if nameless.isEmpty():
        return kept.select("row.*")
    lost = docs.filter(F.col(doc_id).isNull())
    lost = lost.select(frames.as_row(lost), fingerprints(options.get("words_each", SHINGLE_WORDS))(F.col(text)).alias("bits"))
    return kept.select("row.*").union(lost.join(nameless, "bits", "left_semi").select("row.*"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(frames.documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
