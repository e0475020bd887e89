"""Removal of passages that several documents share.

Each text is cut into chunks of lines.  A chunk ends where a hash over the last
line hashes hits a fixed residue, so equal passages are cut alike wherever they
stand.  A line of fifty words or more is a chunk of its own.  Chunks depend on
the lines before them, so neighbouring lines are compared as well: from every
line on, and up to every line, the fewest adjacent lines that reach fifty words
form a window.  Windows cover each run of repeated lines that has fifty words.

All but the first occurrence in the corpus of a window, or of a chunk of several
lines, are removed.  A single short line goes only if it repeats too and stands
between removed lines, as in a copied document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.lineage import cut_lineage
from touchline.llm import frames
from touchline.llm.frames import let

#: Line hashes that decide together whether a chunk may end, and one in how many
#: places it may.
WINDOW = 2
EVERY = 2
LONG_WORDS = 50


def is_long(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= LONG_WORDS - 1


def chunk_starts(lines: Column) -> Column:
    """Positions, from 0, of the lines that begin a chunk.

    Short lines stay with one neighbour at least: where two ends in a row are
    due, the second doesn't count.
    """

    def is_end(hashes: Column, i: Column) -> Column:
        width = F.least(i, F.lit(WINDOW))
        return F.pmod(F.xxhash64(F.slice(hashes, i - width + 1, width)), F.lit(EVERY)) == 0

    def begins(marks: Column, i: Column) -> Column:
        own, before = F.get(marks, i), F.get(marks, i - 1)
        return own["forced"] | (own["due"] & ~before["due"] & ~before["forced"])

    def marked(hashes: Column, long: Column) -> Column:
        forced = lambda i: (i == 0) | F.get(long, i) | F.get(long, i - 1)
        return F.transform(positions, lambda i: F.struct(forced(i).alias("forced"), is_end(hashes, i).alias("due")))

    positions = F.sequence(F.lit(0), F.size(lines) - 1)
    both = F.struct(
        F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(lines, lambda line: is_long(line)).alias("long"),
    )
    marks = let(both, lambda x: marked(x["hashes"], x["long"]))
    return let(marks, lambda m: F.filter(positions, lambda i: begins(m, i)))


def chunks(lines: Column, words: Column) -> Column:
    """Array of ``start``, ``n``, ``body`` and ``weak``: whether it is a single short line.

    A line that is a window by itself is left out.
    """

    def cut(starts: Column) -> Column:
        def one(start: Column, k: Column) -> Column:
            n = F.coalesce(F.get(starts, k + 1), F.size(lines)) - start
            body = F.array_join(F.slice(lines, start + 1, n), "\n")
            return F.struct(start.alias("start"), n.alias("n"), body.alias("body"))

        return F.transform(starts, one)

    several = F.filter(let(chunk_starts(lines), cut), lambda c: (c["n"] > 1) | (F.get(words, c["start"]) < LONG_WORDS))
    return F.transform(
        several, lambda c: c.withField("weak", ~is_long(c["body"]) & ~F.trim(c["body"]).contains("\n"))
    )


def windows(lines: Column, words: Column) -> Column:
    """The fewest adjacent lines with fifty words from each line on, and up to each line.

    Any line of a repeated run with fifty words lies in a window within that
    run.  Lines without words don't count, so a window has fifty others at most.
    """

    def reach(counts: Column) -> Column:
        """How many of ``counts`` it takes, and their sum."""
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("sum"))
        more = lambda x, c: F.struct((x["n"] + 1).alias("n"), (x["sum"] + c).alias("sum"))
        return F.aggregate(counts, none, lambda x, c: F.when(x["sum"] < LONG_WORDS, more(x, c)).otherwise(x))

    def window(filled: Column, first: Column, n: Column) -> Column:
        start, last = F.get(filled, first), F.get(filled, first + n - 1)
        body = F.array_join(F.transform(F.slice(filled, first + 1, n), lambda i: F.get(lines, i)), "\n")
        return F.struct(start.alias("start"), (last - start + 1).alias("n"), body.alias("body"), F.lit(False).alias("weak"))

    def both(filled: Column, counts: Column) -> Column:
        def onward(i: Column) -> Column:
            found = reach(F.slice(counts, i + 1, F.lit(LONG_WORDS)))
            return let(found, lambda x: F.when(x["sum"] >= LONG_WORDS, window(filled, i, x["n"])))

        def upto(i: Column) -> Column:
            width = F.least(i + 1, F.lit(LONG_WORDS))
            found = reach(F.reverse(F.slice(counts, i - width + 2, width)))
            # If it takes the last line to reach fifty words, the first line's window is the same.
            other = lambda x: (x["sum"] >= LONG_WORDS) & (x["sum"] - F.get(counts, i) >= LONG_WORDS)
            return let(found, lambda x: F.when(other(x), window(filled, i - x["n"] + 1, x["n"])))

        return F.array_compact(F.concat(F.transform(counts, lambda _, i: onward(i)), F.transform(counts, lambda _, i: upto(i))))

    filled = F.filter(F.transform(words, lambda n, i: F.when(n > 0, i)), lambda i: i.isNotNull())
    return let(filled, lambda f: let(F.filter(words, lambda n: n > 0), lambda counts: both(f, counts)))


def passages(text: Column) -> Column:
    """All chunks and windows of a text, with a ``digest`` in place of the body."""
    words = lambda lines: F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+")))
    found = let(F.split(text, "\n", -1), lambda x: let(words(x), lambda w: F.concat(chunks(x, w), windows(x, w))))
    return F.transform(
        found, lambda c: F.struct(c["start"], c["n"], c["weak"], F.unhex(F.sha2(c["body"], 256)).alias("digest"))
    )


def without(lines: Column, found: Column) -> Column:
    """The text of ``lines`` without the repeated passages ``found``."""
    strong, weak = F.filter(found, lambda c: ~c["weak"]), F.filter(found, lambda c: c["weak"])
    gone = F.flatten(F.transform(strong, lambda c: F.sequence(c["start"], c["start"] + c["n"] - 1)))

    def rest(gone: Column) -> Column:
        after = F.transform(F.concat(F.array(F.lit(-1)), gone), lambda i: i + 1)
        before = F.transform(F.concat(gone, F.array(F.size(lines))), lambda i: i - 1)
        inside = F.array_intersect(F.array_intersect(F.transform(weak, lambda c: c["start"]), after), before)
        lost = F.when(F.size(gone) > 0, F.concat(gone, inside)).otherwise(gone)
        return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), lost)

    return F.array_join(F.transform(let(F.array_distinct(gone), rest), lambda i: F.get(lines, i)), "\n")


def keyed(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Each row with an id and a hash of its text, which tell it from others that repeat the id."""
    return docs.select(
        F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("mark"), F.col(text).alias("body"), frames.as_row(docs)
    )


def shared_chunks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``id``, ``mark``, ``start``, ``n`` and ``weak`` of every passage that repeats an earlier one.

    The first occurrence is that with the least id and position; documents
    without an id come first.  What overlaps it is no repetition.
    """
    found = keyed(docs, text, doc_id).select("id", "mark", F.explode(passages(F.col("body"))).alias("c")).select("id", "mark", "c.*")
    place = F.struct("id", "mark", "start", "n")
    # Stored, so that the join can split the occurrences of a very common passage.
    first = cut_lineage(
        found.groupBy("digest").agg(F.count("*").alias("times"), F.min(place).alias("first")).filter("times > 1").drop("times")
    )
    own = F.col("id").eqNullSafe(F.col("first.id")) & F.col("mark").eqNullSafe(F.col("first.mark"))
    return (
        found.join(first, "digest")
        .filter(~(own & (F.col("start") < F.col("first.start") + F.col("first.n"))))
        .select("id", "mark", "start", "n", "weak")
    )


def drop_shared_chunks(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row stays.

    A text that consists of repeated passages alone becomes empty, a NULL text
    stays NULL.  Rows equal in id and text count as one document.
    """
    removed = shared_chunks(docs, text, doc_id).distinct()
    removed = removed.groupBy(F.col("id").alias("of"), F.col("mark").alias("of_mark")).agg(
        F.collect_list(F.struct("start", "n", "weak")).alias("found")
    )
    rows = keyed(docs, text, doc_id).select("id", "mark", "row")
    joined = rows.join(removed, (F.col("mark") == F.col("of_mark")) & F.col("id").eqNullSafe(F.col("of")), "left")
    whole = F.col("row")[text]
    rest = let(F.struct(F.split(whole, "\n", -1).alias("lines"), "found"), lambda x: without(x["lines"], x["found"]))
    kept = F.when(F.col("found").isNull(), whole).otherwise(rest)
    return joined.select(*[(kept if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    return drop_shared_chunks(frames.documents(spark, root))
