"""The quality report against a direct computation, and every pipeline stage on odd documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.functions.lineage import cut_lineage
from touchline.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, bits string, n long"
PROSE = [f"Word{i} stands before word{i + 1}, and word{i * 7} after it." for i in range(60)]


def test_quality_report_equals_a_direct_computation(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "a b", *(" ".join(rng.choices(PROSE, k=rng.randrange(1, 14))) + rng.choice(["", "\n#x\n#x", "\n\n"]) for _ in range(60))]
    spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in quality.quality_report(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.kept and row.base_failed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_documents(spark, name, stage):
    good = " ".join(PROSE)
    texts = [None, "", " \n", good, good, good + " More.", "x" * 20_000, "\n".join(PROSE)]
    rows = [(i if i < 7 else 3, t, None, None if i == 5 else f"s{i % 2}", None, "row", -i, "bits", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs = docs.union(docs.filter("id = -3")).union(docs.withColumn("doc_id", F.lit(None).cast("long")).limit(4))
    found = stage(spark, docs, "")
    assert found.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.dtypes == docs.dtypes


def test_clean_documents_pass_the_filters(spark):
    """Different sound texts from several sources all reach the mixing stage."""
    rng = random.Random(4)
    texts = [" ".join(f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(10_000)}" for _ in range(120)) + "." for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 4}", len(t), "", 0, "", 0) for i, t in enumerate(texts)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = cut_lineage(stage(spark, docs, ""))  # each stage reads what the one before stored
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(texts))
