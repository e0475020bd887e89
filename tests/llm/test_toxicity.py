"""The toxicity grammar on small corpora with invented insults."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import toxicity

SCHEMA = "doc_id long, text string, weight string, toxicity double"
WORDS = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("ren", "sto", "vam") for c in ("", "da", "mir")]


def corpus(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Texts of invented words; a third also hold words that begin with the invented insult 'grolz'."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randrange(40, 120)), int(rng.random() < 0.33)
        for _ in range(rng.randrange(2, 5) if toxic else 0):
            words[rng.randrange(len(words))] = "Grolz" + rng.choice(["ig", "en", "bar"])
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


def test_learns_insults_that_are_new_to_it(spark):
    rows = corpus(600, 1)
    docs = spark.createDataFrame([(i, t, "clash", 0.0) for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, toxic int")
    grammar = toxicity.learn(docs, labels)
    assert any(key.startswith("grolz") for key in grammar.insults)
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, grammar).select("row.doc_id", "toxicity").collect()}
    held_out = [(scores[i] >= 0.7, bool(y)) for i, _, y in rows if i % 3 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)


@pytest.fixture(scope="module")
def read():
    return toxicity.Grammar({"grolz": 4.0}).reader()


def test_context_changes_an_insult(read):
    weight = {t: read(t)[0] for t in ("what a grolzen", "this is not a grolzen", "they called it grolzen", "you grolzen", "grolzen")}
    assert weight["you grolzen"] > weight["what a grolzen"] == weight["grolzen"] > weight["they called it grolzen"]
    assert 0 < weight["this is not a grolzen"] < weight["grolzen"]


def test_only_matched_clauses_count(read):
    assert read("they said you did not come") == (0.0, 6)
    assert read("I will kill you")[0] > 0 == read("Kill the lights. You can go")[0]
    assert read("not today. grolzen")[0] == read("grolzen")[0]
    assert read("engrolzen") == (0.0, 1)
    assert read("grolzen grolzen")[0] == 2 * read("grolzen")[0]


def test_odd_rows_and_missing_labels(spark):
    texts = [None, "", " \n\t", "x" * 100_000, "idiot " * 20_000, "Ünï 😀", "idiot", "idiot"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    one_kind = spark.createDataFrame([(6, 1), (7, 1), (None, 0), (1, None)], "doc_id long, toxic int")
    for labels in (no_labels, one_kind):
        grammar = toxicity.learn(docs, labels)
        assert grammar == toxicity.Grammar()
        rows = toxicity.score(docs, grammar).select("row.*", F.col("toxicity").alias("found")).orderBy("doc_id").collect()
        assert [r.text for r in rows] == texts
        assert all(0 <= r.found <= 1 for r in rows)
        assert rows[6].found == rows[7].found > 0.7 > rows[0].found == rows[1].found
    assert toxicity.score(docs.limit(0), grammar).count() == 0
