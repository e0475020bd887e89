"""The filter audit against a direct application of the filters in every order."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from touchline.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, mask int, digest string"
LABELS = "doc_id long, quality int, toxic int"


def direct(docs: list[tuple], labels: list[tuple]) -> set[tuple]:
    """Apply the five filters one after another, for every part and order."""
    rated = {i: (q, t) for i, q, t in labels}
    fails = {}
    for doc_id, text, *_ in docs:
        text = text or ""
        words = text.split()
        fails[doc_id] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(i < doc_id and (t or "") == text for i, t, *_ in docs),
        }
    found = set()
    for part in {s or "" for _, _, s, *_ in docs}:
        ids = [i for i, _, s, *_ in docs if (s or "") == part]
        rows, removed_of = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                failing = sum(fails[i][f] for i in ids)
                alone = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids)
                good, toxic = (sum(rated.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                removed_of[f] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, good, toxic))
        found |= {(*r, removed_of[r[1][r[2] - 1]]) for r in rows}
    return found


@pytest.mark.parametrize("seed", range(3))
def test_every_order_equals_applying_the_filters(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", "word " * 60, " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(60)) + " 5%"]
    texts += [" ".join(rng.choice(["Aa", "b", "c|", "D", f"x{i}"]) for i in range(rng.choice([10, 55, 70]))) for _ in range(12)]
    docs = [(i * 3, rng.choice(texts), rng.choice(["a", "b", "", None]), 1, "clash") for i in range(80)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 240, 2)]
    found = filter_audit.audit_corpus(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == direct(docs, labels)


def test_empty_tables_have_no_parts(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert filter_audit.audit_corpus(docs, labels).count() == 0


def test_without_labels_nothing_good_or_toxic_is_lost(spark):
    docs = spark.createDataFrame([(1, "a#", "s", 0, ""), (2, "a#", "s", 0, ""), (None, "a#", "s", 0, "")], SCHEMA)
    rows = filter_audit.audit_corpus(docs, spark.createDataFrame([], LABELS)).filter("step = 1").collect()
    assert {r.filter_order[0]: r.removed for r in rows} == {"A": 3, "B": 0, "C": 0, "D": 3, "E": 2}
    assert {(r.good_lost, r.toxic_lost) for r in rows} == {(0, 0)}


@pytest.mark.parametrize("n", range(6))
def test_exchanges_visit_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for level in filter_audit.exchanges(n):
        order[level : level + 2] = reversed(order[level : level + 2])
        seen.append(tuple(order))
    assert sorted(seen) == sorted(permutations(range(n)))
