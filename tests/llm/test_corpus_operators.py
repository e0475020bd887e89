"""The corpus operators on small rows that each test builds."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import bpe, components, fingerprints, html_text, line_chunks, mixing, pseudonyms, quality, secrets, simhash, url_lists

SCHEMA = "doc_id long, text string, source string, row string, id long, bits string, mean double"
PROSE = [f"Word{i} stands before word{i + 1}, and word{i * 7} after it." for i in range(400)]


def documents(spark, texts, sources=None):
    """Documents whose further columns have names that the operators use inside."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "row", -i, "bits", 0.5) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


ODD = [None, "", " \t\n", "one", "x" * 50_000, "\n" * 300, "Ünï 😀 \x1c", " ".join(PROSE), " ".join(PROSE)]

STEPS = {
    "quality": lambda d: quality.keep_good(d),
    "lines": lambda d: line_chunks.drop_shared_chunks(d),
    "near": lambda d: simhash.keep_one_each(d),
    "mixing": lambda d: mixing.mix(d),
    "private": lambda d: pseudonyms.pseudonymize(d, "key"),
}
REPORTS = {
    "near": lambda d: simhash.near_duplicates(d),
    "fingerprints": lambda d: fingerprints.fingerprint(d),
    "tokens": lambda d: bpe.encode_and_decode(d, bpe.vocabulary_path()),
    "secrets": lambda d: secrets.find_secrets(d),
    "quality": lambda d: quality.judge(d),
    "html": lambda d: html_text.extract(d, "text"),
}


@pytest.mark.parametrize("name", STEPS)
def test_steps_take_odd_rows_and_keep_the_columns(spark, name):
    docs = documents(spark, ODD, ["a", None, "b"] * 3)
    docs = docs.union(docs.limit(3)).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = STEPS[name](docs)
    assert found.dtypes == docs.dtypes
    assert found.count() <= 3 * docs.count()
    assert STEPS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_a_row_for_every_row(spark, name):
    docs = documents(spark, ODD, ["a", None, "b"] * 3)
    docs = docs.union(docs.limit(3))
    assert REPORTS[name](docs).count() == docs.count()
    assert REPORTS[name](docs.limit(0)).count() == 0


# Page text


def test_article_without_what_surrounds_it():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home page</a></nav>
    <div id="cookie-notice">We use cookies, and here we say so at great length, as everybody does.</div>
    <div class="post"><h2>Salt &amp; light</h2><p>The first paragraph is long and has\n  hardly any tags in its text.</p>
    <p>Ok.</p><ul><li>one</li><li>t<b>w</b>o</li></ul><p>The last paragraph is long too, and ends the article well.</p>
    <script>var t = "</p>";</script></div><aside>Text at the side may be long as well, longer than the article's.</aside>
    <section class="comments"><p>A reader wrote a comment that is as long as a paragraph.</p></section>
    <form>Search <input></form><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == (
        "Salt & light The first paragraph is long and has hardly any tags in its text. Ok. one two "
        "The last paragraph is long too, and ends the article well."
    )


def test_an_article_keeps_its_introduction_and_quotations():
    lines = [f"Paragraph {i} is long enough to count as prose, with hardly any tags in its text." for i in range(10)]
    html = [f"<p>{x}</p>" for x in lines]
    page = "<body><div>{}<{tag}>{}</{tag}></div></body>"
    for tag in ("div", "blockquote"):
        assert html_text.main_text(page.format("".join(html[:2]), "".join(html[2:]), tag=tag)) == " ".join(lines)
    short = page.format("<p>Ok.</p>", "".join(html), tag="blockquote")
    assert html_text.main_text(short) == " ".join(["Ok.", *lines])


def test_wrappers_named_after_what_is_beside_them():
    text = "This paragraph is long enough to count as prose, with hardly any tags in its text."
    aside = '<div class="sidebar"><a href="/">More</a> to read</div>'
    for name in ("content-sidebar-wrap", "layout-sidebar-right", "post category-social-media"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{name}"><{tag}><p>{text}</p><p>{text}</p></{tag}>{aside}</div><p>Imprint</p></body>'
            assert html_text.main_text(page).startswith(f"{text} {text}")
            assert "More" not in html_text.main_text(page)
        assert html_text.main_text(f'<article class="{name}"><p>{text}</p></article>') == text


def test_broken_pages():
    assert html_text.main_text("") == ""
    assert html_text.main_text("no tags") == "no tags"
    assert html_text.main_text("<p>a<p>b</i><b>c</div>d") == "a bc d"
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"


# Tokens


def test_same_ids_and_text_as_the_tokenizers_library():
    path = bpe.vocabulary_path()
    ours, theirs = bpe.vocabulary(path), Tokenizer.from_file(path)
    letters = [*"abcdeEÉßİΣς½² \t\n\x1c\x85\xa0'strevmld.,!<|>😀한", "<|endoftext|>", "'ll", "́"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["ab" * 3000, "the" * 400 + "é" * 300, ""]
    ids = ours.encode([t.encode() for t in texts])
    wanted = [theirs.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == wanted
    assert ours.decode(ids).to_pylist() == [theirs.decode(i, skip_special_tokens=False) for i in wanted]


# Near duplicates


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick brown FOX jumps over the quick brown fox again".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"The quick\x0bbrown FOX jumps over the\nquick brown fox again") == wanted
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(b" \n") == 0


def reachable(patterns, max_bits):
    """Least pattern reachable from each, by looking at all pairs."""
    least = {p: p for p in patterns}
    changed = True
    while changed:
        changed = False
        for p in patterns:
            near = min(least[q] for q in patterns if ((p ^ q) & (2**64 - 1)).bit_count() <= max_bits)
            changed |= near < least[p]
            least[p] = min(least[p], near)
    return least


@pytest.mark.parametrize("slice_size", [50_000, 3])
def test_links_reach_all_near_patterns(spark, monkeypatch, slice_size):
    monkeypatch.setattr(simhash, "SLICE", slice_size)
    rng = random.Random(2)
    patterns = {0, -1}
    for _ in range(40):
        p = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 10)):
            for _ in range(rng.randrange(7)):
                p ^= 1 << rng.randrange(64)
            patterns.add(p - (p >> 63 << 64))
    found = components.components(simhash.near_pairs(spark.createDataFrame([(p,) for p in patterns], "bits long"), 4))
    hung = {r.node: r.component for r in found.collect()}
    assert hung == {p: c for p, c in reachable(patterns, 4).items() if p != c}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (1, 0)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 1000 for i in range(1001, 1200)}


def test_one_of_each_group_stays(spark):
    near = " ".join(PROSE).replace("Word3 ", "Ward3 ", 1)
    docs = documents(spark, [" ".join(PROSE), near, " ".join(PROSE), " ".join(PROSE[::-1]), "", None])
    assert sorted(r.doc_id for r in simhash.keep_one_each(docs.union(docs)).collect()) == [0, 3, 4]


# Shared passages


def test_repeated_passages_go_but_their_first_occurrence(spark):
    own = [[f"Only document {i} has line {j}." for j in range(6)] for i in range(4)]
    long = " ".join(f"word{i}" for i in range(60))
    texts = ["\n".join(own[0] + [long]), "\n".join(own[1][:3] + [long] + own[1][3:]), "\n".join(own[2] + ["Bye."]), "\n".join(own[3] + ["Bye."])]
    found = {r.doc_id: r.text for r in line_chunks.drop_shared_chunks(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "\n".join(own[1]), 2: texts[2], 3: texts[3]}


def test_a_passage_is_found_wherever_it_stands(spark):
    shared = [f"Shared line {j} of a long passage." for j in range(40)]
    texts = ["\n".join([f"Lead {i}.{j}" for j in range(i)] + shared + [f"End {i}."]) for i in range(5)]
    found = {r.doc_id: r.text for r in line_chunks.drop_shared_chunks(documents(spark, texts)).collect()}
    assert found[0] == texts[0]
    for i in range(1, 5):
        left = found[i].split("\n")
        assert len(set(left) & set(shared)) <= 12
        assert [x for x in left if x not in shared] == [f"Lead {i}.{j}" for j in range(i)] + [f"End {i}."]


def test_runs_of_short_lines_with_fifty_words_go_whole(spark):
    texts, wanted = [], {}
    for n in range(2, 9):
        shared = [" ".join(f"run{n}.{j}.{k}" for k in range(-(-50 // n))) for j in range(n)]
        for copy in range(4):
            lead, end = ([f"{where} {n}.{copy}.{j} differs." for j in range(copy + 1)] for where in ("Lead", "End"))
            wanted[len(texts)] = "\n".join(lead + (shared if copy == 0 else []) + end)
            texts.append("\n".join(lead + shared + end))
    assert {r.doc_id: r.text for r in line_chunks.drop_shared_chunks(documents(spark, texts)).collect()} == wanted


def test_a_passage_does_not_repeat_itself(spark):
    line = " ".join(f"word{i}" for i in range(25))
    texts = ["\n".join([line] * 3), "\n".join(["Other.", line, "", "End."])]
    assert [r.text for r in line_chunks.drop_shared_chunks(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_a_copied_document_becomes_empty(spark):
    text = "\n".join(PROSE[:30])
    found = [r.text for r in line_chunks.drop_shared_chunks(documents(spark, [text, text, text])).orderBy("doc_id").collect()]
    assert found == [text, "", ""]


# Mixing


def test_counts_follow_the_poisson_distribution(spark):
    for mean in (0.4, 3.0, 900.0):
        drawn = spark.range(20_000).select(mixing.poisson_count(F.lit(mean), mixing.unit_hash(1, F.col("id"))).alias("n"))
        got = drawn.agg(F.avg("n"), F.variance("n")).first()
        assert got[0] == pytest.approx(mean, rel=0.05) and got[1] == pytest.approx(mean, rel=0.06)


def test_sources_meet_their_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "large").alias("source"))
    weights = spark.createDataFrame([("large", 1.0), (None, 3.0), ("absent", 5.0)], "source string, weight double")
    first, second = (mixing.mix(docs, weights).groupBy("source").count().collect() for _ in range(2))
    counts = {r.source: r["count"] for r in first}
    assert counts == {r.source: r["count"] for r in second}
    assert counts["large"] == pytest.approx(5000, rel=0.1) and counts[None] == pytest.approx(15_000, rel=0.1)


# URL lists


def test_the_entry_in_force_on_the_day_decides(spark):
    entries = [("bad.com", "2024-01-10", "block"), ("bad.com", "2024-03-05", None), ("bad.com", "2024-05-01", "block"),
               ("bad.com/ok", "2024-01-01", "allow"), ("good.bad.com", "2024-01-01", "allow"), (None, "2024-01-01", "block"),
               ("both.org", "2024-01-01", "allow"), ("both.org", "2024-01-01", "block")]
    captures = [
        ("http://bad.com/x", "2024-01-09", False), ("http://bad.com/x", "2024-01-10", True), ("http://www.BAD.com:80/", "2024-03-04", True),
        ("http://bad.com/x", "2024-03-05", False), ("http://a.bad.com/x", "2025-01-01", True), ("http://bad.com/ok/1?q", "2024-02-01", False),
        ("http://bad.com/okay", "2024-02-01", True), ("http://good.bad.com/", "2024-02-01", False), ("http://notbad.com/", "2024-02-01", False),
        ("https://both.org", "2024-02-01", True), (None, "2024-02-01", False), ("http://bad.com/x", None, False), ("nonsense", "2024-02-01", False),
    ]
    entries.append(("Caps.org/Ads", "2024-01-01", "block"))
    captures += [("http://caps.org/Ads/1", "2024-02-01", True), ("http://caps.org/ads/1", "2024-02-01", False)]
    rows = [*captures, captures[1]]
    found = url_lists.judge(
        spark.createDataFrame(rows, "url string, fetched_at string, place boolean"),
        spark.createDataFrame(entries, "pattern string, listed_on string, verdict string"),
    ).collect()
    assert len(found) == len(rows) and all(r.blocked == r.place for r in found)
    assert url_lists.judge(
        spark.createDataFrame(rows, "url string, fetched_at string, place boolean"),
        spark.createDataFrame([], "pattern string, listed_on string, verdict string"),
    ).filter("blocked").count() == 0


# Personal data; all values are made up


def pseudonyms_of(spark, values):
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_pseudonyms_keep_form_and_validity(spark):
    values = ["4337166598464399", "4337 1665 9846 4399", "(632) 555-4827", "+1 (632) 555-4827", "123-45-6789", "17.252.227.210",
              "1985-02-28", "02/28/1985", "jo.doe+5@mail.example.com"]
    found = pseudonyms_of(spark, [f"See {v}, or not." for v in values])
    new = [f.removeprefix("See ").removesuffix(", or not.") for f in found]
    shape = lambda s: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", s)))
    for old, now in zip(values, new):
        assert old != now
        assert shape(old) == shape(now) or "." in old
    assert new[1].replace(" ", "") == new[0]
    assert new[3] == "+1 " + new[2]
    assert (new[6][5:7], new[6][8:], new[6][:4]) == (new[7][:2], new[7][3:5], new[7][6:])
    digits = [int(d) for d in new[0]]
    assert sum(digits[1::2] + [d * 2 - 9 * (d > 4) for d in digits[::2]]) % 10 == 0
    assert all(0 <= int(o) < 256 for o in new[5].split("."))


def test_phones_of_all_countries_and_days_before_months(spark):
    values = ["+1 (017) 555-7713", "(017) 555-7713", "+33 1 23 45 67 89", "+33123456789", "+49 (0)30 1234567", "+34 912-345-678", "(030) 1234567",
              "25/12/1980", "31/01/1999"]
    found = pseudonyms_of(spark, [f"See {v}, or not." for v in values])
    new = [f.removeprefix("See ").removesuffix(", or not.") for f in found]
    for old, now in zip(values, new):
        assert old != now and re.sub(r"\d", "9", old) == re.sub(r"\d", "9", now)
    assert new[0] == "+1 " + new[1] and new[2].replace(" ", "") == new[3]
    assert [n[:3] for n in new[2:6]] == ["+33", "+33", "+49", "+34"]
    assert all(int(n[:2]) > 12 and 1 <= int(n[3:5]) <= 12 for n in new[7:])


def test_invalid_numbers_stay(spark):
    values = ["4337166598464398", "000-12-3456", "300.1.1.1", "2021-02-30", "12345", "a1b2-c3"]
    assert pseudonyms_of(spark, values) == values


def test_no_two_days_share_a_pseudonym(spark):
    days = spark.range(36_524).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
    got = days.select(pseudonyms.pseudonym(F.col("d"), "key").alias("p")).agg(F.countDistinct("p"), F.min("p"), F.max("p")).first()
    assert tuple(got) == (36_524, "1900-01-01", "1999-12-31")


# Fingerprints


def test_equal_samples_estimate_the_generalised_jaccard_similarity():
    rng = random.Random(3)
    errors = []
    for _ in range(60):
        a = rng.choices("abcdefgh", k=rng.randrange(5, 400))
        b = a[: rng.randrange(len(a))] + rng.choices("abcdefgh", k=200) + a[:30] * rng.randrange(3)
        x, y = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a, b))
        exact = (x & y).total() / (x | y).total()
        errors.append(fingerprints.likeness(*(fingerprints.signature(" ".join(w).encode()) for w in (a, b))) - exact)
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.17


def test_single_shingles_of_long_texts_keep_their_weight():
    shared = [f"shared{i}" for i in range(100)] * 200
    a, b = ([f"{name}{i}" for i in range(120_000)] + shared for name in "ab")
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    exact = (x & y).total() / (x | y).total()
    assert abs(fingerprints.likeness(*(fingerprints.signature(" ".join(w).encode()) for w in (a, b))) - exact) < 0.1


# Quality


def brute_repeats(words):
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


def test_text_measures():
    rng = random.Random(1)
    for _ in range(300):
        words = [w.encode() for w in rng.choices("abcdef", k=rng.randrange(60))]
        assert quality.repeated_words(words) == brute_repeats(words)
    assert quality.measure("é #a b\x0b$\n\nx y\nx y\n".encode()) == (7, 10, 2, 1, 0)


def test_bad_hosts_take_their_good_documents_along(spark):
    good, short = " ".join(PROSE[:40]), "too short"
    texts = [good] * 30 + [short] * 28 + [good] * 2 + [good, short]
    hosts = ["fine"] * 30 + ["bad"] * 30 + [None, None]
    kept = {(r["row"].source, r["row"].text == good): r.kept for r in quality.judge(documents(spark, texts, hosts)).collect()}
    assert kept == {("fine", True): True, ("bad", False): False, ("bad", True): False, (None, True): True, (None, False): False}


# Secrets; all credentials are made up


def test_weak_parts_count_only_together():
    weak = "abcDEF123ghiJKL456mnoPQR"
    assert secrets.scan(f"key {weak} alone, and user = alice".replace("user = alice", "").encode()) == []
    linked = f"é user = alice\nhost: db.example.com:5432\nkey {weak}\n\n\n{weak}"
    assert [(k, linked[s:e]) for s, k, e in secrets.scan(linked.encode())] == [
        ("identifier", "user = alice"), ("endpoint", "host: db.example.com:5432"), ("secret", weak),
    ]


def test_short_passwords_link_within_their_section():
    for gap in (" ", "\n" + "Some words between. " * 40 + "\n"):
        parts = ["user=admin", "password=hunter2", "HOST=db.example.com"]
        text = gap.join(parts)
        assert [text[s:e] for s, _, e in secrets.scan(text.encode())] == parts
    assert secrets.scan(b"user=admin\n\npassword=hunter2\n\nhost=db.example.com") == []


def test_strong_parts_by_form():
    text = 'PassWord="abcdefghijkl" token=password: aaaaaaaaaaaa AKIA0123456789ABCD 0123456789abcdef 0123456789abcde'
    assert [(k, text[s:e]) for s, k, e in secrets.scan(text.encode())] == [
        ("assign", 'PassWord="abcdefghijkl'), ("access", "AKIA0123456789ABCD"), ("hex", "0123456789abcdef"),
    ]


# The whole pipeline


def test_pipeline_ends_with_tokens(spark):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert dict(found.dtypes)["token_ids"] == "array<int>" and found.filter("decoded <> ''").count() > 0 and found.filter("size(token_ids) > 0").count() > 0
