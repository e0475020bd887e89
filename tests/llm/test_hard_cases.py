"""Hard inputs of the corpus operators: omitted tags, odd addresses, prose that looks like secrets.

Names, addresses and credentials here are made up for the test.
"""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import html_text, pseudonyms, secrets, simhash, url_lists

PROSE = "The river rises in the hills and reaches the sea after many slow turns through the plain. " * 3


@pytest.mark.parametrize(
    "hidden",
    [
        '<p style="display:none">hidden<p>',
        "<ul><li hidden>hidden<li>Shown</ul><p>",
        "<dl><dt hidden>hidden<dd>Shown</dl><p>",
        "<table><tr hidden><td>hidden<tr><td>Shown</table><p>",
    ],
)
def test_an_omitted_end_tag_hides_one_element_only(hidden):
    found = html_text.main_text(f"<body><article><p>{PROSE}</p>{hidden}{PROSE}</article></body>")
    assert found.count("river rises") == 6 and "hidden" not in found
    assert ("Shown" in found) == ("Shown" in hidden)


def test_nested_lists_stay_whole():
    page = f"<article><p>{PROSE}<ul><li>One<ul><li>Two<li>Three</ul><li>Four</ul><p>{PROSE}</article>"
    assert " One Two Three Four " in html_text.main_text(page)


@pytest.mark.parametrize("tag", ["div", "section"])
def test_comments_longer_than_the_article_are_left_out(tag):
    comments = "".join(f"<div class='comment-body'><p>I disagree, and so do all my friends. {i} {PROSE * 3}</p></div>" for i in range(20))
    page = f"<body><div class='post'><p>Short news. {PROSE}</p></div><{tag} id='comments'>{comments}</{tag}></body>"
    found = html_text.main_text(page)
    assert "Short news." in found and "disagree" not in found


def pseudonyms_of(spark, values, key="k"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    return [r.text for r in pseudonyms.pseudonymize(rows, key).orderBy("i").collect()]


def test_very_long_runs_come_back(spark):
    runs = ["a@" + "b." * 50_000, "1 " * 50_000, "+1" + " 2" * 50_000, "1." * 50_000, "(1) " * 50_000, "a" * 50_000 + "@b.com", "1-" * 50_000]
    found = pseudonyms_of(spark, runs)
    assert [len(f) for f in found] == [len(r) for r in runs]
    assert found[0] == runs[0]


def test_equal_dates_keep_their_link_in_every_form(spark):
    days = [f"{y}-{m:02}-{d:02}" for y in (1899, 1900, 1980, 2024) for m in (1, 2, 12) for d in (1, 12, 13, 28)]
    split = [d.split("-") for d in days]
    dotted = [f"{d}.{m}.{y}" for y, m, d in split]
    slashed = [f"{d}/{m}/{y}" if int(d) > 12 else f"{m}/{d}/{y}" for y, m, d in split]
    found = pseudonyms_of(spark, [*days, *dotted, *slashed])
    iso, dots, slashes = (found[i * len(days) : (i + 1) * len(days)] for i in range(3))
    assert [f"{d[6:]}-{d[3:5]}-{d[:2]}" for d in dots] == iso
    read = [s.split("/") for s in slashes]
    assert [f"{y}-{b}-{a}" if int(a) > 12 else f"{y}-{a}-{b}" for a, b, y in read] == iso
    assert len(set(iso)) == len(days) and sum(a == b for a, b in zip(iso, days)) < 3


def test_days_are_permuted_within_a_century(spark):
    days = spark.range(36_525).select(F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.pseudonymize(days, "k").distinct().union(days).distinct().count() == 36_525


def test_listed_www_hosts_and_clashing_columns(spark):
    pages = [("http://www.bad.com/a", "2024-05-01"), ("https://bad.com", "2024-05-01"), ("http://www.good.com", "2024-05-01"), (None, None)]
    captures = spark.createDataFrame([(u, d, "mine", 7) for u, d in pages], "url string, fetched_at string, blocked string, place int")
    entries = spark.createDataFrame([("www.Bad.com", "2024-01-01", "block")], "pattern string, listed_on string, verdict string")
    found = url_lists.judge(captures, entries)
    assert found.columns == ["url", "fetched_at", "place", "listed_as", "blocked"]
    assert {r.url: r.blocked for r in found.collect()} == {pages[0][0]: True, pages[1][0]: True, pages[2][0]: False, None: False}
    assert url_lists.judge(captures.limit(0), entries).count() == 0
    assert url_lists.judge(captures, entries.limit(0)).filter("blocked").count() == 0


@pytest.mark.parametrize(
    "prose",
    [
        "The user: Anna says hello. Her secret: chocolate. See https://example.org",
        "New users: everyone can log in.\nThe password: a short history.\nRead more at https://example.org/login",
        "Superuser: Anna\nTopsecret: yes",
    ],
)
def test_sentences_are_no_credentials(prose):
    assert secrets.scan(prose.encode()) == []


@pytest.mark.parametrize(
    "text",
    ["user=admin password=hunter2 host=db.example.com", "user: admin\npassword: hunter\nhost: db.example.com", '{"user": "ann", "password": "pw", "host": "db.local"}', "db_user: ann, db_password: pw, server: db.local"],
)
def test_credentials_in_parts_are_linked(text):
    assert [kind for _, kind, _ in secrets.scan(text.encode())] == ["identifier", "secret", "endpoint"]


def test_a_large_group_of_patterns_stays_small_in_memory():
    rng = np.random.default_rng(1)
    bits = np.unique(rng.integers(0, 1 << 40, 50_000))
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    tracemalloc.start()
    simhash.near_links(bits[np.argsort(rank)], np.array([0]), 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500_000_000
