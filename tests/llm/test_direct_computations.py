"""Corpus operators on random rows, each compared with a plain computation over all of them.

Credentials, numbers, addresses and sites are made up for the test.
"""

from __future__ import annotations

import hashlib
import html
import math
import random
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from touchline.llm import html_text, line_chunks, mixing, pseudonyms, secrets, url_lists


def test_strong_secrets_are_those_of_the_plain_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "AKIA", '"', "'", " ", ":", "=", "=", "\n", "é", "😀", "-", "/", ".", "K", "ſecret",
             "0123456789abcdef", "deadbeef", "ABCDEF123456", "hunter2", "A1B2C3D4E5F6G7", "user: ann", "host=db.local", "\n\n"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(1500))]
    rows = [(i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {"assign": assign, "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 12, "access": 18, "hex": 16}
    for row in secrets.secret_report(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        found = [(m.start(), k, m.end()) for k, name in enumerate(kinds) for m in re.finditer(kinds[name], text) if len(m[1]) >= least[name]]
        written = [f"{list(kinds)[k]}:{s}:{e}" for s, k, e in sorted(found)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == i for _, k, _ in found) for i in range(3)]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row.spans.split(","))  # linked parts are added, none is taken away


def test_captures_are_judged_by_the_entries_in_force(spark):
    rng = random.Random(2)
    hosts = ["a.com", "b.a.com", "c.b.a.com", "d.org", "xa.com"]
    days = [date(2024, 1, 1) + timedelta(rng.randrange(200)) for _ in range(60)]
    entries = [(rng.choice(hosts) + rng.choice(["", "", "/x", "/x/Y"]), rng.choice(days), rng.choice(["block", "allow", None])) for _ in range(120)]
    captures = [(i, rng.choice(hosts), rng.choice(["", "/", "/x", "/x/Y/1", "/xx", "/x?y=/Y"]), rng.choice(days + [None])) for i in range(600)]

    def blocked(host: str, path: str, day: date | None) -> bool:
        folders = [p for p in path.split("?")[0].split("/") if p]
        labels = host.split(".")
        matching = [".".join(labels[i:]) for i in range(len(labels))] + ["/".join([host, *folders[: i + 1]]) for i in range(len(folders))]
        for pattern in sorted(matching, key=len, reverse=True):
            known = [(d, ("block", "allow", None).index(v)) for p, d, v in entries if p == pattern and day and d <= day]
            if known:
                newest = max(d for d, _ in known)
                verdict = min(v for d, v in known if d == newest)
                if verdict < 2:
                    return verdict == 0
        return False

    found = url_lists.judge(
        spark.createDataFrame([(i, f"https://{h}{p}", d) for i, h, p, d in captures], "i int, url string, fetched_at date"),
        spark.createDataFrame(entries, "pattern string, listed_on date, verdict string"),
    )
    assert {r.i: r.blocked for r in found.collect()} == {i: blocked(h, p, d) for i, h, p, d in captures}


def test_copies_follow_the_inverted_distribution(spark):
    sizes = {"a": 700, "b": 40, None: 9}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (None, "b")], "doc_id long, source string")
    sizes["b"] += 1
    drawn = docs.select("doc_id", "source", mixing.unit_hash(mixing.SEED, F.col("doc_id"), F.col("source")).alias("u")).collect()
    weights = {s: n**mixing.TEMPER for s, n in sizes.items()}
    wanted = {}
    for doc_id, source, u in drawn:
        mean = weights[source] / sum(weights.values()) * len(drawn) / sizes[source]
        n, term = 0, math.exp(-mean)
        below = term
        while below <= u:
            n += 1
            term *= mean / n
            below += term
        if n:
            wanted[doc_id, source] = n
    found = mixing.mix(docs).groupBy("doc_id", "source").count().collect()
    assert {(r.doc_id, r.source): r["count"] for r in found} == wanted


def test_every_repeated_run_of_fifty_words_goes_and_nothing_new(spark):
    rng = random.Random(3)
    shared = [" ".join(f"s{i}.{k}" for k in range(rng.choice([3, 9, 20, 60]))) for i in range(40)]
    texts = []
    for d in range(40):
        lines = []
        for part in range(rng.randrange(1, 5)):
            start = rng.randrange(40)
            lines += shared[start : start + rng.randrange(12)]
            lines += [rng.choice([f"Own line {d}.{part}.{j}.", ""]) for j in range(rng.randrange(4))]
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in line_chunks.drop_shared_chunks(docs).collect()}
    earlier: set[tuple[str, ...]] = set()
    seen: set[str] = set()
    for d, text in enumerate(texts):
        lines = [x for x in text.split("\n") if x]
        runs = [tuple(lines[i:j]) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)]
        repeated = {x for run in runs if run in earlier and sum(len(x.split()) for x in run) >= 50 for x in run}
        once = {x for x in repeated if lines.count(x) == 1}
        assert once.isdisjoint(found[d])
        assert [x for x in found[d] if x and x not in seen and lines.count(x) == 1] == [x for x in lines if x not in seen and lines.count(x) == 1]
        earlier.update(runs)
        seen.update(lines)


def test_values_stay_linked_across_documents(spark):
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    makers = [
        lambda: f"({rng.randrange(200, 999)}) 555-{digits(4)}",
        lambda: f"{rng.randrange(1900, 2030)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}",
        lambda: f"{rng.randrange(100, 600)}-{rng.randrange(10, 99)}-{rng.randrange(1000, 9999)}",
        lambda: f"{rng.choice(['ann', 'bo', 'cy'])}{digits(3)}@example.com",
    ]
    values = list(dict.fromkeys(make() for make in makers for _ in range(60)))
    picks = [rng.choices(values, k=3) for _ in range(400)]
    docs = spark.createDataFrame([(i, "Call " + " ; or ".join(p) + " ; soon.") for i, p in enumerate(picks)], "doc_id long, text string")
    names: dict[str, set[str]] = {}
    for r in pseudonyms.pseudonymize(docs, "key").collect():
        assert r.text.startswith("Call ") and r.text.endswith(" ; soon.")
        for old, new in zip(picks[r.doc_id], r.text[5:-8].split(" ; or "), strict=True):
            names.setdefault(old, set()).add(new)
    assert all(len(n) == 1 for n in names.values())
    assert len({min(n) for n in names.values()}) == len(names)


def test_articles_between_random_surroundings():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgéü&<", k=rng.randrange(2, 9)))
    around = ["<nav><a href='/'>Home</a> <a href='/b'>News</a></nav>", "<aside><p>Read more of this</p></aside>", "<form>Search <input></form>",
              "<div class='cookie-notice'>We use cookies.</div>", "<script>if (a < b) { c = '</p>' }</script>", "<footer>Imprint</footer>",
              "<div class='ad-banner'><a>Buy now</a></div>", "<section id='comments'><p>I agree with that</p></section>"]
    for _ in range(200):
        blocks = [" ".join(word() for _ in range(rng.choice([3, 20, 60]))) for _ in range(rng.randrange(3, 12))] + [" ".join(word() for _ in range(80))]
        body = "".join(f"<{t}>{html.escape(b).replace(' ', rng.choice([' ', chr(10), '  ']))}</{t}>" for b in blocks for t in [rng.choice(["p", "h2", "blockquote", "pre"])])
        tag = rng.choice(["article", "main", "div"])
        before, after = (rng.sample(around, rng.randrange(len(around))) for _ in range(2))
        page = f"<html><head><title>T</title></head><body>{''.join(before)}<{tag} class='post'>{body}</{tag}>{''.join(after)}</body></html>"
        assert html_text.main_text(page) == " ".join(blocks)
