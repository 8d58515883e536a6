"""URL rules, vector codes and word collocations against plain versions."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import collocations, queries, url_rules, vector_codes
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duckdb_over


def test_url_verdicts_match_sql(spark):
    folder = data_dir("sf0.001")
    assert assert_matches_sql(queries.url_verdicts(spark, folder), duckdb_over(folder), queries.URL_VERDICTS_SQL) > 0


# Made-up URLs; the second part is the rule expected below.
URLS = [
    ("http://a.b.com/x/y?q=/z", "b.com/x/"),
    ("HTTP://B.COM/x/", "b.com/x/"),
    ("http://b.com/X/", "com"),
    ("http://ab.com/x/", "com"),
    ("http://b.com?x=http://c.org/", "com"),
    ("http://c.org#/", None),
    ("http://c.org/ü/ÜBER", "c.org/ü"),
    ("no address", None),
    ("http://", None),
    ("", None),
    (None, None),
    ("http://" + "a." * 20_000 + "com/" + "x" * 50_000, "com"),
    ("http://x.c.org/\nline", "c.org/\n"),
]
LISTED = [
    ("B.com", "/x/", "allow"),
    ("com", None, "block"),
    ("com", "", "allow"),
    ("c.org", "/ü", "allow"),
    ("c.org", "/\n", "block"),
    (None, "/", "block"),
    ("", "/", "block"),
    ("d.org", "/", None),
]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(x, rule, "old", i) for i, (x, rule) in enumerate(URLS * 2)], "url string, want string, rule string, entry int")
    listed = spark.createDataFrame(LISTED, "host string, path string, verdict string")
    found = url_rules.judge(pages, listed, unlisted="?").collect()
    verdicts = {"b.com/x/": "allow", "com": "block", "c.org/ü": "allow", "c.org/\n": "block", None: "?"}
    assert sorted(x["entry"] for x in found) == list(range(2 * len(URLS)))
    assert [(x["rule"], x["verdict"]) for x in found] == [(x["want"], verdicts[x["want"]]) for x in found]
    assert {x["verdict"] for x in url_rules.judge(pages, listed.limit(0)).collect()} == {"allow"}
    assert url_rules.judge(pages.limit(0), listed).count() == 0


def test_full_filter_changes_no_verdict(spark, monkeypatch):
    listed = spark.range(3000).select(F.concat(F.lit("h"), "id").alias("host"), F.lit("/").alias("path"), F.lit("block").alias("verdict"))
    pages = spark.range(6000).select(F.concat(F.lit("http://h"), "id", F.lit("/x")).alias("url"), "id")
    hits = listed.select(F.concat("host", "path").alias("entry"))
    others = spark.range(5000).select(F.concat(F.lit("other"), "id").alias("entry"))
    passed = url_rules.possible_hits(hits.union(others), url_rules.blocked_filter(hits, 94), 94)
    assert 3000 <= passed.count() < 3100
    monkeypatch.setattr(url_rules, "MAX_BLOCKS", 1)
    found = url_rules.judge(pages, listed)
    assert found.filter("verdict = 'block'").agg(F.count("*"), F.max("id")).first() == (3000, 2999)


def plain_codes(vectors, parts, entries, rounds, scale):
    scaled = np.array([[int(np.floor(scale * x)) for x in v] for v in vectors], object)
    size = scaled.shape[1] // parts
    codes, errors, codebooks = [], 0, []
    for part in range(parts):
        points = scaled[:, part * size : (part + 1) * size]
        book = points[:entries].copy()
        for step in range(rounds + 1):
            distances = ((points[:, None, :] - book[None]) ** 2).sum(axis=2)
            at = distances.argmin(axis=1)
            if step < rounds:
                for i in set(at.tolist()):
                    own = points[at == i]
                    book[i] = own.sum(axis=0) // len(own)
        codes.append(at)
        errors = errors + distances[np.arange(len(points)), at]
        codebooks.append(book)
    return codes, errors, codebooks


@pytest.mark.parametrize("spread", [0.02, 40.0])
def test_codes_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 12))
    vectors = centres[rng.integers(0, 30, 1500)] + spread * rng.normal(size=(1500, 12))
    vectors[300:800] = vectors[300]  # one vector holds a third of the table
    rows = [(i * 3, x.tolist(), "k", 1) for i, x in enumerate(vectors)]
    odd = [(None, None, "k", 1), (-1, [], "k", 1), (-2, [None] * 12, "k", 1), (-3, [float("nan")] * 12, "k", 1)]
    odd += [(-4, [float("inf")] * 12, "k", 1), (-5, [1e30] * 12, "k", 1), (-6, [1.0] * 8, "k", 1)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string, part int").repartition(5)
    found = vector_codes.compress(data, parts=3, entries=20, rounds=3, scale=100)
    codes, errors, codebooks = plain_codes(vectors, 3, 20, 3, 100)
    assert [x.tolist() for x in found.codebooks] == [x.tolist() for x in codebooks]
    assert found.rows.columns == ["vec_id", "part", "code", "error"]
    want = {i * 3: ("".join(f"{own[i]:02x}" for own in codes), errors[i]) for i in range(len(vectors))}
    assert {x["vec_id"]: (x["code"], x["error"]) for x in found.rows.collect()} == want


def test_codes_of_few_repeated_and_no_vectors(spark):
    data = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found = vector_codes.compress(data, parts=2)
    assert sorted((str(x["vec_id"]), x["code"], x["error"]) for x in found.rows.collect()) == [("1", "0000", 0)] * 2 + [("None", "0202", 0)]
    assert vector_codes.compress(data.limit(0)).rows.count() == 0


def test_curve_visits_neighbours():
    grid = np.array([(x, y) for x in range(32) for y in range(32)])
    high = (1 << 31) - 1  # each component gets 31 bits
    places = vector_codes.hilbert_places(grid * (high // 31), 0, high)
    path = grid[np.argsort(places)]
    assert len(set(places.tolist())) == len(grid)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).mean() > 0.9


def plain_collocations(rows, min_count, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in sorted(counts.items()):
        kept = {x: a for x, a in found.items() if a >= min_count}
        scored = []
        for x, a in kept.items():
            inside = [b for y, b in kept.items() if len(y) > len(x) and any(y[i : i + len(x)] == x for i in range(len(y)))]
            if len(x) > 1 and all(100 * b < 80 * a for b in inside):
                score, k = min((2_000_000 * a // (found[x[:k]] + found[x[k:]]), k) for k in range(1, len(x)))
                scored.append((-score, -a, " ".join(x).encode(), found[x[:k]], found[x[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("top", [25, 2000])
def test_collocations_equal_plain_counts(spark, top):
    rng = random.Random(8)
    words = ["a", "B", "ü", "Ü", "no.", "x\ty", "of the", "in the end", "end", "e,f", "\U0001f600", "￿"] + [f"w{i}" for i in range(40)]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, range(52, 0, -1), k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " ,\n"), (None, "same same " * 3000), ("fr", "once only"), ("en", "in the end, of")] * 2
    data = spark.createDataFrame([(*x, "k", 1) for x in rows], "lang string, text string, word string, n int").repartition(5)
    found = collocations.collocations(data, min_count=5, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows, 5, top))
    assert collocations.collocations(data.limit(0)).count() == 0
