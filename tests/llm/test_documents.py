"""Document operators against plain-Python versions on small made-up texts."""

import collections
import math
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from crashlens.llm import backoff, jaccard_join, language, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies at many distances, shared passages, odd texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(150)]
    texts = [" ".join(base)] * 5 + [" ".join(base).upper()]
    for edits in (1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 8, 12) * 3:
        own = list(base)
        for _ in range(edits):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    passage = [rng.choice(words) for _ in range(70)]
    for cut in (70, 70, 60, 51, 50, 49):
        own = [[rng.choice(words) for _ in range(rng.randrange(90))] for _ in range(2)]
        texts.append("  ".join([*own[0], *passage[:cut], *own[1]]) + "\n")
    texts += ["", None, " \t\n ", "one", "one", "One two", "one two", "é " * 3_000, "same " * 200, "same " * 120]
    rng.shuffle(texts)
    return [(i * 7 % 997, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    odd = "doc_id long, text string, key string, size int, group int"  # names that operators use inside
    return spark.createDataFrame([(i, x, "k", 1, None) for i, x in rows], odd).repartition(5)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_equal_all_pairs(documents, rows, size, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = jaccard_join.similar_groups(documents, words_per_ngram=size, percent=percent).collect()
    assert {x["doc_id"]: (x["n_ngrams"], x["group"]) for x in found} == {i: (len(sets[i]), root(i)) for i in sets}
    assert len(found) == len(rows)


def test_long_texts_that_share_one_passage_are_not_compared_word_by_word(spark, monkeypatch):
    """Made-up texts of 1,000 random words each, after a passage of 60 words in common."""
    rng = random.Random(5)
    texts = [" ".join([f"shared{i}" for i in range(60)] + [f"w{rng.randrange(10**6)}" for _ in range(1000)]) for _ in range(6)]
    described, compared = jaccard_join.described, []
    monkeypatch.setattr(jaccard_join, "described", lambda docs, pairs, *x: compared.append(pairs.count()) or described(docs, pairs, *x))
    found = jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(x["group"] for x in found) == list(range(6))
    assert compared and sum(compared) == 0


def test_repeats_equal_a_window_search(documents, rows):
    words = {i: WORD.findall(text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j : j + 50]), i)
    for row in repeats.remove_repeats(documents).collect():
        own = words[row["doc_id"]]
        gone = set()
        for j in range(len(own) - 49):
            if first[tuple(own[j : j + 50])] < row["doc_id"]:
                gone.update(range(j, j + 50))
        found = row["cleaned"]
        assert found["kept"] == " ".join(x for j, x in enumerate(own) if j not in gone)
        assert (found["n_words"], found["n_removed"]) == (len(own), len(gone))
        assert {j for a, b in found["repeats"] for j in range(a, b)} == gone
        assert row["key"] == "k"


@pytest.mark.parametrize("group_bytes", [2_000, 16_000_000])
def test_backoff_scores_equal_a_direct_count(spark, rows, monkeypatch, group_bytes):
    monkeypatch.setattr(backoff, "GROUP_BYTES", group_bytes)
    texts = [text for _, text in rows] + ["one\u00a0two\u2003one\u3000two\u0085three\u1680", "\u2028", "one two", "\x1cone \u200btwo"]
    odd = "doc_id long, text string, ngram string, n int, group int"  # names that the operator uses inside
    keys = [None if i % 9 == 0 else i // 2 for i in range(len(texts))]
    data = spark.createDataFrame([(key, x, "k", 1, None) for key, x in zip(keys, texts, strict=True)], odd).repartition(5)

    space = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    words = [re.findall(f"[^{space}]+", text or "") for text in texts]
    single = collections.Counter(x for own in words for x in own)
    pairs = collections.Counter(x for own in words for x in zip(own, own[1:], strict=False))
    expected = []
    for key, own in zip(keys, words, strict=True):
        here, pairs_here = collections.Counter(own), collections.Counter(zip(own, own[1:], strict=False))
        rest = sum(single.values()) - len(own)
        score = 0.0
        for i, word in enumerate(own):
            pair = (own[i - 1], word) if i else None
            share = max(single[word] - here[word], 1) / rest
            if i and pairs[pair] > pairs_here[pair]:
                share = (pairs[pair] - pairs_here[pair]) / (single[pair[0]] - here[pair[0]])
            elif i:
                share *= 0.4
            score += math.log(share)
        expected.append((str(key), len(own), score / len(own) if own else None))

    def order(row):
        return row[0], row[1], row[2] or 0.0

    found = sorted(((str(x["doc_id"]), x["n_words"], x["mean_log_score"]) for x in backoff.scores(data).collect()), key=order)
    for row, want in zip(found, sorted(expected, key=order), strict=True):
        assert row == pytest.approx(want)


def test_a_document_alone_has_no_likelihood(spark):
    found = backoff.scores(spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(x) for x in found] == [(1, 2, None, None), (2, 0, None, None)]


def test_language_of_unseen_texts(spark):
    # Made-up sentences from small word lists.
    lists = {
        "en": "the of and that with have this from they which would there their about",
        "de": "der die und nicht mit sich auch über wird einer durch zwischen möchte straße",
        "fr": "les des une est dans pour que avec être même très où déjà français",
    }
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(lists[x].split(), k=12)), x) for i, x in enumerate(list(lists) * 40)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(data.filter("doc_id % 4 > 0"))
    found = language.identify(data.filter("doc_id % 4 = 0"), model).collect()
    assert sum(x["lang"] == x["lang_pred"] for x in found) >= 0.95 * len(found)
    odd = [(1, None), (2, ""), (3, "123 !? \n"), (4, "THE !! OF !! AND !! THAT")]
    odd = language.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [x["lang_pred"] for x in odd] == ["und", "und", "und", "en"]
    assert [x["score"] for x in odd[:3]] == [0, 0, 0]


def ngrams(text):
    letters = re.sub(r"[\W\d_]+", " ", text.lower())
    return [x for n in (1, 2, 3) for x in (letters[i : i + n] for i in range(len(letters) - n + 1)) if x != " "]


def test_language_equals_plain_naive_bayes(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices("abcB 7,", w, k=rng.randrange(1, 60))), x)
            for i in range(60) for x, w in (("aa", (6, 2, 2, 1, 3, 1, 1)), ("bb", (3, 5, 3, 1, 3, 1, 1)), ("cc", (3, 3, 5, 1, 2, 1, 1)))]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    counts = {x: collections.Counter(g for _, text, own in rows if own == x for g in ngrams(text)) for x in ("aa", "bb", "cc")}
    for row in language.identify(data, language.fit(data)).collect():
        logs = {
            x: sum(math.log((c[g] + language.SMOOTHING) / (c.total() + language.SMOOTHING * language.COLUMNS)) for g in ngrams(row["text"]))
            for x, c in counts.items()
        }
        best = max(logs, key=logs.get)
        if ngrams(row["text"]):
            assert row["lang_pred"] == best
            assert row["score"] == pytest.approx(1 / sum(math.exp(x - logs[best]) for x in logs.values()))
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_most_frequent_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES", 2)
    rows = [(i, "some words", x) for i, x in enumerate(["b", "b", "c", "a", "c", "typo"])]
    assert language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == ["b", "c"]


def test_language_without_labels(spark):
    data = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.identify(data, language.fit(data)).first()["lang_pred"] == "und"


def test_a_filter_on_the_language_does_not_predict_it_twice(spark):
    model = language.Model(["de", "en"], np.zeros((language.COLUMNS, 2)))
    data = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = language.identify(data, model).filter("lang_pred <> 'und' and score >= 0.5")
    assert [x["doc_id"] for x in found.collect()] == [1]
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert backoff.scores(empty).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "ka lo mi nu re so ta vu".split() for b in "ber dal fin gor hes".split()]
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(30)]
    rows = [(i, x, "xx", "s", len(x)) for i, x in enumerate(clean)]
    rows += [(100, clean[0], "xx", "s", 0), (101, "12 34", None, "s", 5), (102, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    assert {x["doc_id"]: x["text"] for x in docs.collect()} == dict(enumerate(clean))


def test_pipeline_keeps_unlabelled_documents_and_one_of_repeated_rows(spark):
    rng = random.Random(9)
    texts = [" ".join(f"{rng.choice('klmnrst')}a{rng.choice('bdfg')}o{rng.choice('xyz')}" for _ in range(80)) for _ in range(12)]
    rows = [(i, x, None, "s", len(x)) for i, x in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:5], rows[0], (50, "12 34", None, "s", 5)], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert sorted((x["doc_id"], x["text"]) for x in docs.collect()) == list(enumerate(texts))
