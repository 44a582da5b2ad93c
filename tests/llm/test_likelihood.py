"""The mixed model against a plain recursion over all contexts, and its use on unseen documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import likelihood, tables
from shelfline.llm.likelihood import DEPTH, END, byte_strings, mixtures, score_likelihood

# Made-up words and texts.
WORDS = ["alpha", "beta", "gamma", "Delta", "naïve", "日本", "of", "the", "a"]


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(1, 60))) for _ in range(n)] + ["", None, " \n", "the " * 3000]


def contexts(text):
    letters = [END] * DEPTH + list((text or "").encode().lower()) + [END]
    return [(letters[i - 1 : i - DEPTH - 1 if i > DEPTH else None : -1], letters[i]) for i in range(DEPTH, len(letters))]


def test_byte_strings_hold_each_byte_after_its_context():
    texts = ["ab", "", "xyzxyz", ""]
    codes, sizes = byte_strings([t.encode() for t in texts])
    expected = [int.from_bytes(bytes([*c, b])) for t in texts for c, b in contexts(t)]
    assert codes.tolist() == expected and sizes.tolist() == [3, 1, 7, 1]


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def plain_model(training):
    """Log10 probability of a byte after a context, from counts of every context in a dictionary."""
    counts, below = Counter(), {}
    for text in training:
        for context, byte in contexts(text):
            for bit in range(8):
                node = 1 << bit | byte >> (8 - bit)
                for d in range(DEPTH + 1):
                    key = (tuple(context[:d]), node)
                    counts[key, byte >> (7 - bit) & 1] += 1
                    if d:
                        below.setdefault((key[0][:-1], node), set()).add(key)

    def total(key):
        own = log_kt(counts[key, 0], counts[key, 1])
        return own if len(key[0]) == DEPTH else np.logaddexp(own, sum(map(whole, below[key]))) - math.log(2)

    known = {}

    def whole(key):
        if key not in known:
            known[key] = total(key)
        return known[key]

    def one(context, node):
        sure, left, last = 0.0, 1.0, 0.5
        for d in range(DEPTH + 1):
            key = (tuple(context[:d]), node)
            zeros, ones = counts[key, 0], counts[key, 1]
            if zeros + ones == 0:
                break
            last = (ones + 0.5) / (zeros + ones + 1)
            weight = 1.0 if d == DEPTH else math.exp(log_kt(zeros, ones) - math.log(2) - whole(key))
            sure, left = sure + left * weight * last, left * (1 - weight)
        return sure + left * last

    def likelihood(context, byte):
        p = [one(context, 1 << bit | byte >> (8 - bit)) for bit in range(8)]
        return sum(math.log10(x if byte >> (7 - bit) & 1 else 1 - x) for bit, x in enumerate(p))

    return likelihood


@pytest.fixture(scope="module")
def scored(spark):
    texts = made_up_texts(60)
    docs = spark.createDataFrame([(i, t, i % 4 != 1, 1.0) for i, t in enumerate(texts)] + [(3, texts[5], True, 1.0)], "doc_id long, text string, use boolean, score double")
    return texts, score_likelihood(docs, F.col("use")).collect()


def test_scores_equal_a_plain_recursion(scored):
    texts, rows = scored
    assert len(rows) == len(texts) + 1
    likelihood = plain_model([t for i, t in enumerate(texts) if i % 4 != 1] + [texts[5]])
    for row in rows:
        text = texts[row["doc_id"]]
        if row["doc_id"] != 3 and len(text or "") < 3000:
            assert row["score"] == pytest.approx(sum(likelihood(*c) for c in contexts(text)), rel=1e-6)


def test_word_scores_equal_counting(scored):
    texts, rows = scored
    training = [t for i, t in enumerate(texts) if i % 4 != 1] + [texts[5]]
    counts = Counter(w for t in training for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for row in rows:
        if row["doc_id"] != 3:
            words = [*(texts[row["doc_id"]] or "").encode().lower().split(), None]
            assert row["held_out"] == (row["doc_id"] % 4 == 1)
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
            assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))


def test_probabilities_of_all_next_bytes_sum_to_one(spark):
    codes, n = np.unique(byte_strings([b"abracadabra", b"banana"])[0], return_counts=True)
    counts = dict(zip(codes.tolist(), n.tolist()))
    for context in (b"arbac", b"zzzzz"):
        start = int.from_bytes(context) << 8
        asked = counts | {start + byte: counts.get(start + byte, 0) for byte in range(256)}
        rows = mixtures(spark.createDataFrame(list(asked.items()), "code long, n long")).where(F.col("code").between(start, start + 255)).collect()
        assert len(rows) == 256 and sum(10 ** r["log10_p"] for r in rows) == pytest.approx(1)


def test_without_training_or_documents(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in score_likelihood(docs, F.lit(False)).collect()}
    assert rows[1]["score"] == pytest.approx(-24 * math.log10(2)) and rows[None]["score"] == pytest.approx(-8 * math.log10(2))
    assert rows[1]["base_score"] == 0 and rows[1]["n_known"] == 0
    assert score_likelihood(docs.limit(0), F.lit(True)).count() == 0


def test_tables_that_grow_with_the_corpus_are_not_gathered_on_the_driver(spark, monkeypatch):
    plans, store = [], tables.stored

    def stored(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, job)

    monkeypatch.setattr(likelihood, "stored", stored)
    monkeypatch.setattr(tables, "stored", stored)
    docs = spark.createDataFrame(list(enumerate(made_up_texts(20))), "doc_id long, text string")
    assert score_likelihood(docs, F.col("doc_id") % 3 != 0).count() == docs.count()
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)


def test_strings_are_dealt_before_they_are_split_into_bits(spark, monkeypatch):
    """Each string has eight bits, so splitting it first would send eight times as many rows to other tasks."""
    plans, store = [], tables.stored

    def stored(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, job)

    monkeypatch.setattr(likelihood, "stored", stored)
    monkeypatch.setattr(tables, "stored", stored)
    assert mixtures(spark.createDataFrame([(code, 1) for code in range(50)], "code long, n long")).count() == 50
    split = [plan for plan in plans if "Generate" in plan]
    assert len(split) == 1 and "Exchange" not in split[0][: split[0].index("Generate")]
