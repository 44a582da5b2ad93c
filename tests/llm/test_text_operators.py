"""Each operator against a plain version of itself, on small made-up rows with odd cases."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfline.llm import contamination, embedding_links, licenses, mixing, quality, repeated_bytes, shared_lines, similarity, toxicity, url_rules
from shelfline.llm.grams import distinct_grams
from shelfline.llm.suffixes import suffix_array
from shelfline.llm.tables import stored, stores_result
from shelfline.llm.words import split_words

SCHEMA = "doc_id long, text string, source string, copies string"


def sentence(rng, n, words=4000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, a shared passage, repeats, and odd ones."""
    rng = random.Random(1)
    passage, base = sentence(rng, 90), sentence(rng, 120).split()
    rows = [None, "", " \n ", "one two", "One  TWO", "é" * 500, "na " * 400, sentence(rng, 3000)]
    for i in range(30):
        copy = list(base)
        copy[rng.randrange(120)] = f"new{i}"
        rows.append(" ".join(copy))
    rows += [f"{sentence(rng, 60)}\n{passage}\n{sentence(rng, 40)}" for _ in range(10)]
    return rows + [rows[7], rows[20]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_only_tables_stored_on_the_way_are_deleted(spark):
    kept = stored(spark.range(10), "kept")
    inner = []

    @stores_result
    def doubled(rows):
        inner.append(stored(rows.repartition(3).selectExpr("id * 2 as id"), "inner"))
        return inner[0].where("id > 4")

    result = doubled(kept)
    assert sorted(r["id"] for r in result.collect()) == [6, 8, 10, 12, 14, 16, 18]
    assert kept.count() == 10
    with pytest.raises(Exception, match="(?i)does not exist|not.found"):
        inner[0].collect()


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(2)
    for _ in range(100):
        text = [rng.randrange(1, 4) for _ in range(rng.randrange(1, 40))] * rng.choice([1, 3]) + [0]
        assert suffix_array(np.array(text), 4, 400).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def compare_with_counting_all_strings(docs, texts):
    length = 400
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    for row in repeated_bytes.remove_repeats(docs).collect():
        text = data[row["doc_id"]]
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                covered[i : i + length] = True
        assert bytes(row["kept"]) == bytes(b for b, c in zip(text, covered) if not c)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), covered.sum())
        assert row["n_spans"] == (np.diff(np.append(0, covered.astype(int))) == 1).sum()


def test_repeated_bytes_match_counting_all_strings(docs, texts, empty):
    compare_with_counting_all_strings(docs, texts)
    assert repeated_bytes.remove_repeats(empty).count() == 0


def test_frequent_anchors_are_split_into_bounded_shards(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 40_000)
    rng = random.Random(21)
    footer, longer = sentence(rng, 50)[:230], sentence(rng, 150)[:600]
    texts = [f"{sentence(rng, 120)} {footer} {sentence(rng, 120)}" for _ in range(150)]
    texts += [f"{sentence(rng, 20)} {longer} {sentence(rng, 20)}" for _ in range(120)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = frame.selectExpr("doc_id as doc", "text")
    runs = repeated_bytes.runs_to_compare(docs, 400).where("seed is not null")
    shards = repeated_bytes.texts_of_runs(docs, runs, 400).groupBy("seed").agg({"text": "count"}).toDF("seed", "n")
    assert runs.groupBy("seed").count().agg({"count": "max"}).first()[0] > 50 >= shards.agg({"n": "max"}).first()[0]
    compare_with_counting_all_strings(frame, texts)


def test_similar_groups_match_comparing_all_pairs(docs, texts, empty):
    sets = [set(distinct_grams(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = sorted(tuple(r) for r in similarity.group_similar(docs).collect())
    assert got == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]
    assert similarity.group_similar(empty).count() == 0


def test_contamination_matches_sliding_windows(spark, docs, texts, empty):
    words = texts[-5].split()
    items = [(1, " ".join(words[62:90])), (2, "one two"), (3, None), (4, "!"), (None, "one TWO"), (5, sentence(random.Random(9), 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in contamination.find_contamination(docs, benchmark).collect():
        own, hit, found = split_words(texts[row["doc_id"]]), set(), set()
        for item, text in items:
            item_words = split_words(text)
            size = min(10, len(item_words))
            windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
            places = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit.update(k for i in places for k in range(i, i + size))
            found |= {str(item)} if places and item is not None else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(own), len(hit), len(found), digest, bool(hit))
    assert contamination.find_contamination(empty, benchmark).count() == 0


def test_line_dedup_keeps_the_first_passage(docs, texts, empty):
    rows = {r["doc_id"]: r for r in shared_lines.delete_repeated_lines(docs).collect()}
    passage = texts[38].split("\n")[1]
    assert [i for i, r in rows.items() if passage in (r["text"] or "")] == [38]
    assert rows[39]["text"] == "\n".join(texts[39].split("\n")[::2])
    assert rows[0]["text"] is None and rows[4]["text"] == texts[4] and rows[len(texts) - 1]["text"] == ""
    assert shared_lines.delete_repeated_lines(empty).count() == 0


def without_repeated_lines(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shared_lines.delete_repeated_lines(frame).orderBy("doc_id").collect()
    assert all(r["n_lines"] - r["n_removed"] == len(r["text"].split("\n")) or not r["text"] for r in rows)
    return [r["text"] for r in rows]


def test_line_dedup_finds_passages_of_short_lines(spark):
    rng = random.Random(11)
    verse, spaced = [sentence(rng, 4) for _ in range(20)], [sentence(rng, 8) for _ in range(4)]
    blocks = [sentence(rng, 6) for _ in range(4)]
    texts = ["\n".join(verse), "\n\n".join(spaced), "\n".join(blocks)]
    later = ["\n".join(["mine", *verse, "own"]), "\n\n".join(spaced), "\n".join(blocks[2:] + blocks[:2]), "\n".join(["a", *verse[:2], "b"])]
    assert without_repeated_lines(spark, texts + later) == [*texts, "mine\nown", "", "", later[3]]


def test_line_dedup_deletes_every_later_copy(spark):
    rng = random.Random(12)
    long, a, b, often = sentence(rng, 13), sentence(rng, 4), sentence(rng, 4), sentence(rng, 3)
    texts = [f"{long}\n{often}\nx\n{a}\n{often}\n{b}", f"{long}\ny\n{long}\nz\n\n{a}\n{often}\n{b}\n", f"{long}2\n{long}2"]
    assert without_repeated_lines(spark, texts) == [texts[0], "y\nz\n", texts[2]]


def test_line_dedup_matches_comparing_all_blocks(spark):
    rng = random.Random(13)
    pool = [sentence(rng, n) for n in (1, 2, 3, 4, 5, 6, 9, 12)]
    docs = [[rng.choice(pool) for _ in range(rng.randrange(1, 14))] for _ in range(25)]
    expected = []
    for i, lines in enumerate(docs):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                block = lines[a:b]
                if len(" ".join(block).split()) >= 10 and any(block == x[k : k + b - a] for x in docs[:i] for k in range(len(x))):
                    gone.update(range(a, b))
        expected.append("\n".join(x for k, x in enumerate(lines) if k not in gone))
    assert without_repeated_lines(spark, ["\n".join(x) for x in docs]) == expected


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.2).tolist() for i in range(200)] + [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    vectors += [vectors[0], vectors[0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    x = np.array([v if v and v[0] and v[0] == v[0] else [0.0] * 16 for v in vectors], np.float32).astype(float)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)
    links = x @ x.T >= 0.9
    np.fill_diagonal(links, False)
    group = np.arange(len(x))
    for _ in x:
        group = np.array([min([group[i], *group[links[i]]]) for i in range(len(x))])
    got = sorted(tuple(r) for r in embedding_links.link_embeddings(frame).collect())
    assert got == [(i, int(links[i].sum()), int(g), i == g) for i, g in enumerate(group)]
    assert embedding_links.link_embeddings(frame.limit(0)).count() == 0


def test_license_notices_exact_and_near(spark):
    rows = ["Under the MIT License. x under the mit license", "under the mti license", "CC-BY-NC 4.0", None, "", "permit licenses"]
    found = licenses.find_notices(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    places = {r["doc_id"]: [(x["label"], x["base"], x["first_word"], x["end_word"]) for x in r["found"]] for r in found}
    assert sorted(places[0]) == [("mit", True, 0, 4), ("mit", True, 5, 9)]
    assert places[1] == [("mit", False, 0, 4)] and places[2] == [("cc-by-nc", True, 0, 3)]
    assert places[3] == places[4] == places[5] == []


def test_longest_url_rule_wins(spark):
    urls = {"http://a.Example.org/es/1": "block", "http://x.org": "allow", "http://example.org/en/17": "block", "http://example.org/en/7": "allow",
            "https://b.com/de/": "block", "b.com/de/": "allow", None: "allow", "http://notexample.com/fr/": "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == list(urls.values())
    assert got[0]["host"] == "a.example.org" and got[0]["rule"] == "example.org/es/" and got[1]["rule"] is None and got[5]["host"] == ""


def test_mix_reaches_target_shares(spark, empty):
    rows = spark.range(20000).selectExpr("id as doc_id", "'t' as text", "if(id < 18000, 'big', 'small') as source")
    mixed = {r["source"]: r["count"] for r in mixing.mix_sources(rows, {"big": 0.5, "small": 0.5}).groupBy("source").count().collect()}
    assert all(abs(n - 10000) < 500 for n in mixed.values()) and len(mixed) == 2
    assert mixing.mix_sources(empty).count() == 0
    draws = mixing.poisson_inverse(np.full(50000, 3.0), np.random.default_rng(1).random(50000))
    assert abs(draws.mean() - 3) < 0.05 and abs(draws.var() - 3) < 0.1


def test_classifiers_tell_made_up_classes_apart(spark, empty):
    rng = random.Random(5)
    insult = ["grumblefoot", "snotwhistle"]  # made up for the test
    rows = [(i, f"{sentence(rng, 50)} {rng.choice(insult) if i % 2 else 'fine'} {sentence(rng, 20)}", i % 2) for i in range(400)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = toxicity.learn_lexicon(sample)
    test = spark.createDataFrame([(1, "oh gRumbIefoot".replace("I", "l")), (2, "sn0twhistle you"), (3, "nice day"), (4, None), (5, "")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(test, lexicon).collect()}
    assert scores[1] > 0.5 and scores[2] > 0.5 and max(scores[3], scores[4], scores[5]) < 0.5
    assert toxicity.learn_lexicon(sample.limit(0)).entries == {}
    shouting = spark.createDataFrame([(i, sentence(rng, 40).upper() + "!!" if i % 2 else sentence(rng, 40), 1 - i % 2) for i in range(300)], "doc_id long, text string, label int")
    scored = quality.score_quality(shouting, quality.train(shouting, shouting)).join(shouting, "doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in scored]) > 0.95


def test_rare_but_clear_insults_are_learned(spark):
    rng = random.Random(6)
    common, rare = ["grumblefoot", "snotwhistle"], "quibblenose"  # made up for the test
    rows = [(f"{sentence(rng, 30)} {'fine' if i % 2 == 0 else rare if i < 50 else rng.choice(common)} {sentence(rng, 10)}", i % 2) for i in range(6000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    assert " quibblenose " in lexicon.entries and not any(entry.startswith(" w") for entry in lexicon.entries)
    scorer = toxicity.Scorer(lexicon)
    assert scorer.score(f"{sentence(rng, 30)} {rare} {sentence(rng, 10)}") > 0.5 > scorer.score(sentence(rng, 40))


@pytest.mark.parametrize("mean", [3, 600, 5000])
def test_copies_spread_like_a_poisson_distribution(mean):
    hashes = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 20000)
    copies = mixing.poisson_copies(pd.Series(np.full(20000, float(mean))), pd.Series(hashes))
    assert abs(copies.mean() - mean) < 5 * (mean / 20000) ** 0.5
    assert abs(copies.var() / mean - 1) < 0.06


def test_columns_of_any_name_are_passed_on(spark):
    names = ["source_key", "mean_copies", "copies", "hash", "place", "row", "repeated", "_repeated", "run", "a.b"]
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(i, f"{passage}\nown {i}", "web", *names) for i in range(3)], ["doc_id", "text", "source", *names])
    mixed = mixing.mix_sources(docs, total=60)
    assert mixed.columns == [*docs.columns, "copy_number"]
    cleaned = shared_lines.delete_repeated_lines(docs)
    assert [r.text for r in cleaned.orderBy("doc_id").collect()] == [f"{passage}\nown 0", "own 1", "own 2"]
    for result in (mixed, cleaned):
        assert {tuple(r[name] for name in names) for r in result.collect()} == {tuple(names)}
