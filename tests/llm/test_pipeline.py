"""Each stage of the corpus pipeline on made-up documents: what must go goes, clean ones stay."""

import random

import pytest

import corpus_pipeline
from shelfline.llm.toxicity import learn_lexicon, score_toxicity

# Made-up words; "grobnik" and "vashlo" play the insults.
INSULTS = ["grobnik", "vashlo"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(f"word{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A folder of tables, and which documents are toxic, copies or hold a benchmark item."""
    rng = random.Random(8)
    texts = {i: "\n".join(sentence(rng, 12) for _ in range(6)) for i in range(300)}
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] += f"\nyou {rng.choice(INSULTS)} and {rng.choice(INSULTS)}"
    passage, item = "\n".join(sentence(rng, 15) for _ in range(3)), sentence(rng, 30)
    for i in (301, 302):
        texts[i] = f"{sentence(rng, 90)}\n{passage}\n{sentence(rng, 90)}"
    texts[303] = sentence(rng, 200)
    texts[304] = " ".join([*texts[303].split()[:-1], "changed"])
    texts[305] = f"{sentence(rng, 50)} {item} {sentence(rng, 50)}"
    texts[306] = ""
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in texts.items()]
    tables = {
        "documents": spark.createDataFrame(documents, COLUMNS),
        "labels": spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, toxic, passage


def run_stage(spark, folder, name, docs=None):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs if docs is not None else spark.read.parquet(f"{folder}/documents.parquet"), folder)
    return result, {r["doc_id"]: r["text"] for r in result.collect()}


def test_toxicity_stage_drops_toxic_documents_only(spark, made_up):
    folder, texts, toxic, _ = made_up
    result, kept = run_stage(spark, folder, "toxicity")
    assert set(kept) == set(texts) - toxic and result.columns == [c.split()[0] for c in COLUMNS.split(", ")]


def test_line_dedup_stage_deletes_the_later_passage(spark, made_up):
    folder, texts, _, passage = made_up
    _, kept = run_stage(spark, folder, "line dedup")
    assert passage in kept[301] and passage not in kept[302]
    assert {i: t for i, t in kept.items() if i not in (302, 304)} == {i: t for i, t in texts.items() if i not in (302, 304)}


def test_similarity_stage_keeps_one_of_each_group(spark, made_up):
    folder, texts, _, _ = made_up
    _, kept = run_stage(spark, folder, "n-gram Jaccard join")
    assert set(kept) == set(texts) - {304}


def test_decontamination_stage_drops_documents_with_an_item(spark, made_up):
    folder, texts, _, _ = made_up
    _, kept = run_stage(spark, folder, "benchmark decontamination")
    assert set(kept) == set(texts) - {305}


def test_mixing_stage_keeps_texts_as_they_are(spark, made_up):
    folder, texts, _, _ = made_up
    _, kept = run_stage(spark, folder, "mixing sources to target weights")
    assert len(kept) > 100 and kept.items() <= texts.items()


def test_whole_pipeline_keeps_clean_documents(spark, made_up):
    folder, texts, toxic, _ = made_up
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert not kept & (toxic | {304, 305}) and len(kept) > 120


def test_labels_without_evidence_let_all_documents_pass(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, 30), int(i < 5)) for i in range(40)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert score_toxicity(sample, learn_lexicon(sample)).where("score >= 0.5").count() == 0
