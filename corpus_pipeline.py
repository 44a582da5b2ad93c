"""Turn raw documents into a training mix, stage by stage.

Each stage works on all documents that the one before it kept, and its result is written to
the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.contamination import find_contamination
from shelfline.llm.mixing import mix_sources
from shelfline.llm.shared_lines import delete_repeated_lines
from shelfline.llm.similarity import group_similar
from shelfline.llm.tables import read, small_side, stored
from shelfline.llm.toxicity import score_toxicity, trained_lexicon


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in ``ids``; rows without an id stay.

    The ids are stored and counted first. Up to a fixed number they are broadcast, so that the
    texts are not shuffled.
    """
    left_out = stored(ids.select("doc_id").where("doc_id is not null").distinct(), "left-out")
    return docs.join(small_side(left_out), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return _only(docs, score_toxicity(docs, trained_lexicon(spark, folder)).where("score >= 0.5"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which nothing is left."""
    cleaned = delete_repeated_lines(docs)
    text = F.col("text")
    left = cleaned.where((F.col("n_removed") == 0) | (F.trim(text) != ""))
    size = {"n_chars": F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {}
    return left.withColumns(size).select(*(f"`{c}`" for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return _only(docs, group_similar(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return _only(docs, find_contamination(docs, read(spark, folder, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
