"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(folds: int) -> Column:
    """The fold of a document: crc32 of its id, written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, usable: Column, per_class: int) -> DataFrame:
    """``text, label`` of up to about ``per_class`` usable documents of each class.

    Documents are picked by a hash of their id, so the sample is the same on every run and
    independent of the tables' order. Its ids are few by construction and are broadcast; the
    documents are not shuffled. Rows without id or label are left out.
    """
    rows = labels.where(usable & F.col("doc_id").isNotNull() & F.col(column).isin(0, 1)).select("doc_id", F.col(column).cast("int").alias("label")).distinct()
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, F.lit(min(1.0, per_class / n))).otherwise(share)
    picked = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
