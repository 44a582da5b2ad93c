"""Delete passages that a document shares line for line with an earlier one.

A passage is a run of lines with enough words together, blank lines left out. From each line on,
and up to each line, the shortest such run is hashed. Every line of a longer shared passage is in
one of these runs, and equal passages are cut into equal runs, so a line is deleted exactly if a
run around it also stands in a document of smaller id. No pairs of documents are compared: the
work grows with the number of lines, however many documents share one.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import map_arrow, read, small_side, stored, stores_result

MIN_WORDS = 10


def shortest_runs(words: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """``(first, end)`` of the shortest runs of at least ``min_words`` from each line on and up to each line."""
    found = set()
    end = total = 0
    for first, size in enumerate(words):
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        found.add((first, end))
        total -= size
    first, total = len(words), 0
    for end in range(len(words), 0, -1):
        while first and total < min_words:
            first -= 1
            total += words[first]
        if total < min_words:
            break
        found.add((first, end))
        total -= words[end - 1]
    return sorted(found)


def runs_of_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, run, after, first, end``: hash and lines of each run; blank lines from ``after`` to ``first`` precede it."""

    def cut(batch):
        columns = {"doc_id": [], "run": [], "after": [], "first": [], "end": []}
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            lines = [line.strip(" ") for line in (text.as_py() or "").split("\n")]
            sizes = [len(line.split()) for line in lines]
            places = [i for i, size in enumerate(sizes) if size]
            for first, end in shortest_runs([sizes[i] for i in places], min_words):
                content = "\n".join([lines[i] for i in places[first:end]]).encode("utf-8", "surrogatepass")
                columns["doc_id"].append(doc)
                columns["run"].append(int.from_bytes(blake2b(content, digest_size=8).digest(), "big", signed=True))
                columns["after"].append(places[first - 1] + 1 if first else 0)
                columns["first"].append(places[first])
                columns["end"].append(places[end - 1] + 1 if end < len(places) else len(lines))
        return columns

    return map_arrow(docs.where("doc_id is not null").select("doc_id", "text"), cut, "doc_id long, run long, after int, first int, end int")


def covered_lines(runs: list[dict[str, int]]) -> list[bool]:
    """For each line up to the last run's end, whether a run covers it or it is blank between covered ones."""
    covered = np.zeros(max(run["end"] for run in runs), bool)
    for run in sorted(runs, key=lambda run: run["first"]):
        joins = run["after"] == 0 or covered[run["after"] - 1]
        covered[run["after"] if joins else run["first"] : run["end"]] = True
    return covered.tolist()


@stores_result
def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, repeated``: for each line of a document, whether to delete it; lines after the last such one are left out."""
    runs = stored(runs_of_lines(docs, min_words), "line-runs")
    spread = runs.groupBy("run").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    shared = stored(spread.where("earliest < latest").select("run", "earliest"), "shared-runs")
    again = runs.join(small_side(shared), "run").where("doc_id > earliest")
    of_doc = again.groupBy("doc_id").agg(F.collect_set(F.struct("after", "first", "end")).alias("runs"))

    def cover(batch):
        return {"doc_id": batch.column("doc_id"), "repeated": [covered_lines(runs_) for runs_ in batch.column("runs").to_pylist()]}

    return map_arrow(of_doc, cover, "doc_id long, repeated array<boolean>")


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that also stand in a document of smaller id.

    Adds ``n_lines`` and ``n_removed`` (columns of these names are replaced). A line is what
    stands between line feeds, compared without spaces at its ends. Blank lines do not count in
    comparisons; they are deleted if the lines around them are. The first document keeps every
    passage, also repeated ones; a later document loses all its copies and may end up with an
    empty text. Null texts stay null, and rows without an id stay as they are. Rows with equal ids
    count as one document and lose the same lines. Other columns are passed on.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed", "doc_id")]
    # The input's columns travel in a struct, so that their names cannot clash with those used here.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*(f"`{c}`" for c in kept)).alias("row"))
    deleted = repeated_lines(rows.select("doc_id", "row.text"), min_words)
    lines = F.split("row.text", "\n")
    left = F.filter(lines, lambda _, i: ~F.coalesce(F.get("repeated", i), F.lit(False)))
    text = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    n_lines = F.coalesce(F.greatest(F.size(lines), F.lit(0)), F.lit(0)).cast("long")
    # What is deleted grows with the corpus, so it is shuffled at every size instead of broadcast.
    return rows.join(deleted.hint("merge"), "doc_id", "left").select(
        "doc_id",
        *((text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in kept),
        n_lines.alias("n_lines"),
        F.greatest(F.size(F.filter("repeated", lambda gone: gone)), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each passage shared line for line only in the first one."""
    return delete_repeated_lines(read(spark, folder, "documents"))
