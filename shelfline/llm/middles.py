"""Rearrange documents for training on filling in the middle.

A document is cut at two random places between its words into prefix, middle and suffix, and
written with the middle last, so that a model learns to predict it from both sides. The places
are ranks among the document's units; an indexable skip list turns a rank into an offset in the
text. Every step on its lanes carries how many units and how many code points it passes.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import map_arrow, read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
STEP = 16


def unit_lengths(text: str) -> np.ndarray:
    """Code points of each unit: a word with the white space before it, or white space at the end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    in_word = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    ends = np.flatnonzero(in_word & ~np.append(in_word[1:], False)) + 1
    if len(codes) and not in_word[-1]:
        ends = np.append(ends, len(codes))
    return np.diff(ends, prepend=0)


class SkipList:
    """Units of a text under express lanes, each with one step for every ``STEP`` steps below it."""

    def __init__(self, lengths: np.ndarray):
        self.lanes = [(np.ones(len(lengths), np.int64), lengths)]
        while len(self.lanes[-1][0]) > STEP:
            starts = np.arange(0, len(self.lanes[-1][0]), STEP)
            self.lanes.append(tuple(np.add.reduceat(widths, starts) for widths in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """Code points before the unit with this rank; of all units if there are only ``rank``."""
        at = passed = 0
        for units, lengths in reversed(self.lanes):
            at *= STEP
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(lengths[at])
                at += 1
        return passed


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four random numbers below 2^32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, numbers: list[int], percent: int, suffix_first_percent: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text."""
    lengths = unit_lengths(text)
    n = len(lengths)
    if not text or numbers[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    units = SkipList(lengths)
    a, b = sorted(units.offset(number % (n + 1)) for number in numbers[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for each row of ``docs``.

    ``percent`` of the documents are rearranged, of those ``suffix_first_percent`` with the
    suffix first (``spm``), the rest with the prefix first (``psm``). Others stay as they are
    (``plain``, lengths null), as do texts that hold one of the marks. ``n`` counts units. Null
    texts count as empty; empty texts have no units and stay plain. Rows with equal ids
    are cut at the same ranks; a null id draws numbers of its own. Only ``doc_id`` and
    ``text`` are read.
    """

    def cut(batch):
        ids = batch.column("doc_id").to_pylist()
        texts = batch.column("text").to_pylist()
        rows = [rearrange(t or "", draws(seed, i), percent, suffix_first_percent) for i, t in zip(ids, texts)]
        names = ("n", "form", "prefix_chars", "middle_chars", "output")
        return {"doc_id": ids} | {name: [r[k] for r in rows] for k, name in enumerate(names)}

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), cut, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how it was cut, and digests of its new and its restored text."""
    cut = fill_in_middle(read(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
