"""Find short license notices in texts, also where a few characters differ.

Each notice may differ by up to ``edits`` inserted, deleted or changed characters. A text
within that distance still holds at least one of ``edits + 1`` pieces of the notice
unchanged. All pieces are searched at once; only around a found piece does a bounded-error
expression look for the whole notice and report where it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import map_arrow, read
from shelfline.llm.words import split_words


@dataclass(frozen=True)
class Notice:
    label: str
    words: str
    edits: int = 0
    base: bool = False


NOTICES = (
    Notice("mit", "under the mit license", 2, base=True),
    Notice("apache-2", "apache license version 2", 3, base=True),
    Notice("cc-by-nc", "cc by nc", 0, base=True),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl-2", "mozilla public license version 2", 3),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc", "creative commons attribution", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def pieces(text: str, count: int) -> list[tuple[int, str]]:
    """``text`` cut into ``count`` pieces of nearly equal length, with their offsets."""
    cuts = [len(text) * i // count for i in range(count + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            for offset, piece in pieces(notice.words, notice.edits + 1):
                seeds.setdefault(piece, []).append((k, offset))
        self.seeds = ahocorasick.Automaton()
        for piece, places in seeds.items():
            self.seeds.add_word(piece, (len(piece), places))
        self.seeds.make_automaton()
        self.near = [
            regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.edits}}}(?![^ ])")
            for n in notices
        ]

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(notice, start, end, edits) in ``text``: words with single spaces, one at each end."""
        exact, near, tried = set(), {}, set()
        for last, (length, places) in self.seeds.iter(text):
            for k, offset in places:
                words, edits = self.notices[k].words, self.notices[k].edits
                start = last + 1 - length - offset
                if (k, start) in tried:
                    continue
                tried.add((k, start))
                end = start + len(words)
                if start > 0 and text.startswith(words, start) and text[start - 1] == text[end : end + 1] == " ":
                    exact.add((k, start, end, 0))
                elif edits and (m := self.near[k].search(text, max(0, start - edits - 1), end + edits + 1)):
                    a, b = m.span()
                    a += len(m[0]) - len(m[0].lstrip())
                    b -= len(m[0]) - len(m[0].rstrip())
                    if text[a - 1] == text[b : b + 1] == " ":
                        near.setdefault((k, a, b), sum(m.fuzzy_counts))
        taken: dict[int, list[tuple[int, int]]] = {}
        found = sorted(exact)
        for k, a, b, _ in exact:
            taken.setdefault(k, []).append((a, b))
        for (k, a, b), edits in sorted(near.items(), key=lambda x: (x[1], x[0])):
            if all(b <= x or a >= y for x, y in taken.get(k, ())):
                taken.setdefault(k, []).append((a, b))
                found.append((k, a, b, edits))
        return found


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``doc_id, n_words, found`` for each row: which notices its whole text holds, and where.

    ``found`` lists ``label, base, first_word, end_word, edits, similarity`` (words counted
    from 0, ``end_word`` exclusive). Null and empty texts have no words and nothing found.
    Rows with equal ids are searched one by one. Only ``doc_id`` and ``text`` are read.
    """

    def search(batch):
        finder = NoticeFinder(notices)
        counts, found = [], []
        for text in batch.column("text").to_pylist():
            words = split_words(text)
            joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
            counts.append(len(words))
            found.append(
                [
                    {
                        "label": notices[k].label,
                        "base": notices[k].base and edits == 0,
                        "first_word": joined.count(" ", 0, a) - 1,
                        "end_word": joined.count(" ", 0, b),
                        "edits": edits,
                        "similarity": 1 - edits / len(notices[k].words),
                    }
                    for k, a, b, edits in finder.find(joined)
                ]
            )
        return {"doc_id": batch.column("doc_id"), "n_words": counts, "found": found}

    schema = (
        "doc_id long, n_words long, found array<struct<label: string, base: boolean, "
        "first_word: long, end_word: long, edits: int, similarity: double>>"
    )
    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), search, schema)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its license labels, and where notices stand word for word."""
    found = find_notices(read(spark, folder, "documents"))
    exact = F.filter("found", lambda x: x["base"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda x: x["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda x: x["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["similarity"])), F.lit(0.0)).alias("score"),
        F.col("found").alias("notices"),
    )
