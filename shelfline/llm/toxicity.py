"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other alphabets and digits that
stand for letters become plain letters, everything else that is no letter a space. One
automaton then finds all lexicon entries at once. An entry is a whole word or the beginning
of a word, with a weight; entries inside an exception phrase do not count. The summed
weight, also in relation to the text's length, gives the probability.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.samples import fold_of, labelled_sample
from shelfline.llm.tables import map_arrow, read

PER_CLASS = 5_000
FOLDS, HELD_OUT = 5, 0
PREFIXES = (4, 5, 6)
LONGEST_WORD = 24
MIN_DOCUMENTS = 3
CHANCE = 1e-4
# A text without any entry scores 0.27 at most, however weak the labels' evidence is.
LARGEST_BIAS = -1.0
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pathetic fallacy", "idiot savant")

# Letters of other alphabets that look like Latin ones, and the letters that digits and signs stand for.
LOOK_ALIKES = dict(zip("абеікмнорстухѕјԁοαεικνρτυχａｅｉｏｕ", "abeikmhopctyxsjdoaeikvptuxaeiou"))
DIGITS = dict(zip("0134578@$", "oieastbas"))


class _Folding(dict):
    """Character table for ``str.translate`` that fills itself: other non-letters become spaces."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char) or DIGITS.get(char) or (char if char.isalpha() else " ")
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Folded text with a space at each end."""
    return f" {(text or '').lower().translate(_FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    entries: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -3.0
    by_sum: float = 1.0
    by_share: float = 1.0


class Scorer:
    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.entries.items():
            self.automaton.add_word(entry, (len(entry), weight))
        for phrase in lexicon.exceptions:
            padded = fold(phrase)
            self.automaton.add_word(padded, (len(padded), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the summed weight and of the weight per hundred words."""
        folded = fold(text)
        found: dict[int, float] = {}
        excepted = []
        for last, (length, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            start = last + 1 - length
            if weight is None:
                excepted.append((start, last))
            elif weight > found.get(start, 0.0):
                found[start] = weight
        total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in excepted))
        return math.log1p(total), math.log1p(100 * total / (folded.count(" ") + 1))

    def score(self, text: str | None) -> float:
        total, share = self.features(text)
        x = self.lexicon
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x.bias + x.by_sum * total + x.by_share * share))))


def candidate_entries(folded: str) -> set[str]:
    """Each word with its spaces, and the beginnings of longer words."""
    out = set()
    for word in set(folded.split()):
        if 3 <= len(word) <= LONGEST_WORD:
            out.add(f" {word} ")
        out.update(f" {word[:n]}" for n in PREFIXES if len(word) >= n)
    return out


def chance_of(entry_toxic: int, entry_clean: int, toxic: int, clean: int) -> float:
    """Probability that an entry as frequent in both classes is in so few clean documents, of all that hold it."""
    n, share = entry_toxic + entry_clean, toxic / (toxic + clean)
    return sum(math.exp(math.log(math.comb(n, k)) + k * math.log(1 - share) + (n - k) * math.log(share)) for k in range(entry_clean + 1))


def learn_lexicon(sample: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Entries that are far more frequent in toxic documents, weighted by the log of the ratio.

    ``sample`` holds ``text`` and ``label`` (1: toxic). An entry may be rare, as long as its
    frequencies differ by more than chance. Counting is distributed; the entries that can pass
    this test and two figures a document come to the driver, so the sample must be of limited
    size. A sample without both classes, or too small to tell an entry, gives an empty lexicon, by
    which every text scores low.
    """
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({}, exceptions)

    def count(batch):
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            seen[label].update(candidate_entries(fold(text)))
        entries = list(seen[1])
        entries += [e for e in seen[0] if e not in seen[1]]
        return {"entry": entries, "toxic": [seen[1][e] for e in entries], "clean": [seen[0][e] for e in entries]}

    def worth(entry_toxic: int, entry_clean: int) -> float:
        """Log ratio of the shares, less for rare entries; 0 for entries that tell too little."""
        if entry_toxic < MIN_DOCUMENTS or entry_clean > 0.002 * clean or chance_of(entry_toxic, entry_clean, toxic, clean) > CHANCE:
            return 0.0
        ratio = math.log((entry_toxic + 0.5) / (toxic + 1)) - math.log((entry_clean + 0.5) / (clean + 1))
        return max(0.0, ratio - 2) * entry_toxic / (entry_toxic + 4)

    fewest = max(MIN_DOCUMENTS, math.log(CHANCE) / math.log(toxic / (toxic + clean)))
    counts = (
        map_arrow(sample, count, "entry string, toxic long, clean long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= fewest) & (F.col("clean") <= 0.002 * clean + 1))
        .collect()
    )
    lexicon = Lexicon(_worthy({r["entry"]: worth(r["toxic"], r["clean"]) for r in counts}), exceptions)
    if not lexicon.entries:
        return lexicon
    # A document of the sample is measured with the weights as they would be without it.
    without = {
        1: Lexicon(_worthy({r["entry"]: worth(r["toxic"] - 1, r["clean"]) for r in counts}), exceptions),
        0: Lexicon(_worthy({r["entry"]: worth(r["toxic"], max(0, r["clean"] - 1)) for r in counts}), exceptions),
    }

    def measure(batch):
        scorers = {label: Scorer(x) for label, x in without.items()}
        labels = batch.column("label").to_pylist()
        rows = [scorers[y].features(t) for t, y in zip(batch.column("text").to_pylist(), labels)]
        return {"total": [r[0] for r in rows], "share": [r[1] for r in rows], "label": labels}

    rows = np.array(map_arrow(sample, measure, "total double, share double, label int").collect(), float)
    return Lexicon(lexicon.entries, exceptions, *fit_weights(rows[:, :2], rows[:, 2]))


def _worthy(entries: dict[str, float]) -> dict[str, float]:
    return {entry: weight for entry, weight in entries.items() if weight > 0}


def fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 400) -> tuple[float, float, float]:
    """Bias and two non-negative weights of a logistic model, classes weighing alike."""
    w = np.array([-2.0, 0.5, 0.5])
    x1 = np.column_stack([np.ones(len(x)), x])
    each = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        w -= 2.0 * (x1.T @ (each * (p - y)) + 0.0005 * w * [0, 1, 1])
        w = np.append(min(w[0], LARGEST_BIAS), np.maximum(w[1:], 0))
    return tuple(float(v) for v in w)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher: more likely toxic) for each row, from its whole text.

    Null and empty texts hold no entry and get the lowest score. Rows with equal ids are
    scored one by one. Only ``doc_id`` and ``text`` are read.
    """

    def score(batch):
        scorer = Scorer(lexicon)
        return {"doc_id": batch.column("doc_id"), "score": [scorer.score(t) for t in batch.column("text").to_pylist()]}

    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), score, "doc_id long, score double")


def trained_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fold."""
    usable = fold_of(FOLDS) != HELD_OUT
    return learn_lexicon(labelled_sample(read(spark, folder, "documents"), read(spark, folder, "labels"), "toxic", usable, PER_CLASS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from learning."""
    scores = score_toxicity(read(spark, folder, "documents"), trained_lexicon(spark, folder))
    return scores.select(
        "doc_id", F.coalesce(fold_of(FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
