"""Rearranged documents against a plain regular expression, and back to their texts."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from shelfline.llm.middles import SkipList, fill_in_middle, restored, unit_lengths

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts with odd white space, marks of the format, letters of several bytes and great length.
TEXTS = [None, "", " ", "one", " \n two  words \t", "a<P>b c d", "né 日本語  x\x1cy \U0001f600 z", "<S", "w " * 9000, "\n\n"]


def expected(doc_id, text):
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_every_rank_leads_to_its_offset():
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        lengths = np.random.default_rng(n).integers(1, 9, n)
        units = SkipList(lengths)
        assert [units.offset(k) for k in range(n + 1)] == [0, *np.cumsum(lengths)]


def test_units_are_those_of_the_expression():
    for text in TEXTS[1:]:
        assert unit_lengths(text).tolist() == [len(u) for u in UNIT.findall(text)]


def test_documents_are_cut_as_expected_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(400)] + [(7, TEXTS[4], "x"), (None, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    result = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(result) == len(rows)
    forms = set()
    for (doc_id, text, _), row in zip(rows, result):
        assert row["back"] == (text or "")
        forms.add(row["form"])
        if doc_id is not None:
            assert tuple(row)[1:6] == expected(doc_id, text or "")
    assert forms == {"plain", "psm", "spm"}


def test_no_documents_give_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
