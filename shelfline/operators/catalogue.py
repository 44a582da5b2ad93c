"""Checked changes of the catalogue: edits row by row, and batches that apply whole or not at all.

Both are one job over *units*. A unit is a single edit, or a batch of new and changed titles entered as
one statement: if one of its rows breaks a rule, none of them takes effect. Units run in order of
their first ``seq``, and a row sees earlier rows of its own unit.

All rules but one look at a row alone. An ISBN must not be another book's at that moment,
which depends on the units applied before, and they in turn on units before them. So the applied
units are found by iteration: assume all units without other faults, look for clashes, and repeat without
the units that clash. A unit depends on earlier ones only, so each pass settles the earliest
one in doubt at least, and the result is that of running the units one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import folded
from shelfline.functions.ordering import max_before, sum_before, width_bucket
from shelfline.model import FOREIGN_KEYS, SCHEMAS
from shelfline.operators.ingest import row_checks
from shelfline.operators.inserts import BOOK_REASONS
from shelfline.operators.integrity import distinct_changes
from shelfline.operators.members import reasons_of
from shelfline.operators.transitions import NEVER, SEQ_BUCKET, largest

EDITED = ("title", "isbn", "author_id", "category_id", "publication_year", "publisher", "total_copies", "available_copies", "price")
UNKNOWN_BOOK, UNKNOWN_OP = "unknown book", "unknown op"
ORDER = ["first_seq", "phase", "seq"]

Keep = Callable[[DataFrame, str], DataFrame]


@dataclass
class EditResult:
    answers: DataFrame
    books: DataFrame
    rejected: DataFrame


def _checked_rows(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the feed with ``holder`` (the id of the book they give or change) and ``faults`` of the row alone."""
    books = tables["books"]
    checks = [c for c in row_checks("books") if c[0] != "missing book_id"]
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == "books"):
        parents = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column), F.lit(True).alias(f"has_{fk.column}"))
        rows = rows.join(parents, fk.column, "left")
        checks.append((f"missing parent {fk.column}", F.col(fk.column).isNotNull() & F.col(f"has_{fk.column}").isNull()))
    found = reasons_of(checks)
    negative = F.array_contains(found, "books_available_nonnegative")
    names = F.create_map(*(F.lit(x) for pair in BOOK_REASONS.items() for x in pair))
    told = F.transform(F.filter(found, lambda r: ~(negative & (r == "books_available_within_total"))), lambda r: F.coalesce(names[r], r))

    op, new_id = F.lower("op"), F.lit(largest(books, "book_id")) + F.col("seq")
    known = books.select("book_id", F.lit(True).alias("known"))
    unknown = (op == "update") & F.col("known").isNull()
    return rows.join(known, "book_id", "left").select(
        "seq",
        "first_seq",
        "changed_at",
        "book_id",
        *EDITED,
        (op == "insert").alias("is_new"),
        F.when((op == "update") & ~unknown, F.col("book_id")).otherwise(new_id).cast("long").alias("holder"),
        folded("isbn").alias("key"),
        F.when(unknown, F.array(F.lit(UNKNOWN_BOOK)))
        .when(op.isin("insert", "update"), told)
        .otherwise(F.array(F.lit(UNKNOWN_OP)))
        .alias("faults"),
    )


def _clashes(rows: DataFrame, stored: DataFrame, applied: DataFrame) -> DataFrame:
    """``seq`` of the rows whose ISBN another book has when they run, if the units in ``applied`` took effect.

    ISBNs are counted by events: each change takes one and releases the book's last one. What a
    row sees is the sum over applied units before its own, and over earlier rows of its own.
    ``stored`` has the ISBNs of the books before all changes (``holder, key``).
    """
    bucket = width_bucket("first_seq", SEQ_BUCKET)
    changed = stored.join(rows.select("holder").distinct(), "holder", "left_semi")
    asked_about = stored.select("key").join(rows.select("key").distinct(), "key", "left_semi")
    at_start = {"first_seq": F.lit(NEVER), "seq": F.lit(NEVER), "phase": F.lit(1)}

    same_book = Window.partitionBy("first_seq", "holder").orderBy("seq")
    rows = rows.withColumn("within", F.lag(F.struct("key")).over(same_book))
    image = F.struct("first_seq", "seq", "key")
    images = changed.withColumns(at_start).unionByName(
        rows.join(applied, "first_seq", "left_semi").select("holder", "key", "first_seq", "seq", F.lit(1).alias("phase"))
    )
    points = rows.select("holder", "key", "first_seq", "seq", F.lit(0).alias("phase"))
    timeline = images.withColumn("image", image).unionByName(points, allowMissingColumns=True)
    before = max_before(timeline, ["holder"], ORDER, bucket, "image", "before").where("phase = 0")
    moves = rows.join(before.select("seq", "before"), "seq").select(
        "first_seq", "seq", "key", F.when(F.col("within").isNotNull(), F.col("within.key")).otherwise(F.col("before.key")).alias("was")
    )

    asks = moves.where("key is not null").select("first_seq", "seq", "key", F.lit(0).alias("phase"), F.lit(0).alias("delta"))
    events = moves.select("first_seq", "seq", "key", F.lit(1).alias("phase"), F.lit(1).alias("delta")).unionByName(
        moves.select("first_seq", "seq", F.col("was").alias("key"), F.lit(1).alias("phase"), F.lit(-1).alias("delta"))
    ).where("key is not null")
    earlier = asked_about.withColumns(at_start).withColumn("delta", F.lit(1)).unionByName(events.join(applied, "first_seq", "left_semi"))
    others = sum_before(earlier.unionByName(asks), ["key"], ORDER, bucket, "delta", "others").where("phase = 0")
    own = sum_before(events.unionByName(asks), ["first_seq", "key"], ["seq", "phase"], width_bucket("seq", SEQ_BUCKET), "delta", "own").where("phase = 0")
    held = moves.join(others.select("seq", "others"), "seq").join(own.select("seq", "own"), "seq")
    return held.where(F.col("others") + F.col("own") - F.when(F.col("was") == F.col("key"), 1).otherwise(0) > 0).select("seq")


def _run_units(rows: DataFrame, books: DataFrame, keep: Keep) -> DataFrame:
    """``rows`` with ``reasons`` and whether their unit is ``applied``."""
    stored = keep(books.select(F.col("book_id").alias("holder"), folded("isbn").alias("key")), "stored_isbns")
    faulty = rows.where(F.size("faults") > 0).select("first_seq").distinct()
    clean = keep(rows.select("first_seq").distinct().join(faulty, "first_seq", "left_anti"), "clean_units")
    applied, n_applied, step = clean, clean.count(), 0
    while True:
        step += 1
        clashes = keep(_clashes(rows, stored, applied), f"clashes_{step}")
        clashing = rows.join(clashes, "seq", "left_semi").select("first_seq").distinct()
        now = keep(clean.join(clashing, "first_seq", "left_anti"), f"applied_{step}")
        n_now = now.count()
        if n_now == n_applied and applied.join(now, "first_seq", "left_anti").isEmpty():
            break
        applied, n_applied = now, n_now
    flags = clashes.withColumn("clash", F.lit(True)), applied.withColumn("applied", F.lit(True))
    unchecked = F.array_contains("faults", UNKNOWN_BOOK) | F.array_contains("faults", UNKNOWN_OP)
    duplicate = F.when(F.col("clash") & ~unchecked, F.array(F.lit("duplicate isbn"))).otherwise(F.array())
    judged = rows.join(flags[0], "seq", "left").join(flags[1], "first_seq", "left")
    return keep(
        judged.withColumns({"reasons": F.array_sort(F.concat("faults", duplicate)), "applied": F.coalesce("applied", F.lit(False))}).drop("clash"),
        "judged",
    )


def _new_books(books: DataFrame, judged: DataFrame) -> DataFrame:
    """The books after all applied units: changed titles by their last change, and the new ones."""
    applied = judged.where("applied")
    latest = applied.where("not is_new").groupBy("book_id").agg(F.max_by(F.struct(*EDITED), F.struct("first_seq", "seq")).alias("new"))
    names = [f.name for f in SCHEMAS["books"].fields]
    changed = books.join(latest, "book_id", "left").select(
        *(F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in EDITED else F.col(c) for c in names)
    )
    added = applied.where("is_new").select(F.col("holder").alias("book_id"), *EDITED, F.col("changed_at").alias("created_at"))
    return changed.unionByName(added.select(*names))


def update_books(tables: Mapping[str, DataFrame], book_updates: DataFrame, keep: Keep) -> EditResult:
    """Apply the edits of the feed in ``seq`` order, each one checked by itself; new titles play no part.

    ``answers``: ``seq, book_id, accepted, reasons`` and the book's copy counters right after the row.
    """
    edits = distinct_changes(book_updates.where(F.lower("op") == "update")).withColumn("first_seq", F.col("seq"))
    judged = _run_units(keep(_checked_rows(edits, tables), "checked"), tables["books"], keep)
    counters = F.struct("seq", "total_copies", "available_copies")
    stored = tables["books"].select("book_id", F.struct("total_copies", "available_copies").alias("stored"))
    walked = max_before(
        judged.where("book_id is not null").withColumn("after", F.when(F.col("applied"), counters)), ["book_id"], ["seq"], width_bucket("seq", SEQ_BUCKET), "after", "before"
    ).select("seq", F.coalesce("after", "before").alias("last"))

    def counter(name: str):
        return F.when(F.col("last").isNotNull(), F.col(f"last.{name}")).otherwise(F.col(f"stored.{name}")).alias(name)

    answers = judged.join(walked, "seq", "left").join(stored, "book_id", "left").select(
        "seq", "book_id", F.col("applied").alias("accepted"), "reasons", counter("total_copies"), counter("available_copies")
    )
    rejected = judged.where("not applied").select(F.lit("book_updates").alias("table_name"), "seq", "reasons")
    return EditResult(answers, _new_books(tables["books"], judged), rejected)


def load_book_batches(tables: Mapping[str, DataFrame], book_updates: DataFrame, keep: Keep) -> EditResult:
    """Apply each batch of new and changed titles as one statement: whole, or not at all.

    ``answers``: ``batch_id, rows, applied``, and of a failed batch the first failing row and its reasons.
    ``rejected`` holds all rows of failed batches as they came, for correction.
    """
    feed = distinct_changes(book_updates)
    batches = feed.groupBy("batch_id").agg(F.min("seq").alias("first_seq"), F.count("*").alias("rows"))
    judged = _run_units(keep(_checked_rows(feed.join(batches, "batch_id"), tables), "checked"), tables["books"], keep)
    failed = judged.where(F.size("reasons") > 0).groupBy("first_seq").agg(F.min(F.struct("seq", "reasons")).alias("failed"))
    answers = batches.join(failed, "first_seq", "left").select(
        "batch_id",
        "rows",
        F.col("failed").isNull().alias("applied"),
        F.col("failed.seq").alias("failed_seq"),
        F.coalesce("failed.reasons", F.array().cast("array<string>")).alias("reasons"),
    )
    rejected = feed.join(answers.where("not applied").select("batch_id", "failed_seq", "reasons"), "batch_id")
    return EditResult(answers, _new_books(tables["books"], judged), rejected)
