"""Registration of new books and staff from their feeds, and checked changes of stored books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import catalogue, inserts
from shelfline.plans.common import open_tables
from shelfline.plans.loans import materialise
from shelfline.session import new_run_dir
from shelfline.sources.snapshot import read_written, write_table


def register_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answers to all new titles; writes the extended books table and the rejected rows."""
    t = open_tables(spark, folder)
    return _write(spark, inserts.register_books(t, t["book_updates"]), "books", out or new_run_dir(spark, "register_books"))


def register_staff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answers to all new staff rows; writes the extended staff table and the rejected rows."""
    t = open_tables(spark, folder)
    return _write(spark, inserts.register_staff(t, t["new_staff"]), "staff", out or new_run_dir(spark, "register_staff"))


def update_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answers to all edits of stored titles; writes the changed books table and the rejected rows."""
    t, out = open_tables(spark, folder), out or new_run_dir(spark, "update_books")
    result = catalogue.update_books(t, t["book_updates"], lambda df, name: materialise(spark, df, f"{out}/_work/{name}"))
    return _write(spark, inserts.InsertResult(result.answers, result.books, result.rejected), "books", out)


def load_book_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What became of each catalogue batch; writes the new books table and the failed batches whole."""
    t, out = open_tables(spark, folder), out or new_run_dir(spark, "load_book_batches")
    result = catalogue.load_book_batches(t, t["book_updates"], lambda df, name: materialise(spark, df, f"{out}/_work/{name}"))
    return _write(spark, inserts.InsertResult(result.answers, result.books, result.rejected), "books", out)


def _write(spark: SparkSession, result: inserts.InsertResult, table: str, out: str) -> DataFrame:
    write_table(result.answers, f"{out}/answers.parquet")
    write_table(result.table, f"{out}/{table}.parquet")
    write_table(result.rejected, f"{out}/rejected.parquet")
    return read_written(spark, f"{out}/answers.parquet")
