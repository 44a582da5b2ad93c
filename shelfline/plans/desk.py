"""Desk jobs: each answers its requests and writes the changed table as a new folder.

The answers are written first and the tables after, so both come from one evaluation
of the checks; the job returns the answers read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import cascade, circulation, desk, desk_log
from shelfline.plans.common import open_tables
from shelfline.plans.loans import materialise
from shelfline.session import new_run_dir
from shelfline.sources.snapshot import PARTITION_COLUMNS, SORT_COLUMNS, read_written, write_table


def _write(out: str, name: str, df: DataFrame) -> None:
    write_table(df, f"{out}/{name}.parquet", PARTITION_COLUMNS.get(name), SORT_COLUMNS.get(name))


def cancel_reservations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "cancel_reservations")
    result = desk.cancel_reservations(t["desk_requests"], t["reservations"])
    write_table(result.answers, f"{out}/answers.parquet")
    _write(out, "reservations", result.table)
    return read_written(spark, f"{out}/answers.parquet")


def settle_fines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "settle_fines")
    result = desk.settle_fines(t["desk_requests"], t["fines"])
    write_table(result.answers, f"{out}/answers.parquet")
    _write(out, "fines", result.table)
    return read_written(spark, f"{out}/answers.parquet")


def reserve_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "reserve_books")
    result = desk.reserve_books(t["desk_requests"], t["books"], t["members"], t["reservations"])
    write_table(result.answers, f"{out}/answers.parquet")
    _write(out, "reservations", result.table)
    return read_written(spark, f"{out}/answers.parquet")


def retire_staff(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "retire_staff")
    result = desk.retire_staff(t["desk_requests"], t["staff"], t["loans"])
    write_table(result.answers, f"{out}/answers.parquet")
    _write(out, "staff", result.staff)
    _write(out, "loans", result.loans)
    return read_written(spark, f"{out}/answers.parquet")


def issue_books(spark: SparkSession, folder: str, loan_days: int = circulation.LOAN_DAYS, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "issue_books")
    result = circulation.issue_books(t["desk_requests"], t["books"], t["members"], t["staff"], t["loans"], loan_days)
    write_table(result.answers, f"{out}/answers.parquet")
    answers = read_written(spark, f"{out}/answers.parquet")
    _write(out, "loans", t["loans"].unionByName(result.new_loans))
    _write(out, "books", result.books)
    write_table(result.refused, f"{out}/rejected.parquet")
    return answers


def return_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "return_books")
    result = circulation.return_books(t["desk_requests"], t["loans"], t["books"])
    write_table(result.answers, f"{out}/answers.parquet")
    _write(out, "loans", result.loans)
    _write(out, "books", result.books)
    write_table(result.rejected, f"{out}/rejected.parquet")
    return read_written(spark, f"{out}/answers.parquet")


def _cascade(spark: SparkSession, out: str, result: cascade.CascadeResult) -> DataFrame:
    write_table(result.answers, f"{out}/answers.parquet")
    for name, df in result.tables.items():
        _write(out, name, df)
    return read_written(spark, f"{out}/answers.parquet")


def delete_books(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "delete_books")
    return _cascade(
        spark, out, cascade.delete_books(t["desk_requests"], t["books"], t["loans"], t["fines"], t["reservations"])
    )


def delete_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "delete_members")
    return _cascade(
        spark, out, cascade.delete_members(t["desk_requests"], t["members"], t["loans"], t["fines"], t["reservations"])
    )


def fulfil_reservations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Where each returned copy went: to a waiting reservation or to the shelf."""
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "fulfil_reservations")
    result = circulation.fulfil_reservations(t["desk_requests"], t["reservations"], t["loans"], t["books"])
    write_table(result.routes, f"{out}/routes.parquet")
    routes = read_written(spark, f"{out}/routes.parquet")
    write_table(result.returns.answers, f"{out}/answers.parquet")
    _write(out, "loans", result.returns.loans)
    _write(out, "books", result.returns.books)
    _write(out, "reservations", result.reservations)
    write_table(result.returns.rejected, f"{out}/rejected.parquet")
    return routes


def process_desk_log(spark: SparkSession, folder: str, loan_days: int = circulation.LOAN_DAYS, out: str | None = None) -> DataFrame:
    """The whole desk log in order: an answer to every request, and the six tables as they stand afterwards."""
    t = open_tables(spark, folder)
    out = out or new_run_dir(spark, "process_desk_log")
    result = desk_log.process_desk_log(t["desk_requests"], t, lambda df, name: materialise(spark, df, f"{out}/_work/{name}"), loan_days)
    write_table(result.answers, f"{out}/answers.parquet")
    answers = read_written(spark, f"{out}/answers.parquet")
    write_table(desk_log.refusals(answers), f"{out}/rejected.parquet")
    for name, df in result.tables.items():
        _write(out, name, df)
    return answers
