"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.model import DAILY_RATE, MONEY, MONEY_SUM


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_is(c: str | Column, value: str) -> Column:
    """True when a status equals ``value`` ignoring case; padded, other or null values are False."""
    return F.coalesce(F.lower(col(c)) == F.lit(value.lower()), F.lit(False))


def status_in(c: str | Column, values: Iterable[str]) -> Column:
    return F.coalesce(F.lower(col(c)).isin([v.lower() for v in values]), F.lit(False))


def canonical_status(c: str | Column, domain: Iterable[str]) -> Column:
    """The declared spelling of a status that matches the domain ignoring case, else null."""
    expr = None
    for value in domain:
        cond = F.lower(col(c)) == F.lit(value.lower())
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def in_domain_or_null(c: str | Column, domain: Iterable[str]) -> Column:
    """A status passes its domain check when null or equal to a domain value ignoring case."""
    return col(c).isNull() | status_in(c, domain)


def keyword(c: str | Column) -> Column:
    """Request kinds compare after trimming surrounding spaces and ignoring case."""
    return F.lower(F.trim(col(c)))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name as stored; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def days_between(end: str | Column, start: str | Column) -> Column:
    return F.datediff(col(end), col(start))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone (epoch days, floored)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    return col(c).cast(MONEY_SUM)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY_SUM)


def fine_for_days(days: str | Column, rate: str = DAILY_RATE) -> Column:
    """Days late times the daily rate, as exact decimal money."""
    return (col(days).cast("decimal(10,0)") * F.lit(Decimal(rate))).cast(MONEY_SUM)


def round_half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up from the exact quotient; null on a zero or null divisor.

    Both sides are decimals with up to two fractional digits. They are divided as whole
    hundredths by integer division, so nothing is rounded before the last digit.
    """
    num, den = ((col(c) * F.lit(100)).cast("decimal(26,0)") for c in (numerator, denominator))
    size = F.abs(F.nullif(den, F.lit(0)))
    units = F.call_function("div", F.abs(num) * F.lit(2 * 10**scale) + size, size * F.lit(2))
    negative = (num < 0) != (den < 0)
    return F.when(negative, -units).otherwise(units).cast("double") / F.lit(float(10**scale))


def exact_count(c: str | Column) -> Column:
    """An integer count as a decimal, for exact division."""
    return col(c).cast("decimal(20,0)")


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


@cache
def _plain_letters() -> tuple[str, str, dict[str, str]]:
    """Letters and what they compare as, one for one, and those that compare as several letters.

    Follows the Unicode tables: canonical decomposition without combining marks, case folded.
    """
    single, plain, several = [], [], {}
    for code in range(128, 0x10000):
        letter = chr(code)
        if unicodedata.combining(letter) or "\uac00" <= letter <= "\ud7a3":
            continue
        result = _without_marks(_without_marks(letter).casefold())
        if result == letter:
            continue
        if len(result) == 1:
            single.append(letter)
            plain.append(result)
        elif result:
            several[letter] = result
    return "".join(single), "".join(plain), several


def folded(c: str | Column) -> Column:
    """The value as unique keys compare it: without accents and case, all other differences kept.

    Korean syllables stay as they are written.
    """
    value = col(c)
    single, plain, several = _plain_letters()
    other = F.lower(F.translate(F.regexp_replace(value, r"\p{Mn}+", ""), single, plain))
    spelled = F.create_map(*(F.lit(x) for pair in several.items() for x in pair))
    other = F.array_join(F.transform(F.split(other, ""), lambda letter: F.coalesce(spelled[letter], letter)), "")
    return F.when(value.rlike(r"^[\x00-\x7F]*\z"), F.lower(value)).otherwise(other)
