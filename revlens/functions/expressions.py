"""``Column`` helpers: predicates, aggregates, money rounding and calendar.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and, where the predicate allows, reach the Parquet scan as
pushed filters.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVENUE = "revenue_usd"

#: Money results: exact decimal sums carry two decimals and up to 36 digits.
MONEY_TOTAL = T.DecimalType(38, 2)

#: Period grains accepted by the time-series reports, and the ``trunc`` unit
#: each maps to.
GRAINS = {"month": "month", "quarter": "quarter", "year": "year"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- predicates -----------------------------------------------------------

def in_region(name: str, column: str = "region") -> Column:
    """Exact, case- and space-sensitive equality with a region name."""
    return F.col(column) == F.lit(name)


def in_year(year: int | str, column: str = "year") -> Column:
    """Equality with a year given as a number or a quoted number."""
    return F.col(column) == F.lit(int(year))


def name_matches(pattern: str, ignore_case: bool = False, column: str = "product_name") -> Column:
    """Substring match of ``pattern`` in a name.

    ``pattern`` is a plain value, never SQL text; it is matched literally.
    Case-sensitive matching becomes a pushed ``StringContains`` filter.
    """
    c = F.col(column)
    if ignore_case:
        return F.lower(c).contains(F.lit(pattern.lower()))
    return c.contains(F.lit(pattern))


def anchor_year(as_of: _dt.date | str | None = None) -> Column:
    """Calendar year of ``as_of``; of today's date when ``as_of`` is None."""
    if as_of is None:
        return F.year(F.current_date())
    return F.year(F.lit(as_of).cast("date"))


def since_years_back(years_back: int, as_of: _dt.date | str | None = None,
                     column: str = "year") -> Column:
    """Inclusive lower bound ``year >= year(as_of) - years_back``, no upper bound."""
    return F.col(column) >= anchor_year(as_of) - F.lit(years_back)


def half_year(quarter: str | Column = "quarter") -> Column:
    """'H1' for 'Q1'/'Q2', 'H2' for 'Q3'/'Q4', NULL for any other label."""
    q = col(quarter)
    return (F.when(q.isin("Q1", "Q2"), F.lit("H1"))
             .when(q.isin("Q3", "Q4"), F.lit("H2")))


def country_key(column: str | Column) -> Column:
    """Matching key for country spellings: trimmed and lower-cased; accents kept."""
    return F.lower(F.trim(col(column)))


def name_key(column: str | Column) -> Column:
    """Normalised product name: trimmed, white-space runs collapsed, lower-cased."""
    c = F.regexp_replace(col(column), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(c, r"\s+", " "))


# --- aggregates -----------------------------------------------------------

def total(column: str = REVENUE) -> Column:
    """Exact decimal sum of the non-null values; NULL for a group with none."""
    return F.sum(F.col(column)).cast(MONEY_TOTAL)


def mean(column: str = REVENUE) -> Column:
    """Mean of the non-null values as a double (exact sum over count); NULL for none.

    The exact decimal sum is converted to double once and divided by the
    count, so the result is the correctly rounded double of sum / count up to
    one final rounding, independent of partitioning.
    """
    c = F.col(column)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def mean_money(column: str = REVENUE) -> Column:
    """Exact mean rounded half away from zero to cents.

    Spark's decimal ``avg`` would first round to six places (so 100.00 over
    20,001 lines becomes 0.01 rather than 0.00); dividing the exact sum by the
    count keeps twelve places before the rounding to cents.
    """
    return money(F.try_divide(F.sum(F.col(column)), F.count(F.col(column))))


def money(c: str | Column, precision: int = 38) -> Column:
    """Round half away from zero to cents, as ``decimal(precision, 2)``.

    With ANSI mode on, a value too wide for ``precision`` raises an error.
    """
    return F.round(col(c), 2).cast(T.DecimalType(precision, 2))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


# --- calendar -------------------------------------------------------------

def period_start(grain: str, column: str = "sale_date") -> Column:
    """First day of the month, quarter or year containing the date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, got {grain!r}")
    return F.trunc(F.col(column), GRAINS[grain])


def month_index(column: str | Column) -> Column:
    """Months since year 0 of a date; consecutive months differ by one."""
    c = col(column)
    return F.year(c) * 12 + F.month(c) - 1


def quarter_label(column: str | Column = "sale_date") -> Column:
    """'Q1'..'Q4' for the calendar quarter of a date."""
    return F.concat(F.lit("Q"), F.quarter(col(column)).cast("string"))


def name_like(column: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """True where the whole name fits a wildcard ``pattern``.

    ``%`` stands for any characters, even none, and ``_`` for exactly one; a backslash makes the
    next character stand for itself.
    """
    parts = re.findall(r"\\.|.", pattern, re.S)
    wild = {"%": ".*", "_": "."}
    fits = "".join(wild.get(part) or f"\\x{{{ord(part[-1]):x}}}" for part in parts)
    return col(column).rlike(rf"(?s{'iu' if ignore_case else ''})\A{fits}\z")


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Quotient of two whole numbers, rounded half away from zero without an inexact step between.

    Both are decimals without places; the denominator is positive and the result fits a long.
    """
    halves = F.abs(numerator) * 2 + denominator
    return F.sign(numerator).cast("long") * F.call_function("div", halves, denominator * 2)
