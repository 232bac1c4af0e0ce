"""Column expressions shared by the operators: cleaning predicates, exact rounding and bands.

All of these are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_flagged(column: str = "is_duplicate") -> Column:
    """True for rows not marked as a producer retry: the flag is false or null.

    Written as ``IS NULL OR = false`` rather than ``NOT coalesce(...)`` so that Parquet can use it
    as a pushed filter.
    """
    flag = F.col(column)
    return flag.isNull() | (flag == F.lit(False))


def round_ratio_sql(num: str, den: str, digits: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` are SQL expressions of integral (or integral-valued decimal) type, and may
    be aggregates. The quotient is rounded in integer arithmetic, so the result is the exact
    rational value rounded once, with no binary floating point error: for example 1.005 rounds to
    1.01 and -0.125 to -0.13. A null or zero denominator gives null.
    """
    scale = 10 ** digits
    n, d = f"({num})", f"(nullif({den}, 0))"
    magnitude = f"((abs({n}) * {2 * scale} + abs({d})) div (2 * abs({d})))"
    return (f"(CASE WHEN ({n} < 0) <> ({d} < 0) AND {n} <> 0 THEN -1 ELSE 1 END"
            f" * {magnitude} / CAST({scale} AS DOUBLE))")


def round_ratio(num: str, den: str, digits: int) -> Column:
    """Column form of :func:`round_ratio_sql`."""
    return F.expr(round_ratio_sql(num, den, digits))


def scaled_long_sql(value: str, digits: int) -> str:
    """SQL turning a double with at most ``digits`` decimals into an exact integer of 10^-digits units."""
    return f"cast(round({value} * {10 ** digits}) AS BIGINT)"


def one_if_zero_sql(expr: str) -> str:
    """SQL for a denominator that falls back to 1 when it is 0 or null."""
    return f"(CASE WHEN coalesce({expr}, 0) = 0 THEN 1 ELSE {expr} END)"


def band(value: Column, rules: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """Label from strict thresholds, checked in order: ``[(15, 'red'), (8, 'amber')]``."""
    expr = None
    for threshold, label in rules:
        cond = value > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def delay_millis(arrival: str = "ingestion_time", event: str = "event_time") -> Column:
    """Arrival delay in whole milliseconds."""
    return F.unix_millis(F.col(arrival)) - F.unix_millis(F.col(event))


def non_empty(column: str) -> Column:
    """True when the string is neither null nor the empty string (spaces count as content)."""
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(""))


def as_utc(moment: datetime) -> datetime:
    """A timezone-aware datetime; naive values are taken as UTC, never as the machine's zone."""
    return moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment


def utc_hour(column: str) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.expr(f"unix_seconds({column}) div 3600 * 3600"))


def utc_date(column: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.expr(f"date_from_unix_date(CAST(floor(unix_seconds({column}) / 86400) AS INT))")
