"""Reusable predicates and value cleaners (binary flags, code domains, segments)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def binary_flag(col) -> Column:
    """1 if the value is 1; anything else, NULL included, is 0."""
    return F.when(_c(col) == 1, F.lit(1)).otherwise(F.lit(0))


def recode_domain(col, allowed: Iterable, other) -> Column:
    """Keep codes in ``allowed``; replace everything else, NULL included."""
    return F.when(_c(col).isin(list(allowed)), _c(col)).otherwise(F.lit(other))


def guard_range(col, lo, hi, other) -> Column:
    """Keep values strictly inside ``(lo, hi)``, else a sentinel."""
    c = _c(col)
    return F.when((c > lo) & (c < hi), c).otherwise(F.lit(other))


def positional_flag(col, pos: int, codes: Sequence[str]) -> Column:
    """1 if character ``pos`` (1-based) of a flag string is one of ``codes``.

    A NULL or shorter string gives 0.
    """
    return F.when(F.substring(_c(col), pos, 1).isin(list(codes)), F.lit(1)).otherwise(F.lit(0))


# Order type codes, at character 40 of order_flags, that mark an enterprise order.
ENTERPRISE_ORDER_CODES = ("1", "2", "3", "4", "5", "6", "7")
ENTERPRISE_FLAG_POSITION = 40


def enterprise_order(col="order_flags") -> Column:
    return positional_flag(col, ENTERPRISE_FLAG_POSITION, ENTERPRISE_ORDER_CODES)


@dataclass(frozen=True)
class SegmentSpec:
    """A product segment: any-of tests on the category levels, brand and item name.

    Tests inside ``all_of`` are AND-ed; the groups in ``any_of`` are OR-ed.
    Each test is ``(column, values)`` for membership, ``(column, "~", pattern)``
    for an unanchored regular expression, or ``(column, ">", number)``.
    """

    name: str
    any_of: tuple
    measures: tuple = ("amt", "cnt")
    count_invalid: bool = False  # order counts include invalid lines
    paid_thresholds: tuple = ()  # extra distinct-order counts with paid above each value


def sql_literal(value) -> str:
    """A value as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def _test_sql(t) -> str:
    if len(t) == 3 and t[1] == "~":
        return f"coalesce(`{t[0]}` RLIKE {sql_literal(t[2])}, false)"
    if len(t) == 3 and t[1] == ">":
        return f"coalesce(`{t[0]}` > {sql_literal(t[2])}, false)"
    column, values = t
    return f"coalesce(`{column}` IN ({', '.join(sql_literal(v) for v in values)}), false)"


def segment_sql(spec: SegmentSpec) -> str:
    """The segment test as a SQL expression that is never NULL."""
    groups = ["(" + " AND ".join(_test_sql(t) for t in group) + ")" for group in spec.any_of]
    return "(" + " OR ".join(groups) + ")"


def segment_predicate(spec: SegmentSpec) -> Column:
    """Boolean column, never NULL, true where a line belongs to the segment."""
    return F.expr(segment_sql(spec))
