"""Shared predicates and measures over deals, as native column expressions.

All arithmetic stays in decimals so that sums are exact and rounding happens
once, half away from zero, at the end.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens import vocab


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def recent(as_of: dt.date | str, months: int = 12, date_col: str = "deal_date") -> Column:
    """Deal date on or after ``as_of`` minus ``months`` calendar months.

    Month ends clamp (31 March minus one month is 28 or 29 February); there is
    no upper bound and NULL dates never pass.
    """
    return F.col(date_col) >= F.add_months(F.lit(as_date(as_of)), -months)


def discount(start: str = "start_cost", deal: str = "deal_cost") -> Column:
    """Unrounded discount in percent, NULL when the start cost is not positive."""
    s, d = F.col(start), F.col(deal)
    return F.when(s > 0, (s - d) / s * 100)


def discount_or_zero(start: str = "start_cost", deal: str = "deal_cost") -> Column:
    """Discount in percent counting a non-positive start cost as 0."""
    return F.coalesce(discount(start, deal), F.lit(0))


def stored_discount(start: str = "start_cost", deal: str = "deal_cost") -> Column:
    """The stored ``discount_pct``: discount rounded to 2 places, 0 when the
    start cost is not positive; NULL when it does not fit ``decimal(5,2)``."""
    return F.round(discount_or_zero(start, deal), 2).try_cast("decimal(5,2)")


def avg_discount(start: str = "start_cost", deal: str = "deal_cost") -> Column:
    """Mean discount over deals with a positive start cost, 2 places."""
    return F.round(F.avg(discount(start, deal)), 2).try_cast("decimal(7,2)")


def month(date_col: str = "deal_date") -> Column:
    """Calendar month as ``YYYY-MM``."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def whole(amount: Column) -> Column:
    """Round to a whole number half away from zero, as a long."""
    return F.round(amount, 0).cast("long")


def exact_volume(col: str = "deal_cost") -> Column:
    """Exact decimal sum."""
    return F.sum(F.col(col)).cast("decimal(28,2)")


def mean_of_ints_1dp(col: str) -> Column:
    """Mean of a non-negative integer column to 1 place, half away from zero.

    Computed from the integer sum and count so no intermediate rounding can
    flip the last digit: floor((20 * sum + n) / (2 * n)) / 10.
    """
    total = F.sum(F.col(col).cast("decimal(38,0)"))
    n = F.count(F.col(col)).cast("decimal(38,0)")
    tenths = F.floor((total * 20 + n) / (n * 2))
    return F.when(n > 0, (tenths.cast("decimal(38,0)") / 10)).cast("decimal(6,1)")


def mean_whole(col: str = "deal_cost") -> Column:
    """Mean of a decimal column rounded to a whole number, from sum and count."""
    total = F.sum(F.col(col))
    n = F.count(F.col(col))
    return F.when(n > 0, F.round(total / n, 0)).cast("long")


def is_contractor(type_col: str = "company_type",
                  excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> Column:
    """Company type not in the excluded list; a NULL type fails, 'unknown' passes."""
    return F.coalesce(~F.col(type_col).isin(list(excluded)), F.lit(False))


def is_non_contractor(type_col: str = "company_type",
                      excluded: Iterable[str] = vocab.EXCLUDED_TYPES) -> Column:
    return F.coalesce(F.col(type_col).isin(list(excluded)), F.lit(False))


def in_capital(region_col: str = "region",
               patterns: Iterable[str] = vocab.CAPITAL_PATTERNS) -> Column:
    """Region contains one of the capital spellings, ignoring case."""
    return F.coalesce(contains_any(F.lower(F.col(region_col)), patterns), F.lit(False))


def stem_pattern(stems: Iterable[str]) -> str:
    """A regular expression matching any of the (lower-cased) stems literally."""
    return "|".join(re.escape(x.lower()) for x in stems)


def contains_any(text: Column, stems: Iterable[str]) -> Column:
    """True when the (already lower-cased) text contains any stem.

    One alternation of the escaped stems runs as a single compiled regular
    expression inside generated code.
    """
    return text.rlike(stem_pattern(stems))


def first_match(texts: list[Column], patterns: Iterable[tuple[str, str]]) -> Column:
    """Value of the first (pattern, value) pair, in list order, whose
    lower-cased pattern occurs in any of the (already lower-cased) texts;
    NULL when none does. Pattern order outranks text order.

    A single regular expression first tells whether any pattern occurs; only
    then is the ordered chain of substring tests evaluated.
    """
    patterns = list(patterns)
    guard = None
    for t in texts:
        g = t.rlike(stem_pattern(p for p, _ in patterns))
        guard = g if guard is None else (guard | g)
    chain = None
    for p, v in patterns:
        cond = None
        for t in texts:
            c = F.instr(t, F.lit(p.lower())) > 0
            cond = c if cond is None else (cond | c)
        chain = F.when(cond, F.lit(v)) if chain is None else chain.when(cond, F.lit(v))
    return F.when(guard, chain)
