"""Column expressions shared by every job.

All helpers return built-in Spark Column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
"""Stored money and quantity type."""

TOTAL = DecimalType(38, 4)
"""Type of every summed or multiplied amount in a result."""

# Task statuses a task may carry.
TASK_STATUSES = ["Open", "Working", "Pending Review", "Overdue", "Completed", "Cancelled"]

# BOQ cost types a line may carry.
COST_TYPES = ["Material", "Labour", "Equipment", "Subcontract", "Preliminary"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: str | _dt.date) -> _dt.date:
    """Parse an ISO day given as text, or pass a date through."""
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(d)


def lit_date(d: str | _dt.date) -> Column:
    return F.lit(as_date(d))


def month_start(d: str | _dt.date) -> _dt.date:
    """First day of the month of ``d``; computed once, folded as a literal."""
    d = as_date(d)
    return d.replace(day=1)


def n0(c: str | Column) -> Column:
    """NULL as 0."""
    return F.coalesce(col(c), F.lit(0))


def n0_money(c: str | Column) -> Column:
    """NULL as 0, keeping the decimal(18,4) type."""
    return F.coalesce(col(c), F.lit(0).cast(MONEY))


def blank(c: str | Column) -> Column:
    """True when a text value is NULL or empty."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def filled(c: str | Column) -> Column:
    """True when a text value is neither NULL nor empty."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def nz(c: str | Column) -> Column:
    """Zero as missing: 0 becomes NULL, so ``coalesce`` skips it."""
    return F.nullif(col(c), F.lit(0))


def ns(c: str | Column) -> Column:
    """Empty text as missing: '' becomes NULL."""
    return F.nullif(col(c), F.lit(""))


def total(c: str | Column) -> Column:
    """Cast an amount to the result type decimal(38,4)."""
    return col(c).cast(TOTAL)


def sum0(c: str | Column) -> Column:
    """Sum that is 0, not NULL, over no rows; typed decimal(38,4)."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(TOTAL)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as bigint (0 over no rows)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def mul_money(a: str | Column, b: str | Column) -> Column:
    """Exact decimal product of two decimal(18,4) values: decimal(37,8), never rounded.

    Amounts stay exact through sums; a result rounds once, when it is cast
    to decimal(38,4) for output.
    """
    return col(a).cast(MONEY) * col(b).cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Sum that is 0 over no rows, keeping the input's exact scale."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def line_amount(qty: str | Column = "qty", rate: str | Column = "rate") -> Column:
    """``qty * rate`` with NULL taken as 0 on both sides."""
    return mul_money(n0_money(qty), n0_money(rate))


def pct(a: str | Column, b: str | Column) -> Column:
    """Whole percentage rounded half up in doubles; 0 when the base is 0."""
    a = col(a).cast("double")
    b = col(b).cast("double")
    return (
        F.when(F.coalesce(b, F.lit(0.0)) == 0, F.lit(0))
        .otherwise(F.floor(a / b * F.lit(100.0) + F.lit(0.5)))
        .cast("bigint")
    )


def cost_type(item_group: str | Column) -> Column:
    """BOQ cost type of a catalogue item group; the first match wins.

    labour/labor gives Labour, else equipment/plant Equipment, else
    subcontract Subcontract, else Material. Preliminary never results.
    """
    g = F.lower(F.coalesce(col(item_group), F.lit("")))
    return (
        F.when(g.contains("labour") | g.contains("labor"), F.lit("Labour"))
        .when(g.contains("equipment") | g.contains("plant"), F.lit("Equipment"))
        .when(g.contains("subcontract"), F.lit("Subcontract"))
        .otherwise(F.lit("Material"))
    )


# Leading decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PREFIX = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def number_text(text: str | Column) -> Column:
    """The leading number of a text after removing commas, as text ('' when there is none)."""
    t = F.regexp_replace(F.trim(F.coalesce(col(text), F.lit(""))), ",", "")
    return F.regexp_extract(t, NUMBER_PREFIX, 1)


def number_value(number: str | Column) -> Column:
    """A number's text from :func:`number_text` as decimal(18,4): rounded to 4
    places, 0 when empty, infinite or too large."""
    return F.coalesce(col(number).try_cast(MONEY), F.lit(0).cast(MONEY))  # the cast rounds, once


def number_prefix(text: str | Column) -> Column:
    """Read the leading number of a text after removing commas; else 0.

    ``12abc`` gives 12, ``$5`` 0, ``1e3`` 1000; infinite or overflowing
    values give 0. The result is rounded to 4 places as decimal(18,4).
    """
    return number_value(number_text(text))


def decimal_or_zero(text: str | Column) -> Column:
    """A whole text read as a decimal after removing commas; 0 when empty or not a number."""
    t = F.regexp_replace(F.trim(F.coalesce(col(text), F.lit(""))), ",", "")
    v = t.try_cast(MONEY)
    return F.coalesce(v, F.lit(0).cast(MONEY))


def year_week(ts: str | Column) -> Column:
    """ISO week-numbering year * 100 + ISO week (Monday first)."""
    c = col(ts)
    return (F.extract(F.lit("YEAROFWEEK"), c) * 100 + F.weekofyear(c)).cast("int")


def null_as_empty(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def add_months(d: str | _dt.date, n: int) -> _dt.date:
    """``d`` moved by ``n`` calendar months, the day clamped to the month's end."""
    d = as_date(d)
    y, m = divmod(d.month - 1 + n, 12)
    y, m = d.year + y, m + 1
    nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - _dt.timedelta(days=1)).day
    return _dt.date(y, m, min(d.day, last))
