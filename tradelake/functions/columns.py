"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from native Spark
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelake.model import GEO_PREFIX, MONEY_SQL, NULL_TOKENS

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
ZERO = r"^\s*[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text value, or NULL when it is one of the "no value" tokens."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def money(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Landed money text as ``decimal(18,2)``.

    Null tokens give NULL; any other text that is not a number fails the job
    (ANSI cast), so a corrupt value never loads silently.
    """
    return null_if_token(c, tokens).cast(MONEY_SQL)


def try_money(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Like :func:`money` but NULL instead of an error for unreadable text."""
    return null_if_token(c, tokens).try_cast(MONEY_SQL)


def is_number(c: str | Column) -> Column:
    """Whether a text is a decimal number of any size, as a cast would read it."""
    return _col(c).rlike(NUMBER)


def is_zero(c: str | Column) -> Column:
    """Whether a text is a number equal to 0, before any rounding."""
    return _col(c).rlike(ZERO)


def sum_money(c: str | Column, type_sql: str = MONEY_SQL) -> Column:
    """Exact sum of a money column, 0 when every value is NULL or none exists."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(type_sql)


def year_start_date(year: str | Column) -> Column:
    """1 January of the year, as a date."""
    return F.make_date(_col(year).cast("int"), F.lit(1), F.lit(1))


def geo_code(state: str | Column, prefix: str = GEO_PREFIX) -> Column:
    """ISO 3166-2 subdivision code; NULL when the state is NULL."""
    return F.concat(F.lit(prefix), _col(state))


def label_fallback(short: str | Column, official: str | Column) -> Column:
    """The curated short label when present, else the official name."""
    return F.coalesce(_col(short), _col(official))


# Leading or trailing runs of any Unicode white space (no-break space included).
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def unicode_trim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space, not only ASCII spaces."""
    return F.regexp_replace(_col(c), "(?U)" + _OUTER_SPACE, "")


def short_label(c: str | Column) -> Column:
    """The text before its first comma (the whole text without one), trimmed.

    Official product descriptions put qualifiers after the first comma, so
    this gives a chart-ready name. Only the comma cuts; NULL stays NULL.
    """
    return unicode_trim(F.substring_index(_col(c), ",", 1))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def hhi_from_sums(sum_sq_cents: str | Column, total_cents: str | Column) -> Column:
    """Herfindahl-Hirschman Index from exact sums, rounded half away from zero.

    With shares s_i = e_i / T, HHI = sum((100 * s_i)^2) = 10000 * sum(e_i^2) / T^2.
    Both sums are exact whole numbers (money in cents). The four digits come from
    a long division, whose terms stay within ten times T^2: every total that fits
    the money type has an exact index. NULL when T is 0.
    """
    whole = _col(total_cents) * _col(total_cents)
    rest, index = _col(sum_sq_cents), F.lit(0)
    for _ in range(4):
        tenfold = (rest * F.lit(10)).cast("decimal(38,0)")
        index = index * 10 + F.call_function("div", tenfold, whole)
        rest = tenfold % whole
    rounded = index + F.when(rest * F.lit(2) >= whole, 1).otherwise(0)
    return F.when(_col(total_cents) != 0, rounded).cast("long")


def cents(c: str | Column) -> Column:
    """A money value as an exact whole number of cents (decimal(38,0))."""
    return (_col(c) * F.lit(100)).cast("decimal(38,0)")


def wall_time(value) -> Column:
    """A load-time literal as wall-clock time (no time zone), like the landed ``DT_CARGA``.

    Accepts a ``datetime`` or its text; built from text so the session's or
    the machine's time zone never shifts it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
