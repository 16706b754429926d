"""Column expressions shared by every layer.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for exact money sums: 28 integer digits, 10 decimal places.
MONEY_SUM_TYPE = "decimal(38,10)"

# Text that stands in for NULL inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Values that a free-text yes/no flag treats as true after trim and lower-case.
TRUE_FLAG_VALUES = ["yes", "y", "true", "1"]

# Strict ISO calendar date text.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: str | dt.date | None) -> Column:
    """A DATE literal from ``yyyy-MM-dd`` text or a ``datetime.date``."""
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def money(c: str | Column) -> Column:
    """A double as an exact decimal, so that sums do not depend on row order."""
    return col(c).cast(MONEY_SUM_TYPE)


def money_sum(c: str | Column) -> Column:
    """SUM of a money column, exact before conversion back to double."""
    return F.sum(money(c)).cast("double")


def money_sum_or_zero(c: str | Column) -> Column:
    """SUM of a money column with NULL skipped, 0 when there is nothing to add."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY_SUM_TYPE)).cast("double")


def money_avg(c: str | Column) -> Column:
    """Mean of a money column: its exact sum, as double, over the count."""
    return F.sum(money(c)).cast("double") / F.count(col(c))


def round_half_even(c: str | Column, places: int = 1) -> Column:
    """Round to ``places`` decimals, half-way values to even."""
    return F.bround(col(c), places)


def norm_text(c: str | Column) -> Column:
    """Name normalisation used to match people and companies across documents."""
    return F.lower(F.trim(col(c)))


def md5_text(c: str | Column) -> Column:
    """Lower-case hex MD5 of a value's text form."""
    return F.md5(col(c).cast("string"))


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 of the columns as text joined by '-', NULL replaced by a sentinel."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def normalize_flag(c: str | Column) -> Column:
    """1 when the trimmed, lower-cased text is a 'yes' value, else 0 (NULL included)."""
    return F.when(F.lower(F.trim(col(c))).isin(TRUE_FLAG_VALUES), F.lit(1)).otherwise(F.lit(0))


def strict_iso_date(c: str | Column) -> Column:
    """DATE from exact ``yyyy-MM-dd`` text; anything else, impossible dates included, is NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_date(c: str | Column) -> Column:
    """DATE from text a date cast accepts; unparseable text is NULL instead of an error."""
    return _try_cast(col(c), "date")


def lenient_timestamp(c: str | Column) -> Column:
    """TIMESTAMP from text a timestamp cast accepts, NULL otherwise."""
    return _try_cast(col(c), "timestamp")


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (NULL if either is NULL)."""
    return F.datediff(col(later), col(earlier))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def literal_contains(c: str | Column, text: str) -> Column:
    """Case-sensitive literal substring test; % and _ carry no meaning."""
    return F.instr(col(c), F.lit(text)) > 0
