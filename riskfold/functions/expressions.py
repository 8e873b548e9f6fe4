"""Column expressions shared by every feature builder.

Credit histories are dirty: amounts may be NaN, statuses mix digits and
letters, denominators are often zero.  These helpers give each of those
cases one explicit meaning and stay inside Spark's code-generated
expression engine (no Python runs per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A status or numeric text counts as a number when it matches this pattern,
# optionally surrounded by whitespace ("2", " 3 ", "1.5", "-2e1").
NUMERIC_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0; a null predicate gives 0, never null."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: str | Column) -> Column:
    """Replace null by 0 while keeping the column's numeric type."""
    return F.coalesce(col(c), F.lit(0))


def div_or_zero(numer: str | Column, denom: str | Column) -> Column:
    """numer / denom as a double; 0 when denom is 0 or either side is null."""
    return F.coalesce(F.try_divide(col(numer), col(denom)), F.lit(0.0))


def div_or_null(numer: str | Column, denom: str | Column) -> Column:
    """numer / denom as a double; null when denom is 0 or either side is null."""
    return F.try_divide(col(numer), col(denom))


def eps_ratio(numer: str | Column, denom: str | Column, eps: float = 1e-9) -> Column:
    """numer / (denom + eps), null when denom is 0 or either side is null."""
    return F.try_divide(col(numer), F.nullif(col(denom), F.lit(0)) + F.lit(eps))


def floor_at_zero(c: str | Column) -> Column:
    """Negative values become 0; null stays null (unlike greatest(x, 0))."""
    c = col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def nan_to_null(c: str | Column) -> Column:
    """Treat floating NaN as missing."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def parse_number(text: str | Column) -> Column:
    """Text read as a double when it is a plain decimal number, else null.

    Surrounding whitespace is ignored.  Letters such as the status codes
    'C' and 'X', and Java-only spellings like '1d', give null.
    """
    t = col(text)
    return F.when(
        t.rlike(NUMERIC_TEXT), F.regexp_extract(t, NUMERIC_TEXT, 1).cast("double")
    )
