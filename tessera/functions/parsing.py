"""Lenient parsing of text fields.

Input files keep values as text, with padding, ``NA``, empty fields and bad values. Each
helper turns one text column into a typed column, giving NULL where the text is not a valid
value instead of failing the job, so the rules hold whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: space and tab.
BLANKS = " \t"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A finite decimal number, optionally with an exponent (as Java's number parser reads it).
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_blanks(col: Column) -> Column:
    """Removes spaces and tabs from both ends."""
    return F.btrim(col, F.lit(BLANKS))


def int_or_null(col: Column, dtype: str = "int") -> Column:
    """Integer value of trimmed text that is an optionally signed integer, else NULL."""
    t = strip_blanks(col)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))


def iso_date_or_null(col: Column) -> Column:
    """Date of trimmed text in ``yyyy-MM-dd`` form naming a real day, else NULL."""
    t = strip_blanks(col)
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def decimal_or_null(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal value of trimmed numeric text that fits the type, else NULL."""
    t = strip_blanks(col)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def finite_number_or_null(col: Column) -> Column:
    """Double value of trimmed text that is a finite decimal number, else NULL."""
    t = strip_blanks(col)
    v = F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def lenient_amount(col: Column) -> Column:
    """A price or quantity as a double; 0 when absent or unreadable.

    The trimmed text is read as a finite number; failing that, with every ``,`` read as
    ``.`` (so ``1,5`` is 1.5); failing that, 0 (so ``1,234.50``, ``NaN`` and ``abc`` are 0).
    """
    first = finite_number_or_null(col)
    second = finite_number_or_null(F.translate(col, ",", "."))
    return F.coalesce(first, second, F.lit(0.0))
