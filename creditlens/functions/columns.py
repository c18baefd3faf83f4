"""Column expressions: text reading rules, number parsing, rounding, labels.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.schemas import MISSING

ColumnOrName = Column | str

# Characters the dump reader strips from both ends of a field: space and tab.
_FIELD_PADDING = " \t"

# A decimal number: optional sign, digits, optional fraction.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dump_text(c: ColumnOrName) -> Column:
    """A text field as the upstream dump reader gives it.

    Leading and trailing spaces and tabs of the whole field are removed; then an
    empty field or the text ``NA`` becomes NULL.  The missing marker ``\\N`` is
    kept as text, and case, inner spaces and Unicode are untouched.
    """
    trimmed = F.btrim(_col(c), F.lit(_FIELD_PADDING))
    return F.when((trimmed == "") | (trimmed == "NA"), F.lit(None).cast("string")).otherwise(trimmed)


def parse_number(c: ColumnOrName) -> Column:
    """Text to an integer year: ``1999`` and ``1999.0`` give 1999.

    The missing marker, NULL, fractional values and any other text (``199?``)
    give NULL.  ``try_cast`` keeps junk from failing the job under ANSI mode.
    """
    text = F.btrim(_col(c), F.lit(_FIELD_PADDING))
    as_double = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    whole = (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(2147483648.0))
    return F.when(whole, as_double.cast("int"))


def bucket_floor(c: ColumnOrName, width: int = 10) -> Column:
    """Floor a number to the start of its bucket, such as a year to its decade."""
    x = _col(c)
    return (F.floor(x / F.lit(width)) * F.lit(width)).cast("int")


def percent_rounded(numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half-to-even to ``digits`` places.

    The order of operations matters for ties: 23/160 gives 14.37.  A zero
    denominator gives NULL.
    """
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return F.bround(ratio * F.lit(100.0), digits)


def infinite_to_null(c: ColumnOrName) -> Column:
    """Replace positive and negative infinity (and NaN) with NULL."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def label_as_text(c: ColumnOrName) -> Column:
    """A number as plain decimal text, without grouping or padding."""
    return _col(c).cast("string")


def format_thousands(c: ColumnOrName) -> Column:
    """A whole number as text with a comma before each group of three digits."""
    return F.format_number(_col(c).cast("long"), 0)


def is_missing_marker(c: ColumnOrName) -> Column:
    """True when the field is exactly the missing marker; NULL stays NULL."""
    return _col(c) == F.lit(MISSING)
