"""Number conversion of upload text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import strip

# Plain decimal text: optional sign, digits with an optional fraction. No exponent,
# thousands separator, NaN or infinity.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MONEY_LIMIT = "99999999.99"


def decimal_text(col: Column, trim: bool = True) -> Column:
    """Trimmed plain decimal text as ``decimal(38,10)``, else null."""
    text = strip(col) if trim else col
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("decimal(38,10)"))


def _cut(col: Column, digits: int, trim: bool) -> Column:
    """Decimal text with at most ``digits`` digits after the point, the rest dropped unrounded."""
    text = strip(col) if trim else col
    kept = F.regexp_extract(text, rf"^([+-]?[0-9]*\.?[0-9]{{0,{digits}}})", 1)
    # A zero in front completes text such as ".5", whose whole part is empty.
    whole = F.regexp_replace(kept, r"^([+-]?)", "$10")
    return F.when(text.rlike(_DECIMAL_TEXT), whole.try_cast("decimal(38,3)"))


def truncated_int(col: Column, trim: bool = True) -> Column:
    """Decimal text truncated toward zero to an int (``45.7`` gives 45); null if not convertible."""
    return _cut(col, 0, trim).try_cast("int")


def money(col: Column, trim: bool = True) -> Column:
    """Decimal text rounded half up to cents as ``decimal(10,2)``; null outside +-99,999,999.99."""
    # The third digit alone decides on rounding half up.
    rounded = F.round(_cut(col, 3, trim), 2)
    return F.when(F.abs(rounded) <= F.lit(MONEY_LIMIT).cast("decimal(10,2)"),
                  rounded.cast("decimal(10,2)"))
