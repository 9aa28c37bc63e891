"""Text cleaning of upload values: trimming and canonical enum spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, line breaks, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# Canonical spellings of the enumerated upload fields.
GENDERS = ["Male", "Female", "Other"]
VISIT_TYPES = ["OPD", "Emergency", "IPD", "Follow-up"]
PAYMENT_METHODS = ["Cash", "Insurance", "Card", "UPI"]
HOSPITAL_TYPES = ["Government", "Private", "Charity"]
SEVERITY_LEVELS = ["Low", "Medium", "High", "Critical"]
VISIT_STATUSES = ["Completed", "Cancelled", "Pending"]

ENUMS = {"gender": GENDERS, "visit_type": VISIT_TYPES, "payment_method": PAYMENT_METHODS}


def strip(col: Column) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean(col: Column) -> Column:
    """Trimmed text with null turned into the empty string."""
    return F.coalesce(strip(col), F.lit(""))


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def normalize_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim every listed column and turn nulls into empty strings; other columns are kept."""
    return df.select(*[clean(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def canonical(col: Column, values: list[str], trim: bool = True) -> Column:
    """The canonical spelling of a value matched ignoring case and surrounding space, else null."""
    lookup = F.create_map(*[x for v in values for x in (F.lit(v.lower()), F.lit(v))])
    return F.try_element_at(lookup, F.lower(strip(col) if trim else col))


def canonicalize(df: DataFrame) -> DataFrame:
    """Replace gender, visit_type and payment_method by their canonical spelling or null."""
    return df.select(*[canonical(F.col(c), ENUMS[c]).alias(c) if c in ENUMS else F.col(c)
                       for c in df.columns])
