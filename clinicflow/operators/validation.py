"""Upload row checks: type coercion with fallback values, and first-failing-rule validation.

Both trim every upload column once (see :func:`clinicflow.functions.text.normalize_text`)
and then evaluate plain column expressions on the trimmed text: narrow projections, no
shuffle. The expressions below assume trimmed, non-null text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import parse_upload_date
from clinicflow.functions.numbers import money, truncated_int
from clinicflow.functions.text import (GENDERS, HOSPITAL_TYPES, PAYMENT_METHODS, VISIT_TYPES,
                                       canonical, normalize_text)
from clinicflow.sources.uploads import UPLOAD_COLUMNS

# Fallback values for missing optional upload fields.
DEFAULT_HOSPITAL_TYPE = "Private"
DEFAULT_BEDS = 100
DEFAULT_ESTABLISHED_YEAR = 2000
DEFAULT_SPECIALIZATION = "General Medicine"
DEFAULT_QUALIFICATION = "MBBS"
DEFAULT_EXPERIENCE_YEARS = 5
DEFAULT_FEE = "500.00"
DEFAULT_DISEASE_CATEGORY = "General"
DEFAULT_SEVERITY = "Medium"

# Longest text each column may hold, in characters.
MAX_LENGTHS = {
    "patient_name": 255, "phone": 20, "email": 255, "address": 500, "city": 100, "state": 100,
    "pincode": 10, "doctor_name": 255, "specialization": 255, "hospital_name": 255,
    "hospital_state": 100, "disease_name": 255,
}

OPTIONAL_INTS = ["visit_duration_minutes", "beds_count"]
OPTIONAL_MONEY = ["consultation_fee"]

MESSAGES = {
    "gender": "Invalid gender; must be Male, Female, or Other",
    "visit_type": "Invalid visit_type; must be OPD/Emergency/IPD/Follow-up",
    "payment_method": "Invalid payment_method; must be Cash/Insurance/Card/UPI",
    "cost_required": "total_cost is required",
}


def _t(c: str) -> Column:
    return F.col(c)


def coerced_columns() -> dict[str, Column]:
    """Typed upload values with fallbacks, as expressions over the raw upload columns."""
    duration = truncated_int(_t("visit_duration_minutes"), trim=False)
    beds = truncated_int(_t("beds_count"), trim=False)
    fee = money(_t("consultation_fee"), trim=False)
    htype = _t("hospital_type")
    return {
        "age": truncated_int(_t("age"), trim=False),
        "total_cost": money(_t("total_cost"), trim=False),
        "visit_duration_minutes": F.when(duration != 0, duration),
        "beds_count": F.when((_t("beds_count") == "") | (beds == 0), F.lit(DEFAULT_BEDS)).otherwise(beds),
        "consultation_fee": F.when((_t("consultation_fee") == "") | (fee == 0),
                                   F.lit(DEFAULT_FEE).cast("decimal(10,2)")).otherwise(fee),
        "hospital_type": F.when(htype == "", F.lit(DEFAULT_HOSPITAL_TYPE)).otherwise(canonical(htype, HOSPITAL_TYPES, trim=False)),
        "hospital_state": F.when(_t("hospital_state") == "", _t("state")).otherwise(_t("hospital_state")),
        "specialization": F.when(_t("specialization") == "", F.lit(DEFAULT_SPECIALIZATION)).otherwise(_t("specialization")),
    }


def coerce_and_default(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Convert upload numbers and fill fallbacks; unconvertible values give null."""
    keep = keep if keep is not None else [c for c in ("source_file", "line_no", "copy") if c in df.columns]
    cols = coerced_columns()
    df = normalize_text(df, UPLOAD_COLUMNS)
    return df.select(*keep, *[cols[c].alias(c) for c in (
        "age", "total_cost", "visit_duration_minutes", "beds_count", "consultation_fee",
        "hospital_type", "hospital_state", "specialization")])


def _invalid(c: str) -> Column:
    return F.concat(F.lit(f"Invalid {c}: "), _t(c))


def _late_failure(c: str) -> Column | None:
    """Condition under which column ``c`` fails the last validation rule, or None."""
    conds = []
    if c == "age":
        conds.append(truncated_int(_t(c), trim=False).isNull())
    if c in OPTIONAL_INTS:
        conds.append((_t(c) != "") & truncated_int(_t(c), trim=False).isNull())
    if c in OPTIONAL_MONEY:
        conds.append((_t(c) != "") & money(_t(c), trim=False).isNull())
    if c == "hospital_type":
        conds.append((_t(c) != "") & canonical(_t(c), HOSPITAL_TYPES, trim=False).isNull())
    if c in MAX_LENGTHS:
        conds.append(F.length(_t(c)) > MAX_LENGTHS[c])
    if not conds:
        return None
    out = conds[0]
    for x in conds[1:]:
        out = out | x
    return out


def error_message() -> Column:
    """The message of a row's first failing rule, or null for a valid row."""
    rules = [
        (canonical(_t("gender"), GENDERS, trim=False).isNull(), F.lit(MESSAGES["gender"])),
        (canonical(_t("visit_type"), VISIT_TYPES, trim=False).isNull(), F.lit(MESSAGES["visit_type"])),
        (canonical(_t("payment_method"), PAYMENT_METHODS, trim=False).isNull(), F.lit(MESSAGES["payment_method"])),
        (_t("total_cost") == "", F.lit(MESSAGES["cost_required"])),
        (money(_t("total_cost"), trim=False).isNull(), _invalid("total_cost")),
        (parse_upload_date(_t("visit_date"), trim=False).isNull(), _invalid("visit_date")),
    ]
    for c in UPLOAD_COLUMNS:
        cond = _late_failure(c)
        if cond is not None:
            rules.append((cond, _invalid(c)))
    expr = F.when(*rules[0])
    for cond, msg in rules[1:]:
        expr = expr.when(cond, msg)
    return expr


def validate_rows(df: DataFrame) -> DataFrame:
    """Trim the upload columns and add ``error_message``: null for a valid row, else its first
    failing rule."""
    return normalize_text(df, UPLOAD_COLUMNS).withColumn("error_message", error_message())
