"""Schema rules the storage layer does not enforce: not-null, enum, length, uniqueness, references.

Each table is scanned once: every row yields an array of its violations, which is exploded
and de-duplicated. Uniqueness is a grouped count over the key. Reference checks are anti
joins per column; dimension tables of fixed size plan as broadcasts, the patient table as a
shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import calendar_key_in_range
from clinicflow.functions.text import (GENDERS, HOSPITAL_TYPES, PAYMENT_METHODS, SEVERITY_LEVELS,
                                       VISIT_STATUSES, VISIT_TYPES)
from clinicflow.session import shared_dir

#: Missing values that every task may hold to find their rows.
FEW_VALUES = 100_000

# Per table: first column, not-null columns, enum columns and maximum text lengths.
RULES = {
    "patient_registry": dict(
        key="patient_id", not_null=["patient_name", "age", "gender"], enum={"gender": GENDERS},
        length={"patient_name": 255, "phone": 20, "email": 255, "address": 500, "city": 100,
                "state": 100, "pincode": 10}),
    "hospital_registry": dict(
        key="hospital_id", not_null=["hospital_name", "hospital_type"], enum={"hospital_type": HOSPITAL_TYPES},
        length={"hospital_name": 255, "address": 500, "city": 100, "state": 100, "pincode": 10,
                "phone": 20, "email": 255}),
    "doctor_registry": dict(
        key="doctor_id", not_null=["doctor_name", "specialization"], enum={},
        length={"doctor_name": 255, "specialization": 255, "qualification": 255, "phone": 20, "email": 255}),
    "disease_catalog": dict(
        key="disease_id", not_null=["disease_name"], enum={"severity_level": SEVERITY_LEVELS},
        length={"disease_name": 255, "disease_category": 100}, unique=["disease_name"]),
    "treatment_catalog": dict(
        key="treatment_id", not_null=["treatment_name"], enum={},
        length={"treatment_name": 255, "treatment_type": 100}),
    "medication_catalog": dict(
        key="medication_id", not_null=["medication_name"], enum={},
        length={"medication_name": 255, "manufacturer": 255, "category": 100}),
    "visit_facts": dict(
        key="visit_id", not_null=["patient_id", "doctor_id", "hospital_id", "visit_date_id", "visit_type",
                                  "total_cost", "payment_method"],
        enum={"visit_type": VISIT_TYPES, "payment_method": PAYMENT_METHODS, "status": VISIT_STATUSES},
        length={}),
}

# (table, column) -> (referenced table, referenced key)
REFERENCES = [
    ("visit_facts", "patient_id", "patient_registry", "patient_id"),
    ("visit_facts", "doctor_id", "doctor_registry", "doctor_id"),
    ("visit_facts", "hospital_id", "hospital_registry", "hospital_id"),
    ("visit_facts", "disease_id", "disease_catalog", "disease_id"),
    ("visit_facts", "treatment_id", "treatment_catalog", "treatment_id"),
    ("visit_facts", "medication_id", "medication_catalog", "medication_id"),
    ("doctor_registry", "hospital_id", "hospital_registry", "hospital_id"),
]


def _violation(cond, column: str, rule: str):
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def table_violations(name: str, df: DataFrame) -> DataFrame:
    """Rows of one table that break its rules: (table_name, id, column_name, rule), distinct."""
    r = RULES[name]
    checks = [_violation(F.col(c).isNull(), c, "not_null") for c in r["not_null"]]
    checks += [_violation(F.col(c).isNotNull() & ~F.col(c).isin(vals), c, "enum") for c, vals in r["enum"].items()]
    checks += [_violation(F.length(c) > n, c, "length") for c, n in r["length"].items()]
    per_row = (df.select(F.col(r["key"]).cast("long").alias("id"),
                         F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
               .select(F.lit(name).alias("table_name"), "id", "v.column_name", "v.rule"))
    key = r["key"]
    dup_keys = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("id"),
                        F.lit(key).alias("column_name"), F.lit("unique").alias("rule")))
    out = per_row.unionByName(dup_keys)
    for col in r.get("unique", []):
        dup_vals = (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(col))
        rows = (df.join(dup_vals, col, "left_semi")
                .select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("id"),
                        F.lit(col).alias("column_name"), F.lit("unique").alias("rule")))
        out = out.unionByName(rows)
    return out.distinct()


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of all tables, keyed by (table_name, id, column_name, rule)."""
    parts = [table_violations(n, tables[n]) for n in RULES if n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(tables: dict[str, DataFrame], calendar_start: str = "2020-01-01",
            calendar_end: str = "2024-12-31") -> DataFrame:
    """Non-null keys that point to no row of their dimension, and visit dates off the calendar.

    A table's keys are turned into rows ``(column, value)`` and its distinct values looked up together,
    so it is read twice, however many keys it has, and a key that many rows share is looked up once.
    Up to ``FEW_VALUES`` missing values go to the rows; only more than that gather the rows by value.
    """
    shared_dir(next(iter(tables.values())).sparkSession)  # makes sure a reliable checkpoint folder is set
    parts = []
    for table in dict.fromkeys(t for t, *_ in REFERENCES):
        refs = [(col, ref, key) for t, col, ref, key in REFERENCES if t == table]
        columns = [col for col, *_ in refs] + ["visit_date_id"] * (table == "visit_facts")
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing_value")) for c in columns))
        rows = (tables[table].select(F.col(RULES[table]["key"]).cast("long").alias("id"), F.explode(pairs).alias("p"))
                .select("id", "p.*").where("missing_value is not null"))
        known = reduce(DataFrame.unionByName, (tables[ref].select(F.lit(col).alias("column_name"), F.col(key).cast("long").alias("missing_value"))
                                               for col, ref, key in refs))
        on_calendar = (F.col("column_name") == "visit_date_id") & calendar_key_in_range(F.col("missing_value"), calendar_start, calendar_end)
        missing = (rows.select("column_name", "missing_value").distinct().where(~on_calendar)
                   .join(known, ["column_name", "missing_value"], "left_anti")).checkpoint()
        if missing.count() <= FEW_VALUES:
            missing = F.broadcast(missing)
        parts.append(rows.join(missing, ["column_name", "missing_value"])
                     .select(F.lit(table).alias("table_name"), "id", "column_name", "missing_value"))
    return reduce(DataFrame.unionByName, parts).distinct()
