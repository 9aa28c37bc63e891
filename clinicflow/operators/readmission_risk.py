"""The readmission model: will an admitted patient be admitted again within 30 days?

A patient's history is counted in days, not visits, so a visit that was loaded twice changes nothing and
no window holds more than a row per day. The model is one MLlib pipeline, saved and loaded as a unit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_from_key, key_from_date
from clinicflow.operators.scalars import with_scalars

WITHIN_DAYS = 30

#: Spans, in days up to the admission, over which a patient's earlier days are counted.
SPANS = [30, 90, 365]
FEATURES = [f"{kind}_{span}" for kind in ("visits", "stays") for span in (*SPANS, "ever")] + ["stay_gap", "age", "age_unknown"]


def admissions(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """A row per patient and day of admission: its ``hospitals``, ``readmitted`` and the model's features.

    Features look at the patient's registry row and at visits up to that day. ``readmitted`` is null while
    fewer than 30 days of visits follow. Rows without a patient or a real date are left out.
    """
    dated = visits.withColumn("day", date_from_key(F.col("visit_date_id"))).where("day is not null")
    stay = F.col("visit_type") == "IPD"
    days = (dated.where("patient_id is not null").groupBy("patient_id", "day")
            .agg(F.collect_set(F.when(stay, F.struct("hospital_id"))).alias("hospitals"), F.coalesce(F.bool_or(stay), F.lit(False)).alias("stay"))
            .withColumn("at", F.unix_date("day")))
    by_day = Window.partitionBy("patient_id").orderBy("at")
    counts = {}
    for span in (*SPANS, "ever"):
        upto = by_day.rangeBetween(Window.unboundedPreceding if span == "ever" else -span, 0)
        # Counts range from one to thousands; their logarithms suit a linear model.
        counts[f"visits_{span}"] = F.log1p(F.count("*").over(upto))
        counts[f"stays_{span}"] = F.log1p(F.count_if("stay").over(upto))
    stay_day = F.when(F.col("stay"), F.col("at"))
    last = F.max(stay_day).over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    following = F.min(stay_day).over(by_day.rangeBetween(1, Window.unboundedFollowing))
    history = days.select("patient_id", "day", "hospitals", "stay", *(c.alias(name) for name, c in counts.items()),
                          F.log1p(F.least(F.coalesce(F.col("at") - last, F.lit(3650)), F.lit(3650))).alias("stay_gap"),
                          F.coalesce(following - F.col("at") <= WITHIN_DAYS, F.lit(False)).alias("again"))
    ages = patients.select("patient_id", F.col("age").cast("double").alias("age")).dropDuplicates(["patient_id"])
    known = F.date_diff("latest", "day") >= WITHIN_DAYS
    return (with_scalars(history.where("stay"), dated.agg(F.max("day").alias("latest"))).join(ages, "patient_id", "left")
            .withColumn("readmitted", F.when(known, F.col("again"))).withColumn("age_unknown", F.col("age").isNull().cast("double"))
            .fillna(0.0, ["age"]).select("patient_id", "day", "hospitals", "readmitted", *FEATURES))


def fit(rows: DataFrame, start: dt.date) -> PipelineModel | None:
    """A model of the admissions whose following 30 days ended before ``start``.

    It is None when none of them, or all, were readmitted, as there is nothing to tell apart then.
    """
    known = (rows.where(F.date_add("day", WITHIN_DAYS) < F.lit(start)).where("readmitted is not null")
             .withColumn("label", F.col("readmitted").cast("double")))
    if known.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, probabilityCol="chances")]).fit(known)


def score(model: PipelineModel | None, rows: DataFrame, start: dt.date) -> DataFrame:
    """``(patient_id, hospital_id, visit_date_id, probability, readmitted)`` per admission from ``start`` on.

    Without a model every probability is one half.
    """
    later = rows.where(F.col("day") >= F.lit(start))
    scored = (later.withColumn("probability", F.lit(0.5)) if model is None else
              model.transform(later).withColumn("probability", vector_to_array("chances")[1]))
    return scored.select("patient_id", F.explode("hospitals.hospital_id").alias("hospital_id"),
                         key_from_date(F.col("day")).alias("visit_date_id"), "probability", "readmitted")
