"""Forecasts over the visit tables."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators import forecasts
from clinicflow.operators import readmission_risk as readmissions
from clinicflow.session import new_work_dir, shared_dir
from clinicflow.sources.warehouse import read_input

#: What is loaded before this day is known; forecasts and scores are for the time from it on.
START = dt.date(2024, 1, 1)


def forecast_visits(spark: SparkSession, root: str, start: dt.date = START) -> DataFrame:
    """Each hospital's visits in the twelve months from ``start``, with a range to plan capacity by."""
    shared_dir(spark)
    return forecasts.forecast_visits(read_input(spark, root, "visit_facts"), start)


def readmission_risk(spark: SparkSession, root: str, start: dt.date = START) -> DataFrame:
    """The chance that each patient admitted from ``start`` on is admitted again within 30 days.

    The model learns from earlier admissions. It is saved, and the scores are those of the saved copy.
    """
    path = new_work_dir(spark, "readmission-model") + "/model"
    rows = readmissions.admissions(read_input(spark, root, "visit_facts"), read_input(spark, root, "patient_registry")).checkpoint()
    model = readmissions.fit(rows, start)
    if model is not None:
        model.write().save(path)
        model = PipelineModel.load(path)
    return readmissions.score(model, rows, start)
