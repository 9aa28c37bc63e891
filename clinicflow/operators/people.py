"""Patient records of one person: finding them by shared phone or e-mail, and merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import clean
from clinicflow.operators.components import connected_components


def surviving_records(patients: DataFrame) -> DataFrame:
    """``(patient_id, master_id)``: the least id among the records of the same person.

    Records are one person's when a phone or an e-mail is equal, trimmed and ignoring case, over
    any chain of such matches. Each record is linked to the first one with its phone and the first
    with its e-mail, so a phone that many records share makes no pairs among them.
    """
    contacts = (patients.select("patient_id", F.posexplode(F.array(F.lower(clean(F.col("phone"))), F.lower(clean(F.col("email")))))
                                .alias("kind", "contact")).where("contact <> ''"))
    first = contacts.groupBy("kind", "contact").agg(F.min("patient_id").alias("b"))
    links = contacts.join(first, ["kind", "contact"]).select(F.col("patient_id").alias("a"), "b").where("a <> b")
    roots = connected_components(links).select(F.col("node").alias("patient_id"), F.col("root").alias("master_id"))
    return (patients.select("patient_id").distinct().join(roots, "patient_id", "left")
            .select("patient_id", F.coalesce("master_id", "patient_id").alias("master_id")))


def merged_people(patients: DataFrame, visits: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per patient record: its surviving record, and the records and visits of that person."""
    seen = visits.select("visit_id", "patient_id").distinct().groupBy("patient_id").agg(F.count("*").alias("v"))
    records = patients.groupBy("patient_id").agg(F.count("*").alias("r"))
    people = (survivors.join(records, "patient_id").join(seen, "patient_id", "left").groupBy("master_id")
              .agg(F.sum("r").alias("record_count"), F.coalesce(F.sum("v"), F.lit(0)).alias("visit_count")))
    return (patients.select("patient_id").join(survivors, "patient_id").join(people, "master_id")
            .select("patient_id", "master_id", "record_count", "visit_count"))


def with_survivors(visits: DataFrame, survivors: DataFrame) -> DataFrame:
    """Visits moved to their patient's surviving record; visits of unknown patients stay as they are."""
    moved = F.coalesce("master_id", "patient_id").alias("patient_id")
    return visits.join(survivors, "patient_id", "left").select(*(moved if c == "patient_id" else c for c in visits.columns))
