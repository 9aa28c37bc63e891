"""Where and with what diseases strike: diseases that share patients, and weeks with unusually many cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_from_key
from clinicflow.operators.scalars import with_scalars

#: Weeks that a week's cases are compared with, and the fewest cases that raise an alert.
BASELINE_WEEKS = 8
LEAST_CASES = 3


def comorbidities(visits: DataFrame, diseases: DataFrame) -> DataFrame:
    """Each pair of diseases that patients share, and its lift: how much oftener than by chance.

    Patients with the same set of diseases are counted together first, so pairs are formed once per
    distinct set. A set is no longer than the catalog, however often its patient comes.
    """
    catalog = diseases.select("disease_id", "disease_name").dropDuplicates(["disease_id"])
    had = (visits.where("patient_id is not null").select("patient_id", "disease_id").distinct()
           .join(catalog, "disease_id", "left_semi"))
    sets = (had.groupBy("patient_id").agg(F.array_sort(F.collect_set("disease_id")).alias("ids"))
            .groupBy("ids").agg(F.count("*").alias("n")))
    # A disease paired with itself counts the patients who have it.
    pairs = (sets.select("n", "ids", F.posexplode("ids").alias("at", "a"))
             .select("n", "a", F.explode(F.slice("ids", F.col("at") + 1, F.size("ids"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("both")))
    alone = pairs.where("a = b")

    def side(s: str) -> DataFrame:
        return (alone.join(catalog, alone["a"] == catalog["disease_id"])
                .select(F.col("a").alias(s), F.col("disease_name").alias(f"disease_name_{s}"), F.col("both").alias(f"patients_{s}")))

    counted = pairs.where("a < b").join(side("a"), "a").join(side("b"), "b")
    chance = F.col("patients_a").cast("double") * F.col("patients_b")
    return with_scalars(counted, sets.agg(F.sum("n").alias("everyone"))).select(
        F.col("a").alias("disease_id_a"), F.col("b").alias("disease_id_b"), "disease_name_a", "disease_name_b",
        "patients_a", "patients_b", F.col("both").alias("patients_both"),
        (F.col("both").cast("double") * F.col("everyone") / chance).alias("lift"))


def disease_outbreaks(visits: DataFrame, patients: DataFrame, diseases: DataFrame) -> DataFrame:
    """Weekly cases of each disease in each state, with an alert where they leap above the weeks before.

    A case is a patient, however often they come in a week. An alert needs ``LEAST_CASES`` cases, and
    more than the mean plus three population standard deviations of the ``BASELINE_WEEKS`` before. With
    n weeks that sum to s and whose squares sum to q, that is ``n*cases - s > 3*sqrt(n*q - s*s)``, which
    whole numbers decide exactly. Weeks too near the first visit have no baseline.
    """
    dated = visits.withColumn("day", date_from_key(F.col("visit_date_id"))).where("day is not null")
    weekly = dated.select("patient_id", "disease_id", F.trunc("day", "week").alias("week")).distinct()
    cases = (weekly.join(patients.where("state is not null").select("patient_id", "state"), "patient_id")
             .groupBy("state", "disease_id", "week").agg(F.count_distinct("patient_id").alias("case_count"))
             .join(diseases.select("disease_id", "disease_name"), "disease_id"))
    # A window holds a row per week at most. Weeks without cases add nothing to either sum.
    before = (Window.partitionBy("state", "disease_id").orderBy(F.unix_date("week"))
              .rangeBetween(-7 * BASELINE_WEEKS, -1))
    n, c = BASELINE_WEEKS, F.col("case_count")
    sums = (cases.withColumn("s", F.coalesce(F.sum(c).over(before), F.lit(0)))
            .withColumn("q", F.coalesce(F.sum(c * c).over(before), F.lit(0))))
    above = n * c - F.col("s")
    leap = (c >= LEAST_CASES) & (above > 0) & (above * above > 9 * (n * F.col("q") - F.col("s") * F.col("s")))
    known = F.date_sub("week", 7 * n) >= F.col("first_day")
    return with_scalars(sums, dated.agg(F.min("day").alias("first_day"))).select(
        "state", "disease_id", "disease_name", "week", "case_count",
        F.when(known, F.col("s") / n).alias("baseline_mean"), (known & leap).alias("alert"))
