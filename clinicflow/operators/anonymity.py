"""Hiding patients among others: groups of at least k that are told apart by coarse traits only.

Groups are cut in two for as long as both halves keep k patients. All cuts of a round are found together
from counts per age, gender and state, so the work depends on how many of these there are, and patients
are read once at either end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_from_key

LEAST_PATIENTS = 5

TRAITS = ["age_key", "gender_key", "state_key"]


def _with_traits(patients: DataFrame) -> DataFrame:
    """Add the traits in a form that is never null, so that they can be joined and compared."""
    return patients.withColumns({
        "age_key": F.coalesce("age", F.lit(-1)), "gender_key": F.coalesce("gender", F.lit("Unknown")),
        "state_key": F.coalesce("state", F.lit("Unknown"))})


def _best_cuts(cells: DataFrame, least: int) -> DataFrame:
    """``(part, trait, limit, value)``: the most even cut of each part that has one."""
    sizes = cells.groupBy("part").agg(F.sum("n").alias("size"))
    def option(trait: str, limit: Column, value: Column) -> Column:
        return F.struct(F.lit(trait).alias("trait"), limit.alias("limit"), value.alias("value"))

    options = F.array(option("age", F.col("age_key"), F.lit("")), option("gender", F.lit(0), F.col("gender_key")),
                      option("state", F.lit(0), F.col("state_key")))
    values = cells.select("part", "n", F.explode(options).alias("c"))
    counts = values.groupBy("part", "c.trait", "c.limit", "c.value").agg(F.sum("n").alias("n"))
    # An age limit takes all up to it; a gender or state takes its own. A window holds a row per value.
    upto = F.sum("n").over(Window.partitionBy("part", "trait").orderBy("limit"))
    halves = counts.withColumn("one", F.when(F.col("trait") == "age", upto).otherwise(F.col("n"))).join(sizes, "part")
    smaller = F.least("one", F.col("size") - F.col("one"))
    return (halves.where(smaller >= least).groupBy("part")
            .agg(F.max_by(F.struct("trait", "limit", "value"), F.struct(smaller, "trait", "limit", "value")).alias("cut"))
            .select("part", "cut.*"))


def hide_patients(patients: DataFrame, least: int = LEAST_PATIENTS) -> DataFrame:
    """``(patient_id, age_from, age_to, gender, state, group_size)`` for patients in groups of ``least`` or more.

    No group could be cut further by an age limit, or by one gender or state against the rest. A gender or
    state that a group does not share is null; one that is missing counts as 'Unknown'. Null ages count as the lowest
    but do not show in ``age_from``. Fewer patients than ``least`` in all give no rows.
    """
    known = _with_traits(patients.select("patient_id", "age", "gender", "state").dropDuplicates(["patient_id"])).checkpoint()
    open_cells = known.groupBy(*TRAITS).agg(F.count("*").alias("n")).withColumn("part", F.lit("")).checkpoint()
    closed = []
    while not open_cells.isEmpty():
        cut = open_cells.join(_best_cuts(open_cells, least), "part", "left").checkpoint()
        closed.append(cut.where("trait is null").select("part", "n", *TRAITS))
        inside = (F.when(F.col("trait") == "age", F.col("age_key") <= F.col("limit"))
                  .when(F.col("trait") == "gender", F.col("gender_key") == F.col("value")).otherwise(F.col("state_key") == F.col("value")))
        open_cells = cut.where("trait is not null").select(
            F.concat("part", F.when(inside, "1").otherwise("0")).alias("part"), "n", *TRAITS)
    if not closed:
        return known.select("patient_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("age_from", "int"), ("age_to", "int"), ("gender", "string"), ("state", "string"), ("group_size", "long"))))
    cells = reduce(DataFrame.unionByName, closed)
    age = F.when(F.col("age_key") >= 0, F.col("age_key"))

    def shared(trait: str) -> Column:
        return F.when(F.min(trait) == F.max(trait), F.min(trait))

    groups = cells.groupBy("part").agg(
        F.min(age).alias("age_from"), F.max(age).alias("age_to"), shared("gender_key").alias("gender"),
        shared("state_key").alias("state"), F.sum("n").alias("group_size")).where(F.col("group_size") >= least)
    return (known.select("patient_id", *TRAITS).join(cells.select("part", *TRAITS), TRAITS).join(groups, "part")
            .select("patient_id", "age_from", "age_to", "gender", "state", "group_size"))


def release_visits(visits: DataFrame, hidden: DataFrame) -> DataFrame:
    """The visits of hidden patients with their group's traits and the month, and without any id of theirs.

    Rows are ordered by what they show, so that their order does not tell which belong together.
    """
    shown = ["age_from", "age_to", "gender", "state", "disease_id", "visit_type", "total_cost", "month"]
    once = visits.select("visit_id", "patient_id", "disease_id", "visit_type", "total_cost", "visit_date_id").dropDuplicates(["visit_id"])
    return (once.withColumn("month", F.trunc(date_from_key(F.col("visit_date_id")), "month"))
            .join(hidden, "patient_id").select(*shown).repartitionByRange("month", "disease_id", "total_cost")
            .sortWithinPartitions("month", "disease_id", "total_cost", *shown[:4], "visit_type"))
