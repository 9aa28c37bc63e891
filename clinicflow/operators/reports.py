"""Dashboard and analytics reports.

Every report reads distinct visits (optionally filtered by a :class:`VisitFilter`) and
aggregates them *before* joining a dimension, so joins see one row per group instead of one
per visit. Hash aggregates run a map-side partial step, so a hot key (one hospital holding a
tenth of all visits) is collapsed per task before the shuffle. Dimension tables of fixed size
(hospitals, doctors, catalogs) are left to the planner's size-checked broadcast; the patient
table grows with the data and is joined after pre-aggregating visits per patient.

Money stays exact: sums of ``decimal(10,2)`` are ``decimal(20,2)``; averages are the exact sum
divided by the count as double. Status is never filtered: cancelled and pending visits count.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import calendar_key_in_range, date_from_key, to_key
from clinicflow.operators.filters import PRESETS, VisitFilter, preset_range
from clinicflow.operators.scalars import with_scalars

MONEY = "decimal(20,2)"
VISIT_TYPES = ["OPD", "Emergency", "IPD", "Follow-up"]


def filtered_visits(wh, f: VisitFilter | None, *columns: str) -> DataFrame:
    return wh.filtered_visits(f, *columns)


def _avg(total: str, count: str):
    return F.col(total).cast("double") / F.col(count)


def _zero_money(col):
    return F.coalesce(col, F.lit(0).cast(MONEY))


def dashboard_kpis(wh, f: VisitFilter | None = None) -> DataFrame:
    """One row of headline numbers; an empty warehouse gives zeros."""
    visits = filtered_visits(wh, f, "total_cost").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.sum("total_cost").cast(MONEY).alias("total_revenue"))
    counts = with_scalars(with_scalars(
        wh.patients.agg(F.count(F.lit(1)).alias("total_patients")),
        wh.hospitals.agg(F.count(F.lit(1)).alias("total_hospitals"))),
        wh.doctors.agg(F.count(F.lit(1)).alias("total_doctors")))
    return with_scalars(counts, visits).select(
        "total_patients", "total_hospitals", "total_doctors", "total_visits",
        _zero_money(F.col("total_revenue")).alias("total_revenue"),
        F.when(F.col("total_visits") > 0, _avg("total_revenue", "total_visits"))
         .otherwise(F.lit(0.0)).alias("avg_visit_cost"))


def visits_by_type(wh, f: VisitFilter | None = None) -> DataFrame:
    return (filtered_visits(wh, f, "visit_type").groupBy("visit_type")
            .agg(F.count(F.lit(1)).alias("visit_count"))
            .orderBy(F.desc("visit_count"), "visit_type"))


def revenue_by_payment(wh, f: VisitFilter | None = None) -> DataFrame:
    return (filtered_visits(wh, f, "payment_method", "total_cost").groupBy("payment_method")
            .agg(F.sum("total_cost").cast(MONEY).alias("revenue"))
            .orderBy(F.desc("revenue"), "payment_method"))


def _disease_totals(visits: DataFrame, wh, category: str | None = None) -> DataFrame:
    per_disease = (visits.where(F.col("disease_id").isNotNull())
                   .groupBy("disease_id")
                   .agg(F.count(F.lit(1)).alias("occurrence_count"),
                        F.sum("total_cost").alias("_revenue")))
    diseases = wh.diseases.select("disease_id", "disease_name", "disease_category", "severity_level")
    if category:
        diseases = diseases.where(F.lower("disease_category") == F.lit(category.strip().lower()))
    return per_disease.join(diseases, "disease_id", "inner").select(
        "disease_name", "disease_category", "severity_level", "occurrence_count",
        _avg("_revenue", "occurrence_count").alias("avg_cost"))


def disease_analytics(wh, f: VisitFilter | None = None, category: str | None = None,
                      limit: int = 50) -> DataFrame:
    """Diseases by occurrence; exactly ``category='Oncology'`` forces the top three."""
    if category == "Oncology":
        limit = 3
    return (_disease_totals(filtered_visits(wh, f, "disease_id", "total_cost"), wh, category)
            .orderBy(F.desc("occurrence_count"), F.asc("disease_name"))
            .limit(limit))


def disease_analytics_by_state(wh, f: VisitFilter | None = None, limit: int = 5) -> DataFrame:
    """The disease report under a filter for each hospital state, all states in one pass."""
    visits = filtered_visits(wh, f, "hospital_id", "disease_id", "total_cost").where(F.col("disease_id").isNotNull())
    per_pair = (visits.groupBy("hospital_id", "disease_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("rev")))
    hospitals = wh.hospitals.where(F.col("state").isNotNull()).select(
        "hospital_id", F.col("state").alias("hospital_state"))
    diseases = wh.diseases.select("disease_id", "disease_name", "disease_category", "severity_level")
    per_state = (per_pair.join(hospitals, "hospital_id", "inner")
                 .groupBy("hospital_state", "disease_id")
                 .agg(F.sum("n").alias("occurrence_count"), F.sum("rev").alias("_revenue"))
                 .join(diseases, "disease_id", "inner"))
    w = Window.partitionBy("hospital_state").orderBy(F.desc("occurrence_count"), F.asc("disease_name"))
    return (per_state.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= limit)
            .select("hospital_state", F.col("rank").cast("int").alias("rank"), "disease_name",
                    "disease_category", "severity_level", "occurrence_count",
                    _avg("_revenue", "occurrence_count").alias("avg_cost"))
            .orderBy("hospital_state", "rank"))


HOSPITAL_SORTS = {
    "revenue": "total_revenue",
    "visits": "visit_count",
    "patients": "patient_count",
    "avg_cost": "avg_visit_cost",
}


def hospital_totals(wh, f: VisitFilter | None = None) -> DataFrame:
    """Per hospital with visits: distinct patients, visits, revenue and average visit cost."""
    per_hospital = (filtered_visits(wh, f, "hospital_id", "patient_id", "total_cost").groupBy("hospital_id")
                    .agg(F.count_distinct("patient_id").alias("patient_count"),
                         F.count(F.lit(1)).alias("visit_count"),
                         F.sum("total_cost").cast(MONEY).alias("total_revenue")))
    hospitals = wh.hospitals.select("hospital_id", "hospital_name", "hospital_type", "city", "state")
    return per_hospital.join(hospitals, "hospital_id", "inner").select(
        "hospital_id", "hospital_name", "hospital_type", "city", "state", "patient_count",
        "visit_count", "total_revenue", _avg("total_revenue", "visit_count").alias("avg_visit_cost"))


def hospital_analytics(wh, f: VisitFilter | None = None, sort: str = "revenue",
                       limit: int = 20) -> DataFrame:
    """Top hospitals by one ranking key; an unknown key means revenue."""
    key = HOSPITAL_SORTS.get(sort, "total_revenue")
    return (hospital_totals(wh, f)
            .orderBy(F.desc(key), F.asc("hospital_id"))
            .limit(limit))


def hospitals_ranked(wh, f: VisitFilter | None = None, limit: int = 20) -> DataFrame:
    """The top ``limit`` hospitals under each ranking key, computed from one aggregate."""
    totals = hospital_totals(wh, f)
    keyed = totals.withColumn("sort_key", F.explode(F.array(*[F.lit(k) for k in HOSPITAL_SORTS])))
    # One ordering expression per key; the others are constant (null) inside a partition.
    order = [F.when(F.col("sort_key") == k, F.col(c)).desc_nulls_last() for k, c in HOSPITAL_SORTS.items()]
    w = Window.partitionBy("sort_key").orderBy(*order, F.asc("hospital_id"))
    return (keyed.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit)
            .select("sort_key", "rank", *totals.columns)
            .orderBy("sort_key", "rank"))


def _per_patient(visits: DataFrame) -> DataFrame:
    """Visits collapsed to one row per patient before meeting the (large) patient table."""
    return visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("rev"))


def geo_by_state(wh, f: VisitFilter | None = None) -> DataFrame:
    """Per patient state (null is a group): distinct patients, visits and revenue."""
    patients = wh.patients.select("patient_id", "state")
    return (_per_patient(filtered_visits(wh, f, "patient_id", "total_cost")).join(patients, "patient_id", "inner")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("patient_count"),
                 F.sum("n").alias("visit_count"),
                 F.sum("rev").cast(MONEY).alias("total_revenue"))
            .orderBy(F.desc("visit_count"), F.asc_nulls_first("state")))


def geo_by_city(wh, f: VisitFilter | None = None, limit: int = 20) -> DataFrame:
    """Top patient (city, state) pairs by visits."""
    patients = wh.patients.select("patient_id", "city", "state")
    return (_per_patient(filtered_visits(wh, f, "patient_id", "total_cost")).join(patients, "patient_id", "inner")
            .groupBy("city", "state")
            .agg(F.count(F.lit(1)).alias("patient_count"),
                 F.sum("n").alias("visit_count"),
                 F.sum("rev").cast(MONEY).alias("total_revenue"))
            .orderBy(F.desc("visit_count"), F.asc_nulls_first("city"), F.asc_nulls_first("state"))
            .limit(limit))


def _calendar_visits(wh, f: VisitFilter | None) -> DataFrame:
    """Visits whose date key is a real day of the calendar's span."""
    return filtered_visits(wh, f, "hospital_id", "visit_date_id", "total_cost").where(calendar_key_in_range(F.col("visit_date_id")))


def monthly_trend(wh, f: VisitFilter | None = None, by_hospital: bool = False) -> DataFrame:
    keys = (["hospital_id"] if by_hospital else []) + ["year", "month"]
    v = _calendar_visits(wh, f).select(
        "hospital_id", "total_cost",
        (F.col("visit_date_id") / 10000).cast("int").alias("year"),
        ((F.col("visit_date_id") / 100).cast("int") % 100).alias("month"))
    return (v.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("visit_count"),
                 F.sum("total_cost").cast(MONEY).alias("revenue"))
            .withColumn("month_name", F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM"))
            .select(*keys, "month_name", "visit_count", "revenue")
            .orderBy(*keys))


def monthly_trend_by_hospital(wh, f: VisitFilter | None = None) -> DataFrame:
    """The monthly report for every hospital at once: one aggregate keyed by hospital."""
    return monthly_trend(wh, f, by_hospital=True)


def quarterly_trend(wh, f: VisitFilter | None = None) -> DataFrame:
    v = _calendar_visits(wh, f).select(
        "total_cost",
        (F.col("visit_date_id") / 10000).cast("int").alias("year"),
        ((((F.col("visit_date_id") / 100).cast("int") % 100) + 2) / 3).cast("int").alias("quarter"))
    return (v.groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("visit_count"),
                 F.sum("total_cost").cast(MONEY).alias("revenue"))
            .orderBy("year", "quarter"))


def _per_doctor(visits: DataFrame, *extra: str) -> DataFrame:
    return visits.groupBy("doctor_id", *extra).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("rev"))


def specialization_analytics(wh, f: VisitFilter | None = None) -> DataFrame:
    """Per stored specialization: doctors with visits, visits, average cost and revenue."""
    doctors = wh.doctors.select("doctor_id", "specialization")
    return (_per_doctor(filtered_visits(wh, f, "doctor_id", "total_cost")).join(doctors, "doctor_id", "inner")
            .groupBy("specialization")
            .agg(F.count(F.lit(1)).alias("doctor_count"),
                 F.sum("n").alias("visit_count"),
                 F.sum("rev").cast(MONEY).alias("total_revenue"))
            .select("specialization", "doctor_count", "visit_count",
                    _avg("total_revenue", "visit_count").alias("avg_cost"), "total_revenue")
            .orderBy(F.desc("visit_count"), F.asc("specialization")))


def visit_type_heatmap(wh, f: VisitFilter | None = None) -> DataFrame:
    """Specialization by visit type counts, one column per visit type (0 when none)."""
    doctors = wh.doctors.select("doctor_id", "specialization")
    per = (_per_doctor(filtered_visits(wh, f, "doctor_id", "visit_type", "total_cost"), "visit_type")
           .join(doctors, "doctor_id", "inner"))
    names = {"OPD": "opd", "Emergency": "emergency", "IPD": "ipd", "Follow-up": "follow_up"}
    return (per.groupBy("specialization")
            .agg(*[F.sum(F.when(F.col("visit_type") == t, F.col("n")).otherwise(F.lit(0)))
                   .cast("long").alias(c) for t, c in names.items()])
            .orderBy("specialization"))


def filter_options(wh) -> DataFrame:
    """The values the report filters offer, as (facet, value, id, city, state) rows."""
    def facet(df, name, rank):
        return df.select(F.lit(name).alias("facet"), F.col("value"),
                         F.lit(None).cast("long").alias("id"),
                         F.lit(None).cast("string").alias("city"),
                         F.lit(None).cast("string").alias("state"),
                         F.lit(rank).alias("_rank"))

    def states(df):
        return (df.select(F.col("state").alias("value"))
                .where(F.col("value").isNotNull() & (F.col("value") != "")).distinct())

    parts = [
        facet(states(wh.patients), "patient_state", 0),
        facet(states(wh.hospitals), "hospital_state", 1),
        facet(wh.diseases.select(F.col("disease_name").alias("value")), "disease", 2),
        facet(wh.doctors.select(F.col("specialization").alias("value")).distinct(), "specialization", 3),
        wh.hospitals.select(F.lit("hospital").alias("facet"), F.col("hospital_name").alias("value"),
                            F.col("hospital_id").alias("id"), "city", "state", F.lit(4).alias("_rank")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_rank", "value", "id").drop("_rank")


def date_preset_summary(wh, today: _dt.date, presets=PRESETS) -> DataFrame:
    """Visits and revenue under each named date preset, from a single scan of the facts."""
    real = date_from_key(F.col("visit_date_id")).isNotNull()
    aggs, rows = [], []
    for i, name in enumerate(presets):
        lo, hi = preset_range(name, today)
        cond = F.lit(True)
        if lo is not None:
            cond = real & (F.col("visit_date_id") >= to_key(lo)) & (F.col("visit_date_id") <= to_key(hi))
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"n{i}"))
        aggs.append(F.sum(F.when(cond, F.col("total_cost"))).cast(MONEY).alias(f"r{i}"))
        rows.append(F.struct(F.lit(name).alias("preset"),
                             F.lit(lo).cast("date").alias("start_date"),
                             F.lit(hi).cast("date").alias("end_date"),
                             F.col(f"n{i}").alias("visit_count"),
                             _zero_money(F.col(f"r{i}")).alias("revenue")))
    one = filtered_visits(wh, None, "visit_date_id", "total_cost").agg(*aggs)
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_hospital_patients(wh, f: VisitFilter | None = None, rsd: float = 0.01) -> DataFrame:
    """Exact visit counts and HyperLogLog++ distinct-patient estimates per hospital.

    The sketch merges map-side, so the shuffle carries one fixed-size sketch per hospital and
    task, whatever the number of patients; repeated rows do not change it.
    """
    return (filtered_visits(wh, f, "hospital_id", "patient_id").groupBy("hospital_id")
            .agg(F.count(F.lit(1)).alias("visit_count"),
                 F.approx_count_distinct("patient_id", rsd).cast("double").alias("patient_count_approx"))
            .orderBy("hospital_id"))


def hospital_daily_stats(wh, f: VisitFilter | None = None) -> DataFrame:
    """The hospital-by-day statistics fact: patients, revenue, visit-type counts, occupancy."""
    return daily_stats_from_visits(
        filtered_visits(wh, f, "hospital_id", "patient_id", "visit_date_id", "visit_type", "total_cost"), wh.hospitals)


def daily_stats_from_visits(visits: DataFrame, hospitals: DataFrame) -> DataFrame:
    per_day = (visits.groupBy("hospital_id", F.col("visit_date_id").alias("date_id"))
               .agg(F.count_distinct("patient_id").cast("int").alias("total_patients"),
                    F.sum("total_cost").cast("decimal(12,2)").alias("total_revenue"),
                    F.count(F.when(F.col("visit_type") == "OPD", 1)).cast("int").alias("opd_count"),
                    F.count(F.when(F.col("visit_type") == "Emergency", 1)).cast("int").alias("emergency_count"),
                    F.count(F.when(F.col("visit_type") == "IPD", 1)).cast("int").alias("ipd_count")))
    beds = hospitals.select("hospital_id", "beds_count")
    return per_day.join(beds, "hospital_id", "left").select(
        "hospital_id", "date_id", "total_patients", "total_revenue", "opd_count",
        "emergency_count", "ipd_count",
        F.when(F.col("beds_count") != 0,
               F.col("ipd_count") * F.lit(100.0) / F.col("beds_count")).alias("avg_occupancy_rate"))


SECOND_LOAD_KEY = ["patient_id", "doctor_id", "hospital_id", "visit_date_id", "visit_type", "total_cost",
                   "payment_method"]


def second_loads(wh, f: VisitFilter | None = None) -> DataFrame:
    """Visits that look loaded again under a new visit_id, per hospital and month.

    Distinct visits sharing patient, doctor, hospital, date, type, cost and payment are one
    real visit; every id beyond the first of such a group is a second load. One grouped count
    per key (no pairs are formed), then a roll-up per (hospital, year, month): visits,
    duplicate groups, extra loads and the revenue they add.
    """
    groups = (filtered_visits(wh, f, *SECOND_LOAD_KEY).groupBy(*SECOND_LOAD_KEY)
              .agg(F.count(F.lit(1)).alias("_n")))
    return (groups.groupBy("hospital_id",
                           (F.col("visit_date_id") / 10000).cast("int").alias("year"),
                           ((F.col("visit_date_id") / 100).cast("int") % 100).alias("month"))
            .agg(F.sum("_n").alias("visit_count"),
                 F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
                 F.sum(F.col("_n") - 1).alias("extra_loads"),
                 F.sum((F.col("_n") - 1) * F.col("total_cost")).cast(MONEY).alias("extra_revenue"))
            .orderBy("hospital_id", "year", "month"))


def _visit_date(key: str = "visit_date_id") -> Column:
    """The day a yyyyMMdd number names; null if there is no such day."""
    return F.try_to_timestamp(F.col(key).cast("string"), F.lit("yyyyMMdd")).cast("date")


def late_arrivals(visits: DataFrame, least_days: int = 30) -> DataFrame:
    """Per hospital and month, visits loaded ``least_days`` or more days after they took place.

    Delays are few distinct numbers, so their exact percentiles come from counts per delay.
    """
    once = visits.select("visit_id", "hospital_id", "visit_date_id", "created_at").distinct()
    delays = once.withColumn("_day", _visit_date()).where(F.col("_day").isNotNull())
    delays = delays.withColumn("_d", F.date_diff(F.col("created_at").cast("date"), F.col("_day")))
    late = F.when(F.col("_d") >= least_days, F.col("_d"))
    return (delays.withColumn("_late", late)
            .groupBy("hospital_id", F.year("_day").alias("year"), F.month("_day").alias("month"))
            .agg(F.count("*").alias("visit_count"), F.count("_late").alias("late_count"), F.min("_late").alias("min_delay_days"),
                 F.percentile("_late", 0.5).alias("median_delay_days"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _late)").cast("int").alias("p90_delay_days"),
                 F.max("_late").alias("max_delay_days"))
            .where("late_count > 0"))


def readmissions(visits: DataFrame, hospitals: DataFrame, within_days: int = 30) -> DataFrame:
    """Per hospital, admissions whose patient is admitted again, anywhere, within the given days.

    A patient's days of admission are put in order; the next one decides. A window holds one row
    per day at most, however often a patient comes.
    """
    stays = (visits.where("visit_type = 'IPD'").withColumn("_day", _visit_date()).where(F.col("_day").isNotNull())
             .groupBy("patient_id", "_day").agg(F.collect_set("hospital_id").alias("_hospitals")))
    following = F.lead("_day").over(Window.partitionBy("patient_id").orderBy("_day"))
    again = stays.withColumn("_again", F.coalesce(F.date_diff(following, "_day") <= within_days, F.lit(False)))
    counts = (again.select(F.explode("_hospitals").alias("hospital_id"), "_again").groupBy("hospital_id")
              .agg(F.count("*").alias("admission_count"), F.count_if("_again").alias("readmitted_count")))
    return (counts.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id", "left")
            .select("hospital_id", "hospital_name", "admission_count", "readmitted_count",
                    (F.col("readmitted_count") / F.col("admission_count")).alias("readmission_rate")))


MONTH_SUMS = ["total_revenue", "opd_count", "emergency_count", "ipd_count"]


def hospital_monthly_stats(visits: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Hospital statistics per calendar month; a patient seen on two days counts once.

    Every admission is one occupied bed-day, so occupancy is admissions over the month's bed-days.
    """
    once = visits.select("visit_id", "hospital_id", "patient_id", "visit_date_id", "visit_type", "total_cost").distinct()
    months = (once.withColumn("_month", F.trunc(_visit_date(), "month")).where(F.col("_month").isNotNull())
              .groupBy("hospital_id", "_month")
              .agg(F.count_distinct("patient_id").alias("total_patients"), F.sum("total_cost").cast(MONEY).alias("total_revenue"),
                   *(F.count_if(F.col("visit_type") == kind).alias(f"{kind.lower()}_count") for kind in ("OPD", "Emergency", "IPD"))))
    bed_days = F.col("beds_count") * F.day(F.last_day("_month"))
    return months.join(hospitals.select("hospital_id", "beds_count"), "hospital_id", "left").select(
        "hospital_id", F.year("_month").alias("year"), F.month("_month").alias("month"), "total_patients", *MONTH_SUMS,
        F.when(F.col("beds_count") != 0, F.col("ipd_count") * F.lit(100.0) / bed_days).alias("avg_occupancy_rate"))


def monthly_disagreements(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """Months whose revenue, visit counts or occupancy differ from the sums of their days."""
    day = _visit_date("date_id")
    summed = (daily.where(day.isNotNull()).groupBy("hospital_id", F.year(day).alias("year"), F.month(day).alias("month"))
              .agg(*(F.sum(c).alias(f"daily_{c}") for c in MONTH_SUMS),
                   (F.sum("avg_occupancy_rate") / F.day(F.last_day(F.max(day)))).alias("daily_occupancy_rate")))
    keys = ["hospital_id", "year", "month"]
    same = F.col("m.hospital_id").eqNullSafe(F.col("d.hospital_id"))
    for k in keys[1:]:
        same = same & (F.col(f"m.{k}") == F.col(f"d.{k}"))
    agree = F.abs(F.coalesce("avg_occupancy_rate", F.lit(-1.0)) - F.coalesce("daily_occupancy_rate", F.lit(-1.0))) < 1e-6
    for c in MONTH_SUMS:
        agree = agree & F.col(c).eqNullSafe(F.col(f"daily_{c}"))
    return (monthly.alias("m").join(summed.alias("d"), same, "full").where(~agree)
            .select(*(F.coalesce(f"m.{k}", f"d.{k}").alias(k) for k in keys),
                    *(c for s in MONTH_SUMS for c in (s, f"daily_{s}")), "avg_occupancy_rate", "daily_occupancy_rate"))


def hospital_growth(wh, loaded: DataFrame | None, created: DataFrame | None) -> DataFrame:
    """Every hospital's totals over the warehouse's visits and those loaded since, and how many were loaded.

    ``loaded`` and ``created`` are the appended visits and hospitals, or None when nothing was loaded.
    """
    columns = ["hospital_id", "patient_id", "total_cost"]
    visits = wh.filtered_visits(None, *columns).select(*columns, F.lit(0).alias("new"))
    hospitals = wh.hospitals.select("hospital_id", "hospital_name", F.lit(False).alias("added"))
    if loaded is not None:
        visits = visits.unionByName(loaded.select(*columns, F.lit(1).alias("new")))
    if created is not None:
        hospitals = hospitals.unionByName(created.select("hospital_id", "hospital_name", F.lit(True).alias("added")))
    totals = visits.groupBy("hospital_id").agg(
        F.sum("new").alias("loaded_visits"), F.count("*").alias("total_visits"),
        F.count_distinct("patient_id").alias("patient_count"), F.sum("total_cost").alias("total_revenue"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_visits", "total_visits", "patient_count")]
    return hospitals.join(totals, "hospital_id", "left").select(
        "hospital_id", "hospital_name", "added", *counts, F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"))
