"""Catalog rules: seeded samples, specialty cohorts, visit pricing and derived catalog attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.scalars import with_scalars

MONEY = "decimal(20,2)"

# Visit-type surcharges of the pricing rule: midpoints of the 1,000-5,000 (Emergency) and
# 5,000-20,000 (IPD) ranges; other visit types have none.
DEFAULT_SURCHARGES = {"Emergency": "3000.00", "IPD": "12500.00"}

# Fallback treatments of the oncology cohort when no treatment matches its patterns.
ONCOLOGY_FALLBACK_TREATMENTS = ["Chemotherapy", "Radiation Therapy", "Cancer Surgery"]


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """A fixed-size sample without replacement that repeats for a seed.

    Rows are ranked by a seeded 64-bit hash of their key and the first ``n`` kept: a
    distributed top-k (each task keeps its best ``n``), independent of partitioning.
    """
    return (df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
            .orderBy("_h", key).limit(n).drop("_h"))


def _unless_any(fallback: DataFrame, primary: DataFrame) -> DataFrame:
    """``fallback`` rows, only when ``primary`` is empty (anti join on a constant key)."""
    marker = primary.select(F.lit(1).alias("_k")).limit(1)
    return fallback.withColumn("_k", F.lit(1)).join(marker, "_k", "left_anti").drop("_k")


def select_cohort(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary selection, or the fallback set when the primary selection is empty."""
    return primary.unionByName(_unless_any(fallback, primary))


def specialty_cohort(doctors: DataFrame, treatments: DataFrame, specialty: str = "Oncology",
                     sample_size: int = 50, seed: int = 42) -> DataFrame:
    """A specialty's doctors and treatments as (cohort, id) rows."""
    s = specialty.lower()
    doc = doctors.where(F.lower("specialization").contains(s)).select(F.col("doctor_id").alias("id"))
    doc_fb = sample_n(doctors, "doctor_id", sample_size, seed).select(F.col("doctor_id").alias("id"))
    trt = treatments.where(
        (F.lower("treatment_type") == F.lit(s))
        | F.lower("treatment_name").contains("cancer")
        | F.lower("treatment_name").contains("chemotherapy")).select(F.col("treatment_id").alias("id"))
    trt_fb = (treatments.where(F.col("treatment_name").isin(ONCOLOGY_FALLBACK_TREATMENTS))
              .select(F.col("treatment_id").alias("id")))
    return (select_cohort(doc, doc_fb).select(F.lit("doctor").alias("cohort"), "id")
            .unionByName(select_cohort(trt, trt_fb).select(F.lit("treatment").alias("cohort"), "id")))


def price_visits(visits: DataFrame, doctors: DataFrame, treatments: DataFrame,
                 medications: DataFrame, surcharges: dict[str, str] | None = None) -> DataFrame:
    """Price each visit: fee + treatment cost + unit price x quantity + visit-type surcharge.

    A missing row or null value contributes 0. The three catalogs have fixed sizes, so the
    joins plan as broadcasts under the planner's size threshold.
    """
    surcharges = surcharges or DEFAULT_SURCHARGES
    surcharge = F.lit(0).cast(MONEY)
    for vt, amount in surcharges.items():
        surcharge = F.when(F.col("visit_type") == vt, F.lit(amount).cast(MONEY)).otherwise(surcharge)

    def z(c):
        return F.coalesce(c.cast(MONEY), F.lit(0).cast(MONEY))

    v = visits.select("visit_id", "doctor_id", "treatment_id", "medication_id", "medication_quantity", "visit_type")
    out = (v.join(doctors.select("doctor_id", "consultation_fee"), "doctor_id", "left")
           .join(treatments.select("treatment_id", "average_cost"), "treatment_id", "left")
           .join(medications.select("medication_id", "unit_price"), "medication_id", "left"))
    price = (z(F.col("consultation_fee")) + z(F.col("average_cost"))
             + z(F.col("unit_price") * F.col("medication_quantity")) + surcharge)
    return out.select("visit_id", price.cast(MONEY).alias("price"))


def catalog_attributes(visits: DataFrame, treatments: DataFrame, diseases: DataFrame) -> DataFrame:
    """Derived catalog attributes from observed visits.

    Treatments: the observed cost range of their visits and its integer midpoint
    ``(low + high) // 2``. Diseases: prevalence, the share of visits naming the disease, as
    percent text with one decimal. One row per catalog entry: (catalog, id, name, cost_low,
    cost_high, midpoint_cost, prevalence_pct).
    """
    t_range = (visits.where(F.col("treatment_id").isNotNull()).groupBy("treatment_id")
               .agg(F.min("total_cost").alias("cost_low"), F.max("total_cost").alias("cost_high")))
    t = (treatments.select("treatment_id", "treatment_name").join(t_range, "treatment_id", "left")
         .select(F.lit("treatment").alias("catalog"), F.col("treatment_id").alias("id"),
                 F.col("treatment_name").alias("name"), "cost_low", "cost_high",
                 F.floor((F.col("cost_low") + F.col("cost_high")) / 2).cast("long").alias("midpoint_cost"),
                 F.lit(None).cast("string").alias("prevalence_pct")))
    total = visits.agg(F.count(F.lit(1)).alias("_all"))
    d_counts = visits.where(F.col("disease_id").isNotNull()).groupBy("disease_id").agg(
        F.count(F.lit(1)).alias("_n"))
    d = diseases.select("disease_id", "disease_name").join(d_counts, "disease_id", "left")
    d = (with_scalars(d, total)
         .select(F.lit("disease").alias("catalog"), F.col("disease_id").alias("id"),
                 F.col("disease_name").alias("name"),
                 F.lit(None).cast("decimal(10,2)").alias("cost_low"),
                 F.lit(None).cast("decimal(10,2)").alias("cost_high"),
                 F.lit(None).cast("long").alias("midpoint_cost"),
                 F.format_string("%.1f%%", F.coalesce(F.col("_n"), F.lit(0)) * 100.0
                                 / F.greatest(F.col("_all"), F.lit(1))).alias("prevalence_pct")))
    return t.unionByName(d)
