"""Reports against their SQL statements, on the regular and the irregular input folders."""

import pytest

from clinicflow.operators import reports as R
from clinicflow.plans import reports as P
from clinicflow.sources.exports import REPORT_HEADERS
from clinicflow.sources.warehouse import Warehouse
from tests.compare import assert_same, duck

CASES = [
    (P.dashboard_kpis, P.DASHBOARD_KPIS_SQL),
    (P.visits_by_type, P.VISITS_BY_TYPE_SQL),
    (P.revenue_by_payment, P.REVENUE_BY_PAYMENT_SQL),
    (P.disease_report, P.DISEASE_REPORT_SQL),
    (P.top_oncology, P.TOP_ONCOLOGY_SQL),
    (P.disease_report_by_state, P.DISEASE_REPORT_BY_STATE_SQL),
    (P.hospital_report, P.HOSPITAL_REPORT_SQL),
    (P.hospitals_ranked, P.HOSPITALS_RANKED_SQL),
    (P.geo_by_state, P.GEO_BY_STATE_SQL),
    (P.geo_by_city, P.GEO_BY_CITY_SQL),
    (P.monthly_trend, P.MONTHLY_TREND_SQL),
    (P.monthly_trend_by_hospital, P.MONTHLY_TREND_BY_HOSPITAL_SQL),
    (P.quarterly_trend, P.QUARTERLY_TREND_SQL),
    (P.specialization_report, P.SPECIALIZATION_REPORT_SQL),
    (P.visit_type_heatmap, P.VISIT_TYPE_HEATMAP_SQL),
    (P.filter_options, P.FILTER_OPTIONS_SQL),
    (P.date_presets, P.DATE_PRESETS_SQL),
    (P.filtered_visits, P.FILTERED_VISITS_SQL),
    (P.second_loads, P.SECOND_LOADS_SQL),
    (P.late_arrivals, P.LATE_ARRIVALS_SQL),
    (P.readmissions, P.READMISSIONS_SQL),
    (P.hospital_statistics_by_month, P.HOSPITAL_STATISTICS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_visit_counts_add_up(spark, sf001):
    kpi = P.dashboard_kpis(spark, sf001).first()
    by_type = P.visits_by_type(spark, sf001).collect()
    by_pay = P.revenue_by_payment(spark, sf001).collect()
    assert sum(r.visit_count for r in by_type) == kpi.total_visits
    assert sum(r.revenue for r in by_pay) == kpi.total_revenue


def test_oncology_forces_three(spark, sf001):
    rows = P.top_oncology(spark, sf001).collect()
    assert len(rows) <= 3
    assert all(r.disease_category.lower() == "oncology" for r in rows)


def test_monthly_by_hospital_sums_to_monthly(spark, sf001):
    from pyspark.sql import functions as F
    by_h = (P.monthly_trend_by_hospital(spark, sf001).groupBy("year", "month")
            .agg(F.sum("visit_count").alias("n"), F.sum("revenue").alias("r")))
    total = {(r.year, r.month): (r.visit_count, r.revenue) for r in P.monthly_trend(spark, sf001).collect()}
    assert {(r.year, r.month): (r.n, r.r) for r in by_h.collect()} == total


def test_approx_patients_within_bound(spark, sf001):
    from pyspark.sql import functions as F
    exact = (Warehouse.from_inputs(spark, sf001).visits.groupBy("hospital_id")
             .agg(F.count_distinct("patient_id").alias("e")))
    got = P.approx_hospital_patients(spark, sf001).join(exact, "hospital_id")
    for r in got.collect():
        assert abs(r.patient_count_approx - r.e) <= 0.05 * r.e


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_months_agree_with_their_days(spark, request, folder):
    from pyspark.sql import functions as F
    wh = Warehouse.from_inputs(spark, request.getfixturevalue(folder))
    monthly, daily = R.hospital_monthly_stats(wh.visits_raw, wh.hospitals), R.hospital_daily_stats(wh)
    assert R.monthly_disagreements(monthly, daily).isEmpty()
    wrong = monthly.withColumn("ipd_count", F.col("ipd_count") + F.when(F.col("month") == 3, 1).otherwise(0))
    assert R.monthly_disagreements(wrong, daily).count() == monthly.where("month = 3").count() > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_exports_hold_every_cell(spark, request, folder):
    root = request.getfixturevalue(folder)
    cells = {(c.report, c.row_no, c.column_no): c for c in P.export_report_csv(spark, root).collect()}
    wh, count = Warehouse.from_inputs(spark, root), 0
    for name, (report, _) in P.CSV_REPORTS.items():
        for i, row in enumerate(report(wh).collect(), 1):
            for j, (value, header) in enumerate(zip(row, REPORT_HEADERS[name], strict=True), 1):
                cell, count = cells[name, i, j], count + 1
                assert cell.header == header
                if isinstance(value, str) or value is None:
                    assert (cell.text_value, cell.number_value) == (value or None, None)
                else:
                    assert cell.text_value is None and cell.number_value == pytest.approx(float(value))
    assert count == len(cells)


@pytest.mark.parametrize("report", [P.visits_by_type, P.revenue_by_payment, P.hospital_report, P.geo_by_state,
                                    P.monthly_trend, P.visit_type_heatmap])
def test_distinct_visits_need_no_sort(spark, sf001, report):
    assert "SortAggregate" not in report(spark, sf001)._jdf.queryExecution().toString()
