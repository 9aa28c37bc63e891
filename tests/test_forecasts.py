"""Visit forecasts: against simpler ones, and on made-up hospitals whose visits are known."""

import datetime as dt

from pyspark.sql import functions as F

from clinicflow.operators.forecasts import forecast_visits
from clinicflow.plans import forecasts as P
from tests.compare import duck

START = dt.date(2024, 1, 1)
VISITS = "visit_id long, hospital_id long, visit_date_id int, created_at timestamp"

# Per hospital and month of 2024: the visits, the monthly mean of 2023 and the same month of 2023, both as known by then.
SIMPLE_SQL = """
WITH v AS (SELECT DISTINCT visit_id, hospital_id, visit_date_id // 100 AS m, created_at < '2024-01-01' AS known FROM visit_facts
           WHERE try_strptime(CAST(visit_date_id AS VARCHAR), '%Y%m%d') IS NOT NULL),
h AS (SELECT hospital_id, COUNT(*) FILTER (WHERE m // 100 = 2023) / 12 AS mean FROM v WHERE known GROUP BY 1)
SELECT hospital_id, make_date(2024, i::INTEGER, 1), (SELECT COUNT(*) FROM v WHERE v.hospital_id = h.hospital_id AND m = 202400 + i), mean,
       (SELECT COUNT(*) FROM v WHERE v.hospital_id = h.hospital_id AND m = 202300 + i AND known)
FROM h, range(1, 13) r(i)
"""


def test_no_worse_than_simple_forecasts(spark, sf001):
    got = {(r.hospital_id, r.month): r for r in P.forecast_visits(spark, sf001).collect()}
    want = duck(sf001).sql(SIMPLE_SQL).fetchall()
    assert {k: r.actual for k, r in got.items()} == {(h, m): n for h, m, n, _, _ in want}
    error = sum(abs(r.forecast - r.actual) for r in got.values())
    simple = min(sum(abs(n - mean) for _, _, n, mean, _ in want), sum(abs(n - own) for _, _, n, _, own in want))
    assert error <= 1.05 * simple
    assert 0.7 <= sum(r.low <= r.actual <= r.high for r in got.values()) / len(got) <= 0.95
    assert all(0 <= r.low <= r.forecast <= r.high for r in got.values())


def _visits(spark, per_month, late=()):
    """Made-up visits of hospital 1, loaded on their day, and the ``late`` ones as given."""
    rows = [(year * 100_000 + month * 1000 + i, 1, year * 10000 + month * 100 + 1 + i % 28, dt.datetime(year, month, 1 + i % 28))
            for year in (2021, 2022, 2023) for month in range(1, 13) for i in range(per_month(month))]
    return spark.createDataFrame([*rows, *late], VISITS)


def test_seasons_are_learned(spark):
    rows = forecast_visits(_visits(spark, lambda month: 90 if month == 7 else 30), START).orderBy("month").collect()
    assert [round(r.forecast) for r in rows] == [90 if m == 7 else 30 for m in range(1, 13)]


def test_only_known_visits_count(spark):
    plain = _visits(spark, lambda month: 20)
    late = [(1, 1, 20231105, dt.datetime(2024, 2, 1)), (2, 1, 20240105, dt.datetime(2024, 1, 5)), (3, 2, 20240105, dt.datetime(2024, 1, 5)),
            (4, 1, 20240230, dt.datetime(2023, 1, 1)), (5, None, 20230105, dt.datetime(2023, 1, 5)), (6, 1, 20240110, None)]
    more = plain.unionByName(spark.createDataFrame(late, VISITS))
    columns = ["hospital_id", "month", F.round("forecast", 9), F.round("low", 9), F.round("high", 9)]
    before, after = forecast_visits(plain, START), forecast_visits(more.unionByName(more), START)
    assert sorted(before.select(*columns).collect()) == sorted(after.select(*columns).collect())
    assert after.orderBy("month").first().actual == 2


def test_new_hospitals_and_none(spark):
    # Open since December: a month's visits are a whole month's level.
    new = spark.createDataFrame([(i, 7, 20231201 + i, dt.datetime(2023, 12, 1 + i)) for i in range(31)], VISITS)
    assert [round(r.forecast) for r in forecast_visits(new, START).orderBy("month").collect()][:3] == [31, 29, 31]
    assert forecast_visits(new.limit(0), START).isEmpty()
