"""Salted joins equal plain joins on skewed made-up data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from salesmart.operators.star import point_in_time_join, versions_by_day


def test_point_in_time_join_matches_a_scan_of_versions(spark):
    d = dt.date
    fact = spark.createDataFrame(
        [(f"u{i}", d(2025, 3, 1 + i % 10), "C1" if i % 4 else None if i % 8 == 0 else "C2", i * 1.0) for i in range(40)],
        "unique_key string, tgl_referensi date, kode_konsumen string, total double",
    )
    def ts(day):
        return dt.datetime(2025, 3, day)

    versions = [("C1", "A", None, ts(1), ts(4), False), ("C1", "B", "x", ts(4), ts(8), False), ("C1", "C", "y", ts(8), None, True),
                ("C2", "Z", "z", ts(3), None, True)]
    history = spark.createDataFrame(
        versions, "kode_konsumen string, nama_konsumen string, alamat_konsumen string, valid_start timestamp, "
        "valid_end timestamp, is_active boolean")
    got = {r.unique_key: r.nama_konsumen for r in point_in_time_join(fact, history).collect()}
    assert len(got) == 40
    for r in fact.collect():
        day = dt.datetime.combine(r.tgl_referensi, dt.time())
        match = [v[1] for v in versions if v[0] == r.kode_konsumen and v[3] <= day and (v[4] is None or day < v[4])]
        assert got[r.unique_key] == (match[0] if match else None)
    assert point_in_time_join(fact, history).agg(F.sum("total")).first()[0] == fact.agg(F.sum("total")).first()[0]


def test_lines_and_versions_of_one_customer_are_not_multiplied(spark):
    """10,000 lines on 50 days and 400 versions: the as-of step sees days and versions, not their product."""
    start = dt.datetime(2024, 1, 1)
    lines = spark.range(10_000).selectExpr("concat('u', id) as unique_key", "date_add(date'2024-01-05', cast(id % 50 as int)) as tgl_referensi",
                                           "'C1' as kode_konsumen", "1.0D as total")
    history = spark.createDataFrame(
        [("C1", f"n{k}", None, start + dt.timedelta(k), start + dt.timedelta(k + 1) if k < 399 else None, k == 399) for k in range(400)],
        "kode_konsumen string, nama_konsumen string, alamat_konsumen string, valid_start timestamp, valid_end timestamp, is_active boolean")
    days = lines.select("kode_konsumen", "tgl_referensi").distinct()
    assert versions_by_day(days, history).count() == 50
    joined = point_in_time_join(lines, history)
    assert joined.filter("nama_konsumen = concat('n', datediff(tgl_referensi, date'2024-01-01'))").count() == 10_000
    joins = [line for line in joined._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 1 and "valid" not in joins[0]
