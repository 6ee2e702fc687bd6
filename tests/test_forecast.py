"""Sales forecast against a least-squares fit computed in numpy."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

import numpy as np
from helpers import raw_rows

from salesmart.operators.reports import monthly_sales_forecast
from salesmart.operators.staging import stage_sales


def made_up_lines(spark):
    rows, n = [], 0
    series = {"S1": [100, 200, 300, 400, 500, 600], "S2": [50] * 6, "S3": [0, 0, 90, 0, 0, 30], "S4": [0, 0, 0, 0, 900, 0]}
    for person, values in series.items():
        for month, value in enumerate(values, start=1):
            if value:
                n += 1
                rows.append({"no_urut": float(n), "tgl_ref": f"{calendar.monthrange(2025, month)[1]}/{month:02d}/2025", "kode_sales": person, "total_mu": str(value)})
    return stage_sales(raw_rows(spark, rows)), series


def test_forecast_is_the_fitted_trend_one_month_ahead(spark):
    lines, series = made_up_lines(spark)
    targets = spark.createDataFrame(
        [("S1", dt.date(2025, 7, 1), Decimal("1400"), dt.datetime(2025, 6, 1))],
        "kode_sales string, target_month date, target_amount decimal(20,4), set_at timestamp",
    )
    got = {r.kode_sales: r for r in monthly_sales_forecast(lines, targets).collect()}
    assert set(got) == set(series)
    for person, values in series.items():
        values = values[next(k for k, value in enumerate(values) if value) :]
        slope, intercept = np.polyfit(np.arange(len(values)), np.array(values, dtype=float), 1)
        expected = max(0.0, intercept + slope * len(values))
        assert abs(float(got[person].forecast_sales) - expected) < 1e-3, person
        assert got[person].forecast_month == dt.date(2025, 7, 1)
    assert float(got["S1"].forecast_sales) == 700.0
    assert got["S1"].forecast_pct_of_target == 50.0
    assert got["S2"].target is None


def test_forecast_starts_from_the_last_complete_month(spark):
    lines, _ = made_up_lines(spark)
    part = stage_sales(raw_rows(spark, [{"no_urut": 99.0, "tgl_ref": "10/07/2025", "kode_sales": "S1", "total_mu": "1"}]))
    targets = spark.createDataFrame([], "kode_sales string, target_month date, target_amount decimal(20,4), set_at timestamp")
    got = {r.kode_sales: r for r in monthly_sales_forecast(lines.unionByName(part), targets).collect()}
    assert got["S1"].forecast_month == dt.date(2025, 7, 1) and float(got["S1"].forecast_sales) == 700.0
