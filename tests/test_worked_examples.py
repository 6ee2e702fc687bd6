"""Reports, checks and repairs on a few made-up lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import export_rows, raw_rows

from salesmart.operators import quality, repair, reports
from salesmart.operators.baskets import products_bought_together
from salesmart.operators.billing import double_billing
from salesmart.operators.dimensions import DIM_BARANG, dim_date
from salesmart.operators.drivers import sales_change_drivers
from salesmart.operators.fact import fact_projection
from salesmart.operators.returns import last_sale_of_returns
from salesmart.operators.scd2 import scd2_initial
from salesmart.operators.staging import stage_sales


def staged(spark, rows):
    return stage_sales(raw_rows(spark, [{"no_urut": float(k), **row} for k, row in enumerate(rows, 1)]))


def test_months_outside_the_calendar_have_no_workdays(spark):
    lines = fact_projection(staged(spark, [{"tgl_ref": "02/12/2019"}, {"tgl_ref": "03/02/2025"}, {"tgl_ref": "04/02/2025"}]))
    rows = reports.sales_per_workday_monthly(lines, dim_date(spark)).sort("month").collect()
    assert [(r.workdays, r.sales_per_workday, r.selling_days) for r in rows] == [(0, None, 1), (24, 4000 / 24, 2)]


def test_amounts_that_do_not_add_up(spark):
    lines = staged(spark, [{}, {"subtot_net_mu": "1,999.0000"}, {"subtot_mu": "1,500.0000"}, {"disc_1_mu": "10"}, {"subtot_net_mu": None}])
    found = {r.unique_key: r.failed for r in quality.amount_consistency(lines).collect()}
    assert found == {"k2": "net", "k3": "subtotal,net", "k4": "discounts"}


def test_pack_sizes_that_disagree_with_the_product(spark):
    """The newest line makes the pack 12; 30 in 2 boxes is 15 each, 25 in 2 no whole number."""
    lines = staged(spark, [{"qty_std": 30.0, "tgl_ref": "01/05/2025"}, {"qty_std": 25.0, "tgl_ref": "02/05/2025"}, {}])
    found = quality.unit_conversion(lines, scd2_initial(lines, DIM_BARANG)).sort("unique_key").collect()
    assert [(r.unique_key, r.line_pack, r.dim_pack) for r in found] == [("k1", 15, 12), ("k2", 12, 12)]


def test_products_on_one_invoice(spark):
    """Three baskets: soap and brush; soap (in small letters), brush and cloth; soap. A returned cloth is no purchase."""
    baskets = [("I1", "SOAP"), ("I1", "BRUSH"), ("I1", "SOAP"), ("I2", "soap"), ("I2", "BRUSH"), ("I2", "CLOTH"), ("I3", "SOAP")]
    rows = [{"no_ref": invoice, "kode_barang": product} for invoice, product in baskets] + [{"no_ref": "I3", "kode_barang": "CLOTH", "ref": "RETUR"}]
    found = {(r["product"], r.also_bought): (r.baskets, r.support, r.confidence, r.lift) for r in products_bought_together(staged(spark, rows)).collect()}
    assert len(found) == 6
    assert found["SOAP", "BRUSH"] == pytest.approx((2, 2 / 3, 2 / 3, 1))
    assert found["BRUSH", "SOAP"] == pytest.approx((2, 2 / 3, 1, 1))
    assert found["CLOTH", "BRUSH"] == pytest.approx((1, 1 / 3, 1, 1.5))


def test_returns_and_the_sales_they_came_from(spark):
    """Sales on the 1st and 5th; returns on the 4th, the 5th, by another customer, and in another unit."""
    rows = [{"tgl_ref": "01/03/2025"}, {"tgl_ref": "05/03/2025"}] + [
        {"ref": "retur", **row}
        for row in ({"tgl_ref": "04/03/2025"}, {"tgl_ref": "05/03/2025"}, {"tgl_ref": "06/03/2025", "kode_cust": "C2"}, {"tgl_ref": "06/03/2025", "sat": "PCS"})
    ]
    found = {r.unique_key: (r.sale_key, r.days_between) for r in last_sale_of_returns(staged(spark, rows)).collect()}
    assert found == {"k3": ("k1", 3), "k4": ("k2", 0), "k5": (None, None), "k6": (None, None)}


def test_missing_codes_come_from_the_same_invoice(spark):
    """Invoice A names one customer, in two letter cases; invoice B names two."""
    invoices = [("A", ""), ("A", "c7"), ("A", "C7"), ("B", None), ("B", "C1"), ("B", "C2"), ("D", " ")]
    raw = raw_rows(spark, [{"no_urut": float(k), "no_ref": invoice, "kode_cust": code} for k, (invoice, code) in enumerate(invoices)])
    found = {r.unique_key: (r.dimension, r.code, r.candidates) for r in repair.missing_codes(raw).collect()}
    assert found == {"k0": ("customer", "C7", 1), "k3": ("customer", None, 2), "k6": ("customer", None, 0)}


def test_restated_months(spark):
    """March was reported with a repeated line and without the undated one of the same invoice."""
    march = {"tgl_ref": "03/03/2025", "no_ref": "A"}
    reported = export_rows(spark, [march, march, {"tgl_ref": "04/04/2025", "no_ref": "B"}])
    undated = export_rows(spark, [{**march, "tgl_ref": None, "total_mu": "500"}, {"tgl_ref": "?", "no_ref": "C"}])
    raw = raw_rows(spark, [{"no_urut": 1.0, **march}, {"no_urut": 1.0, "unique_key": "again", **march}, {"no_urut": 1.0, "unique_key": "b", "tgl_ref": "04/04/2025", "no_ref": "B"}])
    rows = repair.restated_sales(fact_projection(stage_sales(raw)), repair.corrected_lines(reported, undated)).collect()
    assert {(r.month, r.reported_lines, r.corrected_lines, r.difference) for r in rows} == {
        (dt.date(2025, 3, 1), 2, 2, Decimal(-1500)), (dt.date(2025, 4, 1), 1, 1, Decimal(0)), (None, 0, 1, Decimal(2000)),
    }


def test_what_moved_net_sales(spark):
    """Soap: 10 pieces at 100 with 10% off, then 20 pieces at 110 without discount. Cloth is new, brush was dropped."""
    line = lambda date, product, pieces, gross, net: {"tgl_ref": date, "kode_barang": product, "qty_std": pieces, "total_mu": gross, "subtot_net_mu": net}
    rows = [
        line("03/03/2024", "SOAP", 10.0, "1000", "900"), line("04/03/2024", "BRUSH", 1.0, "50", "50"),
        line("03/03/2025", "soap", 20.0, "2200", "2200"), line("09/03/2025", "CLOTH", 2.0, "80", "80"),
    ]
    found = {r.kode_barang: (r.month, r.net_before, r.at_new_volume, r.at_new_price, r.net) for r in sales_change_drivers(staged(spark, rows)).collect()}
    march = dt.date(2025, 3, 1)
    assert found == {
        "SOAP": (march, 900, 1800.0, 1980.0, 2200), "BRUSH": (march, 50, None, None, 0), "CLOTH": (march, 0, None, None, 80),
    }


def test_goods_billed_twice(spark):
    """B repeats A's lines in another order, and once more; D has the same content a week after B, E eight days after D."""
    soap, brush = {"kode_barang": "SOAP"}, {"kode_barang": "BRUSH", "sat": None, "total_mu": "30"}
    swapped = {"kode_barang": None, "sat": "BRUSH", "total_mu": "30"}
    bill = lambda number, date, *items, **head: [{"no_ref": number, "tgl_ref": date, **item, **head} for item in items]
    rows = [
        *bill("A", "01/03/2025", soap, brush), *bill("B", "03/03/2025", brush, soap, soap, kode_cust="c1"),
        *bill("C", "03/03/2025", soap, swapped), *bill("D", "10/03/2025", soap, brush), *bill("E", "18/03/2025", soap, brush),
        *bill("F", "03/03/2025", soap, brush, kode_cust="C2"), *bill("G", "04/03/2025", soap), *bill("G", "04/03/2025", brush, kode_cust="C2"),
        *bill("H", "10/03/2025", soap, brush, ref="RETUR"),
    ]
    found = {(r.no_referensi, r.earlier_no, r.kode_konsumen, r.days_between, r.sales) for r in double_billing(staged(spark, rows)).collect()}
    assert found == {("B", "A", "C1", 2, 2030), ("D", "B", "C1", 7, 2030)}
