"""The warehouse over two hand-worked runs, and its invariants."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import export_rows
from pyspark.sql import functions as F

from salesmart.operators import reports as R
from salesmart.operators.quality import scd2_integrity
from salesmart.operators.dimensions import DIMENSIONS
from salesmart.operators.fact import fact_projection
from salesmart.operators.ingest import line_date
from salesmart.plans import auditing, loading, warehouse
from salesmart.plans.inputs import SalesTables
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import RAW_SCHEMA
from salesmart.sources.store import SegmentTable
from salesmart.sources.tables import scratch_dir

# Thirteen made-up export lines; `run` is the first run whose export contains the line.
SCENARIO = [
    (1, 1, "06/05/2025", "C1", "toko a", "jl. nol", "1,000.00"),
    (2, 1, "08/05/2025", "C1", "Toko A", "jl. satu", "2,000.00"),
    (3, 1, "7/5/2025", "C2", "toko b", "", "500.00"),
    (4, 1, "08/05/2025", "C3", "toko c", "jl. tiga", "1,500.00"),
    (5, 1, "08/05/2025", "C3", "toko c2", "jl. tiga", "250.00"),
    (6, 1, "08/05/2025", "", "umum", "", "100.00"),
    (7, 1, None, "C9", "toko z", "jl. x", "50.00"),
    (8, 1, "09/05/2025", "C1", "toko a", "jl. dua", "3,000.00"),
    (9, 2, "08/05/2025", "C5", "toko e", "jl. lima", "700.00"),
    (10, 2, "10/05/2025", "C1", "toko a", "jl. baru", "4,000.00"),
    (11, 2, "09/05/2025", "C2", "toko b", "jl. isi", "600.00"),
    (12, 2, "10/05/2025", "C3", "TOKO C2", "jl. tiga", "800.00"),
    (13, 2, "09/05/2025", "C4", "toko d", "jl. empat", "900.00"),
]
CUTOFF = dt.date(2025, 5, 8)


def export(spark, run):
    rows = [
        {"no_urut": float(n), "tgl_ref": d, "kode_cust": c, "nama_cust": nm, "alamat_cust": al, "total_mu": tot}
        for n, r, d, c, nm, al, tot in SCENARIO if r <= run
    ]
    return export_rows(spark, rows)


@pytest.fixture(scope="module")
def two_runs(spark):
    wh = Warehouse(spark, scratch_dir(spark, "scenario"))
    wh.refresh(export(spark, 1), cutoff=CUTOFF)
    wh.refresh(export(spark, 2), cutoff=CUTOFF)
    return wh


def ts(day):
    return dt.datetime(2025, 5, day)


def test_first_run_loads_rows_up_to_the_cutoff(spark):
    wh = Warehouse(spark, scratch_dir(spark, "scenario1"))
    wh.refresh(export(spark, 1), cutoff=CUTOFF)
    urut = sorted(int(r[0]) for r in wh.read("raw_sales").select("no_urut").collect())
    assert urut == [1, 2, 3, 4, 5, 6]


def test_second_run_adds_only_newer_lines(two_runs):
    urut = sorted(int(r[0]) for r in two_runs.read("raw_sales").select("no_urut").collect())
    assert urut == [1, 2, 3, 4, 5, 6, 8, 10, 11, 12, 13]
    assert two_runs.read("fact_transaction").count() == 11


def test_customer_versions(two_runs):
    got = sorted(
        (r.kode_konsumen, r.nama_konsumen, r.alamat_konsumen, r.valid_start, r.valid_end, r.is_active)
        for r in two_runs.read("dim_customer").collect()
    )
    assert got == [
        ("C1", "TOKO A", "JL. BARU", ts(10), None, True),
        ("C1", "TOKO A", "JL. SATU", ts(8), ts(10), False),
        ("C2", "TOKO B", None, ts(7), None, True),
        ("C3", "TOKO C2", "JL. TIGA", ts(8), None, True),
        ("C4", "TOKO D", "JL. EMPAT", ts(9), None, True),
    ]


def test_null_safe_update_sees_a_new_address(spark):
    wh = Warehouse(spark, scratch_dir(spark, "scenario_ns"))
    wh.load_raw(export(spark, 1), cutoff=CUTOFF)
    wh.load_dimension("dim_customer")
    wh.load_raw(export(spark, 2))
    wh.load_dimension("dim_customer", null_safe=True)
    c2 = sorted((r.alamat_konsumen or "", r.valid_start, r.is_active) for r in
                wh.read("dim_customer").filter("kode_konsumen = 'C2'").collect())
    assert c2 == [("", ts(7), False), ("JL. ISI", ts(9), True)]


def test_third_run_changes_nothing(spark, two_runs):
    names = list(two_runs.tables)
    before = {n: two_runs.tables[n].read(two_runs.tables[n].snapshot()) for n in names}
    counts = {n: df.count() for n, df in before.items()}
    two_runs.refresh(export(spark, 2), cutoff=CUTOFF)
    for n in names:
        after = two_runs.read(n)
        assert after.count() == counts[n], n
        if n != "dim_date":
            assert before[n].exceptAll(after).count() == 0, n


def test_daily_sales_and_top_customers(two_runs):
    fact = two_runs.read("fact_transaction")
    daily = {r.tgl_referensi.day: r.sales for r in R.daily_sales(fact).collect()}
    assert daily == {6: Decimal(1000), 7: Decimal(500), 8: Decimal(3850), 9: Decimal(4500), 10: Decimal(4800)}
    top = [(r.kode_konsumen, r.sales) for r in R.top_customers(fact, two_runs.read("dim_customer")).collect()]
    assert top == [("C1", Decimal(10000)), ("C3", Decimal(2550)), ("C2", Decimal(1100)), ("C4", Decimal(900))]


def test_dimensions_keep_their_invariants(two_runs):
    for name, spec in DIMENSIONS.items():
        r = scd2_integrity(two_runs.read(name), spec).first()
        assert (r.bad_active, r.broken_chain, r.duplicate_sgt) == (0, 0, 0), name


def test_null_unit_keeps_one_active_row(spark):
    wh = Warehouse(spark, scratch_dir(spark, "null_unit"))
    rows = [{"no_urut": 1.0, "tgl_ref": "07/05/2025", "sat": None, "nama_jns_brg": "sabun"},
            {"no_urut": 2.0, "tgl_ref": "09/05/2025", "sat": None, "nama_jns_brg": "sabun baru"}]
    wh.load_raw(export_rows(spark, rows[:1]), cutoff=CUTOFF)
    wh.load_dimension("dim_barang")
    wh.load_raw(export_rows(spark, rows))
    wh.load_dimension("dim_barang")
    active = wh.read("dim_barang").filter("is_active").collect()
    assert [(r.satuan, r.nama_jenis_barang) for r in active] == [(None, "SABUN BARU")]


def test_rate_change_alone_opens_no_version(spark):
    wh = Warehouse(spark, scratch_dir(spark, "tax_rate"))
    rows = [{"no_urut": 1.0, "tgl_ref": "07/05/2025", "pjk_mu": "200", "subtot_net_mu": "2000"},
            {"no_urut": 2.0, "tgl_ref": "09/05/2025", "pjk_mu": "220", "subtot_net_mu": "2000"}]
    wh.load_raw(export_rows(spark, rows[:1]), cutoff=CUTOFF)
    wh.load_dimension("dim_pajak")
    wh.load_raw(export_rows(spark, rows))
    wh.load_dimension("dim_pajak")
    assert [(r.persen, r.is_active) for r in wh.read("dim_pajak").collect()] == [(10, True)]


def test_full_refresh_keeps_one_version_per_key(two_runs):
    counts = {r.table_name: (r.row_count, r.active_rows) for r in two_runs.full_refresh().collect()}
    assert counts["dim_customer"] == (4, 4)
    assert counts["fact_transaction"] == (11, None)
    assert counts["dim_date"] == (4018, None)


def test_fact_layout_prunes_months(spark, two_runs):
    fact = two_runs.tables["fact_transaction"].read(hidden=True)
    may = R.filter_date_range(fact, dt.date(2025, 5, 9), dt.date(2025, 5, 9))
    plan = may._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "tgl_month" in plan
    assert may.count() == 3
    layout = [r[0] for r in spark.read.parquet(two_runs.tables["fact_transaction"].snapshot()[0]).select(
        F.input_file_name()).distinct().collect()]
    assert all("tgl_month=2025-05-01" in p for p in layout)


def test_empty_raw_layer_makes_a_first_load_without_cutoff(spark):
    wh = Warehouse(spark, scratch_dir(spark, "empty_raw"))
    wh.adopt_raw(spark.createDataFrame([], RAW_SCHEMA))
    assert wh.raw_mark() is None
    wh.load_raw(export(spark, 2), cutoff=None)
    urut = sorted(int(r[0]) for r in wh.read("raw_sales").select("no_urut").collect())
    assert urut == [n for n in range(1, 14) if n != 7]


def test_late_lines_are_recovered_once(spark):
    wh = Warehouse(spark, scratch_dir(spark, "late"))
    wh.refresh(export(spark, 1), cutoff=CUTOFF)
    wh.refresh(export(spark, 2), cutoff=CUTOFF)
    recovered = wh.recover_late_lines(export(spark, 2))
    assert [int(r.no_urut) for r in recovered.collect()] == [9]
    assert wh.read("fact_transaction").count() == 12
    assert wh.recover_late_lines(export(spark, 2)).count() == 0
    assert wh.read("raw_sales").count() == 12


def test_a_recovery_that_stopped_after_the_raw_append_is_completed(spark, monkeypatch):
    for finish in ("recovery", "refresh"):
        wh = Warehouse(spark, scratch_dir(spark, "late_stopped"))
        wh.refresh(export(spark, 1), cutoff=CUTOFF)
        wh.refresh(export(spark, 2), cutoff=CUTOFF)
        with monkeypatch.context() as broken:
            broken.setattr(wh, "merge_fact_rows", lambda rows: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                wh.recover_late_lines(export(spark, 2))
        assert (wh.read("raw_sales").count(), wh.read("fact_transaction").count()) == (12, 11)
        if finish == "recovery":
            assert [int(r.no_urut) for r in wh.recover_late_lines(export(spark, 2)).collect()] == [9]
        else:
            wh.refresh(export(spark, 2))
        assert wh.read("fact_transaction").count() == 12
        assert wh.read("dim_customer").filter("kode_konsumen = 'C5' and is_active").count() == 1
        assert wh.new_segments() == () and wh.recover_late_lines(export(spark, 2)).count() == 0


def test_a_refresh_stages_only_new_segments(spark, monkeypatch):
    """Customers change daily here, channels never: their old mark must not bring old lines back."""
    wh = Warehouse(spark, scratch_dir(spark, "new_segments"))
    staged = []
    monkeypatch.setattr(warehouse, "stage_sales", lambda lines, stage=warehouse.stage_sales: staged.append(lines.count()) or stage(lines))
    for day in range(1, 6):
        lines = [{"no_urut": float(10 * day + k), "tgl_ref": f"0{day}/05/2025", "nama_cust": f"toko {day}"} for k in range(3)]
        wh.refresh(export_rows(spark, lines))
        wh.refresh(export_rows(spark, lines))
    assert set(staged[-4:]) == {3} and staged.count(3) >= 4
    assert wh.read("fact_transaction").count() == 15
    assert wh.read("dim_customer").count() == 5 and wh.read("dim_panel").count() == 1

    before = len(staged)
    assert wh.compact()["raw_sales"] and len(wh.tables["raw_sales"].snapshot()) == 1
    wh.refresh()
    assert len(staged) == before and wh.read("fact_transaction").count() == 15


def test_one_changed_row_rewrites_one_month(spark):
    wh = Warehouse(spark, scratch_dir(spark, "one_month"))
    dates = ["05/03/2025", "06/03/2025", "07/04/2025", "08/05/2025"]
    wh.refresh(export_rows(spark, [{"no_urut": float(k), "tgl_ref": date} for k, date in enumerate(dates)]))
    fact = wh.tables["fact_transaction"]
    old = fact.snapshot()
    rows = fact.read()
    changed = rows.filter("tgl_referensi = date'2025-04-07'").withColumn("total", F.lit(5).cast("decimal(20,4)").cast(rows.schema["total"].dataType))
    new = rows.filter("tgl_referensi = date'2025-05-08'").withColumn("unique_key", F.lit("new"))
    wh.merge_fact_rows(changed.unionByName(new))
    assert [fact.partition_values("tgl_month", (path,)) for path in fact.snapshot()[1:]] == [["2025-04-01"], ["2025-05-01"]]
    assert sorted((r.tgl_referensi.month, float(r.total)) for r in fact.read().collect()) == [(3, 2000), (3, 2000), (4, 5), (5, 2000), (5, 2000)]
    assert fact.read(old).count() == 4  # a reader that began earlier
    assert fact.compact() and fact.partition_values("tgl_month", fact.snapshot()[-1:]) == ["2025-05-01"]
    assert fact.read().count() == 5 and fact.compact() is None


def test_a_second_audited_refresh_keeps_no_loaded_line(spark):
    wh = Warehouse(spark, scratch_dir(spark, "audited_twice"))
    wh.refresh(export(spark, 1), cutoff=CUTOFF)
    for _ in range(2):
        auditing.audited_refresh(wh, export(spark, 2))
        kept = spark.read.parquet(SegmentTable(spark, f"{wh.root}/unloaded_lines", RAW_SCHEMA).snapshot()[0])
        assert sorted(int(r.no_urut) for r in kept.collect()) == [7, 9]


def test_a_customer_seen_only_in_late_lines_gets_a_version(spark):
    wh = Warehouse(spark, scratch_dir(spark, "late_customer"))
    wh.refresh(export(spark, 1), cutoff=CUTOFF)
    day = wh.raw_mark().strftime("%d/%m/%Y")
    late = export_rows(spark, [{"no_urut": 77.0, "tgl_ref": day, "kode_cust": "LATE1", "nama_cust": "toko l"}])
    before = wh.read("dim_customer").count()
    assert wh.recover_late_lines(late).count() == 1
    assert wh.read("dim_customer").count() == before + 1
    assert wh.read("dim_customer").filter("kode_konsumen = 'LATE1' and is_active").count() == 1


def test_stored_warehouse_equals_the_lazy_plan(spark, tables_root):
    tables = SalesTables(spark, f"{tables_root}/sf0.01")
    wh = Warehouse(spark, scratch_dir(spark, "stored_vs_lazy"))
    wh.adopt_raw(tables.raw)
    wh.refresh()
    wh.refresh(tables.src, cutoff=None)
    for name in DIMENSIONS:
        stored, lazy = wh.read(name), tables.current_dimension(name)
        assert stored.count() == lazy.count(), name
        assert stored.exceptAll(lazy.select(*stored.columns)).count() == 0, name
    cols = [c for c in wh.read("fact_transaction").columns if c != "unique_key"]
    fact, lines = wh.read("fact_transaction"), fact_projection(tables.lines)
    assert fact.count() == lines.count()
    assert fact.select(*cols).exceptAll(lines.select(*cols)).count() == 0


def test_first_raw_load_ends_at_its_cutoff(spark, tables_root):
    loaded = loading.raw_first_load(spark, f"{tables_root}/sf0.01")
    dates = loaded.select(line_date().alias("day")).toPandas()["day"]
    assert len(dates) and dates.max() <= dt.date(2025, 5, 8)


def test_wide_stages_are_cut_into_methods_that_the_jvm_compiles(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(limit)
    Warehouse(spark, scratch_dir(spark, "limits"))
    assert int(spark.conf.get(limit)) == 8000
    spark.conf.set(limit, 4000)
    Warehouse(spark, scratch_dir(spark, "limits"))
    assert int(spark.conf.get(limit)) == 4000
    spark.conf.unset(limit)
