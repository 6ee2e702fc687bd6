"""Day-by-day customer history and customer code groups against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

from helpers import raw_rows

from salesmart.operators.dimensions import DIM_BARANG, DIM_CUSTOMER, DIM_PANEL
from salesmart.operators.graph import resolve_codes
from salesmart.operators.scd2 import scd2_apply, scd2_initial
from salesmart.operators.staging import stage_sales
from salesmart.plans.backfill import backfill_history, backfill_loads
from salesmart.sources.store import SegmentTable
from salesmart.sources.tables import read_raw, scratch_dir

# Made-up lines over five days: same-day repeats, a missing address that appears, a
# change back and forth, a customer that starts later, and a repeated line.
LINES = [
    (1, "01/03/2025", "C1", "toko a", "jl. satu"),
    (2, "01/03/2025", "C1", "toko a", "jl. dua"),
    (3, "01/03/2025", "C2", "toko b", None),
    (4, "02/03/2025", "C2", "toko b", "jl. isi"),
    (5, "02/03/2025", "C1", "toko a", "jl. dua"),
    (6, "03/03/2025", "C1", "toko a", None),
    (7, "03/03/2025", "C3", "toko c", "jl. tiga"),
    (8, "04/03/2025", "C1", "toko a", "jl. satu"),
    (9, "04/03/2025", "C2", "TOKO B2", "jl. isi"),
    (10, "05/03/2025", "C1", "toko a", "jl. dua"),
    (11, "05/03/2025", "C1", "toko a", "jl. dua"),
    (12, "05/03/2025", "c1", "toko a", "jl. dua"),
]


def staged(spark):
    rows = [{"no_urut": float(n), "tgl_ref": d, "kode_cust": c, "nama_cust": nm, "alamat_cust": al}
            for n, d, c, nm, al in LINES]
    return stage_sales(raw_rows(spark, rows))


def replay_by_loop(lines, spec):
    days = sorted(r[0] for r in lines.select("tgl_referensi").distinct().collect())
    dim = None
    for day in days:
        today = lines.filter(lines.tgl_referensi == day)
        dim = scd2_initial(today, spec) if dim is None else scd2_apply(today, dim, spec)
        dim = dim.checkpoint()
    return dim


def versions(df):
    return sorted((r.kode_konsumen, r.nama_konsumen, r.alamat_konsumen, r.valid_start, r.valid_end, r.is_active)
                  for r in df.collect())


def test_backfill_equals_one_load_per_day(spark):
    lines = staged(spark)
    store = SegmentTable(spark, scratch_dir(spark, "history"), scd2_initial(lines, DIM_CUSTOMER).schema)
    got = versions(backfill_history(lines, DIM_CUSTOMER, store, days_per_load=2))
    assert got == versions(replay_by_loop(lines, DIM_CUSTOMER))
    c1 = [(v[2], v[3].day) for v in got if v[0] == "C1"]
    assert c1 == [("JL. DUA", 1), ("JL. DUA", 5), ("JL. SATU", 4)]


def test_backfill_resumes_without_changes(spark):
    lines = staged(spark)
    store = SegmentTable(spark, scratch_dir(spark, "history2"), scd2_initial(lines, DIM_CUSTOMER).schema)
    first = versions(backfill_history(lines.filter("tgl_referensi <= date'2025-03-03'"), DIM_CUSTOMER, store))
    assert first
    full = versions(backfill_history(lines, DIM_CUSTOMER, store))
    again = versions(backfill_history(lines, DIM_CUSTOMER, store))
    assert full == again == versions(replay_by_loop(lines, DIM_CUSTOMER))


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    hubs = {}
    for code, nama, alamat in rows:
        find(code)
        for hub in [("case", code.upper())] + ([("party", nama, alamat)] if nama and alamat else []):
            if hub in hubs:
                union(code, hubs[hub])
            else:
                hubs[hub] = code
    groups = {}
    for code in parent:
        groups.setdefault(find(code), []).append(code)
    out = {}
    for members in groups.values():
        key = min(m.upper() for m in members)
        for m in members:
            out[m] = (key, len(members))
    return out


def test_code_groups_match_union_find(spark, tables_root):
    lines = stage_sales(read_raw(spark, f"{tables_root}/odd/raw_sales.parquet"))
    rows = [tuple(r) for r in lines.filter("kode_konsumen IS NOT NULL").select(
        "kode_konsumen", "nama_konsumen", "alamat_konsumen").distinct().collect()]
    expected = union_find_groups(rows)
    got = {r.kode_konsumen: (r.group_key, r.group_size) for r in resolve_codes(lines).collect()}
    assert got == expected


def test_code_groups_on_made_up_lines(spark):
    got = {r.kode_konsumen: (r.group_key, r.group_size) for r in resolve_codes(staged(spark)).collect()}
    assert got["c1"] == got["C1"] == ("C1", 2)
    assert got["C2"] == ("C2", 1)


def test_code_groups_settle_on_a_long_chain(spark):
    """300 codes of which each shares a name and address with the next."""
    rows = [(f"K{k:03d}", f"N{k + step}", "A") for k in range(300) for step in (0, 1)]
    lines = spark.createDataFrame(rows, "kode_konsumen string, nama_konsumen string, alamat_konsumen string")
    assert {(r.group_key, r.group_size) for r in resolve_codes(lines).collect()} == {("K000", 300)}


def test_missing_units_keep_one_active_version(spark):
    rows = [{"no_urut": float(n), "tgl_ref": f"0{n}/03/2025", "sat": None, "nama_jns_brg": f"sabun {n}"} for n in (1, 2, 3)]
    lines = stage_sales(raw_rows(spark, rows))
    store = SegmentTable(spark, scratch_dir(spark, "products"), scd2_initial(lines, DIM_BARANG).schema)
    history = backfill_history(lines, DIM_BARANG, store, days_per_load=1)
    assert (history.count(), history.filter("is_active").count()) == (3, 1)


def as_text(table):
    return sorted((tuple(map(str, r)) for r in table.collect()))


def test_replayed_loads_equal_one_load_after_another(spark):
    """Made-up runs: late lines in a later run, a quiet dimension, a customer that changes back, equal dates."""
    rng, runs = random.Random(5), []
    for run in range(6):
        lines = []
        for k in range(14):
            day = 1 + 3 * run + rng.randint(-4, 2)  # some days lie before the last run's
            lines.append({
                "no_urut": float(20 * run + k) if k % 5 else None, "unique_key": f"r{run}k{k}", "tgl_ref": f"{max(day, 1):02d}/03/2025",
                "kode_cust": rng.choice(["C1", "C2", "C3", ""]), "nama_cust": rng.choice(["toko a", "toko b"]), "alamat_cust": rng.choice([None, "jl. satu"]),
                "sat": rng.choice([None, "BOX"]), "nama_jns_brg": rng.choice(["sabun", "sikat"]), "qty_std": rng.choice([12.0, 24.0]),
            })
        runs.append(raw_rows(spark, lines, load_at=dt.datetime(2025, 3, 4 + 3 * run, 5)))
    specs = {spec.name: spec for spec in (DIM_CUSTOMER, DIM_BARANG, DIM_PANEL)}
    expected = dict.fromkeys(specs)
    root, loaded = scratch_dir(spark, "by_load"), None
    for number, run in enumerate(runs):
        loaded = run if loaded is None else loaded.unionByName(run)
        lines = stage_sales(loaded)
        for name, spec in specs.items():
            table = scd2_initial(lines, spec) if expected[name] is None else scd2_apply(lines, expected[name], spec)
            expected[name] = table.checkpoint()
        if number in (2, 5):  # the first call ends after three runs, the second goes on from there
            stores = backfill_loads(lines, specs, root)
            for name, table in expected.items():
                assert as_text(stores[name].read()) == as_text(table.select(*stores[name].read().columns)), (number, name)
    assert expected["dim_customer"].count() > 5
    written = {name: store.snapshot() for name, store in stores.items()}
    assert {name: store.snapshot() for name, store in backfill_loads(lines, specs, root).items()} == written
    whole = backfill_loads(lines, specs, scratch_dir(spark, "by_load_at_once"))
    assert all(as_text(whole[name].read()) == as_text(stores[name].read()) for name in specs)
