"""Building small export rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import EXPORT_COLUMNS, RAW_SCHEMA, SRC_SCHEMA

# Plain valid values for every export column; tests override what they exercise.
BASE_ROW = {
    "no_urut": 1.0, "ref": "JUAL", "tgl_ref": "08/05/2025", "no_ref": "INV-1", "no_dok_ref": "DO-1",
    "kode_cust": "C1", "nama_cust": "toko a", "alamat_cust": "jl. satu", "kode_panel": "RTL", "nama_panel": "Retail",
    "kode_sales": "S1", "nama_sales": "Budi", "keterangan": "tunai", "pajak": "PPN", "kategori_pjk": "EXCLUDE",
    "kode_barang": "B1", "nama_jns_brg": "Sabun", "ket_ref": "merek", "qty": 2.0, "sat": "BOX", "qty_std": 24.0,
    "sat_std": "PCS", "harga": 1000.0, "harga_sbl": "1,000.0000", "harga_unit_mu": "1,000.0000",
    "total_mu": "2,000.0000", "disc_1_pct": 0.0, "disc_1_mu": "0", "disc_2_pct": 0.0, "disc_2_mu": "0",
    "disc_3_pct": 0.0, "disc_3_mu": 0.0, "disc_4_mu": 0.0, "disc_5_pct": 0.0, "disc_5_mu": 0.0, "disc_6_mu": 0.0,
    "subtot_disc_mu": "0", "subtot_mu": "2,000.0000", "hrg_unit_riil_mu": "1,000.0000", "total_riil_mu": "2,000.0000",
    "subtot_disc_riil_mu": "0", "subtot_riil_mu": "2,000.0000", "disc_akh_mu": 0.0, "subtot_net_mu": "2,000.0000",
    "pjk_mu": "220.0000", "subtot_net_pjk_mu": "2,220.0000", "kode_kota": "KT01", "nama_kota": "Kota A",
}


def export_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Export rows: each dict overrides BASE_ROW."""
    data = [tuple({**BASE_ROW, **r}[c.source] for c in EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, SRC_SCHEMA)


def raw_rows(spark: SparkSession, rows: list[dict], load_at: dt.datetime = dt.datetime(2025, 5, 9)) -> DataFrame:
    """Raw-layer rows: unique_key from the dict (default 'k<no_urut>'), a fixed load time."""
    data = []
    for r in rows:
        full = {**BASE_ROW, **r}
        key = r.get("unique_key", f"k{int(full['no_urut']) if full['no_urut'] is not None else 'x'}")
        data.append((key, *[full[c.source] for c in EXPORT_COLUMNS], load_at))
    return spark.createDataFrame(data, RAW_SCHEMA)
