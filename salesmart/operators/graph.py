"""Customer codes that denote one customer, as connected components.

Codes are linked when they are equal up to case, or when lines of both carry the same
name and the same address. Links go through hub nodes (the upper-cased code; the
name-and-address pair), so no pair of codes is ever materialised: a hub with many codes
costs one row per code. However long a chain of links is, the components of this graph
are found in a number of rounds that grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.operators.joins import salted_left_join
from salesmart.operators.reports import SUM_TYPE

# Marks the nodes that are codes; hubs begin otherwise.
_CODE = "K\u001f"


def code_links(staged: DataFrame) -> DataFrame:
    """(kode_konsumen, hub) edges: its upper-cased code, and each name-and-address pair it used."""
    coded = staged.filter(F.col("kode_konsumen").isNotNull())
    by_case = coded.select("kode_konsumen", F.concat(F.lit("C\u001f"), F.upper("kode_konsumen")).alias("hub"))
    by_party = coded.filter(F.col("nama_konsumen").isNotNull() & F.col("alamat_konsumen").isNotNull()).select(
        "kode_konsumen", F.concat_ws("\u001f", F.lit("P"), "nama_konsumen", "alamat_konsumen").alias("hub")
    )
    return by_case.unionByName(by_party).distinct()


def resolve_codes(staged: DataFrame) -> DataFrame:
    """kode_konsumen, group_key (smallest upper-cased code of its group), group_size."""
    code = F.concat(F.lit(_CODE), "kode_konsumen")
    groups = connected_components(code_links(staged).select(code.alias("a"), F.col("hub").alias("b")))
    codes = groups.filter(F.startswith("node", F.lit(_CODE))).select(
        F.substring("node", len(_CODE) + 1, 2**31 - 1).alias("kode_konsumen"), "component"
    )
    named = codes.groupBy("component").agg(
        F.min(F.upper("kode_konsumen")).alias("group_key"), F.count(F.lit(1)).alias("group_size")
    )
    return codes.join(named, "component").select("kode_konsumen", "group_key", "group_size")


def customer_masters(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """One record per customer: its codes' latest name and address, first and last date, invoices, lines, sales.

    `groups` is what `resolve_codes` found. Name and address each come from the latest day
    with a line that has one, the smallest text if that day has several. Lines are summed
    up per code and invoice before they meet their group, and an invoice shared by several
    codes of a customer counts once.
    """
    newest = lambda text: F.min(F.when(F.col(text).isNotNull(), F.struct(-F.unix_date("tgl_referensi"), F.col(text).alias("text"))))
    invoices = lines.filter("kode_konsumen is not null").groupBy("kode_konsumen", "no_referensi").agg(
        newest("nama_konsumen").alias("name"),
        newest("alamat_konsumen").alias("address"),
        F.min("tgl_referensi").alias("first_date"),
        F.max("tgl_referensi").alias("last_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("total").cast(SUM_TYPE).alias("sales"),
    )
    members = groups.select(F.col("kode_konsumen").alias("_k_kode_konsumen"), "group_key", "group_size")
    grouped = salted_left_join(invoices, members, ["kode_konsumen"])
    merged = [
        F.min("name").alias("name"),
        F.min("address").alias("address"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("line_count").alias("line_count"),
        F.sum("sales").cast(SUM_TYPE).alias("sales"),
    ]
    per_invoice = grouped.groupBy("group_key", "group_size", "no_referensi").agg(*merged)
    return per_invoice.groupBy("group_key", "group_size").agg(*merged, F.count("no_referensi").alias("invoice_count")).select(
        "group_key",
        F.col("group_size").alias("code_count"),
        F.col("name.text").alias("nama_konsumen"),
        F.col("address.text").alias("alamat_konsumen"),
        "first_date",
        "last_date",
        "invoice_count",
        "line_count",
        "sales",
    )
