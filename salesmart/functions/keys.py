"""Derived keys and ratios used by the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part inside a hashed key, so (B1, NULL, PCS) and
# (B1, PCS, NULL) hash differently. It matches the surrogate keys the source system produced.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts written as NULL_PART."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def version_key(key_cols: list[str], start: Column | str) -> Column:
    """Stable id of one dimension version: a hash of its natural key and start.

    Parts are joined by the unit-separator control character, which export codes do not
    contain, so two different keys do not produce the same text.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_PART)) for c in key_cols]
    start_col = F.col(start) if isinstance(start, str) else start
    return F.md5(F.concat_ws("\u001f", *parts, start_col.cast("string")))


def units_per_pack(quantity_std: str = "quantity_standart", quantity: str = "quantity") -> Column:
    """quantity_std / quantity truncated toward zero (7/2 -> 3, -7/2 -> -3); NULL on a zero divisor."""
    return F.expr(f"CASE WHEN `{quantity}` <> 0 THEN try_cast(`{quantity_std}` div `{quantity}` AS INT) END")


def tax_percent(tax: Column, net: Column) -> Column:
    """tax * 100 / net rounded half away from zero to an integer; NULL on a zero or NULL net."""
    ratio = F.try_divide(tax * F.lit(100), F.when(net != 0, net))
    return F.round(ratio, 0).try_cast("int")
