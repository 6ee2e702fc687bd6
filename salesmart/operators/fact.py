"""The transaction fact: natural codes and amounts copied from staging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import FACT_COLUMNS


def fact_projection(staged: DataFrame) -> DataFrame:
    """Keep the fact's 41 columns of staged lines; names and addresses live in dimensions."""
    return staged.select(*FACT_COLUMNS)


def fact_delta(staged: DataFrame, mark: dt.date | None) -> DataFrame:
    """Staged lines the next fact load takes: dated after the fact's mark (all, if none)."""
    rows = staged if mark is None else staged.filter(F.col("tgl_referensi") > F.lit(mark))
    return fact_projection(rows)


def merge_upsert(target: DataFrame, delta: DataFrame, key: str | list[str]) -> DataFrame:
    """Upsert: delta rows replace target rows with the same key, the rest are inserted.

    Nothing is deleted. Expressed as an anti join plus a union, so Spark shuffles (or
    broadcasts, when the delta is small enough) only the key column of the delta.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))
