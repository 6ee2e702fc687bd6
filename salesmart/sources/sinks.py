"""Writing tables: append, upsert and replace.

The stored tables are `SegmentTable`s (see `salesmart.sources.store`), so every write
commits atomically and a failed write leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesmart.operators.fact import merge_upsert
from salesmart.sources.store import SegmentTable


def sink_append(df: DataFrame, table: SegmentTable) -> str:
    """Append rows as one committed segment; nothing is deduplicated."""
    return table.append(df)


def sink_merge(table: SegmentTable, delta: DataFrame, key: str | list[str]) -> str:
    """Upsert: delta rows replace rows with the same key, the rest are inserted; nothing is
    deleted. Writes a new base segment."""
    return table.replace(merge_upsert(table.read(), delta, key))


def sink_table(df: DataFrame, table: SegmentTable) -> str:
    """Replace the whole table."""
    return table.replace(df)
