"""Raw-layer ingestion: date filters, high-water marks and row stamping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.cleaning import parse_date
from salesmart.schemas import EXPORT_NAMES


def line_date(col: str = "tgl_ref") -> Column:
    """The date of an export line, read from its text as day/month/four-digit year."""
    return parse_date(F.col(col))


def initial_cutoff(src: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """First-load filter: lines with a readable date on or before the cutoff.

    A cutoff of None keeps every dated line. Lines without a readable date never load.
    """
    d = line_date()
    return src.filter(d.isNotNull() if cutoff is None else d <= F.lit(cutoff))


def watermark_filter(src: DataFrame, mark: dt.date) -> DataFrame:
    """Incremental filter: lines dated strictly after the mark.

    A line that arrives later with the same or an earlier date is never loaded; that
    is how a date high-water mark behaves (see `late_lines`).
    """
    return src.filter(line_date() > F.lit(mark))


def late_lines(src: DataFrame, mark: dt.date) -> DataFrame:
    """Export lines with a readable date on or before the mark: they will never load."""
    return src.filter(line_date() <= F.lit(mark))


def high_water_mark(df: DataFrame, date_expr: Column) -> dt.date | None:
    """The greatest value of a date expression, or None for an empty table.

    A one-row global aggregate: every task keeps a partial maximum, so only one value
    per task reaches the final step.
    """
    return df.agg(F.max(date_expr).alias("mark")).first()["mark"]


def stamp_rows(df: DataFrame, load_at: dt.datetime | Column | None = None) -> DataFrame:
    """Put a fresh UUID `unique_key` first and the load time `load_at` last.

    The UUID is drawn when the plan runs, so stamped rows must be written before any
    other job reads them; re-evaluating the plan would draw new ids.
    """
    if load_at is None:
        stamp = F.current_timestamp()
    elif isinstance(load_at, Column):
        stamp = load_at
    else:
        stamp = F.lit(load_at).cast("timestamp")
    return df.select(F.expr("uuid()").alias("unique_key"), *[F.col(c) for c in EXPORT_NAMES], stamp.alias("load_at"))
