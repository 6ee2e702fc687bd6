"""Calendar attributes: Indonesian labels and the workday flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January to December.
MONTH_NAMES_ID = (
    "Januari", "Februari", "Maret", "April", "Mei", "Juni",
    "Juli", "Agustus", "September", "Oktober", "November", "Desember",
)
# Indonesian day names, Sunday (day 1) to Saturday (day 7).
DAY_NAMES_ID = ("Minggu", "Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu")


def month_name_id(day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_ID]), F.month(day))


def day_name_id(day: Column) -> Column:
    """Indonesian weekday name; dayofweek numbers Sunday as 1."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES_ID]), F.dayofweek(day))


def is_workday(day: Column) -> Column:
    """Every day but Sunday is a working day; there is no holiday list."""
    return F.dayofweek(day) != 1


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def utc_midnight(day: Column) -> Column:
    """The date at 00:00 UTC as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
