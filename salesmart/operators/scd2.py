"""Type 2 slowly changing dimensions, shared by all six versioned dimensions.

A dimension keeps one row per version of each natural key. A spec names the key, the
tracked attributes (a change opens a version) and the carried attributes (stored, but a
change alone is ignored). Every version has a stable `sgt_key`, a validity interval
`[valid_start, valid_end)` in UTC and an `is_active` flag.

Plan shape: the newest line per key is found with `row_number() == 1`, which Spark runs
as a partial `WindowGroupLimit` before the shuffle, so a hot key (the walk-in customer
holds a tenth of all lines) sends one row per task rather than all its lines. New and
closed versions come out of a single left join in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import utc_date, utc_midnight
from salesmart.functions.keys import version_key

DATE = "tgl_referensi"
VALIDITY = ("valid_start", "valid_end", "is_active")


@dataclass(frozen=True)
class DimensionSpec:
    """What distinguishes one versioned dimension from another.

    attributes: output columns in order, each with the column it copies from a staged
    line, or a function building the expression that derives it. key: natural key columns.
    tracked: attributes whose change opens a version. required: the key column a line
    must carry to enter the dimension.
    """

    name: str
    attributes: tuple[tuple[str, str | Callable[[], Column]], ...]
    key: tuple[str, ...]
    tracked: tuple[str, ...]
    required: str
    description: str = field(default="", compare=False)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.attributes)

    @property
    def output_columns(self) -> tuple[str, ...]:
        return ("sgt_key", *self.columns, *VALIDITY)


def latest_per_key(lines: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Each key's newest line: greatest date, then greatest no_urut (NULL highest),
    then greatest unique_key. NULL key parts form a group of their own."""
    order = [F.col(DATE).desc_nulls_first(), F.col("no_urut").desc_nulls_first(), F.col("unique_key").desc_nulls_first()]
    w = Window.partitionBy(*key).orderBy(*order)
    return lines.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def candidate_lines(lines: DataFrame, spec: DimensionSpec, after: dt.date | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged lines reduced to the spec's attributes plus the ordering columns and those of `keep`.

    With `after`, only lines dated after it are kept. Filtering before ranking gives the
    same newest line per key as ranking first (the newest line is after the mark exactly
    when any line is), and it keeps old history out of the shuffle.
    """
    selected = lines.filter(F.col(spec.required).isNotNull())
    if after is not None:
        selected = selected.filter(F.col(DATE) > F.lit(after))
    attrs = [(F.col(e) if isinstance(e, str) else e()).alias(n) for n, e in spec.attributes]
    return selected.select(*attrs, DATE, "no_urut", "unique_key", *keep)


def open_versions(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Turn candidate lines into open versions: sgt_key, the attributes, valid_start (the
    line's date at 00:00 UTC), a NULL valid_end and is_active true."""
    return df.select(*_open([F.col(c) for c in spec.columns], spec.key, F.col(DATE)))


def _open(row_cols: list[Column], key: tuple[str, ...], date_col: Column) -> list[Column]:
    return [
        version_key(list(key), date_col).alias("sgt_key"),
        *row_cols,
        utc_midnight(date_col).alias("valid_start"),
        F.lit(None).cast("timestamp").alias("valid_end"),
        F.lit(True).alias("is_active"),
    ]


def scd2_initial(lines: DataFrame, spec: DimensionSpec) -> DataFrame:
    """First load: one open version per key, taken from the key's newest line.

    valid_start is that line's date, so the first load keeps no earlier history.
    """
    return open_versions(latest_per_key(candidate_lines(lines, spec), spec.key), spec)


def dimension_mark(existing: DataFrame) -> dt.date | None:
    """The latest valid_start of a dimension as a UTC date: the dimension's high-water mark."""
    return existing.agg(F.max(utc_date(F.col("valid_start"))).alias("m")).first()["m"]


def _differs(old: Column, new: Column, null_safe: bool) -> Column:
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def scd2_changes(
    lines: DataFrame,
    existing: DataFrame,
    spec: DimensionSpec,
    mark: dt.date | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """The versions an incremental load writes: new versions and the versions they close.

    Each key's newest line dated after the dimension's mark is compared with the key's
    active version. With no active version a version opens; when a tracked attribute
    differs the active version closes on the new date and a new one opens. By default a
    change to or from NULL is not seen; null_safe=True treats NULL as a value. Keys are
    matched null-safely, so a NULL unit still finds its own active row.
    """
    if mark is None:
        mark = dimension_mark(existing)
    newest = latest_per_key(candidate_lines(lines, spec, after=mark), spec.key)
    active = existing.filter(F.col("is_active")).select(
        *[F.col(c).alias(f"_old_{c}") for c in spec.output_columns]
    ).withColumn("_matched", F.lit(True))
    on = [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in spec.key]
    cond = on[0]
    for c in on[1:]:
        cond = cond & c
    joined = newest.join(active, cond, "left")

    matched = F.coalesce(F.col("_matched"), F.lit(False))
    changed = F.lit(False)
    for c in spec.tracked:
        changed = changed | _differs(F.col(f"_old_{c}"), F.col(c), null_safe)
    changed = matched & changed

    new_version = F.struct(*_open([F.col(c) for c in spec.columns], spec.key, F.col(DATE)))
    closed_version = F.struct(
        F.col("_old_sgt_key").alias("sgt_key"),
        *[F.col(f"_old_{c}").alias(c) for c in spec.columns],
        F.col("_old_valid_start").alias("valid_start"),
        utc_midnight(F.col(DATE)).alias("valid_end"),
        F.lit(False).alias("is_active"),
    )
    versions = F.array(F.when(~matched | changed, new_version), F.when(changed, closed_version))
    return joined.select(F.inline(F.filter(versions, lambda v: v.isNotNull())))


def merge_versions(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changed versions into the dimension on sgt_key; nothing is deleted."""
    kept = existing.join(changes.select("sgt_key"), "sgt_key", "left_anti")
    return kept.unionByName(changes.select(*existing.columns))


def scd2_apply(
    lines: DataFrame,
    existing: DataFrame,
    spec: DimensionSpec,
    mark: dt.date | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """The whole dimension after an incremental load of `lines`."""
    changes = scd2_changes(lines, existing, spec, mark=mark, null_safe=null_safe)
    return merge_versions(existing, changes)


def active_rows(dim: DataFrame) -> DataFrame:
    """The current version of each key."""
    return dim.filter(F.col("is_active"))
