"""The staging relation: every raw line cleaned, typed and renamed.

Staging is one projection over the raw layer. It drops no row and is never stored;
`publish_view` exposes it as a temporary view for SQL users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.cleaning import as_text, clean_text, parse_date, parse_float, parse_number, strict
from salesmart.schemas import EXPORT_COLUMNS, ExportColumn


def raw_text(df: DataFrame, column: ExportColumn) -> Column:
    """A raw export value as text, floats written as their shortest decimal text."""
    return as_text(F.col(column.source), column.source_type)


def clean_strings(df: DataFrame, cols: list[str], upper_cols: list[str] = ()) -> DataFrame:
    """Trim spaces (tabs stay) and turn blanks into NULL; upper-case `upper_cols` too."""
    upper = set(upper_cols)
    return df.withColumns({c: clean_text(F.col(c), upper=c in upper) for c in [*cols, *upper_cols]})


def clean_numbers(df: DataFrame, types: dict[str, str], strict_mode: bool = False) -> DataFrame:
    """Read number columns (float or text) as the given types.

    Floats are read through their shortest decimal text; commas are removed; decimals
    round half away from zero; integers must be whole. Junk, NaN, blanks and overflow
    become NULL, or raise with strict_mode.
    """
    out = {}
    for c, target in types.items():
        source = df.schema[c].dataType
        text = as_text(F.col(c), source)
        value = parse_float(F.col(c), target) if isinstance(source, T.FloatType) else parse_number(text, target)
        out[c] = strict(value, text, c) if strict_mode else value
    return df.withColumns(out)


def parse_dates(df: DataFrame, cols: list[str], strict_mode: bool = False) -> DataFrame:
    """Read day/month/four-digit-year text columns as dates; unreadable text is NULL."""
    out = {}
    for c in cols:
        value = parse_date(F.col(c))
        out[c] = strict(value, F.col(c), c) if strict_mode else value
    return df.withColumns(out)


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULLs after cleaning with a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def rename_columns(df: DataFrame, mapping: dict[str, str], head: list[str] = (), tail: list[str] = ()) -> DataFrame:
    """`head` columns, every mapped column under its new name in mapping order, then `tail`."""
    renamed = [F.col(f"`{old}`").alias(new) for old, new in mapping.items()]
    return df.select(*[F.col(c) for c in head], *renamed, *[F.col(c) for c in tail])


def stage_sales(raw: DataFrame, strict_mode: bool = False) -> DataFrame:
    """Clean, type and rename raw lines into the 50-column staging relation.

    Text is trimmed (spaces only) with blanks as NULL; names, addresses and remarks are
    upper-cased; missing channel and city become OTHER, missing remark and product name
    N/A. Numbers lose their commas and are cast exactly; dates read as day/month/year.
    With strict_mode a present value that fails its rule raises instead of becoming NULL.
    Export rows, which have no id or load time yet, get NULL in those two columns.

    The steps are separate projections; the optimizer collapses them into one, so the
    whole relation is a single projection over the scan.
    """
    df = raw
    if "unique_key" not in df.columns:
        df = df.withColumn("unique_key", F.lit(None).cast("string"))
    if "load_at" not in df.columns:
        df = df.withColumn("load_at", F.lit(None).cast("timestamp"))
    df = clean_strings(
        df,
        [c.source for c in EXPORT_COLUMNS if c.rule == "text"],
        [c.source for c in EXPORT_COLUMNS if c.rule == "upper"],
    )
    df = clean_numbers(df, {c.source: c.type for c in EXPORT_COLUMNS if c.rule == "number"}, strict_mode)
    df = parse_dates(df, [c.source for c in EXPORT_COLUMNS if c.rule == "date"], strict_mode)
    df = fill_defaults(df, {c.source: c.default for c in EXPORT_COLUMNS if c.default is not None})
    return rename_columns(df, {c.source: c.name for c in EXPORT_COLUMNS}, head=["unique_key"], tail=["load_at"])


def publish_view(staged: DataFrame, name: str = "stg_sales") -> DataFrame:
    """Publish the staging relation as a temporary view, without storing a copy."""
    staged.createOrReplaceTempView(name)
    return staged.sparkSession.table(name)


def invalid_values(raw: DataFrame) -> DataFrame:
    """Every present raw number or date cell that staging turns into NULL.

    One row per (line, export column): unique_key, column_name, raw_value (floats as
    their shortest decimal text). Text columns never fail, so they never appear.
    """
    checked = [c for c in EXPORT_COLUMNS if c.rule in ("number", "date")]
    cells = []
    for c in checked:
        text = raw_text(raw, c)
        if c.rule == "date":
            value = parse_date(F.col(c.source))
        else:
            value = parse_number(text, c.type)
        present = text.isNotNull() & (F.trim(text) != "")
        cells.append(
            F.struct(
                F.lit(c.source).alias("column_name"),
                text.alias("raw_value"),
                (present & value.isNull()).alias("failed"),
            )
        )
    exploded = raw.select("unique_key", F.inline(F.array(*cells)))
    return exploded.filter("failed").select("unique_key", "column_name", "raw_value")
