"""A refresh that accounts for every export line and checks what it loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dimensions import DIMENSIONS
from salesmart.operators.ingest import line_date, stamp_rows
from salesmart.operators.quality import REPORT_SCHEMA, quality_report
from salesmart.operators.reports import SUM_TYPE
from salesmart.operators.staging import invalid_values, stage_sales
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import EXPORT_NAMES, RAW_SCHEMA, SRC_SCHEMA
from salesmart.sources.store import SegmentTable

log = logging.getLogger(__name__)

OUTCOMES = ("loaded", "late", "undated")


def run_column_checks(wh: Warehouse) -> DataFrame:
    """Run the declared column checks on the loaded layers; keep and return their results.

    The results replace those of the run before in the warehouse's table `column_checks`,
    with `failed` set where a check has failures. Failures are logged as warnings and undo
    nothing.
    """
    raw = wh.read("raw_sales")
    tables = {"raw_sales": raw, "stg_sales": stage_sales(raw), "fact_transaction": wh.read("fact_transaction")}
    tables |= {name: wh.read(name) for name in DIMENSIONS}
    results = quality_report(tables).withColumn("failed", F.col("failures") > 0)
    store = SegmentTable(wh.spark, f"{wh.root}/column_checks", wh.spark.createDataFrame([], f"{REPORT_SCHEMA}, failed boolean").schema)
    store.replace(results)
    for row in store.read().filter("failed").collect():  # one row for each declared check at most
        log.warning("%s.%s: check %s has %d failures", row.table_name, row.column_name, row.check, row.failures)
    return store.read()


def lacking(lines: DataFrame, held: DataFrame) -> DataFrame:
    """The lines that `held` lacks, repeats counted: of n equal lines with m equals there, n - m stay.

    Lines are equal if all 48 export columns are; both tables hold unique_key besides.
    """
    line = F.struct(*EXPORT_NAMES)
    numbered = lines.withColumn("_line", line).withColumn("_number", F.row_number().over(Window.partitionBy("_line").orderBy("unique_key")))
    known = held.groupBy(line.alias("_known")).agg(F.count("*").alias("_times"))
    joined = numbered.join(known, F.col("_line") == F.col("_known"), "left")
    return joined.filter(F.col("_number") > F.coalesce("_times", F.lit(0))).select(*lines.columns)


def audited_refresh(wh: Warehouse, src: DataFrame) -> DataFrame:
    """Refresh the warehouse from an export; returns what became of the export's lines.

    outcome, line_count, invalid_cells, first_date, last_date, sales: always one row each
    for lines that were loaded, came too late (dated on or before the raw layer's latest
    date) or have no readable date.

    An export whose columns or types differ from the declared ones stops the load before
    anything is written. Lines that do not load are kept in the warehouse's table
    `unloaded_lines`, except those that the raw layer already holds from an earlier run, and
    cells that staging cannot read in `invalid_cells`; both tables describe the latest
    export. The column checks run last, see `run_column_checks`.
    """
    found, declared = ([(f.name, f.dataType) for f in schema] for schema in (src.schema, SRC_SCHEMA))
    if found != declared:
        raise ValueError(f"the export differs from its declared schema in {sorted({str(x[0]) for x in set(found) ^ set(declared)})}")
    mark = wh.raw_mark()
    date = line_date()
    # Without a mark, every line with a date loads.
    loads = date.isNotNull() if mark is None else F.coalesce(date > F.lit(mark), F.lit(False))
    rest = stamp_rows(src.filter(~loads)).checkpoint()
    unloaded = SegmentTable(wh.spark, f"{wh.root}/unloaded_lines", RAW_SCHEMA)
    unloaded.replace(lacking(rest, wh.raw_near(rest)))
    segment = wh.load_raw(src)
    wh.refresh()

    new = wh.tables["raw_sales"].read((segment,) if segment else ())
    parts = dict(zip(OUTCOMES, (new, rest.filter(date.isNotNull()), rest.filter(date.isNull())), strict=True))
    cells = [invalid_values(lines).withColumn("outcome", F.lit(outcome)) for outcome, lines in parts.items()]
    schema = wh.spark.createDataFrame([], "unique_key string, column_name string, raw_value string, outcome string").schema
    invalid = SegmentTable(wh.spark, f"{wh.root}/invalid_cells", schema)
    invalid.replace(cells[0].unionByName(cells[1]).unionByName(cells[2]))
    run_column_checks(wh)

    totals = None
    for outcome, lines in parts.items():
        total = stage_sales(lines).agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("tgl_referensi").alias("first_date"),
            F.max("tgl_referensi").alias("last_date"),
            F.sum("total").cast(SUM_TYPE).alias("sales"),
        ).withColumn("outcome", F.lit(outcome))
        totals = total if totals is None else totals.unionByName(total)
    counts = invalid.read().groupBy("outcome").agg(F.count(F.lit(1)).alias("invalid_cells"))
    return totals.join(counts, "outcome", "left").select(
        "outcome", "line_count", F.coalesce("invalid_cells", F.lit(0)).alias("invalid_cells"), "first_date", "last_date", "sales"
    )
