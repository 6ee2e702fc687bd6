"""Deal documents out to shards of equal row counts on a consistent-hash ring.

The ring has a fixed number of places. Each shard owns many points on it, and a document
belongs to the first point at or after the place of its id's hash. No shard takes more
rows than its share: what overflows continues clockwise and fills the room that is left at
later points. A new shard thus takes over parts of the ring and leaves most rows where
they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_PLACES = 1 << 14
SHARD_POINTS = 128


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard) for each row.

    Row counts of any two shards differ by one at most. `size` is the text's UTF-8 bytes
    plus 1 and text_crc32 its unsigned checksum; a null text counts as empty. Repeated
    rows and rows without an id are dealt out like others; an empty table gives no rows.
    Further columns are ignored.

    Only counts per ring place, at most 16,384, are ever brought together.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RING_PLACES)).alias("place"),
    )
    order = Window.partitionBy("place").orderBy("doc_id", "text_crc32")
    ranked = placed.withColumn("rank", F.row_number().over(order) - 1)
    runs = _runs(placed.groupBy("place").agg(F.count("*").alias("rows")), shards)
    # At most a few runs for each ring place and point, whatever the documents are.
    here = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop"))
    return ranked.join(F.broadcast(runs), "place").filter(here).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int"), (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")
    )


def _runs(counts: DataFrame, shards: int) -> DataFrame:
    """place, first, stop, shard, slot: rows ranked first to stop - 1 at a place go to that shard, from that slot on."""
    ring = _ring(counts, shards)
    along, whole = Window.orderBy("place"), Window.partitionBy()
    in_shard = Window.partitionBy("shard")
    earlier = in_shard.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    share = F.floor(F.sum("rows").over(whole) / shards)
    share += (F.col("shard") < F.sum("rows").over(whole) % shards).cast("long")
    stay = F.greatest(F.lit(0), F.least("rows", F.col("share") - F.col("slot")))
    ring = (
        ring.withColumn("share", share)
        .withColumn("slot", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .withColumn("kept", F.least("share", F.sum("rows").over(in_shard)))
        .withColumn("stay", stay)
        .withColumn("over", F.col("rows") - F.col("stay"))
        .withColumn("over_from", F.sum("over").over(along) - F.col("over"))
    )
    home = ring.filter("stay > 0").select("place", F.lit(0).cast("long").alias("first"), F.col("stay").alias("stop"), "shard", "slot")
    return home.unionByName(_overflow(ring))


def _ring(counts: DataFrame, shards: int) -> DataFrame:
    """place, rows, shard (that owns the place), point (its number among the shard's points, if one lies here), points."""
    spark = counts.sparkSession
    number = F.col("id") % shards
    points = spark.range(shards * SHARD_POINTS).select(
        number.alias("owner"), F.pmod(F.xxhash64(number, F.floor(F.col("id") / shards)), F.lit(RING_PLACES)).alias("place")
    )
    points = points.groupBy("place").agg(F.min("owner").alias("owner"))
    of_owner = Window.partitionBy("owner")
    points = points.withColumn("point", F.row_number().over(of_owner.orderBy("place"))).withColumn("points", F.count("*").over(of_owner))
    places = spark.range(RING_PLACES).withColumnRenamed("id", "place")
    onward = Window.orderBy(F.desc("place"))
    around = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shard = F.coalesce(F.last("owner", True).over(onward), F.first("owner", True).over(around))
    ring = places.join(counts, "place", "left").join(points, "place", "left")
    return ring.select("place", F.coalesce("rows", F.lit(0)).alias("rows"), shard.alias("shard"), "point", "points")


def _overflow(ring: DataFrame) -> DataFrame:
    """Runs for the rows that don't stay at home: they queue, and each point lets in its part of its shard's room."""
    along, before = Window.orderBy("place"), Window.orderBy("lap", "place").rowsBetween(Window.unboundedPreceding, -1)
    part = lambda k: F.floor((F.col("share") - F.col("kept")) * k / F.col("points"))
    room = F.coalesce(part(F.col("point")) - part(F.col("point") - 1), F.lit(0))
    # Waiting after each place: what has come less the room passed, but never under zero.
    excess = F.sum(F.col("over") - F.col("room")).over(along)
    waiting = F.col("excess") - F.least(F.lit(0), F.min("excess").over(along))
    first_lap = (
        ring.withColumn("room", room)
        .withColumn("excess", excess)
        .withColumn("waiting", waiting)
        .withColumn("taken", F.coalesce(F.lag("waiting").over(along), F.lit(0)) + F.col("over") - F.col("waiting"))
    )
    # Who still waits at the end of the ring goes round once more; all room together is just enough.
    left_over = F.last("waiting").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    room_left = F.sum(F.col("room") - F.col("taken")).over(along)
    again = (
        first_lap.withColumn("left_over", left_over)
        .withColumn("passed", room_left)
        .withColumn("again", F.least("left_over", "passed") - F.least("left_over", F.col("passed") - F.col("room") + F.col("taken")))
    )
    laps = again.select("place", "shard", "kept", F.explode(F.array(*(
        F.struct(F.lit(lap).alias("lap"), F.col(taken).alias("taken")) for lap, taken in enumerate(("taken", "again"))
    ))).alias("x")).select("place", "shard", "kept", "x.*").filter("taken > 0")
    in_shard = Window.partitionBy("shard").orderBy("lap", "place").rowsBetween(Window.unboundedPreceding, -1)
    moves = laps.select(
        F.coalesce(F.sum("taken").over(before), F.lit(0)).alias("at"),
        F.struct("shard", (F.col("kept") + F.coalesce(F.sum("taken").over(in_shard), F.lit(0))).alias("slot")).alias("to"),
    )
    # The queue is cut where another place's rows begin and where another point takes over.
    sources = ring.filter("over > 0").select(F.col("over_from").alias("at"), F.struct("place", "stay", "over").alias("source"))
    by_place = Window.orderBy("at", F.col("source").isNotNull())
    cut = sources.unionByName(moves, allowMissingColumns=True)
    starts = lambda c: F.last(F.when(F.col(c).isNotNull(), F.struct("at", c)), True).over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    cut = cut.select("at", F.lead("at").over(by_place).alias("next"), starts("source").alias("s"), starts("to").alias("t"))
    first = F.col("s.source.stay") + F.col("at") - F.col("s.at")
    stop = F.coalesce(F.col("s.source.stay") + F.col("next") - F.col("s.at"), F.col("s.source.stay") + F.col("s.source.over"))
    return cut.select(
        F.col("s.source.place").alias("place"), first.alias("first"), stop.alias("stop"),
        F.col("t.to.shard").alias("shard"), (F.col("t.to.slot") + F.col("at") - F.col("t.at")).alias("slot"),
    ).filter("stop > first")
