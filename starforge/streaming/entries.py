"""Continuous deduplication and medal tally over daily deliveries of raw entries.

Deliveries land as Parquet files in a folder and are read with Structured Streaming in
arrival order.  Each micro-batch is reduced to its distinct 14-column rows, and those that an
earlier micro-batch stored already are dropped, so a repeat arriving any number of days later
is still recognised.  What was seen is known from the stored rows alone: a restart has no state
to load, and memory does not grow with the history.  Of the stored rows only a digest of each
is shuffled.

The ``foreachBatch`` handler writes the new rows to their own ``batch_id=N`` folder, and
the running tally after batch N to ``batch_id=N`` of the tally table, computed from the
tally of the previous batch plus this batch's increment.  Every write replaces only the
folder of its own batch id and depends only on this batch's rows and the folders of earlier
ones, so a micro-batch replayed after a failure or restart rewrites identical output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starforge.config import ENTRY_COLUMNS, LOAD_DATE, NO_MEDAL
from starforge.functions.scalars import is_medal
from starforge.sources.tables import folder_contents, path_exists

BATCH = "batch_id"


@dataclass(frozen=True)
class EntryStreamLayout:
    root: str

    @property
    def distinct_entries(self) -> str:
        return f"{self.root.rstrip('/')}/distinct_entries"

    @property
    def tally(self) -> str:
        return f"{self.root.rstrip('/')}/medal_tally"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/_checkpoint"


def stored_before(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """The newest result of a micro-batch, or of one before ``batch_id``, found by folder name without reading others."""
    stored = [int(name.split("=")[1]) for name, _ in folder_contents(spark, path) if name.startswith(f"{BATCH}=")]
    earlier = [b for b in stored if batch_id is None or b < batch_id]
    return spark.read.parquet(f"{path}/{BATCH}={max(earlier)}") if earlier else None


def row_digest(columns: list[str]) -> Column:
    """128 bits of SHA-256 over the exact text of ``columns``, each led by its length, so that nulls
    and neighbouring values cannot be taken for one another."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def distinct_rows(batch: DataFrame, columns: list[str] = ENTRY_COLUMNS) -> DataFrame:
    """One row for each digest (``_row``) of a micro-batch: its ``_values`` and its earliest ``first_load``.

    Rows are dealt by their digest before they are grouped: a task that reads a large file passes
    its rows on at once instead of sorting them all first, which would spare few, as most are new.
    """
    dealt = batch.select(*columns, "first_load", row_digest(columns).alias("_row")).repartition("_row")
    return dealt.groupBy("_row").agg(
        F.first(F.struct(*columns)).alias("_values"), F.min("first_load").alias("first_load"))


def store_new_rows(batch: DataFrame, path: str, batch_id: int, columns: list[str] = ENTRY_COLUMNS) -> DataFrame:
    """Store the distinct rows of a micro-batch that no earlier one stored under ``path``.

    ``first_load`` is the earliest delivery of each row in its micro-batch.  Rows are grouped by
    their digest, so the comparison with stored ones needs no further shuffle of whole rows.
    Returns the stored rows.
    """
    spark, schema = batch.sparkSession, batch.select(*columns, "first_load").schema
    rows = distinct_rows(batch, columns)
    if path_exists(spark, path):
        stored = spark.read.schema(StructType([*schema, StructField(BATCH, LongType())])).parquet(path)
        seen = stored.where(F.col(BATCH) < batch_id).select(row_digest(columns).alias("_row"))
        rows = rows.join(seen, "_row", "left_anti")
    target = f"{path}/{BATCH}={batch_id}"
    rows.select("_values.*", "first_load").write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def tally_increment(new_rows: DataFrame) -> DataFrame:
    """Entries and medals per (upper-cased NOC, Year) among newly seen rows with an ID."""
    counted = new_rows.filter(F.col("ID").isNotNull()).select(F.upper("NOC").alias("NOC"), "Year", "Medal")
    return counted.groupBy("NOC", "Year").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.count_if(is_medal("Medal", NO_MEDAL)).cast("long").alias("medals"),
    )


def add_tallies(previous: DataFrame | None, increment: DataFrame) -> DataFrame:
    if previous is None:
        return increment
    both = previous.select("NOC", "Year", "entries", "medals").unionByName(increment)
    return both.groupBy("NOC", "Year").agg(
        F.sum("entries").cast("long").alias("entries"), F.sum("medals").cast("long").alias("medals")
    )


def process_entry_batch(layout: EntryStreamLayout, columns: list[str] = ENTRY_COLUMNS):
    """The ``foreachBatch`` handler over arrived rows with their ``first_load``: store new rows and the tally."""

    def handle(arrived: DataFrame, batch_id: int) -> None:
        stored_new = store_new_rows(arrived, layout.distinct_entries, batch_id, columns)
        previous = stored_before(arrived.sparkSession, layout.tally, batch_id)
        tally = add_tallies(previous, tally_increment(stored_new))
        tally.write.mode("overwrite").parquet(f"{layout.tally}/{BATCH}={batch_id}")

    return handle


def start_entry_stream(
    spark: SparkSession,
    landing: str,
    schema,
    layout: EntryStreamLayout,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the dedupe-and-tally stream over the delivery files in ``landing``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    arrived = reader.parquet(landing).withColumnRenamed(LOAD_DATE, "first_load")
    writer = arrived.writeStream.foreachBatch(process_entry_batch(layout)).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def distinct_entries(spark: SparkSession, layout: EntryStreamLayout, columns: list[str] = ENTRY_COLUMNS) -> DataFrame:
    """The deduplicated entries stored so far, with the first delivery of each."""
    return spark.read.parquet(layout.distinct_entries).select(*columns, "first_load")


def current_tally(spark: SparkSession, layout: EntryStreamLayout) -> DataFrame:
    """The tally after the latest processed batch."""
    stored = spark.read.parquet(layout.tally)
    top = stored.agg(F.max(BATCH)).first()[0]
    return stored.filter(F.col(BATCH) == top).select("NOC", "Year", "entries", "medals")
