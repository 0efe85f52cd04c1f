"""Imputation means that follow the deliveries, from sums that add up.

The stored table holds, per delivery and measure, the sum and the counts that the delivery added.
A new delivery brings its own; earlier entries only tell which of its rows are repeats.  From these few rows come the
mean after each delivery, the value that fills gaps, and how many earlier gaps it fills anew,
each of which opens a new version of an athlete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.config import BODY_COLUMNS, ENTRY_COLUMNS, LOAD_DATE
from starforge.functions.scalars import differs, round_half_up_int
from starforge.operators.cleanse import lenient_ints
from starforge.streaming.entries import BATCH, store_new_rows, stored_before

DELIVERY = "_delivery"
KEY = [LOAD_DATE, "column_name"]
ADDED = ["added_sum", "added_recorded", "added_missing"]


def with_delivery_marks(stream: DataFrame) -> DataFrame:
    """The entries that have an ID, and for every entry a mark of its delivery alone.

    Marks are alike within a delivery, so one of each is left after deduplication; they keep a
    delivery known that brings nothing but repeats.
    """
    no_mark = F.lit(None).cast(stream.schema[LOAD_DATE].dataType)
    both = stream.withColumn(DELIVERY, F.explode(F.array(no_mark, F.col(LOAD_DATE))))
    return both.where(F.col("ID").isNotNull() | F.col(DELIVERY).isNotNull()).select(
        *[F.when(F.col(DELIVERY).isNull(), F.col(c)).alias(c) for c in ENTRY_COLUMNS], DELIVERY, LOAD_DATE
    )


def added_sums(new_rows: DataFrame) -> DataFrame:
    """Per delivery and measure, what its new entries add to the sum and the counts."""
    sums = lenient_ints(new_rows, BODY_COLUMNS).groupBy(F.col("first_load").alias(LOAD_DATE)).agg(
        F.count("ID").alias("_entries"),
        *[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(f"{c}_sum") for c in BODY_COLUMNS],
        *[F.count(c).alias(f"{c}_recorded") for c in BODY_COLUMNS],
    )
    measures = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}_sum").alias("added_sum"), F.col(f"{c}_recorded").alias("added_recorded"),
            (F.col("_entries") - F.col(f"{c}_recorded")).alias("added_missing"),
        )
        for c in BODY_COLUMNS
    ]
    return sums.select(LOAD_DATE, F.inline(F.array(*measures)))


def fill_drift(sums: DataFrame) -> DataFrame:
    """The state of each measure after each delivery; the windows see one row per delivery."""
    so_far = Window.partitionBy("column_name").orderBy(LOAD_DATE)
    totals = sums.select(
        *KEY, *ADDED, F.sum("added_recorded").over(so_far).alias("recorded"), F.sum("added_missing").over(so_far).alias("missing"),
        F.try_divide(F.sum("added_sum").over(so_far), F.sum("added_recorded").over(so_far)).cast("double").alias("mean"),
    ).withColumn("fill", round_half_up_int("mean"))
    is_later = F.row_number().over(so_far) > 1
    moved = is_later & differs(F.col("fill"), F.lag("fill").over(so_far))
    return totals.withColumn("refilled", F.when(moved, F.col("missing")).otherwise(F.lit(0)).cast("long"))


def start_fill_stream(
    spark: SparkSession, landing: str, schema, root: str, *, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Bring the stored fills under ``root`` up to date with the delivery files in ``landing``.

    Repeats of an entry count once, with the delivery that brought it first; entries without an
    ID do not count.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    columns, path = [*ENTRY_COLUMNS, DELIVERY], f"{root}/fills"

    def store(arrived: DataFrame, batch_id: int) -> None:
        sums = added_sums(store_new_rows(arrived, f"{root}/entries", batch_id, columns))
        before = stored_before(arrived.sparkSession, path, batch_id)
        if before is not None:
            sums = before.select(*KEY, *ADDED).unionByName(sums)
        sums = sums.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ADDED])
        fill_drift(sums).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    arrived = with_delivery_marks(reader.parquet(landing)).withColumnRenamed(LOAD_DATE, "first_load")
    return arrived.writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()


def current_fills(spark: SparkSession, root: str) -> DataFrame:
    """The stored result after the newest micro-batch: one row per delivery and measure."""
    newest = stored_before(spark, f"{root}/fills")
    if newest is None:
        raise ValueError(f"no delivery was processed yet under {root}")
    return newest.select(*KEY, "recorded", "missing", "mean", "fill", "refilled")
