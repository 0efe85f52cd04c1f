"""A change feed of athlete profiles, kept while deliveries stream in.

Each micro-batch is first reduced to the greatest entry of each athlete and delivery, and then
compared with where the feed stood before it, which is one row per athlete.  It writes its own
``batch_id=N`` folder: the changes, and where every athlete stands now.  That follows from its
input and the folder before it alone, so one that is replayed after a stop writes the same rows again.

A delivery counts as a whole also when its files reach several micro-batches: the later one then
restates the athlete's row, as ``none`` where no change is left, and readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.config import BODY_COLUMNS, LATEST_PROFILE_ORDER, LOAD_DATE, PROFILE_COLUMNS
from starforge.functions.scalars import differs
from starforge.operators.cleanse import drop_null_keys, lenient_ints, upper_codes
from starforge.streaming.entries import BATCH, stored_before

VALUES = [c for c in PROFILE_COLUMNS if c != "ID"]


def greatest_entries(entries: DataFrame) -> DataFrame:
    """The greatest entry of each athlete and delivery, in the order of latest profiles."""
    clean = lenient_ints(upper_codes(drop_null_keys(entries, ["ID"]), ["NOC"]), BODY_COLUMNS)
    return clean.groupBy("ID", LOAD_DATE).agg(F.max(F.struct(*LATEST_PROFILE_ORDER)).alias("latest"))


def follow_profiles(arrived: DataFrame, known: DataFrame | None) -> DataFrame:
    """What the greatest entries that arrived change about each athlete.

    ``known`` is where the athletes stood: their newest delivery, the greatest entry up to it
    (``latest``) and up to the delivery before it (``before``).  Returns the same per delivery, with
    ``change``, whether the row belongs to the feed, and whether it is the athlete's newest.
    """
    entry = arrived.schema["latest"].dataType
    rows = arrived.select("ID", LOAD_DATE, "latest", F.lit(None).cast(entry).alias("before"), F.lit(False).alias("_known"))
    if known is not None:
        rows = rows.unionByName(known.select("ID", LOAD_DATE, "latest", "before", F.lit(True).alias("_known")))
    athlete, in_order = Window.partitionBy("ID"), Window.partitionBy("ID").orderBy(LOAD_DATE)
    stood_at = F.max(F.when(F.col("_known"), F.col(LOAD_DATE))).over(athlete)
    deliveries = rows.withColumn(LOAD_DATE, F.greatest(LOAD_DATE, stood_at)).groupBy("ID", LOAD_DATE).agg(
        F.max("latest").alias("latest"), F.max("before").alias("before"),
        F.max(F.when(F.col("_known"), F.col("latest"))).alias("_stood"),
    )
    so_far = deliveries.withColumn("latest", F.max("latest").over(in_order))
    again = F.col("_stood").isNotNull()
    steps = so_far.withColumn("before", F.when(again, F.col("before")).otherwise(F.lag("latest").over(in_order)))
    profile = lambda name: F.struct(*[F.col(f"{name}.{c}") for c in VALUES])
    change = F.when(F.col("before").isNull(), "first").when(differs(profile("before"), profile("latest")), "changed")
    steps = steps.withColumns({"change": change.otherwise("none"), "newest": F.lead(LOAD_DATE).over(in_order).isNull()})
    in_feed = F.when(again, differs(F.col("latest"), F.col("_stood"))).otherwise(F.col("change") != "none")
    return steps.select("ID", LOAD_DATE, "latest", "before", "change", in_feed.alias("in_feed"), "newest")


def start_profile_stream(
    spark: SparkSession, landing: str, schema, root: str, *, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Bring the feed under ``root`` up to date with the delivery files in ``landing``.

    Deliveries are expected in order; one that arrives after a later one counts with that later
    one.  Entries without an ID are ignored.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{root}/changes"

    def store(batch: DataFrame, batch_id: int) -> None:
        before = stored_before(batch.sparkSession, path, batch_id)
        steps = follow_profiles(greatest_entries(batch), None if before is None else before.where("newest"))
        steps.where("in_feed OR newest").write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    writer = reader.parquet(landing).writeStream.foreachBatch(store)
    return writer.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()


def profile_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed so far: one row per athlete and delivery that brought a first or a changed profile."""
    feed = spark.read.parquet(f"{root}/changes").where("in_feed")
    newest = feed.groupBy("ID", LOAD_DATE).agg(F.max_by(F.struct("latest", "change"), BATCH).alias("_v"))
    rows = newest.select("ID", *[f"_v.latest.{c}" for c in VALUES], LOAD_DATE, "_v.change")
    return rows.where(F.col("change") != "none").select(*PROFILE_COLUMNS, LOAD_DATE, "change")
