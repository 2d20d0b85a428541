"""Structured Streaming jobs over a folder of ride-feed (or request) Parquet files.

Each job reads the folder as a stream (files in name order, a bounded number
per micro-batch), keeps its progress and state in a checkpoint folder, and
runs with ``availableNow`` so a call processes everything present and stops;
calling again after new files arrive, or after a crash, resumes from the
checkpoint without loss or double counting.  Sinks are written per epoch
(``epoch=N`` folders written with overwrite), so a replayed micro-batch
rewrites the same folder instead of appending twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailstat.functions.cleaning import nan_to_null
from hailstat.plans.live_tables import (
    read_current_rides,
    read_driver_days,
    update_driver_days,
    upsert_current_rides,
)


def read_feed(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream of rows (Parquet files, oldest name first)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(query) -> None:
    q = query.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _latest_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot of a complete-mode result written per epoch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    epochs = sorted(
        (int(st.getPath().getName().split("=")[1]), st.getPath().toString()) for st in fs.listStatus(path)
        if st.getPath().getName().startswith("epoch=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return spark.read.parquet(epochs[-1][1])


def city_hourly_counts(spark: SparkSession, feed: str, schema: StructType, out: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Distinct rides per (city, pickup hour), updated as late and repeated rows arrive.

    Repeats of a ride in the same (city, hour) are dropped with streaming
    deduplication state; there is no watermark, so a late row still updates
    its hour.  The result table is rewritten per micro-batch (complete mode).
    """
    rows = read_feed(spark, feed, schema, files_per_batch).where(F.col("city").isNotNull()).select(
        "city", F.date_trunc("hour", "pickup_at").cast("timestamp_ntz").alias("window_start"), "ride_id")
    counts = rows.dropDuplicates(["city", "window_start", "ride_id"]).groupBy("city", "window_start").agg(
        F.count(F.lit(1)).alias("n_rides"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch:09d}")

    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink))
    return _latest_epoch(spark, out)


def late_ride_quarantine(spark: SparkSession, feed: str, schema: StructType, out: str, checkpoint: str,
                         late_after_hours: float = 2.0, files_per_batch: int = 1) -> DataFrame:
    """Split the feed into on-time rows and rows arriving more than ``late_after_hours`` after pickup.

    Both tables are written per epoch with overwrite, so each row lands once
    even when a micro-batch is replayed after a failure.  Returns the late rows.
    """
    rows = read_feed(spark, feed, schema, files_per_batch).withColumn("duration_min", nan_to_null("duration_min"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("pickup_at"), F.col("ingested_at"))
    late = delay_us > F.lit(int(late_after_hours * 3600 * 1_000_000))

    def sink(batch: DataFrame, epoch: int) -> None:
        flagged = batch.withColumn("_late", late)
        flagged.where("_late").drop("_late").write.mode("overwrite").parquet(f"{out}/late/epoch={epoch:09d}")
        flagged.where("NOT _late").drop("_late").write.mode("overwrite").parquet(f"{out}/on_time/epoch={epoch:09d}")

    _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    return spark.read.parquet(f"{out}/late").drop("epoch")


def rides_upsert(spark: SparkSession, feed: str, schema: StructType, target: str, checkpoint: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Merge each micro-batch of the feed into the current-rides table at ``target``.

    The merge keeps the greatest ingested_at per ride, so a replayed batch
    changes nothing; the checkpoint records which files were merged.
    """
    rows = read_feed(spark, feed, schema, files_per_batch)

    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_current_rides(spark, batch, target)

    _run(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    return read_current_rides(spark, target)


def request_accept_rate(spark: SparkSession, feed: str, schema: StructType, out: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Acceptance rate per city over one-hour windows sliding every fifteen minutes.

    Exact repeats of a request are dropped with streaming deduplication state.
    """
    rows = read_feed(spark, feed, schema, files_per_batch).where(F.col("city").isNotNull()).dropDuplicates()
    w = F.window("requested_at", "1 hour", "15 minutes")
    agg = rows.groupBy("city", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("accepted") == 1).alias("n_accepted"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.select("city", F.col("w.start").alias("window_start"), "n_requests", "n_accepted",
                     (F.col("n_accepted") / F.col("n_requests")).alias("accept_rate")) \
            .write.mode("overwrite").parquet(f"{out}/epoch={epoch:09d}")

    _run(agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink))
    return _latest_epoch(spark, out)


def driver_daily_earnings(spark: SparkSession, feed: str, schema: StructType, target: str,
                          checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Per-driver daily fare totals that follow ride corrections as they arrive.

    Each micro-batch is merged into the rides at ``target``; the totals of the
    affected days lose what a corrected ride had added and gain what it adds
    now.  Both are committed together, so a replayed batch changes nothing.
    """
    def sink(batch: DataFrame, epoch: int) -> None:
        update_driver_days(spark, batch, target)

    _run(read_feed(spark, feed, schema, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
    return read_driver_days(spark, target)


def watermark_window_counts(spark: SparkSession, feed: str, schema: StructType, out: str, checkpoint: str,
                            watermark: str = "2 hours", files_per_batch: int = 1) -> DataFrame:
    """Hourly counts of distinct rides per city, finalized when the event-time watermark passes the hour.

    Rides arriving after the watermark (max pickup seen minus ``watermark``)
    has passed their hour are dropped; windows still open at the end of the
    available data are not emitted yet (append mode).
    """
    rows = read_feed(spark, feed, schema, files_per_batch).where(F.col("city").isNotNull()) \
        .withColumn("event_time", F.col("pickup_at").cast("timestamp"))
    # repeats and corrections keep their pickup time, so the state of seen rides expires with the watermark
    rides = rows.withWatermark("event_time", watermark).dropDuplicates(["ride_id", "event_time"])
    counts = rides.groupBy(
        "city", F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_rides"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.select("city", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     F.col("w.end").cast("timestamp_ntz").alias("window_end"), "n_rides") \
            .write.mode("overwrite").parquet(f"{out}/epoch={epoch:09d}")

    _run(counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(sink))
    return spark.read.parquet(out).drop("epoch")

