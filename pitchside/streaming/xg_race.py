"""Live xG race: keep every match's race current while events stream in.

Events arrive as Parquet files in a landing folder, in arrival order, and
may be late or delivered twice.  Matches fall into hash buckets.  Each
micro-batch stores its events by bucket, recomputes the races of the buckets it
touched from their stored events, and replaces these buckets of the race table
in one commit.  Other buckets are neither read nor written.

A late event therefore lands in match order, not arrival order, and a
repeated event counts once because the race keeps one row per
(match_id, file_seq).  The stream's checkpoint makes a restart resume after
the last committed batch, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchside.operators.events import RACE_COLUMNS, xg_race
from pitchside.session import scratch_folder
from pitchside.sources.schemas import MATCH_EVENTS
from pitchside.sources.store import WarehouseStore
from pitchside.streaming.backlog import files_for_batches

BUCKETS = 32


def _apply_batch(out: str, buckets: int):
    bucket = F.pmod(F.hash("match_id"), F.lit(buckets)).alias("bucket")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store, mark = WarehouseStore(spark, out), f"batch {batch_id:012d}"
        if store.fingerprint("race") >= mark:
            return
        (batch.select("*", bucket, F.lit(batch_id).alias("batch_id")).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "bucket").parquet(f"{out}/events"))
        stored = spark.read.schema(MATCH_EVENTS + ", batch_id BIGINT, bucket INT").parquet(f"{out}/events")
        touched = [r[0] for r in stored.filter(F.col("batch_id") == batch_id).select("bucket").distinct().collect()]
        mine = stored.filter(F.col("bucket").isin(touched) if touched else F.lit(False))
        race = xg_race(mine.drop("batch_id", "bucket")).select(*RACE_COLUMNS, bucket)
        only = None if store.latest("race") is None else [str(b) for b in touched]
        store.commit(store.stage("race", race, mark, "bucket", only))

    return apply


def start_live_xg_race(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True,
                       buckets: int = BUCKETS) -> StreamingQuery:
    """Start the stream from ``landing`` into ``out``, whose number of ``buckets`` never changes."""
    reader = spark.readStream.schema(MATCH_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (reader.parquet(landing).writeStream.foreachBatch(_apply_batch(out, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_race(spark: SparkSession, out: str) -> DataFrame:
    return WarehouseStore(spark, out).latest("race").select(*RACE_COLUMNS)


def live_xg_race(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = 8) -> DataFrame:
    """Stream all files of the landed match events and return the races.

    With ``out``, a later call goes on where the last one stopped.  A batch
    takes ``files_per_batch`` files, and more of a large backlog.
    """
    out, landing = out or scratch_folder(spark, "xg-race"), f"{root}/match_events*.parquet"
    start_live_xg_race(spark, landing, f"{out}/tables", f"{out}/checkpoint",
                       files_for_batches(spark, landing, MATCH_EVENTS, files_per_batch)).awaitTermination()
    return read_race(spark, f"{out}/tables")
