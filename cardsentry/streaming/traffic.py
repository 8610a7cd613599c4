"""Live request counts: messages, requests, accepted and rejected per hour.

The request stream is read along two branches.  One counts every message; the other drops
redeliveries by request id, checks each request once and counts it as accepted or rejected.
Both meet in one streaming sum by hour.  The ids seen and the hourly sums are kept in the
query's checkpoint, without a watermark: a file that arrives months late still adds to its
own hour, and a restart carries on where the last run ended.

Each micro-batch writes the new figures of the hours that it changed, into a folder named by
its batch id; a batch that is replayed after a failure rewrites the same folder.  Hours hold
sums only and are summed up before the shuffle, so a busy hour is no burden on one task.  The
ids lie in RocksDB, so they may outgrow the memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators import requests as Q
from cardsentry.session import path_exists
from cardsentry.streaming.intake import request_stream, state_on_disk

COUNTS = ["messages", "requests", "accepted", "rejected"]
TRAFFIC = "hour_start timestamp, messages bigint, requests bigint, accepted bigint, rejected bigint"


def hour_start(time: Column) -> Column:
    """The full hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Counts by the hour in which a request was received, for a stream or a table.

    ``messages`` includes redeliveries; ``requests`` are distinct ids, of which those that pass
    the checks are ``accepted`` and the others ``rejected``.
    """
    hour = hour_start(F.col("received_at")).alias("hour_start")
    messages = requests.select(hour, F.lit(1).alias("messages"), *[F.lit(0).alias(c) for c in COUNTS[1:]])
    good = F.when(F.size("reasons") == 0, 1).otherwise(0)
    checked = Q.validate_requests(requests.dropDuplicates(["request_id"])).select(
        hour, F.lit(0).alias("messages"), F.lit(1).alias("requests"), good.alias("accepted"), (1 - good).alias("rejected"))
    return messages.unionByName(checked).groupBy("hour_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])


def run_traffic(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                processing_time: str | None = None) -> StreamingQuery:
    """Start counting the requests in ``source``.

    Without ``processing_time`` the query counts everything present and stops; with it, the query
    keeps running and looks for new files at that interval.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = (hourly_traffic(request_stream(spark, source, max_files_per_trigger)).writeStream
              .outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    with state_on_disk(spark):
        return writer.trigger(**trigger).start()


def read_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest figures of every hour; empty until a batch has been written."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], TRAFFIC)
    written = spark.read.schema(f"{TRAFFIC}, batch_id bigint").parquet(out_dir)
    latest = F.max_by(F.struct(*COUNTS), "batch_id").alias("latest")
    return written.groupBy("hour_start").agg(latest).select("hour_start", "latest.*")
