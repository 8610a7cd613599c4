"""Structured Streaming jobs over scoring requests.

Requests are read as a file stream.  ``dropDuplicates("request_id")`` keeps the ids
already seen in the stream's state store, so a redelivered request never passes twice,
even in a later micro-batch or after a restart (the state is part of the checkpoint).
No watermark bounds that state: a copy may arrive arbitrarily late and must still be
recognised.  The ids lie in RocksDB, so the state may outgrow the memory.

Each micro-batch is validated and written with ``foreachBatch`` into a folder named by
the batch id, replacing that folder; a batch replayed after a failure rewrites the same
folder, so the sinks stay exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import requests as Q
from cardsentry.operators.scoring import DECISION_THRESHOLD, decide
from cardsentry.operators.modelling import fraud_probability
from cardsentry.sources.schemas import SCORE_REQUESTS

VALID_COLUMNS = ["request_id", "received_at", "amount", "hour", "year", "month", "day", "use_chip", "errors"]
RESPONSE_COLUMNS = ["request_id", "received_at", "score_risque", "decision", "seuil"]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB instead of in memory.

    A stream carries on with the store that its checkpoint began with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scoring requests as a stream from a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(SCORE_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def checked_requests(stream: DataFrame) -> DataFrame:
    """Redeliveries dropped (across batches and restarts), then typed and checked."""
    return Q.validate_requests(stream.dropDuplicates(["request_id"]))


def _batch_writer(out_dir: str, model: PipelineModel | None, threshold: float):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = Q.valid(batch).select(*VALID_COLUMNS)
            bad = Q.invalid(batch).select("request_id", "received_at", "reasons")
            good.write.mode("overwrite").parquet(f"{out_dir}/valid/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
            if model is not None:
                scored = fraud_probability(model.transform(good))
                responses = decide(scored, threshold, keep=("request_id", "received_at"))
                responses.write.mode("overwrite").parquet(f"{out_dir}/responses/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_intake(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
               model: PipelineModel | None = None, threshold: float = DECISION_THRESHOLD,
               max_files_per_trigger: int | None = None, available_now: bool = True,
               processing_time: str | None = None):
    """Start the intake (and, with a model, the scoring) stream.

    With ``available_now`` the query processes everything present and stops; otherwise
    it runs on a processing-time trigger until stopped.  Returns the streaming query.
    """
    checked = checked_requests(request_stream(spark, source, max_files_per_trigger))
    writer = (checked.writeStream.foreachBatch(_batch_writer(out_dir, model, threshold))
              .option("checkpointLocation", checkpoint).queryName(f"intake_{abs(hash(out_dir)) % 10**8}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_on_disk(spark):
        return writer.start()


def _read_part(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path).select(*columns)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_part(spark, f"{out_dir}/valid", VALID_COLUMNS,
                      "request_id bigint, received_at timestamp, amount double, hour int, year int, month int, "
                      "day int, use_chip string, errors string")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_part(spark, f"{out_dir}/quarantine", ["request_id", "received_at", "reasons"],
                      "request_id bigint, received_at timestamp, reasons array<string>")


def read_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_part(spark, f"{out_dir}/responses", RESPONSE_COLUMNS,
                      "request_id bigint, received_at timestamp, score_risque double, decision string, seuil double")


def stream_source_of(table_path: str) -> str:
    """A streaming source path for one Parquet table.  A file source must name a folder;
    a table stored as a single file is named through a glob matching only that file."""
    import os
    if os.path.isfile(table_path):
        folder, name = os.path.split(table_path)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return table_path
