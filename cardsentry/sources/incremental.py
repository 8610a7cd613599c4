"""Re-runnable loads: the card-feed ingest and the score-log backfill.

The ingest store holds, for each year, the kept raw copy of every transaction (``state``)
and the clean and quarantine tables made from it.  A run reads only files not yet loaded and
writes the years it touches into a folder of its own; nothing is overwritten.  Its last step
appends one row to ``commits``, which names the folder that holds each year from then on.  A run
that stops earlier leaves no trace in the tables, and a year that loses its last transaction is
simply no longer named.  The kept copy is a minimum, so the result does not depend on how files
are split across runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.operators.cleaning import CLEAN_COLUMNS, kept_copies, parse_kept, quarantine_reasons
from cardsentry.sources.schemas import FEED_VALUES

QUARANTINE_COLUMNS = ["txn_id", "source_file", "loaded_at", "raw_time", "raw_amount", "reasons"]
COMMIT = "number bigint, files array<string>, parts array<struct<name: string, year: int, folder: string>>"
TABLES = ("state", "clean", "quarantine")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def _latest(spark: SparkSession, store: str) -> dict:
    """The last commit: its number, the folders listing loaded files, and where each year lies."""
    if not _exists(spark, f"{store}/commits"):
        return {"number": 0, "files": [], "parts": {}}
    row = spark.read.schema(COMMIT).parquet(f"{store}/commits").orderBy(F.desc("number")).first()
    if row is None:
        return {"number": 0, "files": [], "parts": {}}
    return {"number": row["number"], "files": row["files"], "parts": {(p["name"], p["year"]): p["folder"] for p in row["parts"]}}


def _read(spark: SparkSession, store: str, name: str, schema, commit: dict | None = None, years=None) -> DataFrame:
    parts = (commit or _latest(spark, store))["parts"]
    paths = [f"{store}/{folder}/{name}/part={y}" for (n, y), folder in sorted(parts.items())
             if n == name and (years is None or y in years)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write(df: DataFrame, path: str) -> None:
    df.withColumn("part", F.col("year")).write.partitionBy("part").parquet(path)


def _parsed(kept: DataFrame) -> DataFrame:
    return kept.withColumn("good", P.parse_amount("amount").isNotNull() & P.parse_hour("time").isNotNull())


def ingest_feed(spark: SparkSession, feed: DataFrame, store: str) -> dict:
    """Load the files of ``feed`` not yet loaded into the store at ``store``.

    Returns how many files and transactions the run took in.
    """
    before = _latest(spark, store)
    names = feed.select("source_file").distinct()
    if before["files"]:
        names = names.join(spark.read.parquet(*[f"{store}/{f}/files" for f in before["files"]]), "source_file", "left_anti")
    folder = f"runs/{before['number'] + 1}-{uuid.uuid4().hex[:8]}"
    names.write.parquet(f"{store}/{folder}/files")
    files = spark.read.schema("source_file string").parquet(f"{store}/{folder}/files")
    n_files = files.count()
    if not n_files:
        return {"files": 0, "transactions": 0}

    new = feed.join(files, "source_file", "left_semi")
    candidates = kept_copies(new, FEED_VALUES)
    touched = new.select("year")
    if before["parts"]:
        old = _read(spark, store, "state", candidates.schema, before)
        touched = touched.union(old.join(new.select("txn_id"), "txn_id", "left_semi").select("year"))
        years = {r[0] for r in touched.distinct().collect()}
        old = _read(spark, store, "state", candidates.schema, before, years)
        content = kept_copies(old.unionByName(candidates), FEED_VALUES)
    else:
        years, content = set(), candidates
    _write(content, f"{store}/{folder}/state")
    state = _parsed(spark.read.parquet(f"{store}/{folder}/state").drop("part"))
    _write(parse_kept(state.where("good"), CLEAN_COLUMNS), f"{store}/{folder}/clean")
    _write(state.where("not good").select(
        "txn_id", "source_file", "loaded_at", F.col("time").alias("raw_time"), F.col("amount").alias("raw_amount"),
        quarantine_reasons(P.parse_amount("amount"), P.parse_hour("time")).alias("reasons"), "year"), f"{store}/{folder}/quarantine")

    parts = {key: f for key, f in before["parts"].items() if key[1] not in years}
    for r in state.groupBy("year").agg(F.count_if("good").alias("clean"), F.count_if(~F.col("good")).alias("quarantine")).collect():
        parts["state", r["year"]] = folder
        parts |= {(name, r["year"]): folder for name in ("clean", "quarantine") if r[name]}
    commit = (before["number"] + 1, [*before["files"], folder], [(n, y, f) for (n, y), f in sorted(parts.items())])
    # One row in one file, which appears at once or not at all.
    spark.createDataFrame([commit], COMMIT).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return {"files": n_files, "transactions": candidates.count()}


CLEAN_SCHEMA = (
    "txn_id bigint, user_id bigint, card int, year int, month int, day int, time string, hour int, amount decimal(18,2), "
    "use_chip string, merchant_name string, merchant_city string, merchant_state string, zip int, mcc int, errors string, "
    "is_fraud int, is_online int, has_error int, is_night int"
)
QUARANTINE_SCHEMA = (
    "txn_id bigint, source_file string, loaded_at timestamp, raw_time string, raw_amount string, reasons array<string>"
)


def read_clean(spark: SparkSession, store: str, years=None) -> DataFrame:
    """The ingested clean table; ``years`` limits which years are read at all."""
    return _read(spark, store, "clean", CLEAN_SCHEMA, years=years).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read(spark, store, "quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def file_accounts(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """What became of each delivered file: rows delivered, kept clean, quarantined, and repeated."""
    columns = "txn_id bigint, source_file string, time string, amount string"
    kept = _parsed(_read(spark, store, "state", columns)).groupBy("source_file").agg(
        F.count_if("good").alias("clean"), F.count_if(~F.col("good")).alias("quarantined"))
    counts = feed.groupBy("source_file").agg(F.count("*").alias("delivered")).join(kept, "source_file", "left")
    clean, quarantined = F.coalesce("clean", F.lit(0)), F.coalesce("quarantined", F.lit(0))
    return counts.select("source_file", "delivered", clean.alias("clean"), quarantined.alias("quarantined"),
                         (F.col("delivered") - clean - quarantined).alias("repeated"))


def append_scores(spark: SparkSession, scored: DataFrame, log_dir: str, model_name: str) -> int:
    """Append scored rows to a score log, skipping transactions the log already holds
    for that model, so a rerun after success or a stop appends nothing twice."""
    rows = scored.select("txn_id", F.lit(model_name).alias("model_name"), "risk_score", "prediction")
    if _exists(spark, log_dir):
        done = spark.read.parquet(log_dir).where(F.col("model_name") == model_name).select("txn_id")
        rows = rows.join(done, "txn_id", "left_anti")
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    if n:
        rows.withColumn("scored_at", F.current_timestamp()).write.mode("append").parquet(log_dir)
    return n
