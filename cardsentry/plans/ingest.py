"""The card-feed ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.plans.sql_common import with_clean
from cardsentry.session import fresh_work_dir
from cardsentry.sources.incremental import file_accounts, ingest_feed, read_clean
from cardsentry.sources.tables import read_card_feed


def ingest_card_feed(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the raw card feed into the clean table (quarantining unparseable rows) and
    return the clean table.  A lasting ``store`` lets later runs load only new files; without
    one, a new store is made."""
    store = store or fresh_work_dir(spark, "card-store")
    ingest_feed(spark, read_card_feed(spark, data_dir), store)
    return read_clean(spark, store)


def resumable_feed_load(spark: SparkSession, data_dir: str, store: str | None = None, runs: int = 3) -> DataFrame:
    """Load the feed in several runs, each resuming the store the earlier ones left, and
    account for every delivered file."""
    store = store or fresh_work_dir(spark, "card-store")
    feed = read_card_feed(spark, data_dir)
    for run in range(runs):
        ingest_feed(spark, feed.where(F.pmod(F.xxhash64("source_file"), F.lit(runs)) == run), store)
    return file_accounts(spark, feed, store)


RESUMABLE_FEED_LOAD_SQL = with_clean("""
, kept AS (SELECT txn_id, arg_min(source_file, (loaded_at, source_file)) AS source_file FROM card_txns GROUP BY txn_id),
fate AS (SELECT k.source_file, count_if(c.amount IS NOT NULL AND c.hour IS NOT NULL) AS clean, count(*) AS n
         FROM kept k JOIN clean c USING (txn_id) GROUP BY k.source_file)
SELECT f.source_file, f.delivered, coalesce(clean, 0)::BIGINT AS clean, coalesce(n - clean, 0)::BIGINT AS quarantined,
       (f.delivered - coalesce(n, 0))::BIGINT AS repeated
FROM (SELECT source_file, count(*) AS delivered FROM card_txns GROUP BY source_file) f LEFT JOIN fate USING (source_file)
""").replace("\n, kept AS (SELECT txn_id", ", owner AS (SELECT txn_id").replace("FROM kept k JOIN", "FROM owner k JOIN")


INGEST_CARD_FEED_SQL = with_clean("SELECT * FROM clean WHERE amount IS NOT NULL AND hour IS NOT NULL")
