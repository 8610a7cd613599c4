"""The incremental ingest: reruns and file splits never change the clean table."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.cleaning import clean_transactions, quarantine_bad_transactions
from cardsentry.sources import incremental
from cardsentry.sources.incremental import ingest_feed, read_clean, read_quarantine
from cardsentry.sources.schemas import CARD_FEED
from cardsentry.sources.tables import read_card_feed


def test_ingest_in_parts_equals_one_pass(spark, small_dir):
    feed = read_card_feed(spark, small_dir)
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    store = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "store")
    # Later files first, then everything (already-loaded files are skipped), then a rerun.
    ingest_feed(spark, feed.where(F.col("source_file").isin(files[len(files) // 2:])), store)
    ingest_feed(spark, feed, store)
    ingest_feed(spark, feed, store)
    want = clean_transactions(feed).where("amount IS NOT NULL AND hour IS NOT NULL")
    got = read_clean(spark, store)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    bad = read_quarantine(spark, store)
    assert sorted(r.txn_id for r in bad.collect()) == sorted(r.txn_id for r in quarantine_bad_transactions(feed).collect())
    assert got.join(bad, "txn_id").count() == 0


def _made_up_feed(spark, rows):
    """Feed rows for (txn_id, year, amount, source_file, day loaded); the values are made up."""
    values = [(t, 1, 0, y, 1, 1, "10:00", a, "Online Transaction", "1", "ONLINE", None, None, 5, None, "No", f,
               datetime.datetime(2021, 1, day)) for t, y, a, f, day in rows]
    return spark.createDataFrame(values, CARD_FEED)


def test_earlier_copies_replace_later_ones_everywhere(spark):
    rows = [(1, 2015, "N/A", "b", 9), (2, 2016, "$1.00", "b", 9), (3, 2018, "$2.00", "b", 9),
            (1, 2015, "$5.00", "a", 2), (2, 2017, "$1.00", "a", 2), (3, 2018, "oops", "a", 2)]
    feed = _made_up_feed(spark, rows)
    for order in ("ab", "ba"):
        store = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "store")
        for name in order:
            ingest_feed(spark, feed.where(F.col("source_file") == name), store)
        # Transaction 1 leaves quarantine, 2 changes its year, 3 enters quarantine.
        assert sorted((r.txn_id, r.year) for r in read_clean(spark, store).collect()) == [(1, 2015), (2, 2017)]
        assert [r.txn_id for r in read_quarantine(spark, store).collect()] == [3]


def test_a_stop_before_the_commit_leaves_the_tables_as_they_were(spark, monkeypatch):
    feed = _made_up_feed(spark, [(1, 2015, "$1.00", "a", 1), (2, 2015, "$2.00", "b", 2)])
    store = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "store")
    ingest_feed(spark, feed.where("source_file = 'a'"), store)
    with monkeypatch.context() as m:
        write, done = incremental._write, []

        def stop_at_second(df, path):
            if done:
                raise OSError("stopped")
            done.append(write(df, path))

        m.setattr(incremental, "_write", stop_at_second)
        with pytest.raises(OSError):
            ingest_feed(spark, feed, store)
    assert read_clean(spark, store).count() == 1
    assert ingest_feed(spark, feed, store)["files"] == 1 and read_clean(spark, store).count() == 2
