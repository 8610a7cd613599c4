"""Parsing rules and the kept-copy choice on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardsentry.functions import parsing as P
from cardsentry.operators import cleaning as C
from cardsentry.sources.schemas import CARD_FEED


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_amount_text(spark):
    got = _one(spark, P.parse_amount, ["$1,234.50", "$-77.00", "abc", "", "$", "N/A", "USD 40.00", "$12.3.4",
                                       " $26.94 "])
    assert got == [Decimal("1234.50"), Decimal("-77.00"), None, None, None, None, None, None, Decimal("26.94")]


def test_hour_text(spark):
    got = _one(spark, P.parse_hour, ["00:01", "23:59", " 9:05", "24:00 ", "7h15", "??:??", ""])
    assert got == [0, 23, 9, 24, None, None, None]


def test_label_text(spark):
    got = _one(spark, P.parse_label, ["Yes", " Yes ", "1", "No", "0", None, "yes", "No ", "\tYes\r\n"])
    assert got == [1, 1, 1, 0, 0, 0, 0, 0, 1]


def test_errors_and_flags(spark):
    got = _one(spark, lambda c: P.flag_error(P.clean_errors(c)), [None, "", "None", "Bad PIN", "  ", "\t", " None "])
    assert got == [0, 0, 0, 1, 0, 0, 1]
    assert _one(spark, P.clean_errors, ["Bad CVV,Insufficient Balance"]) == ["Bad CVV,Insufficient Balance"]


def test_night_rules(spark):
    assert _one(spark, lambda c: P.flag_night(c, "late"), [5, 6, 21, 22, None], "int") == [1, 0, 0, 1, 0]
    assert _one(spark, lambda c: P.flag_night(c, "early"), [5, 6, 21, 22, None], "int") == [1, 0, 0, 0, None]
    with pytest.raises(ValueError):
        P.flag_night("x", "noon")


def _feed(spark, rows):
    base = dict(user_id=1, card=0, year=2016, month=1, day=2, time="10:00", amount="$1.00",
                use_chip="Chip Transaction", merchant_name="-12", merchant_city="X", merchant_state="CA",
                zip=91750.0, mcc=5411, errors=None, is_fraud="No", source_file="f1",
                loaded_at=dt.datetime(2020, 1, 1))
    full = []
    for r in rows:
        d = {**base, **r}
        full.append(tuple(d.get(f.name) for f in CARD_FEED.fields))
    return spark.createDataFrame(full, CARD_FEED)


def test_kept_copy_is_earliest_then_smallest_file(spark):
    feed = _feed(spark, [
        dict(txn_id=1, amount="$5.00", loaded_at=dt.datetime(2020, 2, 1), source_file="a"),
        dict(txn_id=1, amount="$6.00", loaded_at=dt.datetime(2020, 1, 1), source_file="z"),
        dict(txn_id=1, amount="$7.00", loaded_at=dt.datetime(2020, 1, 1), source_file="b"),
        dict(txn_id=2, amount="junk"), dict(txn_id=2, amount="junk"),  # a file appended twice
        dict(txn_id=3, time="7h15", year=2020),
    ])
    clean = {r.txn_id: r for r in C.clean_transactions(feed).collect()}
    assert clean[1].amount == Decimal("7.00")
    assert clean[2].amount is None and clean[3].hour is None
    assert len(clean) == 3
    q = {r.txn_id: r for r in C.quarantine_bad_transactions(feed).collect()}
    assert q[2].reasons == ["bad_amount"] and q[2].raw_amount == "junk"
    assert q[3].reasons == ["bad_time"] and q[3].raw_time == "7h15"
    assert 1 not in q


def test_pruned_clean_columns_match_full(spark):
    feed = _feed(spark, [dict(txn_id=i, amount=f"${i}.50", time=f"{i % 24:02d}:00") for i in range(30)])
    full = {r.txn_id: (r.amount, r.hour) for r in C.clean_transactions(feed).collect()}
    narrow = {r.txn_id: (r.amount, r.hour) for r in C.clean_transactions(feed, ["amount", "hour"]).collect()}
    assert full == narrow


def test_normalize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Is Fraud?` int, `Is Fraud` int")
    with pytest.raises(ValueError):
        C.normalize_columns(df)
    df2 = spark.createDataFrame([(1, 2)], "` Use Chip ` int, `Errors?` int")
    assert C.normalize_columns(df2).columns == ["Use_Chip", "Errors"]
