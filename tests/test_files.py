"""CSV exchange files: the raw card CSV reader and the modelling-sample round trip."""

from __future__ import annotations

import os
import tempfile

import pytest

from cardsentry.operators import cleaning as C
from cardsentry.sources import files

# Made up for the test: three rows in the raw card file's layout, one with junk money.
RAW = """User,Card,Year,Month,Day,Time,Amount,Use Chip,Merchant Name,Merchant City,Merchant State,Zip,MCC,Errors?,Is Fraud?
17,2,2019,6,15,06:21,$134.09,Swipe Transaction,-123456789012345678,Springfield,CA,91750.0,5411,,No
17,2,2019,6,16,23:05,"$1,234.50",Online Transaction,42,ONLINE,,,5311,"Bad CVV,Insufficient Balance",Yes
18,0,2018,1,2,7h15,N/A,Chip Transaction,42,Rome,Italy,,5311,Bad PIN,No
"""


def test_raw_csv_reads_text_columns(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "cards.csv"), "w") as fh:
        fh.write(RAW)
    df = files.read_raw_csv(spark, folder)
    assert df.columns[:3] == ["user_id", "card", "year"] and "errors" in df.columns
    rows = df.orderBy("user_id", "day").collect()
    assert rows[0].time == "06:21" and rows[1].amount == "$1,234.50" and rows[1].errors == "Bad CVV,Insufficient Balance"
    keyed = df.withColumn("txn_id", df.user_id * 100 + df.day)
    parsed = C.parse_kept(keyed, ["txn_id", "amount", "hour", "is_fraud"]).orderBy("txn_id").collect()
    assert [r.is_fraud for r in parsed] == [0, 1, 0]
    assert parsed[2].amount is None and parsed[2].hour is None


def test_damaged_lines_are_records_of_their_own(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    header, *good = RAW.splitlines()
    # Made up for the test: a line cut off, one with a field too many, one with text for a number.
    damaged = ["17,2,2019,6,15,06:2", good[0] + ",extra", good[0].replace("17,2,", "17,two,")]
    for name, lines in (("a.csv", [header, *good, damaged[0], ""]), ("b.csv", [header, *damaged[1:], good[0]])):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    df = files.read_raw_lines(spark, folder)
    rows = df.collect()
    assert sorted((r.source_file, r.damaged_line) for r in rows if r.damaged_line) == sorted(zip(("a.csv", "b.csv", "b.csv"), damaged))
    assert all(r.user_id is None and r.amount is None for r in rows if r.damaged_line)
    whole = df.where("damaged_line IS NULL").drop("source_file", "damaged_line")
    expected = files.read_raw_csv(spark, os.path.join(folder, "a.csv")).where("is_fraud IS NOT NULL")
    assert sorted(map(str, whole.distinct().collect())) == sorted(map(str, expected.collect()))
    assert len(rows) == 7 and df.where("damaged_line IS NOT NULL").count() == 3
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("User,Card\n1,2\n")
    with pytest.raises(ValueError):
        files.read_raw_lines(spark, os.path.join(folder, "a.csv"))


def test_sample_csv_round_trip(spark):
    rows = spark.createDataFrame(
        [(i, 1000 + i, 3, 1, 2016, 5, 9, "10:15", float(i) - 2.5, "Chip Transaction", "-9", "X",
          "Online" if i % 2 else "CA", 0 if i % 2 else 91750, 5411, "None" if i % 3 else "Bad PIN", i % 2, 10)
         for i in range(12)],
        "position long, txn_id long, user_id long, card int, year int, month int, day int, time string, "
        "amount double, use_chip string, merchant_name string, merchant_city string, merchant_state string, "
        "zip int, mcc int, errors string, is_fraud int, hour int")
    path = os.path.join(tempfile.mkdtemp(prefix="sample-"), "out")
    files.write_sample_csv(rows, path)
    back = files.read_sample_csv(spark, path)
    assert back.columns == rows.columns
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline()
    assert header.startswith("Position,Txn Id,User,Card") and "Errors?" in header and "Is Fraud" in header


def test_sample_csv_keeps_odd_text(spark):
    odd = ["  padded ", 'a "quoted" one', "back\\slash\\", "two\nlines", "comma, here", "Zürich"]  # made up for the test
    rows = spark.createDataFrame([(i, " 9:05", t) for i, t in enumerate(odd)], "txn_id long, time string, merchant_city string")
    path = os.path.join(tempfile.mkdtemp(prefix="sample-"), "out")
    files.write_sample_csv(rows, path)
    assert sorted(map(tuple, files.read_sample_csv(spark, path).collect())) == sorted(map(tuple, rows.collect()))
