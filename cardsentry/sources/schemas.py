"""Schemas of the card-payment tables and files.

The column names are the snake_case names of the raw card file's fifteen columns;
``RAW_HEADERS`` maps them to the headers the raw CSV and the modelling-sample export use.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw card feed as delivered: the 15 columns of the card file (text where the file has
# text), plus the upstream transaction id and the two delivery columns.
CARD_FEED = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.DoubleType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("errors", T.StringType()),
    T.StructField("is_fraud", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Value columns of a delivered row (everything but the id and delivery columns).
FEED_VALUES = [f.name for f in CARD_FEED.fields if f.name not in ("txn_id", "source_file", "loaded_at")]

# Model score log.
SCORE_LOG = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# Changes to the profiles of card holders; each row holds the whole profile from valid_from on.
HOLDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("home_state", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

# Scoring requests: a JSON body per message.
SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Cleaned modelling sample in its exported (Parquet) form.
MODELLING_SAMPLE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("card", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.DoubleType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("errors", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

# Headers of the raw card CSV, in file order, and of the columns the export adds.
RAW_HEADERS = {
    "user_id": "User",
    "card": "Card",
    "year": "Year",
    "month": "Month",
    "day": "Day",
    "time": "Time",
    "amount": "Amount",
    "use_chip": "Use Chip",
    "merchant_name": "Merchant Name",
    "merchant_city": "Merchant City",
    "merchant_state": "Merchant State",
    "zip": "Zip",
    "mcc": "MCC",
    "errors": "Errors?",
    "is_fraud": "Is Fraud?",
}
EXPORT_HEADERS = {**{k: v for k, v in RAW_HEADERS.items() if k != "is_fraud"},
                  "is_fraud": "Is Fraud", "hour": "Hour", "txn_id": "Txn Id", "position": "Position"}

# Names after header normalisation (spaces to '_', '?' and ',' removed) mapped to ours.
NORMALISED_TO_OURS = {
    "User": "user_id", "Card": "card", "Year": "year", "Month": "month", "Day": "day",
    "Time": "time", "Amount": "amount", "Use_Chip": "use_chip", "Merchant_Name": "merchant_name",
    "Merchant_City": "merchant_city", "Merchant_State": "merchant_state", "Zip": "zip",
    "MCC": "mcc", "Errors": "errors", "Is_Fraud": "is_fraud", "Hour": "hour",
    "Txn_Id": "txn_id", "Position": "position",
}

# The raw CSV read with its own headers; every column as text except the integer ids
# and date parts, so malformed money and time text survives to the cleaning step.
RAW_CSV = T.StructType([
    T.StructField("User", T.LongType()),
    T.StructField("Card", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Amount", T.StringType()),
    T.StructField("Use Chip", T.StringType()),
    T.StructField("Merchant Name", T.StringType()),
    T.StructField("Merchant City", T.StringType()),
    T.StructField("Merchant State", T.StringType()),
    T.StructField("Zip", T.DoubleType()),
    T.StructField("MCC", T.IntegerType()),
    T.StructField("Errors?", T.StringType()),
    T.StructField("Is Fraud?", T.StringType()),
])
