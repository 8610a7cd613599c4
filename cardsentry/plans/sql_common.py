"""SQL building blocks for the reference queries that test the Spark jobs.

The queries are written for DuckDB over the tables registered as views under their own
names.  ``CLEAN_CTE`` restates the cleaning rules independently of the Spark code, so a
test comparing the two checks both.
"""

# The characters trimmed as white space: a blank and those numbered 9 to 13.
WHITE_SPACE_SQL = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

# Kept copy per transaction (earliest load, then smallest file; identical deliveries
# tie-break on the values), then the parsing rules of clean transactions.
CLEAN_CTE = f"""
kept AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY txn_id
      ORDER BY loaded_at, source_file, user_id NULLS FIRST, card NULLS FIRST,
               year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, time NULLS FIRST,
               amount NULLS FIRST, use_chip NULLS FIRST, merchant_name NULLS FIRST,
               merchant_city NULLS FIRST, merchant_state NULLS FIRST, zip NULLS FIRST,
               mcc NULLS FIRST, errors NULLS FIRST, is_fraud NULLS FIRST) AS _rn
    FROM card_txns) WHERE _rn = 1
),
parsed AS (
  SELECT txn_id, user_id, card, year, month, day, time,
         TRY_CAST(trim(split_part(time, ':', 1), {WHITE_SPACE_SQL}) AS INTEGER) AS hour,
         TRY_CAST(trim(regexp_replace(amount, '[$,]', '', 'g'), {WHITE_SPACE_SQL}) AS DECIMAL(18,2)) AS amount,
         use_chip, merchant_name, merchant_city, merchant_state,
         CAST(floor(zip) AS INTEGER) AS zip, mcc,
         CASE WHEN trim(errors, {WHITE_SPACE_SQL}) = '' OR errors = 'None' THEN NULL ELSE errors END AS errors,
         CASE WHEN trim(is_fraud, {WHITE_SPACE_SQL}) IN ('Yes', '1') THEN 1 ELSE 0 END AS is_fraud,
         CASE WHEN use_chip = 'Online Transaction' THEN 1 ELSE 0 END AS is_online,
         source_file, loaded_at, amount AS raw_amount, time AS raw_time
  FROM kept
),
clean AS (
  SELECT txn_id, user_id, card, year, month, day, time, hour, amount, use_chip,
         merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud, is_online,
         CASE WHEN errors IS NULL THEN 0 ELSE 1 END AS has_error,
         CASE WHEN hour >= 22 OR hour <= 5 THEN 1 ELSE 0 END AS is_night
  FROM parsed
),
study AS (SELECT * FROM clean WHERE year BETWEEN 2015 AND 2019)
"""

# Current score per transaction of the champion model, joined to its clean row.
SCORED_CTE = """
current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score_id DESC) AS _rn
    FROM txn_scores WHERE model_name = 'gbt_balanced_v3') WHERE _rn = 1 AND risk_score IS NOT NULL
),
scored AS (
  SELECT c.txn_id, c.year, c.month, c.hour, c.amount, c.use_chip, c.merchant_name,
         c.merchant_state, c.errors, c.is_fraud, s.risk_score, s.scored_at,
         CAST(s.risk_score AS DECIMAL(20,10)) AS score_dec
  FROM clean c JOIN current s USING (txn_id)
),
evaluation AS (SELECT * FROM scored WHERE year BETWEEN 2015 AND 2019)
"""


def with_clean(body: str, scored: bool = False) -> str:
    ctes = CLEAN_CTE.strip() + (",\n" + SCORED_CTE.strip() if scored else "")
    return f"WITH {ctes}\n{body.strip()}\n"
