"""Fraud labels corrected by investigations, and what the known fraud patterns catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import safe_ratio
from fraudscope.operators.monitoring import AMOUNT_SPIKES_SQL, amount_spikes
from fraudscope.operators.scores import reported_outcome
from fraudscope.schemas import HIGH_RISK_MCC, LATE_NIGHT_HOURS

PATTERNS = ("high_value", "risky_merchant", "late_night", "international")


def label_backfill(txns: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """The card feed with ``is_fraud`` as investigated; ``old_label`` and ``label_source`` tell what it was.

    A report speaks for every row of its transaction, whichever account it names.
    Confirmed fraud outweighs a finding of legitimate use; without either, the
    feed's own label stays.  Reports are reduced to one verdict per transaction
    before the join, so repeated reports neither add rows nor pile up on a key.
    """
    verdicts = (
        fraud_reports.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id").agg(reported_outcome().alias("_found")).where("_found is not null")
    )
    kept = [c for c in txns.columns if c != "is_fraud"]
    return txns.join(verdicts, "transaction_id", "left").select(
        *kept,
        F.coalesce("_found", F.col("is_fraud").cast("int")).alias("is_fraud"),
        F.col("is_fraud").cast("int").alias("old_label"),
        F.when(F.col("_found").isNotNull(), "report").otherwise("feed").alias("label_source"),
    )


def fraud_patterns(txns: DataFrame) -> DataFrame:
    """Rows, fraud and lift over the overall fraud rate for every combination of the four fraud patterns.

    Counts labelled transactions; copies, equal in id and time of receipt, count
    once.  High value means far above the account's own history, which includes
    unlabelled rows.
    """
    key = ["transaction_id", "received_at"]
    low, high = LATE_NIGHT_HOURS
    spikes = amount_spikes(txns).select(*key).distinct().withColumn("high_value", F.lit(True))
    labelled = txns.where(F.col("is_fraud").isNotNull()).select(*key, "is_fraud", "mcc_code", "hour_of_day", "is_international")
    flags = {
        "high_value": F.col("high_value"),
        "risky_merchant": F.col("mcc_code").isin(list(HIGH_RISK_MCC)),
        "late_night": F.col("hour_of_day").between(low, high),
        "international": F.col("is_international"),
    }
    flagged = labelled.dropDuplicates(key).join(spikes, key, "left").select(
        "is_fraud", *[F.coalesce(flags[p], F.lit(False)).alias(p) for p in PATTERNS]
    )
    groups = flagged.groupBy(*PATTERNS).agg(F.count("*").alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("positives"))
    # At most 16 rows: a window over all of them is cheap.
    everything = Window.partitionBy()
    overall = safe_ratio(F.sum("positives").over(everything), F.sum("rows").over(everything))
    rate = safe_ratio("positives", "rows")
    return groups.select(*PATTERNS, "rows", "positives", rate.alias("fraud_rate"), safe_ratio(rate, overall).alias("lift"))


LABEL_BACKFILL_SQL = r"""
WITH o AS (
  SELECT transaction_id, lower(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) AS outcome FROM fraud_reports
), v AS (
  SELECT transaction_id, CASE WHEN bool_or(outcome = 'confirmed_fraud') THEN 1 WHEN bool_or(outcome = 'legitimate') THEN 0 END AS found
  FROM o WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT t.transaction_id, received_at, CAST(is_fraud AS INTEGER) AS old_label,
       CAST(coalesce(found, is_fraud) AS INTEGER) AS is_fraud, CASE WHEN found IS NULL THEN 'feed' ELSE 'report' END AS label_source
FROM txns t LEFT JOIN v ON v.transaction_id = t.transaction_id
"""

FRAUD_PATTERNS_SQL = (
    "WITH spikes AS ("
    + AMOUNT_SPIKES_SQL
    + """), t AS (
  SELECT DISTINCT ON (transaction_id, received_at) * FROM txns WHERE is_fraud IS NOT NULL
), f AS (
  SELECT is_fraud,
         EXISTS (SELECT 1 FROM spikes s WHERE s.transaction_id = t.transaction_id AND s.received_at = t.received_at) AS high_value,
         coalesce(mcc_code IN (5912, 7995, 5999, 4829, 6051), false) AS risky_merchant,
         coalesce(hour_of_day BETWEEN 0 AND 4, false) AS late_night,
         coalesce(is_international, false) AS international
  FROM t
), g AS (
  SELECT high_value, risky_merchant, late_night, international, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS positives
  FROM f GROUP BY ALL
)
SELECT *, positives / rows AS fraud_rate,
       CASE WHEN sum(positives) OVER () > 0 THEN (positives / rows) / (sum(positives) OVER () / sum(rows) OVER ()) END AS lift
FROM g
"""
)
