"""Per-account behaviour profiles and the model's account feature table.

The profile is one ``groupBy(account_id).agg(...)`` over the raw feed: the
filtered counts (risky merchant, night, online, international) are
``count_if`` terms of the same aggregate instead of separate filtered
aggregates and joins, so the feed is scanned once and shuffled once, after
map-side partial aggregation.  A hot account therefore costs one partial row
per task, not a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null, safe_ratio
from fraudscope.schemas import (
    ACCOUNT_ATTRIBUTE_COLUMNS,
    BEHAVIOUR_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    HIGH_RISK_MCC,
    LATE_NIGHT_HOURS,
    ONLINE_CHANNEL,
)


def behaviour_aggregates(
    high_risk_mcc=HIGH_RISK_MCC, late_night_hours=LATE_NIGHT_HOURS, online_channel=ONLINE_CHANNEL
) -> list:
    """Aggregate expressions of the profile over a feed whose NaN amounts are NULL."""
    lo, hi = late_night_hours
    return [
        F.count(F.lit(1)).alias("tx_count"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std_amount"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.count_distinct("mcc_code").alias("unique_mcc_count"),
        F.count_if(F.col("is_international")).alias("international_tx_count"),
        F.coalesce(F.sum("is_fraud"), F.lit(0)).cast("bigint").alias("fraud_label_sum"),
        F.count_if(F.col("mcc_code").isin(list(high_risk_mcc))).alias("high_risk_mcc_count"),
        F.count_if(F.col("hour_of_day").between(lo, hi)).alias("late_night_tx_count"),
        F.count_if(F.col("channel") == F.lit(online_channel)).alias("online_tx_count"),
    ]


def with_behaviour_ratios(profile: DataFrame, *keep: str) -> DataFrame:
    """Adds the three activity ratios (count over tx_count) and fixes column order, ``keep`` first."""
    return profile.withColumns(
        {
            "late_night_ratio": safe_ratio("late_night_tx_count", "tx_count"),
            "online_ratio": safe_ratio("online_tx_count", "tx_count"),
            "international_ratio": safe_ratio("international_tx_count", "tx_count"),
        }
    ).select(*keep, *BEHAVIOUR_COLUMNS)


def account_behaviour(
    txns: DataFrame,
    high_risk_mcc=HIGH_RISK_MCC,
    late_night_hours=LATE_NIGHT_HOURS,
    online_channel=ONLINE_CHANNEL,
) -> DataFrame:
    """One profile row per non-null account_id (exact text) of a card feed.

    Every row counts, repeats included; NaN amounts count as missing.
    """
    feed = txns.where(F.col("account_id").isNotNull()).select(
        "account_id",
        nan_to_null("amount").alias("amount"),
        "mcc_code",
        "is_international",
        "is_fraud",
        "hour_of_day",
        "channel",
    )
    profile = feed.groupBy("account_id").agg(
        *behaviour_aggregates(high_risk_mcc, late_night_hours, online_channel)
    )
    return with_behaviour_ratios(profile)


def floored_limit_ratio(amount: str, limit: str, floor: float = 1.0):
    """amount / limit where a limit below ``floor`` counts as ``floor``; NULL stays NULL."""
    limit_c = F.col(limit)
    floored = F.when(limit_c < F.lit(floor), F.lit(floor)).otherwise(limit_c)
    return F.try_divide(F.col(amount).cast("double"), floored.cast("double"))


def account_features(behaviour: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profile joined to account attributes, with label, utilisation and KYC flag.

    A left join on the exact account_id: every matching account row gives one
    output row, an unknown account one row of NULL attributes.  Both sides are
    at account grain, so the join is sort-merge on account_id unless adaptive
    execution finds the account side small enough to broadcast at run time.
    """
    attrs = accounts.select("account_id", *ACCOUNT_ATTRIBUTE_COLUMNS, "kyc_verified")
    joined = behaviour.join(attrs, on="account_id", how="left")
    return joined.withColumns(
        {
            "kyc_verified": F.col("kyc_verified").cast("int"),
            "label": (F.col("fraud_label_sum") > 0).cast("int"),
            "utilization_ratio": floored_limit_ratio("avg_amount", "credit_limit"),
        }
    ).select(*FEATURE_TABLE_COLUMNS)


def fraud_rate_summary(txns: DataFrame, features: DataFrame) -> DataFrame:
    """Rows, positives and positive rate at transaction grain and account grain."""
    tx = txns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraud") == 1).alias("positives"),
        F.count("is_fraud").alias("labelled"),
    ).select(F.lit("transaction").alias("grain"), "rows", "positives", "labelled")
    acc = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).select(F.lit("account").alias("grain"), "rows", "positives", F.col("rows").alias("labelled"))
    return tx.unionByName(acc).select(
        "grain", "rows", "positives", safe_ratio("positives", "labelled").alias("positive_rate")
    )


# Reference SQL of the profile, used by the tests to check the Spark job.
ACCOUNT_BEHAVIOUR_SQL = """
WITH feed AS (
  SELECT account_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         mcc_code, is_international, is_fraud, hour_of_day, channel
  FROM txns WHERE account_id IS NOT NULL
), agg AS (
  SELECT account_id,
         CAST(count(*) AS BIGINT) AS tx_count,
         avg(amount) AS avg_amount,
         max(amount) AS max_amount,
         coalesce(stddev_samp(amount), 0.0) AS std_amount,
         coalesce(sum(amount), 0.0) AS total_amount,
         CAST(count(DISTINCT mcc_code) AS BIGINT) AS unique_mcc_count,
         CAST(count(*) FILTER (WHERE is_international) AS BIGINT) AS international_tx_count,
         CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_label_sum,
         CAST(count(*) FILTER (WHERE mcc_code IN (5912, 7995, 5999, 4829, 6051)) AS BIGINT) AS high_risk_mcc_count,
         CAST(count(*) FILTER (WHERE hour_of_day BETWEEN 0 AND 4) AS BIGINT) AS late_night_tx_count,
         CAST(count(*) FILTER (WHERE channel = 'online') AS BIGINT) AS online_tx_count
  FROM feed GROUP BY account_id
)
SELECT account_id, tx_count, avg_amount, max_amount, std_amount, total_amount, unique_mcc_count,
       international_tx_count, fraud_label_sum, high_risk_mcc_count, late_night_tx_count,
       late_night_tx_count / tx_count AS late_night_ratio,
       online_tx_count, online_tx_count / tx_count AS online_ratio,
       international_tx_count / tx_count AS international_ratio
FROM agg
"""

ACCOUNT_FEATURES_SQL = (
    "WITH behaviour AS ("
    + ACCOUNT_BEHAVIOUR_SQL
    + """)
SELECT b.*, a.account_age_days, a.credit_limit, a.account_type, a.customer_segment,
       CAST(a.kyc_verified AS INTEGER) AS kyc_verified,
       CASE WHEN b.fraud_label_sum > 0 THEN 1 ELSE 0 END AS label,
       b.avg_amount / CASE WHEN a.credit_limit < 1 THEN 1.0 ELSE a.credit_limit END AS utilization_ratio
FROM behaviour b LEFT JOIN accounts a ON a.account_id = b.account_id
"""
)

FRAUD_RATE_SUMMARY_SQL = (
    "WITH features AS ("
    + ACCOUNT_FEATURES_SQL
    + """)
SELECT 'transaction' AS grain, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS positives,
       CASE WHEN count(is_fraud) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_fraud = 1)) / count(is_fraud) END AS positive_rate
FROM txns
UNION ALL
SELECT 'account', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE label = 1) AS BIGINT),
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE label = 1)) / count(*) END
FROM features
"""
)
