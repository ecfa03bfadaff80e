"""Account features as they were known at monthly cut-offs, labelled by what followed.

Each transaction is aggregated once, into the first cut-off by which it had
both happened and been received; an account's statistics at a later cut-off are
the running merge of these parts.  An account has at most one part per cut-off,
so no step holds an account's transactions together.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import utc_month
from fraudscope.operators.features import floored_limit_ratio
from fraudscope.operators.incremental import batch_state, running_state, state_profile
from fraudscope.schemas import BEHAVIOUR_COLUMNS

FIRST_CUTOFF = datetime.date(2024, 2, 1)
LAST_CUTOFF = datetime.date(2024, 12, 1)
KNOWN_BEHAVIOUR = tuple(c for c in BEHAVIOUR_COLUMNS if c != "fraud_label_sum")


def _instant(day: datetime.date) -> Column:
    """Midnight UTC of a day as a constant that reaches the scan, whatever the session's time zone."""
    return F.lit(datetime.datetime(day.year, day.month, day.day, tzinfo=datetime.timezone.utc))


def _first_cutoff_after(ts: Column, first: datetime.date) -> Column:
    return F.greatest(F.add_months(utc_month(ts), 1), F.lit(first))


def known_profiles(txns: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Behaviour profile of each account at every monthly cut-off from its first known transaction on."""
    known = txns.where((F.col("timestamp") < _instant(last)) & (F.col("received_at") < _instant(last)))
    entered = known.withColumn("cutoff", _first_cutoff_after(F.greatest("timestamp", "received_at"), first))
    running = running_state(batch_state(entered, 0, by=("cutoff",)), "cutoff")
    changes = F.lead("cutoff").over(Window.partitionBy("account_id").orderBy("cutoff"))
    until = F.coalesce(F.add_months(changes, -1), F.lit(last))
    months = F.explode(F.sequence(F.col("cutoff"), F.col("_until"), F.expr("INTERVAL 1 MONTH")))
    profiles = state_profile(running.withColumn("_until", until), "cutoff", "_until")
    return profiles.select(months.alias("cutoff"), *KNOWN_BEHAVIOUR)


def attribute_history(accounts: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Per account, the versions in force at the cut-offs, oldest first: at most one per cut-off."""
    attributes = F.struct("account_age_days", "credit_limit", F.col("kyc_verified").cast("int").alias("kyc_verified"))
    issued = accounts.where(F.col("account_id").isNotNull() & (F.col("updated_at") < _instant(last)))
    newest = issued.groupBy("account_id", _first_cutoff_after(F.col("updated_at"), first).alias("since")).agg(
        F.max_by(attributes, F.struct(F.col("updated_at"), attributes)).alias("attributes")
    )
    return newest.groupBy("account_id").agg(F.array_sort(F.collect_list(F.struct("since", "attributes"))).alias("versions"))


def fraud_months(txns: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Per account with fraud, the months in which it happened, whenever it was received."""
    end = (last.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    fraud = txns.where(
        (F.col("is_fraud") == 1) & F.col("account_id").isNotNull()
        & (F.col("timestamp") >= _instant(first)) & (F.col("timestamp") < _instant(end))
    )
    return fraud.groupBy("account_id").agg(F.collect_set(utc_month("timestamp")).alias("fraud_months"))


def point_in_time_features(
    txns: DataFrame, accounts: DataFrame, first: datetime.date = FIRST_CUTOFF, last: datetime.date = LAST_CUTOFF
) -> DataFrame:
    """One row per monthly cut-off and account known by then: features, attributes and next month's label.

    Rows dated, received or updated at or after a cut-off never change its
    features.  ``label`` is 1 when the account has fraud in the month that starts
    at the cut-off.  Repeated transactions count each time.
    """
    rows = (
        known_profiles(txns, first, last)
        .join(attribute_history(accounts, first, last), "account_id", "left")
        .join(fraud_months(txns, first, last), "account_id", "left")
    )
    in_force = F.get(F.reverse(F.filter("versions", lambda v: v["since"] <= F.col("cutoff"))), F.lit(0))["attributes"]
    return (
        rows.withColumn("_now", in_force)
        .select(
            "cutoff", *KNOWN_BEHAVIOUR, "_now.account_age_days", "_now.credit_limit", "_now.kyc_verified",
            F.coalesce(F.array_contains("fraud_months", F.col("cutoff")), F.lit(False)).cast("int").alias("label"),
        )
        .withColumn("utilization_ratio", floored_limit_ratio("avg_amount", "credit_limit"))
        .select("cutoff", *KNOWN_BEHAVIOUR, "account_age_days", "credit_limit", "kyc_verified", "utilization_ratio", "label")
    )


# Each cut-off computed by itself from all rows known before it.
POINT_IN_TIME_FEATURES_SQL = """
WITH c AS (
  SELECT CAST(d AS DATE) AS cutoff, d AT TIME ZONE 'UTC' AS starts, (d + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS until
  FROM generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(d)
), f AS (
  SELECT account_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, mcc_code, is_international,
         hour_of_day, channel, is_fraud, "timestamp" AS ts, received_at
  FROM txns WHERE account_id IS NOT NULL
), b AS (
  SELECT cutoff, account_id,
         CAST(count(*) AS BIGINT) AS tx_count, avg(amount) AS avg_amount, max(amount) AS max_amount,
         coalesce(stddev_samp(amount), 0.0) AS std_amount, coalesce(sum(amount), 0.0) AS total_amount,
         CAST(count(DISTINCT mcc_code) AS BIGINT) AS unique_mcc_count,
         CAST(count(*) FILTER (WHERE is_international) AS BIGINT) AS international_tx_count,
         CAST(count(*) FILTER (WHERE mcc_code IN (5912, 7995, 5999, 4829, 6051)) AS BIGINT) AS high_risk_mcc_count,
         CAST(count(*) FILTER (WHERE hour_of_day BETWEEN 0 AND 4) AS BIGINT) AS late_night_tx_count,
         CAST(count(*) FILTER (WHERE channel = 'online') AS BIGINT) AS online_tx_count
  FROM c JOIN f ON ts < starts AND received_at < starts GROUP BY cutoff, account_id
), v AS (
  SELECT cutoff, account_id, account_age_days, credit_limit, CAST(kyc_verified AS INTEGER) AS kyc_verified
  FROM c JOIN accounts ON updated_at < starts
  QUALIFY row_number() OVER (PARTITION BY cutoff, account_id ORDER BY updated_at DESC) = 1
), l AS (
  SELECT DISTINCT cutoff, account_id FROM c JOIN f ON is_fraud = 1 AND ts >= starts AND ts < until
)
SELECT b.*, late_night_tx_count / tx_count AS late_night_ratio,
       online_tx_count / tx_count AS online_ratio, international_tx_count / tx_count AS international_ratio,
       account_age_days, credit_limit, kyc_verified,
       avg_amount / CASE WHEN credit_limit < 1 THEN 1.0 ELSE credit_limit END AS utilization_ratio,
       CASE WHEN l.account_id IS NULL THEN 0 ELSE 1 END AS label
FROM b LEFT JOIN v ON v.cutoff = b.cutoff AND v.account_id = b.account_id
LEFT JOIN l ON l.cutoff = b.cutoff AND l.account_id = b.account_id
"""
