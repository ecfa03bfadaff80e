"""Silver rules (typing and dropping incomplete rows) and the gold aggregate.

All typing is done with JVM-side expressions and ``try_*`` functions, so a
bad value becomes NULL instead of failing the job under ANSI mode, and the
silver step is a single shuffle-free projection and filter over the bronze
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.parsing import (
    parse_decimal,
    parse_iso_timestamp,
    parse_truncated_int,
    parse_zero_fraction_int,
)
from fraudscope.schemas import (
    GOLD_COLUMNS,
    HIGH_RISK_CATEGORIES,
    REQUIRED_ACCOUNT_COLUMNS,
    REQUIRED_TXN_COLUMNS,
)

SILVER_TXN_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "merchant_category",
    "timestamp",
    "is_fraud",
    "_source_file",
    "_ingested_at",
)
SILVER_ACCOUNT_COLUMNS = (
    "account_id",
    "customer_id",
    "account_age_days",
    "credit_limit",
    "region",
    "_source_file",
    "_ingested_at",
)


def empty_as_null(c: str):
    col = F.col(c)
    return F.when(col != F.lit(""), col)


def type_transactions(bronze: DataFrame) -> DataFrame:
    """Silver types for landed transactions: empty text is NULL, bad values NULL."""
    return bronze.select(
        empty_as_null("transaction_id").alias("transaction_id"),
        empty_as_null("account_id").alias("account_id"),
        parse_decimal(empty_as_null("amount")).alias("amount"),
        empty_as_null("merchant_category").alias("merchant_category"),
        parse_iso_timestamp(empty_as_null("timestamp")).alias("timestamp"),
        parse_zero_fraction_int(empty_as_null("is_fraud")).alias("is_fraud"),
        "_source_file",
        "_ingested_at",
    )


def silver_transactions(bronze: DataFrame) -> DataFrame:
    """Typed transactions without rows lacking id, account, amount or time.

    Negative amounts, NULL labels and repeated rows are kept.
    """
    return type_transactions(bronze).dropna(subset=list(REQUIRED_TXN_COLUMNS))


def type_accounts(bronze: DataFrame) -> DataFrame:
    """Silver types for landed accounts: truncated integer age, decimal limit."""
    return bronze.select(
        empty_as_null("account_id").alias("account_id"),
        empty_as_null("customer_id").alias("customer_id"),
        parse_truncated_int(empty_as_null("account_age_days")).alias("account_age_days"),
        parse_decimal(empty_as_null("credit_limit")).alias("credit_limit"),
        empty_as_null("region").alias("region"),
        "_source_file",
        "_ingested_at",
    )


def silver_accounts(bronze: DataFrame) -> DataFrame:
    """Typed accounts without rows lacking account or customer id; repeats kept."""
    return type_accounts(bronze).dropna(subset=list(REQUIRED_ACCOUNT_COLUMNS))


def gold_risk_features(
    silver_txns: DataFrame, silver_accts: DataFrame, risky_categories=HIGH_RISK_CATEGORIES
) -> DataFrame:
    """Per-account count, mean amount, risky-category count and fraud sum, with attributes.

    The fraud sum is NULL when every label of the account is NULL.  Aggregating
    before the join keeps the join at account grain.
    """
    per_account = silver_txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.avg("amount").alias("avg_amount"),
        F.count_if(F.col("merchant_category").isin(list(risky_categories))).alias("high_risk_mcc_count"),
        F.sum("is_fraud").cast("bigint").alias("fraud_label_sum"),
    )
    attrs = silver_accts.select("account_id", "customer_id", "account_age_days", "credit_limit", "region")
    return per_account.join(attrs, on="account_id", how="left").select(*GOLD_COLUMNS)


# Reference SQL of the silver and gold rules, used by the tests.
SILVER_TRANSACTIONS_SQL = r"""
WITH b AS (
  SELECT nullif(transaction_id, '') AS transaction_id, nullif(account_id, '') AS account_id,
         regexp_replace(nullif(amount, ''), '^\s+|\s+$', '', 'g') AS amount_text,
         nullif(merchant_category, '') AS merchant_category,
         nullif("timestamp", '') AS ts_text, nullif(is_fraud, '') AS fraud_text,
         _source_file, _ingested_at
  FROM bronze_txns
), typed AS (
  SELECT transaction_id, account_id,
         CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(amount_text AS DOUBLE))
              THEN try_cast(amount_text AS DOUBLE) END AS amount,
         merchant_category,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              AND CAST(substr(ts_text, 12, 2) AS INTEGER) < 24
              THEN try_cast(ts_text AS TIMESTAMPTZ) END AS "timestamp",
         CASE WHEN regexp_full_match(fraud_text, '[+-]?[0-9]+([.]0+)?')
              THEN try_cast(regexp_extract(fraud_text, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS is_fraud,
         _source_file, _ingested_at
  FROM b
)
SELECT * FROM typed
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL AND "timestamp" IS NOT NULL
"""

SILVER_ACCOUNTS_SQL = r"""
WITH b AS (
  SELECT nullif(account_id, '') AS account_id, nullif(customer_id, '') AS customer_id,
         regexp_replace(nullif(account_age_days, ''), '^\s+|\s+$', '', 'g') AS age_text,
         regexp_replace(nullif(credit_limit, ''), '^\s+|\s+$', '', 'g') AS limit_text,
         nullif(region, '') AS region, _source_file, _ingested_at
  FROM bronze_accounts
)
SELECT account_id, customer_id,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+([.][0-9]*)?')
            THEN try_cast(regexp_extract(age_text, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS account_age_days,
       CASE WHEN regexp_full_match(limit_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(limit_text AS DOUBLE))
            THEN try_cast(limit_text AS DOUBLE) END AS credit_limit,
       region, _source_file, _ingested_at
FROM b
WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
"""

GOLD_RISK_FEATURES_SQL = (
    "WITH st AS ("
    + SILVER_TRANSACTIONS_SQL
    + "), sa AS ("
    + SILVER_ACCOUNTS_SQL
    + """), agg AS (
  SELECT account_id, CAST(count(*) AS BIGINT) AS tx_count, avg(amount) AS avg_amount,
         CAST(count(*) FILTER (WHERE merchant_category IN ('electronics', 'travel')) AS BIGINT) AS high_risk_mcc_count,
         CAST(sum(is_fraud) AS BIGINT) AS fraud_label_sum
  FROM st GROUP BY account_id
)
SELECT agg.*, sa.customer_id, sa.account_age_days, sa.credit_limit, sa.region
FROM agg LEFT JOIN sa ON sa.account_id = agg.account_id
"""
)
