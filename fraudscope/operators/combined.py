"""One transaction table from the card feed and the landed feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null
from fraudscope.functions.parsing import strip_space
from fraudscope.operators.clean import SILVER_TRANSACTIONS_SQL, silver_transactions
from fraudscope.operators.versions import latest_per_key
from fraudscope.schemas import HIGH_RISK_CATEGORIES, HIGH_RISK_MCC, REQUIRED_TXN_COLUMNS


def comparable_account_id() -> Column:
    """The account id trimmed and in upper case, NULL when nothing is left."""
    trimmed = F.upper(strip_space("account_id"))
    return F.when(trimmed != "", trimmed)


def combined_transactions(card: DataFrame, landed: DataFrame) -> DataFrame:
    """Complete transactions of both feeds, each in its latest version, with account ids that can be compared.

    ``landed`` holds text fields and is typed by the silver rules.  A transaction
    id found in both feeds gives one row for each.  Rows lacking an id, account,
    amount or time are dropped before the latest version is chosen.
    """

    def common(feed: str, rows: DataFrame, arrived: str, risky: Column) -> DataFrame:
        return rows.select(
            F.lit(feed).alias("feed"), "transaction_id", comparable_account_id().alias("account_id"), "timestamp",
            F.col(arrived).alias("arrived_at"), nan_to_null("amount").alias("amount"),
            F.coalesce(risky, F.lit(False)).alias("high_risk_merchant"), F.col("is_fraud").cast("int").alias("is_fraud"),
        )

    both = common("card", card, "received_at", F.col("mcc_code").isin(list(HIGH_RISK_MCC))).unionByName(
        common("landed", silver_transactions(landed), "_ingested_at", F.col("merchant_category").isin(list(HIGH_RISK_CATEGORIES)))
    )
    order = ["arrived_at", "amount", "timestamp", "account_id", "is_fraud", "high_risk_merchant"]
    return latest_per_key(both.dropna(subset=list(REQUIRED_TXN_COLUMNS)), ["feed", "transaction_id"], order)


COMBINED_TRANSACTIONS_SQL = (
    "WITH silver AS ("
    + SILVER_TRANSACTIONS_SQL
    + r"""), b AS (
  SELECT 'card' AS feed, transaction_id, account_id, "timestamp", received_at AS arrived_at,
         CASE WHEN NOT isnan(amount) THEN amount END AS amount,
         coalesce(mcc_code IN (5912, 7995, 5999, 4829, 6051), false) AS high_risk_merchant, CAST(is_fraud AS INTEGER) AS is_fraud
  FROM txns
  UNION ALL
  SELECT 'landed', transaction_id, account_id, "timestamp", _ingested_at, amount,
         coalesce(merchant_category IN ('electronics', 'travel'), false), is_fraud
  FROM silver
), c AS (
  SELECT * REPLACE (nullif(upper(regexp_replace(account_id, '^\s+|\s+$', '', 'g')), '') AS account_id) FROM b
)
SELECT * FROM c
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY feed, transaction_id
  ORDER BY arrived_at DESC NULLS LAST, amount DESC, "timestamp" DESC, account_id DESC, is_fraud DESC NULLS LAST, high_risk_merchant DESC
) = 1
"""
)
