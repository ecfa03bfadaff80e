"""Recent activity of an account at each of its transactions.

A window of several spans is put together from three parts, each of bounded
size: earlier transactions of the same hour, totals of the whole hours between,
and what is left of the oldest hour.  Rows are copied into the hour in which
they leave a span, so that every part is found within one account and hour, and
an account with a third of all transactions is spread over as many tasks as it
has busy hours.  Nothing is subtracted, so sums stay exact to rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.columns import MICROS_PER_HOUR, nan_to_null
from fraudscope.operators.versions import latest_per_key

SPANS = {"1h": 1, "24h": 24, "7d": 168}


def transaction_velocity(txns: DataFrame) -> DataFrame:
    """Counts, amount and international share of the account's transactions in the hour, day and week before.

    Takes the latest version of each transaction id; rows without an account or a
    time are left out.  A span reaches back inclusively; transactions of the same
    instant do not count for each other.  Missing amounts count as no amount.
    """
    wanted = txns.select("transaction_id", "account_id", "timestamp", "received_at", "amount", "is_international")
    rows = (
        latest_per_key(wanted, ["transaction_id"], ["received_at"])
        .where(F.col("account_id").isNotNull() & F.col("timestamp").isNotNull())
        .select(
            "transaction_id", "account_id", "timestamp", F.unix_micros("timestamp").alias("at"),
            F.coalesce(nan_to_null("amount"), F.lit(0.0)).alias("amount"),
            F.coalesce(F.col("is_international"), F.lit(False)).cast("long").alias("abroad"),
        )
    )
    hour = F.floor(F.col("at") / MICROS_PER_HOUR)

    def between(value: Column, hours: int) -> Column:
        whole = Window.partitionBy("account_id").orderBy("hour").rangeBetween(1 - hours, -1)
        return F.coalesce(F.sum(value).over(whole), F.lit(0))

    totals = rows.groupBy("account_id", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.sum("abroad").alias("abroad")
    )
    middle = totals.select(
        "account_id", "hour",
        between(F.col("n"), 24).alias("n_24h"), between(F.col("amount"), 24).alias("amount_24h"),
        between(F.col("n"), 168).alias("n_7d"), between(F.col("abroad"), 168).alias("abroad_7d"),
    )

    moved = rows.withColumn("moved", F.explode(F.array(*[F.lit(h) for h in (0, *SPANS.values())])))
    moved = moved.withColumn("at", F.col("at") + F.col("moved") * MICROS_PER_HOUR).withColumn("hour", hour)
    same_hour = Window.partitionBy("account_id", "hour")
    before = same_hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    not_left = same_hour.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def edges(value: str | Column, hours: int) -> Column:
        """The value's sum over this hour's earlier rows and the oldest hour's rows still in the span."""
        own = F.sum(F.when(F.col("moved") == 0, value)).over(before)
        oldest = F.sum(F.when(F.col("moved") == hours, value)).over(not_left)
        return F.coalesce(own, F.lit(0)) + F.coalesce(oldest, F.lit(0))

    one = F.lit(1).cast("long")
    counted = moved.select(
        "transaction_id", "account_id", "timestamp", "hour", "moved",
        edges(one, 1).alias("e_1h"), edges(one, 24).alias("e_24h"), edges(F.col("amount"), 24).alias("e_amount"),
        edges(one, 168).alias("e_7d"), edges(F.col("abroad"), 168).alias("e_abroad"),
    ).where("moved = 0")
    week, abroad = F.col("e_7d") + F.col("n_7d"), F.col("e_abroad") + F.col("abroad_7d")
    return counted.join(middle, ["account_id", "hour"]).select(
        "transaction_id", "account_id", "timestamp",
        F.col("e_1h").alias("tx_1h"),
        (F.col("e_24h") + F.col("n_24h")).alias("tx_24h"),
        (F.col("e_amount") + F.col("amount_24h")).cast("double").alias("amount_24h"),
        week.alias("tx_7d"),
        abroad.alias("international_7d"),
        F.try_divide(abroad.cast("double"), week.cast("double")).alias("international_ratio_7d"),
    )


TRANSACTION_VELOCITY_SQL = """
WITH r AS (
  SELECT transaction_id, account_id, "timestamp", is_international,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount
  FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1
), w AS (
  SELECT transaction_id, account_id, "timestamp", count(*) OVER hour AS tx_1h, count(*) OVER day AS tx_24h,
         coalesce(sum(amount) OVER day, 0.0) AS amount_24h, count(*) OVER week AS tx_7d,
         count(*) FILTER (WHERE is_international) OVER week AS international_7d
  FROM r WHERE account_id IS NOT NULL
  WINDOW hour AS (PARTITION BY account_id ORDER BY "timestamp"
                  RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
         day AS (PARTITION BY account_id ORDER BY "timestamp"
                 RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
         week AS (PARTITION BY account_id ORDER BY "timestamp"
                  RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT *, CASE WHEN tx_7d > 0 THEN international_7d / tx_7d END AS international_ratio_7d FROM w
"""
