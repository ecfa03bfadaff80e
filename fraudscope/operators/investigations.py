"""Investigated fraud against served scores, and the case files that investigations start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import MICROS_PER_HOUR, nan_to_null, risk_level
from fraudscope.functions.parsing import strip_space
from fraudscope.schemas import FLAG_THRESHOLD


def investigated(fraud_reports: DataFrame, outcome: str) -> DataFrame:
    """Reports with an outcome, whatever its case and outer white space; each report once."""
    found = fraud_reports.where(F.lower(strip_space("outcome")) == outcome)
    return found.select("report_id", "account_id", "reported_at", "amount_claimed").dropDuplicates(["report_id"])


def detection_lead_time(score_log: DataFrame, fraud_reports: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Per account with confirmed fraud, whether and how long before the confirmation a score had flagged it.

    ``result`` is "caught", "missed" (scored but never flagged) or "unscored".
    Scores from the confirmation on play no part; repeated scores and reports
    count once.
    """
    confirmed = investigated(fraud_reports, "confirmed_fraud").groupBy("account_id").agg(
        F.min("reported_at").alias("confirmed_at"),
        F.coalesce(F.sum(nan_to_null("amount_claimed")), F.lit(0.0)).alias("confirmed_amount"),
    )
    score = nan_to_null("risk_score")
    scores = score_log.where(score.isNotNull()).select("score_id", "account_id", "scored_at", "risk_score")
    earlier = scores.join(confirmed.select("account_id", "confirmed_at"), "account_id").where("scored_at < confirmed_at")
    seen = earlier.groupBy("account_id").agg(
        F.count_distinct("score_id").alias("scores_before"),
        F.min(F.when(F.col("risk_score") >= threshold, F.col("scored_at"))).alias("first_flagged_at"),
    )
    lead = (F.unix_micros("confirmed_at") - F.unix_micros("first_flagged_at")) / F.lit(float(MICROS_PER_HOUR))
    result = F.when(F.col("first_flagged_at").isNotNull(), "caught").when(F.col("scores_before") > 0, "missed").otherwise("unscored")
    return confirmed.join(seen, "account_id", "left").select(
        "account_id", "confirmed_at", "confirmed_amount", F.coalesce("scores_before", F.lit(0)).alias("scores_before"),
        "first_flagged_at", lead.alias("lead_hours"), result.alias("result"),
    )


def reasons_of(contributions: DataFrame) -> DataFrame:
    """Per account, the features that raise its score, greatest contribution first, ties by name."""
    raising = F.collect_list(F.when(F.col("contribution") > 0, F.struct((-F.col("contribution")).alias("c"), "feature")))
    return contributions.groupBy("account_id").agg(F.transform(F.array_sort(raising), lambda r: r["feature"]).alias("reasons"))


def case_files(
    flagged: DataFrame, reasons: DataFrame, spikes: DataFrame, fraud_reports: DataFrame, current_accounts: DataFrame
) -> DataFrame:
    """One row per flagged account with everything an analyst looks up first.

    ``flagged`` has ``account_id`` and ``risk_score``; ``current_accounts`` one row
    per account.  Linked accounts are the customer's others; they are counted per
    customer, never paired.
    """
    confirmed = investigated(fraud_reports, "confirmed_fraud").groupBy("account_id").agg(F.count("*").alias("confirmed_reports"))
    cleared = investigated(fraud_reports, "legitimate").groupBy("account_id").agg(F.count("*").alias("cleared_reports"))
    owners = current_accounts.select("account_id", "customer_id")
    customers = (
        owners.where(F.col("customer_id").isNotNull()).join(confirmed, "account_id", "left")
        .groupBy("customer_id").agg(F.count("*").alias("_accounts"), F.count("confirmed_reports").alias("_confirmed"))
    )
    rows = flagged.select("account_id", "risk_score").join(owners, "account_id", "left")
    for more in (reasons, spikes.groupBy("account_id").agg(F.count("*").alias("spikes")), confirmed, cleared):
        rows = rows.join(more, "account_id", "left")
    rows = rows.join(customers, "customer_id", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0))

    own = F.col("confirmed_reports").isNotNull().cast("long")
    return rows.select(
        "account_id", "customer_id", "risk_score", risk_level("risk_score").alias("risk_level"),
        F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
        *[count(c).alias(c) for c in ("spikes", "confirmed_reports", "cleared_reports")],
        F.coalesce(F.col("_accounts") - 1, F.lit(0)).alias("linked_accounts"),
        F.coalesce(F.col("_confirmed") - own, F.lit(0)).alias("linked_confirmed"),
    )


DETECTION_LEAD_TIME_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (report_id) * FROM fraud_reports
  WHERE lower(regexp_replace(outcome, '^\s+|\s+$', '', 'g')) = 'confirmed_fraud'
), c AS (
  SELECT account_id, min(reported_at) AS confirmed_at,
         coalesce(sum(amount_claimed) FILTER (WHERE NOT isnan(amount_claimed)), 0.0) AS confirmed_amount
  FROM r GROUP BY account_id
), s AS (
  SELECT DISTINCT ON (score_id) * FROM score_log WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
), b AS (
  SELECT c.*, CAST(count(score_id) AS BIGINT) AS scores_before,
         min(scored_at) FILTER (WHERE risk_score >= 0.35) AS first_flagged_at
  FROM c LEFT JOIN s ON s.account_id = c.account_id AND scored_at < confirmed_at GROUP BY ALL
)
SELECT *, (epoch_us(confirmed_at) - epoch_us(first_flagged_at)) / 3600000000.0 AS lead_hours,
       CASE WHEN first_flagged_at IS NOT NULL THEN 'caught' WHEN scores_before > 0 THEN 'missed' ELSE 'unscored' END AS result
FROM b
"""
