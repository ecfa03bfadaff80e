"""Comparison of the model's features as trained on with the same features as clients send them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null, safe_ratio
from fraudscope.operators.cumulative import prefix_sums
from fraudscope.operators.features import ACCOUNT_FEATURES_SQL
from fraudscope.operators.requests import first_deliveries, request_features, validate_requests
from fraudscope.schemas import MODEL_FEATURES

# Decimals that clients send.
DECIMALS = 6


def served_features(requests: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Features of the first delivery of every valid request; absent ones are null."""
    checked = validate_requests(first_deliveries(requests)).where("valid")
    return request_features(checked, features).select(*features)


def value_counts(rows: DataFrame, side: str, features=MODEL_FEATURES) -> DataFrame:
    """Rows and sum of each rounded value of each feature (null for none), as columns of ``side``."""
    numbers = rows.select(*[nan_to_null(F.col(f).cast("double")).alias(f) for f in features])
    long = numbers.unpivot([], list(features), "feature", "value")
    return long.groupBy("feature", F.round("value", DECIMALS).alias("value")).agg(
        F.count("*").alias(side), F.sum("value").alias(f"{side}_sum")
    )


def training_serving_skew(training: DataFrame, served: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Value counts, missing shares, means and distance of both sides' distributions, per feature.

    ``distance`` is the greatest difference between the two sides' shares of
    values up to x, over all x (the two-sample Kolmogorov-Smirnov statistic).
    Both sides are read once and reduced to distinct rounded values, over which
    one running sum serves all features.  A figure without rows to compute it
    from is null.
    """
    sides = ("training", "request")
    counts = [value_counts(rows, s, features) for s, rows in zip(sides, (training, served))]
    both = counts[0].unionByName(counts[1], allowMissingColumns=True).groupBy("feature", "value")
    merged = both.agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides], *[F.sum(f"{s}_sum").alias(f"{s}_sum") for s in sides]
    ).checkpoint()
    present = F.col("value").isNotNull()
    totals = merged.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_rows") for s in sides],
        *[F.sum(s).alias(f"{s}_all") for s in sides],
        *[F.sum(f"{s}_sum").alias(f"{s}_total") for s in sides],
    )
    running = prefix_sums(merged.where(present).select("feature", "value", *sides), ["feature"], "value", list(sides), descending=False)
    gap = F.abs(safe_ratio("cum_training", "training_rows") - safe_ratio("cum_request", "request_rows"))
    # The totals hold one row per feature.
    compared = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    return totals.join(compared, "feature", "left").select(
        "feature",
        *[f"{s}_rows" for s in sides],
        *[safe_ratio(F.col(f"{s}_all") - F.col(f"{s}_rows"), f"{s}_all").alias(f"{s}_missing") for s in sides],
        *[safe_ratio(f"{s}_total", f"{s}_rows").alias(f"{s}_mean") for s in sides],
        "distance",
    )


def _number_sql(name: str) -> str:
    kind = f"json_type(payload, '$.{name}')"
    return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '$.{name}') AS DOUBLE) END"


def training_serving_skew_sql(validation_sql: str, features=MODEL_FEATURES) -> str:
    """The same comparison by sorting all values of a feature; ``validation_sql`` finds the valid requests."""

    def side(rows: str, value) -> str:
        each = [f"SELECT '{f}' AS feature, CAST({value(f)} AS DOUBLE) AS v FROM {rows}" for f in features]
        return " UNION ALL ".join(each)

    return f"""
WITH af AS ({ACCOUNT_FEATURES_SQL}),
ok AS (SELECT request_id, received_at FROM ({validation_sql}) WHERE valid),
rq AS (
  SELECT DISTINCT ON (request_id) score_requests.request_id, payload
  FROM score_requests JOIN ok ON ok.request_id = score_requests.request_id AND ok.received_at = score_requests.received_at
),
t AS (SELECT feature, CASE WHEN isnan(v) THEN NULL ELSE v END AS v FROM ({side("af", lambda f: f)})),
r AS ({side("rq", _number_sql)}),
ts AS (SELECT feature, count(v) AS n, 1 - count(v) / count(*) AS missing, avg(v) AS mean FROM t GROUP BY feature),
rs AS (SELECT feature, count(v) AS n, 1 - count(v) / count(*) AS missing, avg(v) AS mean FROM r GROUP BY feature),
u AS (
  SELECT feature, round(v, 6) AS v, 1 AS a, 0 AS b FROM t WHERE v IS NOT NULL
  UNION ALL SELECT feature, round(v, 6), 0, 1 FROM r WHERE v IS NOT NULL
),
k AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b FROM u WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT ts.feature, CAST(ts.n AS BIGINT) AS training_rows, CAST(rs.n AS BIGINT) AS request_rows,
       ts.missing AS training_missing, rs.missing AS request_missing, ts.mean AS training_mean, rs.mean AS request_mean,
       (SELECT max(abs(k.a / ts.n - k.b / rs.n)) FROM k WHERE k.feature = ts.feature) AS distance
FROM ts JOIN rs ON rs.feature = ts.feature
"""
