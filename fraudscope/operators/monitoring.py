"""Data-quality, drift, calibration and alerting monitors.

Every monitor is an aggregate whose output is small (per column, per code,
per bin, per day or per month); the row-level work is map-side partial
aggregation followed by one shuffle of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.columns import nan_to_null, safe_ratio, score_bin, utc_date, utc_month
from fraudscope.functions.parsing import (
    is_missing_text,
    parse_decimal,
    parse_iso_timestamp,
    parse_truncated_int,
    parse_zero_fraction_int,
)
from fraudscope.operators.scores import collapsed_by_score, distinct_scores, ranking_metrics_of
from fraudscope.schemas import (
    BRONZE_ACCOUNT_FIELDS,
    BRONZE_TXN_FIELDS,
    FLAG_THRESHOLD,
    RAW_TXN_SCHEMA,
    REQUIRED_TXN_COLUMNS,
)

SHARE_FLOOR = 1e-6
PSI_ALERT = 0.2
NULL_RATE_ALERT = 0.01


def _unpivot_counts(agg_row: DataFrame, names: list[str], prefix: str) -> DataFrame:
    """Turns one row of ``<prefix><name>`` counts into (column, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), F.col(prefix + n).alias("value")) for n in names])
    return agg_row.select("*", F.inline(pairs))


def null_rates(df: DataFrame, critical=REQUIRED_TXN_COLUMNS, nan_columns=("amount",)) -> DataFrame:
    """Null count and rate of every column (NaN counts as null for ``nan_columns``)."""
    names = df.columns
    nulls = []
    for n in names:
        c = F.col(n)
        missing = c.isNull() | F.isnan(c) if n in nan_columns else c.isNull()
        nulls.append(F.count_if(missing).alias("_n_" + n))
    row = df.agg(F.count(F.lit(1)).alias("rows"), *nulls)
    long = _unpivot_counts(row, names, "_n_")
    return long.select(
        "column",
        "rows",
        F.col("value").alias("nulls"),
        safe_ratio("value", "rows").alias("null_rate"),
        F.col("column").isin(list(critical)).alias("is_critical"),
    )


def _quality_rows(bronze: DataFrame, table: str, fields, parsers: dict) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        raw = F.col(f)
        missing = is_missing_text(raw)
        aggs.append(F.count_if(missing).alias("_m_" + f))
        if f in parsers:
            bad = ~missing & parsers[f](F.when(raw != "", raw)).isNull()
            aggs.append(F.count_if(bad).alias("_u_" + f))
        else:
            aggs.append(F.lit(0).cast("bigint").alias("_u_" + f))
    row = bronze.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(f).alias("column"), F.col("_m_" + f).alias("missing"), F.col("_u_" + f).alias("unparseable"))
            for f in fields
        ]
    )
    return row.select(F.lit(table).alias("table_name"), "rows", F.inline(pairs)).select(
        "table_name",
        "column",
        "rows",
        "missing",
        "unparseable",
        safe_ratio(F.col("missing") + F.col("unparseable"), "rows").alias("bad_share"),
    )


def bronze_quality_report(bronze_txns: DataFrame, bronze_accounts: DataFrame) -> DataFrame:
    """Rows, missing and unparseable values per landed column of both bronze tables."""
    txn = _quality_rows(
        bronze_txns,
        "bronze_txns",
        BRONZE_TXN_FIELDS,
        {"amount": parse_decimal, "timestamp": parse_iso_timestamp, "is_fraud": parse_zero_fraction_int},
    )
    acc = _quality_rows(
        bronze_accounts,
        "bronze_accounts",
        BRONZE_ACCOUNT_FIELDS,
        {"account_age_days": parse_truncated_int, "credit_limit": parse_decimal},
    )
    return txn.unionByName(acc)


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(column, type) rows of a schema, types as lower-case simple names."""
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in schema.fields], "column string, type string"
    )


def schema_drift(spark: SparkSession, current: T.StructType, baseline: T.StructType = RAW_TXN_SCHEMA) -> DataFrame:
    """Added, removed and retyped columns of ``current`` against ``baseline``."""
    old = schema_rows(spark, baseline).withColumnRenamed("type", "old_type")
    new = schema_rows(spark, current).withColumnRenamed("type", "new_type")
    both = old.join(new, on="column", how="full")
    change = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    return both.select("column", change.alias("change"), "old_type", "new_type").where(F.col("change").isNotNull())


def amount_spikes(
    txns: DataFrame,
    z_threshold: float = 3.0,
    min_history: int = 3,
    chunk_seconds: int = 60,
) -> DataFrame:
    """Transactions whose amount is more than ``z_threshold`` deviations above the account's history.

    History of a row is the account's rows strictly before it in
    (timestamp, transaction_id, received_at) order; exact repeated rows count
    once.  Running count, sum and sum of squares, taken around the mean of the
    account's first chunk so that large amounts keep their digits, are computed per time chunk
    (``chunk_seconds``) of the account, prefix-summed over the account's chunk
    table, and completed by a window inside each chunk, so one busy account is
    spread over as many tasks as it has busy minutes instead of one.
    """
    rows = (
        txns.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
        .distinct()
        .withColumn(
            # Never NULL, so the join below infers no extra filter and both uses of the
            # deduplicated rows share one shuffle.
            "_chunk",
            F.coalesce(F.floor(F.unix_micros("timestamp") / F.lit(chunk_seconds * 1_000_000)), F.lit(0)),
        )
    )
    order = [F.col("timestamp"), F.col("transaction_id"), F.col("received_at")]
    x = F.col("amount")
    chunk_totals = rows.groupBy("account_id", "_chunk").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.avg(x).alias("_cmean"),
        F.var_pop(x).alias("_cvar"),
        F.min(x).alias("_cmin"),
        F.max(x).alias("_cmax"),
    )
    before_chunks = Window.partitionBy("account_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    first_chunk = Window.partitionBy("account_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    away = F.col("_cmean") - F.col("_center")
    centred = chunk_totals.withColumn("_center", F.first("_cmean").over(first_chunk)).withColumns(
        {"_cs": F.col("_cn") * away, "_cq": F.col("_cn") * (F.col("_cvar") + away * away)}
    )
    offsets = centred.select(
        "account_id",
        "_chunk",
        "_center",
        F.coalesce(F.sum("_cn").over(before_chunks), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_cs").over(before_chunks), F.lit(0.0)).alias("_os"),
        F.coalesce(F.sum("_cq").over(before_chunks), F.lit(0.0)).alias("_oq"),
        F.min("_cmin").over(before_chunks).alias("_omin"),
        F.max("_cmax").over(before_chunks).alias("_omax"),
    )
    within = Window.partitionBy("account_id", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = x - F.col("_center")
    hist = rows.join(offsets, on=["account_id", "_chunk"]).select(
        "transaction_id",
        "received_at",
        "account_id",
        "timestamp",
        "amount",
        "_center",
        (F.col("_on") + F.count(x).over(within)).alias("history_rows"),
        (F.col("_os") + F.coalesce(F.sum(d).over(within), F.lit(0.0))).alias("_s"),
        (F.col("_oq") + F.coalesce(F.sum(d * d).over(within), F.lit(0.0))).alias("_q"),
        F.least(F.col("_omin"), F.min(x).over(within)).alias("_min"),
        F.greatest(F.col("_omax"), F.max(x).over(within)).alias("_max"),
    )
    n = F.col("history_rows")
    mean = F.col("_center") + F.col("_s") / n
    var = F.greatest((F.col("_q") - F.col("_s") * F.col("_s") / n) / (n - 1), F.lit(0.0))
    # Equal history amounts have deviation exactly 0, whatever the rounding of the sums.
    std = F.when(F.col("_min") == F.col("_max"), F.lit(0.0)).otherwise(F.sqrt(var))
    scored = hist.where(n >= min_history).withColumns({"history_mean": mean, "history_std": std})
    scored = scored.withColumn("z_score", (F.col("amount") - F.col("history_mean")) / F.col("history_std"))
    return scored.where((F.col("history_std") > 0) & (F.col("z_score") > z_threshold)).select(
        "transaction_id",
        "received_at",
        "account_id",
        "timestamp",
        "amount",
        "history_rows",
        "history_mean",
        "history_std",
        "z_score",
    )


def psi_term(b: str, c: str):
    bf = F.greatest(F.col(b), F.lit(SHARE_FLOOR))
    cf = F.greatest(F.col(c), F.lit(SHARE_FLOOR))
    return (cf - bf) * F.log(cf / bf)


def mcc_drift(
    txns: DataFrame,
    baseline=("2024-01-01", "2024-07-01"),
    current=("2024-07-01", "2025-01-01"),
) -> DataFrame:
    """Merchant-code shares of two periods (UTC days, end exclusive) and their PSI terms."""
    day = utc_date("timestamp")
    in_base = (day >= F.lit(baseline[0]).cast("date")) & (day < F.lit(baseline[1]).cast("date"))
    in_cur = (day >= F.lit(current[0]).cast("date")) & (day < F.lit(current[1]).cast("date"))
    # Bounds a day wider than the periods reach the scan whatever the session's time zone.
    first = F.lit(min(baseline[0], current[0])).cast("date")
    end = F.lit(max(baseline[1], current[1])).cast("date")
    in_reach = (F.col("timestamp") >= F.date_sub(first, 1).cast("timestamp")) & (
        F.col("timestamp") < F.date_add(end, 1).cast("timestamp")
    )
    per_code = (
        txns.where(F.col("mcc_code").isNotNull() & in_reach)
        .groupBy("mcc_code")
        .agg(F.count_if(in_base).alias("baseline_rows"), F.count_if(in_cur).alias("current_rows"))
        .where((F.col("baseline_rows") > 0) | (F.col("current_rows") > 0))
    )
    # One row per code: a global window over this small table is cheap.
    everything = Window.partitionBy()
    shares = per_code.withColumns(
        {
            "baseline_share": safe_ratio("baseline_rows", F.sum("baseline_rows").over(everything), 0),
            "current_share": safe_ratio("current_rows", F.sum("current_rows").over(everything), 0),
        }
    )
    return shares.withColumn("psi_term", psi_term("baseline_share", "current_share"))


def score_drift(
    score_log: DataFrame, baseline_month: str = "2024-01-01", bins: int = 10, alert: float = PSI_ALERT
) -> DataFrame:
    """Monthly PSI of the served-score distribution against a baseline month."""
    scores = distinct_scores(score_log).where(F.col("risk_score").isNotNull())
    counts = scores.groupBy(utc_month("scored_at").alias("month"), score_bin("risk_score", bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    base_month = F.lit(baseline_month).cast("date")
    base = counts.where(F.col("month") == base_month).select("bin", F.col("n").alias("b_n"))
    months = counts.where(F.col("month") > base_month).groupBy("month").agg(F.sum("n").alias("rows"))
    grid = months.select("month", "rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    cur = grid.join(counts, on=["month", "bin"], how="left").join(base, on="bin", how="left")
    shares = cur.select(
        "month",
        "rows",
        safe_ratio(F.coalesce("n", F.lit(0)), "rows", 0).alias("c_share"),
        safe_ratio(F.coalesce("b_n", F.lit(0)), F.sum(F.coalesce("b_n", F.lit(0))).over(Window.partitionBy("month")), 0).alias("b_share"),
    )
    psi = shares.groupBy("month", "rows").agg(F.sum(psi_term("b_share", "c_share")).alias("psi"))
    return psi.select("month", "rows", "psi", (F.col("psi") > alert).alias("alert"))


def delayed_label_metrics(labelled: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Per month of scoring: label coverage, ROC-AUC, precision and recall at the flag threshold."""
    by_month = labelled.withColumn("month", utc_month("scored_at"))
    coverage = by_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("scores"),
        F.count("label").alias("labelled"),
        F.count_if((F.col("label") == 1) & (F.col("risk_score") >= threshold)).alias("_tp"),
        F.count_if((F.col("label").isNotNull()) & (F.col("risk_score") >= threshold)).alias("_flagged"),
        F.count_if(F.col("label") == 1).alias("_pos"),
    )
    collapsed = collapsed_by_score(by_month, per_version=True, group="month", with_overall=False)
    auc = ranking_metrics_of(collapsed, group="month").select("month", "roc_auc")
    return coverage.join(auc, on="month", how="left").select(
        "month",
        "scores",
        "labelled",
        safe_ratio("labelled", "scores").alias("coverage"),
        "roc_auc",
        safe_ratio("_tp", "_flagged").alias("precision"),
        safe_ratio("_tp", "_pos").alias("recall"),
    )


def calibration_bins(labelled: DataFrame, bins: int = 10, group: str | None = None) -> DataFrame:
    """Mean score and observed positive rate per equal-width score bin."""
    rows = labelled.where(F.col("label").isNotNull())
    keys = ([group] if group else []) + [score_bin("risk_score", bins).alias("bin")]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("risk_score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"),
    )


def calibration_summary(labelled: DataFrame, bins: int = 10) -> DataFrame:
    """Monthly Brier score and expected calibration error."""
    rows = labelled.where(F.col("label").isNotNull()).withColumn("month", utc_month("scored_at"))
    per_bin = calibration_bins(rows, bins, group="month")
    brier = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.pow(F.col("risk_score") - F.col("label"), 2)).alias("brier")
    )
    gap = per_bin.groupBy("month").agg(
        F.sum(F.col("rows") * F.abs(F.col("mean_score") - F.col("positive_rate"))).alias("_gap")
    )
    return brier.join(gap, on="month").select("month", "rows", "brier", (F.col("_gap") / F.col("rows")).alias("ece"))


def flag_rate_spikes(
    score_log: DataFrame, threshold: float = FLAG_THRESHOLD, lookback_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Daily flag rate against the mean rate of the preceding ``lookback_days`` calendar days."""
    scores = distinct_scores(score_log).where(F.col("risk_score").isNotNull())
    daily = scores.groupBy(utc_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("risk_score") >= threshold).alias("flagged")
    )
    daily = daily.withColumns({"flag_rate": safe_ratio("flagged", "rows"), "_d": F.unix_date("day")})
    # One row per day: ordering this small table in one window is cheap.
    trailing = Window.orderBy("_d").rangeBetween(-lookback_days, -1)
    out = daily.withColumn("trailing_mean", F.avg("flag_rate").over(trailing))
    spike = F.coalesce(F.col("flag_rate") > F.lit(factor) * F.col("trailing_mean"), F.lit(False))
    return out.select("day", "rows", "flagged", "flag_rate", "trailing_mean", spike.alias("spike"))


def amount_percentiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of amount per merchant code (rank error at most n / accuracy)."""
    rows = txns.where(F.col("mcc_code").isNotNull()).withColumn("amount", nan_to_null("amount"))
    rows = rows.where(F.col("amount").isNotNull())
    agg = rows.groupBy("mcc_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy).alias("_p")
    )
    return agg.select(
        "mcc_code", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")
    )


def active_accounts_daily(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog estimate of distinct active accounts per UTC day."""
    return txns.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("account_id", rsd).alias("active_accounts")
    )


def alerts(
    drift: DataFrame,
    nulls: DataFrame,
    mcc: DataFrame,
    score_psi: DataFrame,
    flag_spikes: DataFrame,
    null_rate_limit: float = NULL_RATE_ALERT,
    psi_limit: float = PSI_ALERT,
) -> DataFrame:
    """One alert table from the monitors' outputs: check, subject, value, threshold."""
    cols = ["check", "subject", "value", "threshold"]
    a = drift.select(
        F.lit("schema_drift").alias("check"), F.col("column").alias("subject"),
        F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("threshold"),
    )
    b = nulls.where(F.col("is_critical") & (F.col("null_rate") > null_rate_limit)).select(
        F.lit("null_rate").alias("check"), F.concat(F.lit("txns."), F.col("column")).alias("subject"),
        F.col("null_rate").alias("value"), F.lit(null_rate_limit).alias("threshold"),
    )
    c = (
        mcc.agg(F.sum("psi_term").alias("value"))
        .where(F.col("value") > psi_limit)
        .select(F.lit("mcc_drift").alias("check"), F.lit("txns.mcc_code").alias("subject"), "value",
                F.lit(psi_limit).alias("threshold"))
    )
    d = score_psi.where("alert").select(
        F.lit("score_drift").alias("check"), F.date_format("month", "yyyy-MM").alias("subject"),
        F.col("psi").alias("value"), F.lit(psi_limit).alias("threshold"),
    )
    e = flag_spikes.where("spike").select(
        F.lit("flag_rate_spike").alias("check"), F.date_format("day", "yyyy-MM-dd").alias("subject"),
        F.col("flag_rate").alias("value"), (F.lit(2.0) * F.col("trailing_mean")).alias("threshold"),
    )
    return a.unionByName(b).unionByName(c).unionByName(d).unionByName(e).select(*cols)



# Reference SQL of the monitors, used by the tests.
NULL_RATES_SQL = """
WITH t AS (SELECT * FROM txns), cols AS (
  SELECT 'transaction_id' AS "column", count(*) FILTER (WHERE transaction_id IS NULL) AS nulls FROM t
  UNION ALL SELECT 'account_id', count(*) FILTER (WHERE account_id IS NULL) FROM t
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM t
  UNION ALL SELECT 'mcc_code', count(*) FILTER (WHERE mcc_code IS NULL) FROM t
  UNION ALL SELECT 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM t
  UNION ALL SELECT 'channel', count(*) FILTER (WHERE channel IS NULL) FROM t
  UNION ALL SELECT 'hour_of_day', count(*) FILTER (WHERE hour_of_day IS NULL) FROM t
  UNION ALL SELECT 'day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM t
  UNION ALL SELECT 'is_international', count(*) FILTER (WHERE is_international IS NULL) FROM t
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM t
  UNION ALL SELECT 'received_at', count(*) FILTER (WHERE received_at IS NULL) FROM t
  UNION ALL SELECT 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM t
)
SELECT "column", (SELECT CAST(count(*) AS BIGINT) FROM t) AS rows, CAST(nulls AS BIGINT) AS nulls,
       nulls / (SELECT count(*) FROM t) AS null_rate,
       "column" IN ('transaction_id', 'account_id', 'amount', 'timestamp') AS is_critical
FROM cols
"""

AMOUNT_SPIKES_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM txns WHERE account_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
), h AS (
  SELECT transaction_id, received_at, account_id, "timestamp", amount,
         count(amount) OVER w AS history_rows, avg(amount) OVER w AS history_mean,
         stddev_samp(amount) OVER w AS history_std
  FROM r
  WINDOW w AS (PARTITION BY account_id ORDER BY "timestamp", transaction_id, received_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, (amount - history_mean) / history_std AS z_score FROM h
WHERE history_rows >= 3 AND history_std > 0 AND (amount - history_mean) / history_std > 3
"""

MCC_DRIFT_SQL = """
WITH c AS (
  SELECT mcc_code,
         count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                          AND "timestamp" < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS b,
         count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
                          AND "timestamp" < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS c
  FROM txns WHERE mcc_code IS NOT NULL GROUP BY mcc_code
), s AS (
  SELECT mcc_code, b, c, b / sum(b) OVER () AS bs, c / sum(c) OVER () AS cs FROM c WHERE b > 0 OR c > 0
)
SELECT mcc_code, CAST(b AS BIGINT) AS baseline_rows, CAST(c AS BIGINT) AS current_rows,
       bs AS baseline_share, cs AS current_share,
       (greatest(cs, 0.000001) - greatest(bs, 0.000001)) * ln(greatest(cs, 0.000001) / greatest(bs, 0.000001)) AS psi_term
FROM s
"""

_SCORES_ONCE = """
s AS (
  SELECT DISTINCT ON (score_id) score_id, scored_at, risk_score,
         least(CAST(floor(risk_score * 10) AS INTEGER), 9) AS bin,
         CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
         CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day
  FROM score_log WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
)"""

SCORE_DRIFT_SQL = "WITH" + _SCORES_ONCE + """,
base AS (SELECT bin, count(*) / sum(count(*)) OVER () AS b FROM s WHERE month = DATE '2024-01-01' GROUP BY bin),
months AS (SELECT month, count(*) AS rows FROM s WHERE month > DATE '2024-01-01' GROUP BY month),
grid AS (SELECT month, rows, bin FROM months, range(10) t(bin)),
cur AS (SELECT month, bin, count(*) AS n FROM s GROUP BY month, bin),
j AS (
  SELECT g.month, g.rows, coalesce(cur.n, 0) / g.rows AS c, coalesce(base.b, 0) AS b
  FROM grid g LEFT JOIN cur ON cur.month = g.month AND cur.bin = g.bin LEFT JOIN base ON base.bin = g.bin
)
SELECT month, CAST(rows AS BIGINT) AS rows,
       sum((greatest(c, 0.000001) - greatest(b, 0.000001)) * ln(greatest(c, 0.000001) / greatest(b, 0.000001))) AS psi,
       sum((greatest(c, 0.000001) - greatest(b, 0.000001)) * ln(greatest(c, 0.000001) / greatest(b, 0.000001))) > 0.2 AS alert
FROM j GROUP BY month, rows
"""

FLAG_RATE_SPIKES_SQL = "WITH" + _SCORES_ONCE + """,
d AS (SELECT day, count(*) AS rows, count(*) FILTER (WHERE risk_score >= 0.35) AS flagged FROM s GROUP BY day),
r AS (SELECT *, flagged / rows AS flag_rate FROM d),
t AS (
  SELECT r.*, (SELECT avg(p.flag_rate) FROM r p WHERE p.day >= r.day - 7 AND p.day < r.day) AS trailing_mean FROM r
)
SELECT day, CAST(rows AS BIGINT) AS rows, CAST(flagged AS BIGINT) AS flagged, flag_rate, trailing_mean,
       coalesce(flag_rate > 2 * trailing_mean, false) AS spike
FROM t
"""

_LABELLED = """
ls AS (
  SELECT s.*, CAST(date_trunc('month', s.scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
         least(CAST(floor(s.risk_score * 10) AS INTEGER), 9) AS bin
  FROM (
    SELECT DISTINCT ON (score_id) score_id, account_id, scored_at, model_version, risk_score
    FROM score_log WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
  ) s
), o AS (
  SELECT account_id,
         max(CASE WHEN lower(trim(outcome)) = 'confirmed_fraud' THEN 1 ELSE 0 END) AS conf,
         max(CASE WHEN lower(trim(outcome)) = 'legitimate' THEN 1 ELSE 0 END) AS legit
  FROM fraud_reports GROUP BY account_id
), l AS (
  SELECT ls.*, CASE WHEN o.conf = 1 THEN 1 WHEN o.legit = 1 THEN 0 END AS label
  FROM ls LEFT JOIN o ON o.account_id = ls.account_id
)"""

CALIBRATION_BINS_SQL = "WITH" + _LABELLED + """
SELECT bin, CAST(count(*) AS BIGINT) AS rows, avg(risk_score) AS mean_score, avg(label) AS positive_rate
FROM l WHERE label IS NOT NULL GROUP BY bin
"""

CALIBRATION_SUMMARY_SQL = "WITH" + _LABELLED + """,
b AS (SELECT month, bin, count(*) AS n, avg(risk_score) AS ms, avg(label) AS pr FROM l WHERE label IS NOT NULL GROUP BY month, bin),
m AS (SELECT month, count(*) AS rows, avg((risk_score - label) * (risk_score - label)) AS brier
      FROM l WHERE label IS NOT NULL GROUP BY month)
SELECT m.month, CAST(m.rows AS BIGINT) AS rows, m.brier, sum(b.n * abs(b.ms - b.pr)) / m.rows AS ece
FROM m JOIN b USING (month) GROUP BY m.month, m.rows, m.brier
"""

DELAYED_LABEL_METRICS_SQL = "WITH" + _LABELLED + """,
c AS (
  SELECT month, count(*) AS scores, count(label) AS labelled,
         count(*) FILTER (WHERE label = 1 AND risk_score >= 0.35) AS tp,
         count(*) FILTER (WHERE label IS NOT NULL AND risk_score >= 0.35) AS flagged,
         count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM l GROUP BY month
), r AS (
  SELECT month, label,
         rank() OVER (PARTITION BY month ORDER BY risk_score)
           + (count(*) OVER (PARTITION BY month, risk_score) - 1) / 2.0 AS avg_rank
  FROM l WHERE label IS NOT NULL
), w AS (
  SELECT month, sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum FROM r GROUP BY month
)
SELECT c.month, CAST(scores AS BIGINT) AS scores, CAST(labelled AS BIGINT) AS labelled,
       labelled / scores AS coverage,
       CASE WHEN pos > 0 AND neg > 0 THEN (w.rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS roc_auc,
       CASE WHEN flagged > 0 THEN tp / flagged END AS precision,
       CASE WHEN pos > 0 THEN tp / pos END AS recall
FROM c LEFT JOIN w USING (month)
"""
