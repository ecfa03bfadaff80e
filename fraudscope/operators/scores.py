"""Metrics of served risk scores against delayed fraud outcomes.

Scores are first collapsed to one row per (model_version, distinct score)
with positive and negative counts, so ties are handled together and the
cumulative step works on distinct scores, not rows.  Running counts come from
``prefix_sums``, which never orders a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.columns import nan_to_null, risk_flag, risk_level, safe_ratio
from fraudscope.operators.cumulative import prefix_sums
from fraudscope.schemas import FLAG_THRESHOLD

ALL_VERSIONS = "all"


def distinct_scores(score_log: DataFrame) -> DataFrame:
    """One row per score_id (copies share an id) with NaN scores read as NULL."""
    return score_log.dropDuplicates(["score_id"]).withColumn("risk_score", nan_to_null("risk_score"))


def reported_outcome() -> Column:
    """Over a group of reports: 1 if any confirms fraud, else 0 if any finds it legitimate, else NULL."""
    outcome = F.lower(F.regexp_replace("outcome", r"^\s+|\s+$", ""))
    return (
        F.when(F.max((outcome == "confirmed_fraud").cast("int")) == 1, F.lit(1))
        .when(F.max((outcome == "legitimate").cast("int")) == 1, F.lit(0))
    )


def account_outcomes(fraud_reports: DataFrame) -> DataFrame:
    """The reported outcome of each account as ``label``."""
    return fraud_reports.groupBy("account_id").agg(reported_outcome().alias("label"))


def labelled_scores(score_log: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Every served score with a score, and its account's delayed outcome (or NULL)."""
    scores = distinct_scores(score_log).where(F.col("risk_score").isNotNull())
    labels = account_outcomes(fraud_reports).where(F.col("label").isNotNull())
    return scores.join(labels, on="account_id", how="left").select(
        "score_id", "account_id", "scored_at", "model_version", "risk_score", F.col("label").cast("int")
    )


def collapsed_by_score(
    labelled: DataFrame, per_version: bool = True, group: str = "model_version", with_overall: bool = True
) -> DataFrame:
    """Positive and negative counts per (group, score) over labelled rows.

    With ``per_version`` the groups are kept, plus an extra group 'all'
    summing them when ``with_overall``; without it only the 'all' rows are
    returned.
    """
    rows = labelled.where(F.col("label").isNotNull())
    counts = [
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    ]
    by_group = rows.groupBy(group, "risk_score").agg(*counts)
    if per_version and not with_overall:
        return by_group
    overall = by_group.groupBy("risk_score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    overall = overall.select(F.lit(ALL_VERSIONS).alias(group), "risk_score", "pos", "neg")
    return by_group.unionByName(overall) if per_version else overall


def cumulative_counts(collapsed: DataFrame, group: str = "model_version") -> DataFrame:
    """Adds cum_pos and cum_neg: rows of the group with a score at or above this one."""
    return prefix_sums(collapsed, [group], "risk_score", ["pos", "neg"], descending=True)


def ranking_metrics_of(collapsed: DataFrame, group: str = "model_version") -> DataFrame:
    """ROC-AUC and average precision per group from (group, score, pos, neg) rows.

    AUC = sum over distinct scores s of pos(s) * (negatives below s + neg(s)/2) / (P * N);
    AP  = sum over distinct scores s of pos(s)/P * precision at threshold s.
    """
    cum = cumulative_counts(collapsed, group)
    # With P = sum(pos) and N = sum(neg), negatives below s are N - cum_neg(s), so
    # AUC * P * N = P * N - sum(pos * cum_neg) + sum(pos * neg) / 2: one aggregate, no join.
    agg = cum.groupBy(group).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * F.col("cum_neg")).alias("_pos_cum_neg"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_pos_neg"),
        F.sum(F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_ap"),
    )
    p, n = F.col("positives"), F.col("negatives")
    both = (p > 0) & (n > 0)
    pn = p.cast("double") * n.cast("double")
    auc = (pn - F.col("_pos_cum_neg") + F.col("_pos_neg") * 0.5) / pn
    return agg.select(
        group,
        (p + n).alias("rows"),
        "positives",
        "negatives",
        F.when(both, auc).alias("roc_auc"),
        F.when(p > 0, F.col("_ap") / p).alias("average_precision"),
    )


def ranking_metrics(labelled: DataFrame, per_version: bool = True) -> DataFrame:
    """ROC-AUC and average precision per model_version and over all versions ('all')."""
    return ranking_metrics_of(collapsed_by_score(labelled, per_version))


def roc_auc(labelled: DataFrame) -> DataFrame:
    """Exact ROC-AUC per model version and over all versions."""
    return ranking_metrics(labelled).select("model_version", "rows", "positives", "negatives", "roc_auc")


def average_precision(labelled: DataFrame) -> DataFrame:
    """Non-interpolated average precision per model version and over all versions."""
    return ranking_metrics(labelled).select("model_version", "rows", "positives", "average_precision")


def threshold_curve(labelled: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and FPR at every distinct score, all versions together."""
    cum = cumulative_counts(collapsed_by_score(labelled, per_version=False))
    totals = cum.groupBy("model_version").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = cum.join(totals, on="model_version")
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    return cum.select(
        F.col("risk_score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        safe_ratio(tp, tp + fp, 0).alias("precision"),
        safe_ratio(tp, tp + fn, 0).alias("recall"),
        safe_ratio(fp, fp + tn, 0).alias("fpr"),
    )


def confusion_matrix(labelled: DataFrame, threshold: float = FLAG_THRESHOLD, per_version: bool = True) -> DataFrame:
    """TN, FP, FN, TP at the threshold per model_version plus 'all'."""
    rows = labelled.where(F.col("label").isNotNull()).withColumn("_flag", F.col("risk_score") >= threshold)
    counts = [
        F.count_if((F.col("label") == 0) & ~F.col("_flag")).alias("true_negatives"),
        F.count_if((F.col("label") == 0) & F.col("_flag")).alias("false_positives"),
        F.count_if((F.col("label") == 1) & ~F.col("_flag")).alias("false_negatives"),
        F.count_if((F.col("label") == 1) & F.col("_flag")).alias("true_positives"),
    ]
    overall = rows.agg(*counts).select(F.lit(ALL_VERSIONS).alias("model_version"), "*")
    if not per_version:
        return overall
    return rows.groupBy("model_version").agg(*counts).unionByName(overall)


def classification_report(labelled: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted averages."""
    cm = confusion_matrix(labelled, threshold, per_version=False)
    tn, fp, fn, tp = (F.col(c) for c in ("true_negatives", "false_positives", "false_negatives", "true_positives"))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    p0, r0 = safe_ratio(tn, tn + fn, 0), safe_ratio(tn, tn + fp, 0)
    p1, r1 = safe_ratio(tp, tp + fp, 0), safe_ratio(tp, tp + fn, 0)
    s0, s1 = tn + fp, tp + fn
    base = cm.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"), s0.alias("s0"), s1.alias("s1"),
        safe_ratio(tn + tp, tn + fp + fn + tp, 0).alias("acc"),
    ).withColumns({"f0": f1(F.col("p0"), F.col("r0")), "f1": f1(F.col("p1"), F.col("r1"))})
    n = F.col("s0") + F.col("s1")

    def weighted(a, b):
        return safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n, 0)

    def entry(name, p, r, f, support):
        return F.struct(
            F.lit(name).alias("entry"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None)
    entries = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        entry("accuracy", none, none, F.col("acc"), n),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
              (F.col("f0") + F.col("f1")) / 2, n),
        entry("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), n),
    )
    return base.select(F.inline(entries)).select(
        "entry", "precision", "recall", "f1", F.col("support").cast("bigint")
    )


def evaluation_record(labelled: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """The seven-field record over all versions: ROC-AUC, PR-AUC, threshold, confusion counts."""
    ranking = ranking_metrics(labelled, per_version=False)
    cm = confusion_matrix(labelled, threshold, per_version=False)
    return ranking.join(cm, on="model_version", how="full").select(
        "roc_auc",
        F.col("average_precision").alias("pr_auc"),
        F.lit(float(threshold)).alias("threshold"),
        F.coalesce("true_negatives", F.lit(0)).alias("true_negatives"),
        F.coalesce("false_positives", F.lit(0)).alias("false_positives"),
        F.coalesce("false_negatives", F.lit(0)).alias("false_negatives"),
        F.coalesce("true_positives", F.lit(0)).alias("true_positives"),
    )


def risk_flags(score_log: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Flag and LOW/MEDIUM/HIGH band of every served score."""
    scores = distinct_scores(score_log)
    return scores.select(
        "score_id",
        "account_id",
        "scored_at",
        "risk_score",
        risk_flag("risk_score", threshold).alias("risk_flag"),
        risk_level("risk_score", threshold).alias("risk_level"),
    )


def score_deciles(score_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles per model version (rank error at most n / accuracy)."""
    qs = [i / 10 for i in range(1, 10)]
    scores = distinct_scores(score_log).where(F.col("risk_score").isNotNull())
    per_version = scores.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("risk_score", qs, accuracy).alias("_qs")
    )
    return per_version.select(
        "model_version", "n", F.posexplode("_qs").alias("_i", "score")
    ).select(
        "model_version", F.round((F.col("_i") + 1) / 10, 1).alias("q"), "n", "score"
    )


def review_queue(score_log: DataFrame, current_accounts: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Accounts whose latest served score is flagged, with current attributes."""
    scores = score_log.withColumn("risk_score", nan_to_null("risk_score")).where(F.col("risk_score").isNotNull())
    latest = scores.groupBy("account_id").agg(
        F.max_by(
            F.struct("scored_at", "model_version", "risk_score"), F.struct("scored_at", "score_id")
        ).alias("_s")
    ).select("account_id", "_s.*")
    flagged = latest.where(F.col("risk_score") >= threshold)
    attrs = current_accounts.select("account_id", "customer_segment", "credit_limit", "kyc_verified")
    return flagged.join(attrs, on="account_id", how="left").select(
        "account_id",
        "scored_at",
        "model_version",
        "risk_score",
        risk_level("risk_score", threshold).alias("risk_level"),
        "customer_segment",
        "credit_limit",
        "kyc_verified",
    )


# Reference SQL of the score metrics, used by the tests.
LABELLED_SCORES_SQL = """
WITH s AS (
  SELECT DISTINCT ON (score_id) score_id, account_id, scored_at, model_version, risk_score
  FROM score_log WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
), o AS (
  SELECT account_id,
         max(CASE WHEN lower(trim(outcome)) = 'confirmed_fraud' THEN 1 ELSE 0 END) AS conf,
         max(CASE WHEN lower(trim(outcome)) = 'legitimate' THEN 1 ELSE 0 END) AS legit
  FROM fraud_reports GROUP BY account_id
)
SELECT s.score_id, s.account_id, s.scored_at, s.model_version, s.risk_score,
       CASE WHEN o.conf = 1 THEN 1 WHEN o.legit = 1 THEN 0 END AS label
FROM s LEFT JOIN o ON o.account_id = s.account_id
"""

_LABELLED_ROWS = "WITH ls AS (" + LABELLED_SCORES_SQL + "), l AS (SELECT * FROM ls WHERE label IS NOT NULL), " + """
v AS (SELECT model_version, risk_score, label FROM l UNION ALL SELECT 'all', risk_score, label FROM l)
"""

ROC_AUC_SQL = _LABELLED_ROWS + """
, r AS (
  -- Mann-Whitney: average rank of each score among its version's rows (ties share the mean rank).
  SELECT model_version, label,
         rank() OVER (PARTITION BY model_version ORDER BY risk_score)
           + (count(*) OVER (PARTITION BY model_version, risk_score) - 1) / 2.0 AS avg_rank
  FROM v
), c AS (
  SELECT model_version, CAST(count(*) AS BIGINT) AS rows, CAST(sum(label) AS BIGINT) AS positives,
         CAST(count(*) - sum(label) AS BIGINT) AS negatives,
         sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM r GROUP BY model_version
)
SELECT model_version, rows, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS roc_auc
FROM c
"""

AVERAGE_PRECISION_SQL = _LABELLED_ROWS + """
, d AS (
  SELECT model_version, risk_score, sum(label) AS pos, count(*) - sum(label) AS neg
  FROM v GROUP BY model_version, risk_score
), c AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY risk_score DESC) AS cp,
            sum(neg) OVER (PARTITION BY model_version ORDER BY risk_score DESC) AS cn,
            sum(pos) OVER (PARTITION BY model_version) AS P,
            sum(pos + neg) OVER (PARTITION BY model_version) AS n
  FROM d
)
SELECT model_version, CAST(max(n) AS BIGINT) AS rows, CAST(max(P) AS BIGINT) AS positives,
       CASE WHEN max(P) > 0 THEN sum(pos / P * cp / (cp + cn)) END AS average_precision
FROM c GROUP BY model_version
"""

THRESHOLD_CURVE_SQL = _LABELLED_ROWS + """
, d AS (SELECT risk_score, sum(label) AS pos, count(*) - sum(label) AS neg FROM l GROUP BY risk_score),
c AS (
  SELECT risk_score, sum(pos) OVER (ORDER BY risk_score DESC) AS tp, sum(neg) OVER (ORDER BY risk_score DESC) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM d
)
SELECT risk_score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(P - tp AS BIGINT) AS fn, CAST(N - fp AS BIGINT) AS tn,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN P = 0 THEN 0 ELSE tp / P END AS recall,
       CASE WHEN N = 0 THEN 0 ELSE fp / N END AS fpr
FROM c
"""

CONFUSION_MATRIX_SQL = _LABELLED_ROWS + """
SELECT model_version,
       CAST(count(*) FILTER (WHERE label = 0 AND risk_score < 0.35) AS BIGINT) AS true_negatives,
       CAST(count(*) FILTER (WHERE label = 0 AND risk_score >= 0.35) AS BIGINT) AS false_positives,
       CAST(count(*) FILTER (WHERE label = 1 AND risk_score < 0.35) AS BIGINT) AS false_negatives,
       CAST(count(*) FILTER (WHERE label = 1 AND risk_score >= 0.35) AS BIGINT) AS true_positives
FROM v GROUP BY model_version
"""

RISK_FLAGS_SQL = """
SELECT DISTINCT ON (score_id) score_id, account_id, scored_at,
       CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score,
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN NULL WHEN risk_score >= 0.35 THEN 1 ELSE 0 END AS risk_flag,
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN NULL WHEN risk_score < 0.35 THEN 'LOW'
            WHEN risk_score < 0.70 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
FROM score_log
"""

REVIEW_QUEUE_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM score_log WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)) WHERE rn = 1
), a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn FROM accounts) WHERE rn = 1
)
SELECT s.account_id, s.scored_at, s.model_version, s.risk_score,
       CASE WHEN s.risk_score < 0.70 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level,
       a.customer_segment, a.credit_limit, a.kyc_verified
FROM s LEFT JOIN a ON a.account_id = s.account_id
WHERE s.risk_score >= 0.35
"""

CLASSIFICATION_REPORT_SQL = _LABELLED_ROWS + """
, c AS (
  SELECT count(*) FILTER (WHERE label = 0 AND risk_score < 0.35) AS tn,
         count(*) FILTER (WHERE label = 0 AND risk_score >= 0.35) AS fp,
         count(*) FILTER (WHERE label = 1 AND risk_score < 0.35) AS fn,
         count(*) FILTER (WHERE label = 1 AND risk_score >= 0.35) AS tp
  FROM l
), r AS (
  SELECT *,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
         tn + fp AS s0, tp + fn AS s1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            s0 + s1 AS n
  FROM r
)
SELECT '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tn + tp) / n END, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, CAST(n AS BIGINT) FROM f
"""


def fraud_report_summary(fraud_reports: DataFrame) -> DataFrame:
    """Investigated cases per UTC month of reporting: outcomes, confirmation rate, amounts claimed.

    Outcomes are compared trimmed and lower-cased; repeated report rows count once.
    """
    from fraudscope.functions.columns import utc_month

    reports = fraud_reports.dropDuplicates(["report_id"]).withColumn(
        "_outcome", F.lower(F.regexp_replace("outcome", r"^\s+|\s+$", ""))
    )
    agg = reports.groupBy(utc_month("reported_at").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_if(F.col("_outcome") == "confirmed_fraud").alias("confirmed"),
        F.count_if(F.col("_outcome") == "legitimate").alias("legitimate"),
        F.count_if(F.col("_outcome") == "disputed").alias("disputed"),
        F.count_if(F.col("_outcome").isNull()).alias("no_outcome"),
        F.coalesce(F.sum(F.when(F.col("_outcome") == "confirmed_fraud", F.col("amount_claimed"))), F.lit(0.0)).alias(
            "confirmed_amount"
        ),
    )
    decided = F.col("confirmed") + F.col("legitimate")
    return agg.withColumn("confirmation_rate", safe_ratio("confirmed", decided))


FRAUD_REPORT_SUMMARY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (report_id) *, lower(trim(outcome, ' \t\n\r')) AS o FROM fraud_reports
)
SELECT CAST(date_trunc('month', reported_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS reports, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE o = 'confirmed_fraud') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE o = 'legitimate') AS BIGINT) AS legitimate,
       CAST(count(*) FILTER (WHERE o = 'disputed') AS BIGINT) AS disputed,
       CAST(count(*) FILTER (WHERE o IS NULL) AS BIGINT) AS no_outcome,
       coalesce(sum(amount_claimed) FILTER (WHERE o = 'confirmed_fraud'), 0.0) AS confirmed_amount,
       CASE WHEN count(*) FILTER (WHERE o IN ('confirmed_fraud', 'legitimate')) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE o = 'confirmed_fraud'))
                 / (count(*) FILTER (WHERE o IN ('confirmed_fraud', 'legitimate'))) END AS confirmation_rate
FROM r GROUP BY 1
"""


def model_comparison(labelled: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Champion and challenger side by side: per UTC month and model version, served scores,
    mean score, flag rate, labelled rows and ROC-AUC over the labelled rows.

    Both versions score live traffic (one as shadow), so their monthly figures
    over the same accounts show whether the newer model ranks fraud better.
    """
    from fraudscope.functions.columns import utc_month

    rows = labelled.withColumn("month", utc_month("scored_at")).withColumn(
        "_g", F.concat_ws("|", F.col("month").cast("string"), F.col("model_version"))
    )
    summary = rows.groupBy("_g", "month", "model_version").agg(
        F.count(F.lit(1)).alias("scores"),
        F.avg("risk_score").alias("mean_score"),
        F.avg((F.col("risk_score") >= threshold).cast("double")).alias("flag_rate"),
        F.count("label").alias("labelled"),
    )
    collapsed = collapsed_by_score(rows, per_version=True, group="_g", with_overall=False)
    auc = ranking_metrics_of(collapsed, group="_g").select("_g", "roc_auc")
    return summary.join(auc, on="_g", how="left").select(
        "month", "model_version", "scores", "mean_score", "flag_rate", "labelled", "roc_auc"
    )


MODEL_COMPARISON_SQL = "WITH ls AS (" + LABELLED_SCORES_SQL + """), m AS (
  SELECT *, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month FROM ls
), s AS (
  SELECT month, model_version, CAST(count(*) AS BIGINT) AS scores, avg(risk_score) AS mean_score,
         avg(CASE WHEN risk_score >= 0.35 THEN 1.0 ELSE 0.0 END) AS flag_rate,
         CAST(count(label) AS BIGINT) AS labelled,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM m GROUP BY month, model_version
), r AS (
  SELECT month, model_version, label,
         rank() OVER (PARTITION BY month, model_version ORDER BY risk_score)
           + (count(*) OVER (PARTITION BY month, model_version, risk_score) - 1) / 2.0 AS avg_rank
  FROM m WHERE label IS NOT NULL
), w AS (
  SELECT month, model_version, sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM r GROUP BY month, model_version
)
SELECT s.month, s.model_version, scores, mean_score, flag_rate, labelled,
       CASE WHEN pos > 0 AND neg > 0 THEN (w.rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS roc_auc
FROM s LEFT JOIN w USING (month, model_version)
"""
