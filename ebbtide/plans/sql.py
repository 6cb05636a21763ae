"""DuckDB reference queries for the outputs of jobs that do not fit a model."""

from ebbtide.cohorts.sql import AUDIENCE_CTE, LAST_COMPLETE_MONTH_CTE
from ebbtide.evaluation.sql import auc_ks_sql
from ebbtide.features import sql as features
from ebbtide.monitoring.sql import BUCKETED
from ebbtide.preparation import sql as prepared
from ebbtide.settings import NUMERIC_FEATURES
from ebbtide.sources.sql import (
    LABELLED_SCORES_CTE,
    SCORES_CTE,
    unpivot_features,
    nan_to_null,
)

_PREPARED_TABLE_SQL = {
    "pre_order_items": prepared.PRE_ORDER_ITEMS,
    "pre_orders": prepared.PRE_ORDERS,
    "pre_payments": prepared.PRE_PAYMENTS,
    "pre_reviews": prepared.PRE_REVIEWS,
    "pre_customers": prepared.PRE_CUSTOMERS,
    "customer_seller_distance": prepared.PRE_CUSTOMERS,
    "pre_sellers": "SELECT DISTINCT *, NULL AS order_id, 0 AS cohort_info FROM sellers",
}

PREPROCESS_MARKETPLACE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, coalesce(cohort_info, 0) AS cohort_info, count(*) AS n_rows,
        count(DISTINCT seller_id) AS n_sellers, count(DISTINCT order_id) AS n_orders
    FROM ({query}) GROUP BY 2"""
    for name, query in _PREPARED_TABLE_SQL.items()
)

BUILD_AUDIENCE = f"""
WITH {AUDIENCE_CTE}, {LAST_COMPLETE_MONTH_CTE}
SELECT seller_id, cohort, cohort <= 201803 AS in_modeling, cohort >= 201801 AS in_scoring
FROM audience WHERE starts <= (SELECT last_month FROM complete) + INTERVAL 1 MONTH"""

BUILD_CHURN_SPINE = f"""
WITH {AUDIENCE_CTE}, {LAST_COMPLETE_MONTH_CTE}
SELECT seller_id, cohort, target_churn
FROM spine WHERE starts <= (SELECT last_month FROM complete) - INTERVAL 5 MONTH"""


def _model_inputs_sql(prefix: str, query: str, per_window: bool = True) -> str:
    """Build a subquery selecting one source's production features from per-window or wide rows."""

    def build_feature_expr(name: str) -> str:
        feature, window = name.removeprefix(prefix).rsplit("_m", 1)
        if per_window:
            return f"max({feature}) FILTER (window_months = {window}) AS {name}"
        return f"max({feature}_m{window}) AS {name}"

    columns = ", ".join(
        build_feature_expr(name) for name in NUMERIC_FEATURES if name.startswith(prefix)
    )
    return f"(SELECT seller_id, cohort, {columns} FROM ({query}) GROUP BY seller_id, cohort)"


# The only distance feature in production is omitted because SQL has no geodesic function.
MODEL_INPUTS_WITHOUT_DISTANCE = f"""
SELECT * FROM {_model_inputs_sql("ord_", features.FEATURES_ORDERS)}
JOIN {_model_inputs_sql("itm_", features.FEATURES_ITEMS)} USING (seller_id, cohort)
JOIN {_model_inputs_sql("rev_", features.FEATURES_REVIEWS, per_window=False)} USING (seller_id, cohort)
JOIN {_model_inputs_sql("pay_", features.FEATURES_PAYMENTS)} USING (seller_id, cohort)
LEFT JOIN (SELECT DISTINCT seller_id, seller_state AS sel_seller_state FROM sellers)
    USING (seller_id)"""

TRAIN_OOT_SPLIT = f"""
WITH {LABELLED_SCORES_CTE}
(SELECT seller_id, cohort, split_name, target_churn, count(*) OVER copies AS n_copies
FROM labelled WHERE split_name = 'train'
WINDOW copies AS (PARTITION BY {", ".join(map(nan_to_null, NUMERIC_FEATURES))}, sel_seller_state)
QUALIFY row_number() OVER (copies ORDER BY cohort, seller_id) = 1)
UNION ALL
SELECT seller_id, cohort, split_name, target_churn, 1 FROM labelled WHERE split_name = 'oot'"""

UPDATE_HISTORIES = f"""
WITH {LABELLED_SCORES_CTE}
SELECT seller_id, cohort, scores.run_date AS scored_on, proba, score, rating,
    first_labels.run_date AS labelled_on, target_churn
FROM scores FULL JOIN first_labels USING (seller_id, cohort)"""

MONITOR_PERFORMANCE = f"""
WITH {LABELLED_SCORES_CTE}, {BUCKETED}
SELECT grain, bucket, n, churn_rate, auc, ks FROM ({auc_ks_sql("bucketed", "grain, bucket")})"""

MONITOR_PREDICTIONS = f"""
WITH {SCORES_CTE}
SELECT cohort, feature, count(*) AS n, avg((value IS NULL)::INTEGER) AS missing_rate,
    avg(value) AS mean, min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS std,
    {", ".join(f"quantile_cont(value, {p / 100}) AS p{p}" for p in (1, 5, 25, 50, 75, 90, 95, 99))}
FROM ({unpivot_features("scores", "cohort")}) GROUP BY cohort, feature"""

# Jensen-Shannon distance, aggregated over one row per category with proportions p and q.
_JENSEN_SHANNON = """sqrt(abs(sum(
    p * coalesce(ln(nullif(p, 0) / ((p + q) / 2)), 0)
    + q * coalesce(ln(nullif(q, 0) / ((p + q) / 2)), 0)
) / 2))"""

_SIDE_PROFILE = """
    avg((value IS NULL)::INTEGER) FILTER (earlier) AS ref_missing,
    avg((value IS NULL)::INTEGER) FILTER (NOT earlier) AS cur_missing,
    count(DISTINCT value) FILTER (earlier) AS ref_distinct,
    count(DISTINCT value) FILTER (NOT earlier) AS cur_distinct"""

_SIDE_SHARES = """
    count(*) FILTER (earlier)
        / nullif(sum(count(*) FILTER (earlier)) OVER (PARTITION BY feature), 0) AS p,
    count(*) FILTER (NOT earlier)
        / nullif(sum(count(*) FILTER (NOT earlier)) OVER (PARTITION BY feature), 0) AS q"""

REPORT_SCORING_DRIFT = f"""
WITH {SCORES_CTE},
numbers AS (
    {unpivot_features("scores", "cohort <= 201803 AS earlier", (*NUMERIC_FEATURES, "score"))}),
texts AS (
    SELECT cohort <= 201803 AS earlier, unnest(['sel_seller_state', 'rating']) AS feature,
        unnest([sel_seller_state, rating]) AS value FROM scores),
areas AS (
    SELECT feature, sum(area) AS distance FROM (
        SELECT feature,
            abs(sum(p - q) OVER rising) * (lead(value, 1, value) OVER rising - value) AS area
        FROM (SELECT feature, value, {_SIDE_SHARES} FROM numbers
            WHERE value IS NOT NULL GROUP BY 1, 2)
        WINDOW rising AS (PARTITION BY feature ORDER BY value))
    GROUP BY feature),
divergences AS (
    SELECT feature, {_JENSEN_SHANNON} AS distance
    FROM (SELECT feature, {_SIDE_SHARES} FROM texts WHERE value IS NOT NULL GROUP BY feature, value)
    GROUP BY feature)
SELECT *, drift_score >= 0.1 AS drifted FROM (
    SELECT feature AS column_name, {_SIDE_PROFILE},
        avg(value) FILTER (earlier) AS ref_mean, avg(value) FILTER (NOT earlier) AS cur_mean,
        median(value) FILTER (earlier) AS ref_median,
        median(value) FILTER (NOT earlier) AS cur_median,
        max(distance) / greatest(0.001, stddev_pop(value) FILTER (earlier)) AS drift_score
    FROM numbers LEFT JOIN areas USING (feature) GROUP BY feature
    UNION ALL
    SELECT feature, {_SIDE_PROFILE}, NULL, NULL, NULL, NULL, max(distance)
    FROM texts LEFT JOIN divergences USING (feature) GROUP BY feature)"""

REPORT_TARGET_QUALITY = f"""
WITH {LABELLED_SCORES_CTE},
sides AS (
    SELECT *, CASE WHEN cohort <= 201802 THEN 'reference' ELSE 'current' END AS side,
        least(greatest(proba, 2 ** -52), 1 - 2 ** -52) AS clipped
    FROM labelled),
counted AS (
    SELECT side, count(*) FILTER (proba >= 0.5 AND target_churn = 1) AS tp,
        count(*) FILTER (proba >= 0.5 AND target_churn = 0) AS fp,
        count(*) FILTER (proba < 0.5 AND target_churn = 0) AS tn,
        count(*) FILTER (proba < 0.5 AND target_churn = 1) AS fn,
        avg(ppv) FILTER (target_churn = 1) AS average_precision,
        avg((proba - target_churn) ** 2) AS brier,
        -avg(ln(CASE target_churn WHEN 1 THEN clipped ELSE 1 - clipped END)) AS log_loss
    FROM (SELECT *, avg(target_churn) OVER (PARTITION BY side ORDER BY proba DESC) AS ppv
        FROM sides)
    GROUP BY side),
classes AS (
    SELECT {_SIDE_SHARES}
    FROM (SELECT 'target' AS feature, side = 'reference' AS earlier, target_churn FROM sides)
    GROUP BY feature, target_churn)
SELECT side, tp, fp, tn, fn, (tp + tn) / n AS accuracy, tp / nullif(tp + fp, 0) AS precision_1,
    tp / nullif(tp + fn, 0) AS recall_1, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, auc,
    average_precision, brier, log_loss, (SELECT {_JENSEN_SHANNON} FROM classes) AS target_drift
FROM counted JOIN ({auc_ks_sql("sides", "side")}) USING (side)"""
