"""DuckDB reference SQL for the evaluation queries."""

from ebbtide.sources.sql import LABELLED_SCORES_CTE, inner_bin_edges, quantile_edges


def auc_ks_sql(table: str, group_by: str) -> str:
    """Build SQL for n, n_churn, churn_rate, auc (by mean rank) and ks per group of a labelled table."""
    return f"""
    SELECT {group_by}, count(*) AS n, count(*) FILTER (target_churn = 1) AS n_churn,
        avg(target_churn) AS churn_rate, avg(abs(target_churn - proba)) AS mean_error,
        coalesce((sum(mean_rank * target_churn) - n_churn * (n_churn + 1) / 2)
            / nullif(n_churn * (n - n_churn), 0), 0) AS auc,
        coalesce(max(abs(gap)), 0) AS ks
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
            sum(target_churn) OVER rising / nullif(sum(target_churn) OVER whole, 0)
            - sum(1 - target_churn) OVER rising / nullif(sum(1 - target_churn) OVER whole, 0) AS gap
        FROM {table}
        WINDOW whole AS (PARTITION BY {group_by}), rising AS (PARTITION BY {group_by} ORDER BY proba))
    GROUP BY {group_by}"""


EXACT_AUC_KS = f"""
WITH {LABELLED_SCORES_CTE} SELECT cohort, n, n_churn, auc, ks FROM ({auc_ks_sql("labelled", "cohort")})"""

RATING_ORDER_TABLE = f"""
WITH {LABELLED_SCORES_CTE},
grouped AS (
    SELECT *, 'overall' AS grain, 'ALL' AS state FROM labelled
    UNION ALL SELECT *, 'state', sel_seller_state FROM labelled WHERE sel_seller_state IS NOT NULL)
SELECT split_name, grain, state, rating, count(*) AS volume, avg(target_churn) AS churn_rate,
    sum(sum(target_churn)) OVER whole / sum(count(*)) OVER whole AS group_churn_rate,
    count(*) / sum(count(*)) OVER whole AS volume_share,
    sum(count(*)) OVER (whole ORDER BY rating)::BIGINT AS cum_volume,
    sum(count(*)) OVER (whole ORDER BY rating) / sum(count(*)) OVER whole AS cum_share
FROM grouped WHERE split_name IS NOT NULL GROUP BY 1, 2, 3, 4
WINDOW whole AS (PARTITION BY split_name, grain, state)"""

_VOLUME_TEMPLATE = "count(*) FILTER (lower(rating) = '{0}') AS volume_{0}"
_CHURN_RATE_TEMPLATE = (
    "avg(target_churn) FILTER (lower(rating) = '{0}') AS churn_rate_{0}"
)

RATING_ORDER_OVER_TIME = f"""
WITH {LABELLED_SCORES_CTE}
SELECT sel_seller_state AS state, cohort,
    {", ".join(map(_VOLUME_TEMPLATE.format, "abcdefg"))},
    {", ".join(map(_CHURN_RATE_TEMPLATE.format, "abcdefg"))}
FROM labelled WHERE sel_seller_state IS NOT NULL GROUP BY 1, 2"""

CHURN_BY_PROBA_BIN = f"""
WITH {LABELLED_SCORES_CTE},
splits AS (
    SELECT split_name, proba AS value, target_churn FROM labelled WHERE split_name IS NOT NULL),
edges AS ({quantile_edges("splits", "split_name", 9)}),
cuts AS ({inner_bin_edges("edges", "split_name")}),
binned AS (
    SELECT *,
        (SELECT coalesce(max(edge), 0) FROM cuts
            WHERE cuts.split_name = splits.split_name AND edge < value) AS lower_edge,
        (SELECT coalesce(min(edge), 1) FROM cuts
            WHERE cuts.split_name = splits.split_name AND edge >= value) AS upper_edge
    FROM splits)
SELECT split_name,
    chr((64 + row_number() OVER (PARTITION BY split_name ORDER BY upper_edge))::INT) AS bin_name,
    lower_edge, upper_edge, count(*) AS n, avg(target_churn) AS churn_rate
FROM binned GROUP BY split_name, lower_edge, upper_edge"""

PERFORMANCE_BY_STATE_MONTH = f"""
WITH {LABELLED_SCORES_CTE},
states AS (SELECT *, sel_seller_state AS state FROM labelled WHERE sel_seller_state IS NOT NULL)
SELECT cohort, state, n, n / sum(n) OVER whole AS volume_share, churn_rate, auc, ks,
    CASE WHEN n_churn IN (0, n) THEN 1 - 0.5 * mean_error ELSE auc END AS auc_fallback,
    avg(auc) OVER whole AS auc_mean, stddev_samp(auc) OVER whole AS auc_std
FROM ({auc_ks_sql("states", "cohort, state")}) WINDOW whole AS (PARTITION BY cohort)"""

_CONFUSION_RATES = """(tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / nullif(tp + fp, 0) AS precision_1,
    tn / nullif(tn + fn, 0) AS precision_0, tp / nullif(tp + fn, 0) AS recall_1,
    tn / nullif(tn + fp, 0) AS recall_0"""

THRESHOLD_TABLE = f"""
WITH {LABELLED_SCORES_CTE}
SELECT *, {_CONFUSION_RATES}, fp / nullif(tn + fp, 0) AS fpr
FROM (
    SELECT seller_id, cohort, proba, count(*) OVER passed AS row_index,
        count(*) OVER passed / count(*) OVER () AS approval_rate,
        avg(target_churn) OVER (ORDER BY proba, seller_id, cohort) AS churn_rate_below,
        count(*) FILTER (target_churn = 1) OVER flagged AS tp,
        count(*) FILTER (target_churn = 0) OVER flagged AS fp,
        count(*) FILTER (target_churn = 0) OVER passed AS tn,
        count(*) FILTER (target_churn = 1) OVER passed AS fn
    FROM labelled
    WINDOW flagged AS (ORDER BY proba DESC, seller_id DESC, cohort DESC),
        passed AS (ORDER BY proba, seller_id, cohort
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

OPERATING_POINT = f"""
WITH {LABELLED_SCORES_CTE},
marked AS (
    SELECT *, (row_number() OVER (PARTITION BY split_name ORDER BY proba, seller_id, cohort) - 1)
        / count(*) OVER (PARTITION BY split_name) > 0.85 AS flagged
    FROM labelled WHERE split_name IS NOT NULL),
counted AS (
    SELECT split_name, min(proba) FILTER (flagged) AS threshold,
        count(*) FILTER (flagged) AS n_flagged,
        count(*) FILTER (flagged AND target_churn = 1) AS tp,
        count(*) FILTER (flagged AND target_churn = 0) AS fp,
        count(*) FILTER (NOT flagged AND target_churn = 0) AS tn,
        count(*) FILTER (NOT flagged AND target_churn = 1) AS fn,
        avg(target_churn) FILTER (flagged) AS churn_rate_flagged,
        avg(target_churn) FILTER (NOT flagged) AS churn_rate_passed
    FROM marked GROUP BY split_name)
SELECT split_name, threshold, n_flagged, accuracy, precision_1, recall_1,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, precision_0, recall_0, churn_rate_flagged,
    churn_rate_passed
FROM (SELECT *, {_CONFUSION_RATES} FROM counted WHERE n_flagged > 0)"""

ROC_PR_CURVES = f"""
WITH {LABELLED_SCORES_CTE},
classes AS (
    SELECT 'churn' AS curve, round(proba, 9) AS threshold, target_churn = 1 AS positive
    FROM labelled
    UNION ALL SELECT 'not_churn', round(1 - proba, 9), target_churn = 0 FROM labelled),
cases AS (SELECT * FROM classes UNION ALL SELECT 'micro', threshold, positive FROM classes)
SELECT DISTINCT curve, threshold, count(*) FILTER (positive) OVER above AS tp,
    count(*) FILTER (NOT positive) OVER above AS fp,
    tp / nullif(count(*) FILTER (positive) OVER whole, 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT positive) OVER whole, 0) AS fpr, tp / (tp + fp) AS ppv
FROM cases
WINDOW whole AS (PARTITION BY curve), above AS (PARTITION BY curve ORDER BY threshold DESC)"""

KS_CURVE = f"""
WITH {LABELLED_SCORES_CTE},
points AS (
    SELECT DISTINCT proba AS threshold,
        count(*) FILTER (target_churn = 0) OVER (ORDER BY proba) AS stayed,
        count(*) FILTER (target_churn = 1) OVER (ORDER BY proba) AS churned,
        count(*) FILTER (target_churn = 0) OVER () AS all_stayed,
        count(*) FILTER (target_churn = 1) OVER () AS all_churned
    FROM (SELECT proba, target_churn FROM labelled UNION ALL VALUES (0, NULL), (1, NULL)))
SELECT threshold, stayed / all_stayed AS cum_stay, churned / all_churned AS cum_churn,
    cum_stay - cum_churn AS gap,
    row_number() OVER (ORDER BY stayed * all_churned - churned * all_stayed DESC, threshold) = 1
        AS is_max
FROM points WHERE all_stayed > 0 AND all_churned > 0"""

GAIN_LIFT_CURVE = f"WITH {LABELLED_SCORES_CTE} " + " UNION ALL ".join(
    f"""SELECT *, gain / taken_share AS lift FROM (
        SELECT '{curve}' AS curve, count(*) OVER taken AS n_taken,
            count(*) OVER taken / count(*) OVER () AS taken_share,
            count(*) FILTER (target_churn = {label}) OVER taken
                / nullif(count(*) FILTER (target_churn = {label}) OVER (), 0) AS gain
        FROM labelled WINDOW taken AS (ORDER BY proba {direction}, seller_id {direction}, cohort {direction}))"""
    for curve, label, direction in (("not_churn", 0, "ASC"), ("churn", 1, "DESC"))
)

CALIBRATION_CURVE = f"""
WITH {LABELLED_SCORES_CTE}
SELECT split_name, 1 + (proba > 0.25)::INTEGER + (proba > 0.5)::INTEGER + (proba > 0.75)::INTEGER
    AS bin, count(*) AS n, avg(proba) AS mean_proba, avg(target_churn) AS churn_rate
FROM labelled WHERE split_name IS NOT NULL GROUP BY 1, 2"""
