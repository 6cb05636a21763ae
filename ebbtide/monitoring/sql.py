"""DuckDB SQL equivalents of the monitoring queries."""

from ebbtide.evaluation.sql import auc_ks_sql
from ebbtide.sources.sql import (
    LABELLED_SCORES_CTE,
    SCORES_CTE,
    unpivot_features,
    inner_bin_edges,
    quantile_edges,
)

BUCKETED = """
bucketed AS (
    SELECT *, 'month' AS grain, cohort::VARCHAR AS bucket FROM labelled
    UNION ALL SELECT *, 'period', period_name FROM labelled)"""

RATING_VOLUME = f"""
WITH {SCORES_CTE}
SELECT cohort, rating, count(*) AS volume,
    sum(count(*)) OVER (PARTITION BY cohort)::BIGINT AS cohort_volume,
    count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS volume_share
FROM scores GROUP BY cohort, rating"""

RATING_OUTCOMES = f"""
WITH {LABELLED_SCORES_CTE}, {BUCKETED}
SELECT grain, bucket, rating, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY bucket) AS volume_share,
    avg(target_churn) AS churn_rate
FROM bucketed GROUP BY grain, bucket, rating"""

RATING_MIGRATION = f"""
WITH {SCORES_CTE},
newer AS (SELECT * FROM scores QUALIFY dense_rank() OVER (ORDER BY cohort DESC) = 1),
older AS (SELECT * FROM scores QUALIFY dense_rank() OVER (ORDER BY cohort DESC) = 2),
moves AS (
    SELECT older.rating AS old_rating, newer.rating AS new_rating, older.cohort AS old_cohort,
        newer.cohort AS new_cohort, count(*) AS n,
        abs(ascii(older.rating) - ascii(newer.rating)) AS steps_moved
    FROM older JOIN newer USING (seller_id) GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (steps_moved), 100 * n / sum(n) OVER (PARTITION BY old_rating) AS row_pct,
    steps_moved, sum(n) OVER (PARTITION BY steps_moved) / sum(n) OVER () AS steps_share
FROM moves"""


def _binned_cte(table: str, id_cols: str) -> str:
    """Build the ``binned`` CTE, which bins each feature value using edges fitted on the test period."""
    return f"""
    cells AS ({unpivot_features(table, id_cols)}),
    tested AS (SELECT * FROM cells WHERE cohort BETWEEN 201802 AND 201803),
    ranges AS (
        SELECT feature, count(DISTINCT value) AS k, min(value) AS low, max(value) AS high
        FROM tested GROUP BY feature),
    edges AS (
        SELECT * FROM ({quantile_edges("tested", "feature", 5)})
        WHERE feature IN (SELECT feature FROM ranges WHERE k >= 5)
        UNION ALL
        SELECT feature, CASE WHEN step = k THEN high ELSE low + (high - low) * step / k END
        FROM (SELECT *, unnest(range(k + 1)) AS step FROM ranges WHERE k BETWEEN 1 AND 4)),
    bins AS (
        SELECT feature, row_number() OVER rising AS number, edge AS lower_edge,
            lead(edge) OVER rising AS upper_edge
        FROM edges WINDOW rising AS (PARTITION BY feature ORDER BY edge)),
    binned AS (
        SELECT cells.*, lower_edge, upper_edge, coalesce(number,
            CASE WHEN bool_or(value IS NULL) OVER (PARTITION BY cells.feature) THEN 0 END
        )::INTEGER AS bin
        FROM cells LEFT JOIN bins ON bins.feature = cells.feature AND value <= upper_edge
            AND (value > lower_edge OR number = 1 AND value = lower_edge))"""


FEATURE_BIN_VOLUMES = f"""
WITH {SCORES_CTE}, {_binned_cte("scores", "cohort")}
SELECT cohort, feature, bin, lower_edge, upper_edge, count(*) AS volume,
    count(*) / (SELECT count(*) FROM scores WHERE scores.cohort = binned.cohort) AS volume_share
FROM binned WHERE bin IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

FEATURE_PSI = f"""
WITH {SCORES_CTE}, {_binned_cte("scores", "cohort")},
trials AS (
    SELECT cohort, feature, number, (bin IS NOT DISTINCT FROM number)::INTEGER AS hit
    FROM (SELECT *, unnest(range(6)) AS number FROM binned)),
actual AS (
    SELECT cohort, feature, number, coalesce(nullif(avg(hit), 0), 1e-10) AS a
    FROM trials GROUP BY 1, 2, 3),
expected AS (
    SELECT feature, number, coalesce(nullif(avg(hit), 0), 1e-10) AS e
    FROM trials WHERE cohort < 201803 GROUP BY 1, 2)
SELECT cohort, feature, sum((a - e) * ln(a / e)) AS psi
FROM actual LEFT JOIN expected USING (feature, number) GROUP BY cohort, feature"""

FEATURE_WOE_IV = f"""
WITH {LABELLED_SCORES_CTE}, {_binned_cte("labelled", "cohort, period_name, target_churn")},
all_bins AS (
    SELECT unnest([cohort::VARCHAR, period_name]) AS bucket, target_churn, feature, bin FROM (
        SELECT cohort, period_name, target_churn, feature, bin::VARCHAR AS bin FROM binned
        UNION ALL SELECT cohort, period_name, target_churn, 'sel_seller_state',
            coalesce(sel_seller_state, '0') FROM labelled)),
shares AS (
    SELECT bucket, feature, bin, count(*) / sum(count(*)) OVER whole AS volume_share,
        avg(target_churn) AS churn_rate,
        sum(1 - target_churn) / nullif(sum(sum(1 - target_churn)) OVER whole, 0) AS g,
        sum(target_churn) / nullif(sum(sum(target_churn)) OVER whole, 0) AS b
    FROM all_bins GROUP BY 1, 2, 3 WINDOW whole AS (PARTITION BY bucket, feature))
SELECT * EXCLUDE (g, b), sum(iv) OVER (PARTITION BY bucket, feature) AS feature_iv
FROM (SELECT *, ln(nullif(g, 0) / (b + 1e-6)) AS woe, coalesce(woe * (g - b), 0) AS iv
      FROM shares WHERE bin IS NOT NULL)"""

QUALITY_BY_FEATURE = f"""
WITH {LABELLED_SCORES_CTE},
sides AS (
    SELECT *, CASE WHEN cohort <= 201802 THEN 'reference' ELSE 'current' END AS side FROM labelled),
cells AS ({unpivot_features("sides", "side, proba, target_churn")}),
earlier AS (SELECT * FROM cells WHERE side = 'reference'),
edges AS ({quantile_edges("earlier", "feature", 10)}),
cuts AS ({inner_bin_edges("edges", "feature")}),
binned AS (
    SELECT side, proba, target_churn, feature,
        CASE WHEN value IS NOT NULL THEN (SELECT count(*) + 1 FROM cuts
            WHERE cuts.feature = cells.feature AND edge < value)::VARCHAR END AS level,
        (SELECT max(edge) FROM cuts WHERE cuts.feature = cells.feature AND edge < value)
            AS lower_edge,
        (SELECT min(edge) FROM cuts WHERE cuts.feature = cells.feature AND edge >= value)
            AS upper_edge
    FROM cells
    UNION ALL
    SELECT side, proba, target_churn, 'sel_seller_state', sel_seller_state, NULL, NULL FROM sides)
SELECT side, feature, coalesce(level, 'Missing') AS bin, lower_edge, upper_edge, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY side, feature) AS volume_share,
    avg(target_churn) AS churn_rate, avg(proba) AS mean_proba,
    mean_proba - churn_rate AS calibration_gap,
    avg(proba) FILTER (target_churn = 1) AS mean_proba_churn,
    avg(proba) FILTER (target_churn = 0) AS mean_proba_not_churn,
    avg((proba - target_churn) ** 2) AS brier
FROM binned GROUP BY 1, 2, 3, 4, 5"""

LABEL_REVISIONS = f"""
WITH {LABELLED_SCORES_CTE},
latest_labels AS (
    SELECT *, count(*) OVER (PARTITION BY seller_id, cohort) AS n_runs FROM label_runs
    QUALIFY row_number() OVER (PARTITION BY seller_id, cohort ORDER BY run_date DESC) = 1),
relabelled AS (
    SELECT seller_id, cohort, proba, n_runs, labelled.target_churn AS at_first,
        latest_labels.target_churn
    FROM labelled JOIN latest_labels USING (seller_id, cohort))
SELECT cohort, count(*) AS n, count(*) FILTER (n_runs > 1) AS n_relabelled,
    count(*) FILTER (at_first = 1 AND target_churn = 0) AS n_recovered,
    count(*) FILTER (at_first = 0 AND target_churn = 1) AS n_lapsed,
    avg(at_first) AS first_churn_rate, avg(target_churn) AS latest_churn_rate, first_auc, latest_auc
FROM relabelled
JOIN (SELECT cohort, auc AS first_auc FROM ({auc_ks_sql("labelled", "cohort")})) USING (cohort)
JOIN (SELECT cohort, auc AS latest_auc FROM ({auc_ks_sql("relabelled", "cohort")})) USING (cohort)
GROUP BY cohort, first_auc, latest_auc"""
