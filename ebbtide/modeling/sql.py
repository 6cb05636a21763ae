"""DuckDB SQL equivalents of the modeling queries that do not fit a model."""

from ebbtide.settings import NUMERIC_FEATURES
from ebbtide.sources.sql import (
    LABELLED_SCORES_CTE,
    SCORES_CTE,
    unpivot_features,
    finite_or_null,
    inner_bin_edges,
    quantile_edges,
)

PREPARE_MODEL_INPUTS = f"""
WITH {SCORES_CTE},
filled AS (SELECT *, coalesce(sel_seller_state, 'Missing') AS state FROM scores),
kept AS (
    SELECT state FROM filled WHERE split_name = 'train' GROUP BY state
    QUALIFY count(*) OVER () <= 10 OR count(*) / sum(count(*)) OVER () >= 0.05)
SELECT seller_id, cohort,
    {", ".join(f"coalesce({finite_or_null(name)}, -99999999) AS {name}" for name in NUMERIC_FEATURES)},
    CASE WHEN state IN (SELECT state FROM kept) THEN state ELSE 'Rare' END AS sel_seller_state,
    {", ".join(f"({finite_or_null(name)} IS NULL)::INTEGER AS {name}_na" for name in NUMERIC_FEATURES)}
FROM filled"""


def _bin_shares_sql(group_predicate: str, fit_predicate: str, n_bins: int) -> str:
    """Build SQL for each non-empty feature bin's share of two groups of training rows.

    The groups are the rows that match ``group_predicate`` and those that do not.
    """
    return f"""
    WITH {LABELLED_SCORES_CTE},
    training AS (SELECT *, {group_predicate} AS chosen FROM labelled WHERE split_name = 'train'),
    cells AS (
        SELECT chosen, feature, coalesce(value, -99999999) AS value
        FROM ({unpivot_features("training", "chosen")})),
    fitting AS (SELECT * FROM cells WHERE {fit_predicate}),
    edges AS ({quantile_edges("fitting", "feature", n_bins)}),
    cuts AS ({inner_bin_edges("edges", "feature")}),
    binned AS (
        SELECT *, (SELECT count(*) FROM cuts WHERE cuts.feature = cells.feature AND edge < value)
            AS bin
        FROM cells)
    SELECT feature,
        count(*) FILTER (chosen) / nullif(sum(count(*) FILTER (chosen)) OVER whole, 0) AS of_chosen,
        count(*) FILTER (NOT chosen) / nullif(sum(count(*) FILTER (NOT chosen)) OVER whole, 0)
            AS of_others
    FROM binned GROUP BY feature, bin WINDOW whole AS (PARTITION BY feature)"""


_EARLIER_HALF = (
    "row_number() OVER (ORDER BY cohort, seller_id) <= count(*) OVER () // 2"
)

SCREEN_UNSTABLE_FEATURES = f"""
SELECT feature, sum((a - e) * ln(a / e)) AS psi, psi <= 0.1 AS kept
FROM (
    SELECT feature, coalesce(nullif(of_chosen, 0), 0.0001) AS e,
        coalesce(nullif(of_others, 0), 0.0001) AS a
    FROM ({_bin_shares_sql(_EARLIER_HALF, "chosen", 10)}) WHERE of_chosen IS NOT NULL)
GROUP BY feature"""

SCREEN_INFORMATION_VALUE = f"""
SELECT feature, count(*)::INTEGER AS n_bins,
    coalesce(sum((of_others - of_chosen) * ln(nullif(of_others, 0) / nullif(of_chosen, 0))), 0)
        AS iv,
    iv > 0.2 AS kept
FROM ({_bin_shares_sql("target_churn = 1", "true", 5)}) GROUP BY feature"""
