"""DuckDB reference queries for scores and ratings."""

from ebbtide.settings import RATING_LIMITS
from ebbtide.sources.sql import SCORES_CTE, inner_bin_edges, quantile_edges


def _exact_uniform_score_sql(group_expr: str) -> str:
    """Build SQL for the exact score over all training rows; ``ScoreMap`` is within one point."""
    return f"""
    WITH {SCORES_CTE},
    grouped AS (SELECT *, {group_expr} AS state FROM scores),
    ranked AS (
        SELECT state, proba, (row_number() OVER (PARTITION BY state ORDER BY proba) - 1)
            / nullif(count(*) OVER (PARTITION BY state) - 1, 0) AS level
        FROM grouped WHERE split_name = 'train'),
    knots AS (
        SELECT state, proba, min(level) AS lowest, avg(level) AS mean, max(level) AS highest
        FROM ranked GROUP BY 1, 2),
    ends AS (SELECT state, min(proba) AS smallest, max(proba) AS largest FROM ranked GROUP BY 1)
    SELECT seller_id, cohort, g.state, g.proba, 1000 * (1 - CASE
        WHEN g.proba <= smallest THEN 0 WHEN g.proba >= largest THEN 1
        WHEN g.proba = low.proba THEN low.mean
        ELSE low.highest + (high.lowest - low.highest)
            * (g.proba - low.proba) / (high.proba - low.proba)
        END) AS new_score
    FROM grouped AS g LEFT JOIN ends ON ends.state = g.state
        ASOF LEFT JOIN knots AS low ON low.state = g.state AND g.proba >= low.proba
        ASOF LEFT JOIN knots AS high ON high.state = g.state AND g.proba < high.proba"""


EXACT_UNIFORM_SCORE = (
    f"""SELECT * EXCLUDE (state) FROM ({_exact_uniform_score_sql("'all'")})"""
)
EXACT_UNIFORM_SCORE_BY_STATE = _exact_uniform_score_sql(
    "coalesce(sel_seller_state, 'Missing')"
)

RATE_AND_RESCALE_SCORES = f"""
WITH {SCORES_CTE},
bands AS (
    SELECT unnest(range(7)) AS j, unnest(['G', 'F', 'E', 'D', 'C', 'B', 'A']) AS letter,
        unnest({[0, *RATING_LIMITS]}::DOUBLE[]) AS low,
        unnest({[*RATING_LIMITS, 1000]}::DOUBLE[]) AS high)
SELECT seller_id, cohort, score, letter AS new_rating,
    printf('%s=(%s,%s]', letter, CASE j WHEN 0 THEN '0' ELSE printf('%.3f', low) END,
        CASE j WHEN 6 THEN '1000' ELSE printf('%.3f', high) END) AS rating_label,
    (j + (score - low) / (high - low)) * 1000 / 7 AS rescaled_score
FROM scores JOIN bands ON (score > low OR j = 0) AND score <= high"""

PERCENTILE_RATINGS = f"""
WITH {SCORES_CTE},
fitting AS (SELECT split_name, score AS value FROM scores WHERE split_name = 'train'),
edges AS ({quantile_edges("fitting", "split_name", 9)}),
cuts AS ({inner_bin_edges("edges", "split_name")})
SELECT seller_id, cohort, score,
    (SELECT count(*) + 1 FROM cuts WHERE edge < score)::INTEGER AS band,
    (SELECT max(edge) FROM cuts WHERE edge < score) AS lower_edge,
    (SELECT min(edge) FROM cuts WHERE edge >= score) AS upper_edge
FROM scores"""
