"""DuckDB common table expressions shared by the ``sql`` modules of all packages.

Those modules are naive SQL reference implementations, using plain joins and unbounded windows.
The tests validate the Spark jobs against them; they are not intended to scale.
"""

from collections.abc import Sequence

from ebbtide.settings import NUMERIC_FEATURES


def to_cohort(timestamp: str) -> str:
    return f"CAST(year({timestamp}) * 100 + month({timestamp}) AS INTEGER)"


def elapsed_days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000) AS BIGINT)"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def pad_zip_code(zip_code: str) -> str:
    return f"CASE WHEN length({zip_code}) < 5 THEN lpad({zip_code}, 5, '0') ELSE {zip_code} END"


def unpivot_features(
    table: str, id_columns: str, columns: Sequence[str] = NUMERIC_FEATURES
) -> str:
    """Return SQL that unpivots to ``id_columns``, ``feature`` and ``value`` (null if not finite)."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS feature, {finite_or_null(name)} AS value FROM {table}"
        for name in columns
    )


def quantile_edges(table: str, by: str, n_bins: int) -> str:
    """Return SQL for the distinct edges of ``n_bins`` quantile bins of ``value``, as (by, edge)."""
    probabilities = ", ".join(f"{step} / {n_bins}" for step in range(n_bins + 1))
    return f"""SELECT DISTINCT {by}, unnest(quantile_cont(value, [{probabilities}])) AS edge
        FROM {table} GROUP BY {by}"""


def inner_bin_edges(edges: str, by: str) -> str:
    """Return SQL that drops each group's minimum and maximum edge from ``edges``."""
    return f"""SELECT * FROM {edges} QUALIFY
        edge > min(edge) OVER (PARTITION BY {by}) AND edge < max(edge) OVER (PARTITION BY {by})"""


ORDER_SELLER_PAIRS_CTE = """
pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)"""

SALES_CTE = f"""{ORDER_SELLER_PAIRS_CTE},
sales AS (
    SELECT *, date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS sale_month
    FROM pairs JOIN shop_orders USING (order_id) WHERE order_purchase_timestamp IS NOT NULL)"""

SCORES_CTE = """
scores AS (
    SELECT *, CASE WHEN cohort < 201802 THEN 'Treino' WHEN cohort <= 201803 THEN 'Teste'
        ELSE 'Produção' END AS period_name,
        CASE WHEN cohort BETWEEN 201710 AND 201802 THEN 'train' WHEN cohort = 201803 THEN 'oot'
        END AS split_name
    FROM score_runs
    QUALIFY row_number() OVER (PARTITION BY seller_id, cohort ORDER BY run_date) = 1)"""

LABELLED_SCORES_CTE = f"""{SCORES_CTE},
first_labels AS (
    SELECT * FROM label_runs
    QUALIFY row_number() OVER (PARTITION BY seller_id, cohort ORDER BY run_date) = 1),
labelled AS (
    SELECT scores.*, target_churn FROM scores JOIN first_labels USING (seller_id, cohort))"""
