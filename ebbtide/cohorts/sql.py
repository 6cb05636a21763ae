"""DuckDB reference SQL for the cohort calendar, audience and churn labels."""

from ebbtide.sources.sql import SALES_CTE, to_cohort

LAST_COMPLETE_MONTH_CTE = """
recent AS (SELECT sale_month, count(*) AS n FROM sales GROUP BY 1 ORDER BY 1 DESC LIMIT 12),
complete AS (
    SELECT coalesce(max(sale_month) FILTER (n > (SELECT quantile_cont(n, 0.05) FROM recent)),
        max(sale_month)) AS last_month
    FROM recent)"""

AUDIENCE_CTE = f"""{SALES_CTE},
cohorts AS (
    SELECT starts, {to_cohort("starts")} AS cohort FROM (SELECT unnest(generate_series(
        TIMESTAMP '2017-10-01', TIMESTAMP '2018-10-01', INTERVAL 1 MONTH)) AS starts)),
audience AS (
    SELECT DISTINCT seller_id, cohort, starts
    FROM sales JOIN cohorts ON sale_month >= starts - INTERVAL 9 MONTH AND sale_month < starts
    WHERE order_status = 'delivered'),
spine AS (
    SELECT *, (NOT EXISTS (
        SELECT 1 FROM sales WHERE sales.seller_id = audience.seller_id
            AND sale_month >= starts AND sale_month < starts + INTERVAL 6 MONTH
    ))::DOUBLE AS target_churn
    FROM audience)"""

COHORT_CALENDAR = f"""
WITH {SALES_CTE}, {LAST_COMPLETE_MONTH_CTE},
calendar AS (
    SELECT unnest(generate_series(min(sale_month), max(sale_month) + INTERVAL 1 MONTH,
        INTERVAL 1 MONTH)) AS starts, (SELECT last_month FROM complete) AS last_month
    FROM sales)
SELECT {to_cohort("starts")} AS cohort, starts::DATE AS month_start,
    (SELECT count(*) FROM sales WHERE sale_month = starts) AS n_sales,
    {to_cohort("last_month")} AS last_complete,
    date_diff('month', starts, last_month)::INTEGER AS months_to_last,
    date_diff('day', starts, last_month)::INTEGER AS days_to_last,
    months_to_last >= -1 AS can_score, months_to_last >= 5 AS can_label
FROM calendar"""

AUDIENCE_FLAGS = f"""
WITH {AUDIENCE_CTE}
SELECT seller_id, cohort,
    (count(*) FILTER (order_status = 'delivered') > 0)::INTEGER AS flag_has_delivered_order_m9
FROM sales JOIN cohorts ON sale_month >= starts - INTERVAL 9 MONTH AND sale_month < starts
GROUP BY seller_id, cohort"""

CHURN_RATE_BY_COHORT = f"""
WITH {AUDIENCE_CTE}
SELECT *, volume / sum(volume) OVER () AS volume_share,
    sum(volume) OVER (ORDER BY cohort)::BIGINT AS cum_volume,
    sum(volume) OVER (ORDER BY cohort) / sum(volume) OVER () AS cum_share
FROM (SELECT cohort, count(*) AS volume, avg(target_churn) AS churn_rate
      FROM spine WHERE cohort <= 201803 GROUP BY cohort)"""
