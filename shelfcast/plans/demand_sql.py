"""DuckDB SQL equivalents of the ``plans.demand`` queries, run over views named after the input tables."""

from shelfcast.plans.datasets_sql import dataset_ctes_sql, features_sql
from shelfcast.plans.invoices_sql import LOAD_STEPS, WEEKLY_COLUMNS

WEEKLY_TABLE_REBUILD = f"SELECT {WEEKLY_COLUMNS} FROM line_items GROUP BY 1, 2"

WEEKLY_LATE_INVOICE_UPSERT = f"""WITH {LOAD_STEPS}
SELECT {WEEKLY_COLUMNS},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM lines_after_load GROUP BY 1, 2"""

WEEKLY_FORECAST_REFRESH = f"""WITH {LOAD_STEPS},
weeks AS (SELECT {WEEKLY_COLUMNS} FROM lines_after_load GROUP BY 1, 2)
SELECT sku_id, week_start, units_week, count(*) OVER (PARTITION BY sku_id) AS history_weeks,
    lag_1, lag_2, lag_4, roll_mean_4, roll_mean_8, week_start + 7 AS forecast_week, lag_1 AS prediction
FROM ({features_sql("weeks")}) QUALIFY target_next_week IS NULL"""

WEEKLY_HISTORY_EXTENSION = f"""WITH {LOAD_STEPS},
history AS MATERIALIZED (
    SELECT *, 'archive' AS origin FROM sku_weekly
    UNION ALL SELECT *, 'lines' FROM (SELECT {WEEKLY_COLUMNS} FROM lines_after_load GROUP BY 1, 2)
    ANTI JOIN sku_weekly USING (week_start, sku_id)
), {dataset_ctes_sql("history", min_weeks=20)}
SELECT history.*, units_year_ago, split FROM history
LEFT JOIN (
    SELECT week_start + 364 AS week_start, sku_id, units_week AS units_year_ago FROM history
) USING (week_start, sku_id)
LEFT JOIN dataset USING (week_start, sku_id)"""

LATE_LINE_PROFILE = """
WITH dated AS (
    SELECT *, date_trunc('week', invoice_date)::DATE AS monday FROM line_items
), lateness AS (
    SELECT *, ((max(monday) OVER (ORDER BY id) - monday) // 7)::INTEGER AS weeks_late FROM dated
)
SELECT weeks_late, count(*) AS n_lines, count(DISTINCT invoice_num) AS n_invoices,
    count(DISTINCT (sku_id, monday)) AS n_sku_weeks, sum(units)::DECIMAL(28, 4) AS total_units
FROM lateness GROUP BY weeks_late"""

MISSING_WEEK_GAPS = f"""
SELECT sku_id, week_start + 7 AS gap_start, lead(week_start) OVER series - 7 AS gap_end,
    ((lead(week_start) OVER series - week_start) // 7 - 1)::INTEGER AS gap_weeks,
    units_week AS units_before, lead(units_week) OVER series AS units_after
FROM ({WEEKLY_TABLE_REBUILD})
WINDOW series AS (PARTITION BY sku_id ORDER BY week_start)
QUALIFY gap_weeks > 0"""

PROMO_UPLIFT_BY_SKU = f"""
WITH per_sku AS (
    SELECT sku_id,
        count(*) FILTER (promo_flag_week = 1) AS promo_weeks,
        count(*) FILTER (promo_flag_week = 0) AS regular_weeks,
        avg(units_week) FILTER (promo_flag_week = 1) AS mean_promo_units,
        avg(units_week) FILTER (promo_flag_week = 0) AS mean_regular_units
    FROM ({WEEKLY_TABLE_REBUILD}) GROUP BY sku_id
), discounts AS (
    SELECT sku_id, avg(discount_pct::DOUBLE) AS mean_promo_discount FROM line_items WHERE promo_flag = 1 GROUP BY 1
)
SELECT per_sku.*, CASE WHEN mean_regular_units > 0 THEN mean_promo_units / mean_regular_units END AS uplift,
    mean_promo_discount
FROM per_sku LEFT JOIN discounts USING (sku_id)"""

SKU_HISTORY_PROFILE = """
SELECT count(*) AS n_skus, avg(n) AS mean_weeks, stddev_samp(n) AS std_weeks, min(n) AS min_weeks,
    quantile_cont(n, 0.25) AS p25_weeks, quantile_cont(n, 0.5) AS p50_weeks, quantile_cont(n, 0.75) AS p75_weeks,
    max(n) AS max_weeks
FROM (SELECT count(*) AS n FROM sku_weekly GROUP BY sku_id)"""

INTERMITTENT_DEMAND_PROFILE = """
SELECT *, CASE
    WHEN demand_weeks = 0 THEN 'none'
    WHEN round(adi, 6) < 1.32 THEN if(round(cv2, 6) < 0.49, 'smooth', 'erratic')
    ELSE if(round(cv2, 6) < 0.49, 'intermittent', 'lumpy') END AS pattern
FROM (
    SELECT sku_id, ((max(week_start) - min(week_start)) // 7 + 1)::INTEGER AS span_weeks,
        (count(*) FILTER (units_week > 0))::INTEGER AS demand_weeks,
        (span_weeks - demand_weeks) / span_weeks AS zero_share,
        span_weeks / nullif(demand_weeks, 0) AS adi,
        var_pop(units_week) FILTER (units_week > 0) / pow(avg(units_week) FILTER (units_week > 0), 2) AS cv2
    FROM sku_weekly GROUP BY sku_id)"""

INTERMITTENT_DEMAND_FORECAST = """
WITH demands AS (
    SELECT *, coalesce((week_start - lag(week_start) OVER (PARTITION BY sku_id ORDER BY week_start)) / 7, 1) AS waited
    FROM sku_weekly WHERE units_week > 0
)
SELECT sku_id, count(*)::INTEGER AS demand_weeks, max(week_start) AS last_demand_week,
    list_reduce(list(units_week ORDER BY week_start), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_size,
    list_reduce(list(waited ORDER BY week_start), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_interval,
    smoothed_size / smoothed_interval AS weekly_forecast
FROM demands GROUP BY sku_id"""

STABLE_DEMAND_RUNS = """
WITH islands AS (
    SELECT *, max(week_start) OVER (PARTITION BY sku_id) AS newest,
        row_number() OVER (PARTITION BY sku_id ORDER BY week_start)
            - row_number() OVER (PARTITION BY sku_id, units_week ORDER BY week_start) AS island
    FROM sku_weekly
)
SELECT sku_id, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS n_rows, units_week,
    count(*) FILTER (promo_flag_week = 1) AS promo_rows, bool_or(week_start = newest) AS is_current
FROM islands GROUP BY sku_id, units_week, island HAVING count(*) >= 4"""

SEASONAL_DEMAND_PROFILE = """
SELECT sku_id, month(week_start)::INTEGER AS "month", count(*) AS n_weeks,
    count(DISTINCT year(week_start)) AS n_years, avg(units_week) AS mean_units,
    CASE WHEN max(overall) > 0 THEN mean_units / max(overall) END AS seasonal_index
FROM (SELECT *, avg(units_week) OVER (PARTITION BY sku_id) AS overall FROM sku_weekly)
GROUP BY 1, 2"""

HOLIDAY_WEATHER_FEATURES = """
WITH weeks AS (
    SELECT DISTINCT week_start FROM sku_weekly
), reports AS (
    SELECT * FROM weather_days QUALIFY row_number() OVER (
        PARTITION BY obs_date ORDER BY reported_at DESC, temp_c DESC NULLS LAST, rain_mm DESC NULLS LAST) = 1
), days_off AS (
    SELECT week_start,
        (count(DISTINCT holiday_date) FILTER (holiday_date < week_start + 7))::INTEGER AS holiday_days,
        (count(DISTINCT holiday_date) FILTER (holiday_date >= week_start + 7))::INTEGER AS holiday_days_next
    FROM weeks LEFT JOIN holidays ON holiday_date BETWEEN week_start AND week_start + 13 GROUP BY week_start
), weather AS (
    SELECT week_start, count(obs_date)::INTEGER AS reported_days,
        round(avg(temp_c), 4) AS mean_temp_c, round(sum(rain_mm), 4) AS total_rain_mm
    FROM weeks LEFT JOIN reports ON obs_date BETWEEN week_start AND week_start + 6 GROUP BY week_start
)
SELECT sku_id, week_start, units_week, holiday_days, holiday_days_next, reported_days, mean_temp_c, total_rain_mm
FROM sku_weekly JOIN days_off USING (week_start) JOIN weather USING (week_start)"""

COMPETITOR_PRICE_FEATURES = """
WITH current_prices AS (
    SELECT own.sku_id, week_start, price
    FROM sku_weekly own JOIN competitor_prices seen ON seen.sku_id = own.sku_id AND price > 0
        AND epoch_us(observed_at) < epoch_us((week_start + 7)::TIMESTAMP)
        AND epoch_us(observed_at) >= epoch_us((week_start + 7 - 28)::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY own.sku_id, week_start, competitor ORDER BY observed_at DESC, observation_id DESC) = 1
)
SELECT sku_id, week_start, count(price)::INTEGER AS n_competitors, min(price) AS min_competitor_price,
    max(avg_net_price) / min(price)::DOUBLE AS price_ratio
FROM sku_weekly LEFT JOIN current_prices USING (sku_id, week_start) GROUP BY 1, 2"""

# Exact distinct counts for comparison with the sketch estimates.
EXACT_DISTINCT_ACTIVITY = """
WITH periods AS (
    SELECT 'week' AS grain, date_trunc('week', invoice_date)::DATE AS period_start, * FROM line_items
    UNION ALL SELECT 'month', date_trunc('month', invoice_date)::DATE, * FROM line_items
    UNION ALL SELECT 'all', min(invoice_date) OVER (), * FROM line_items
)
SELECT grain, period_start, count(*) AS n_lines, count(DISTINCT sku_id) AS skus, count(DISTINCT invoice_num) AS invoices
FROM periods GROUP BY 1, 2"""
