"""DuckDB SQL reference queries for ``plans.baseline``, run against views named after the input tables."""

from shelfcast.plans.datasets_sql import dataset_ctes_sql
from shelfcast.plans.demand_sql import INTERMITTENT_DEMAND_PROFILE
from shelfcast.plans.invoices_sql import EXPORT_STEPS, WEEKLY_COLUMNS

_SCORING = """
scored AS (
    SELECT *, lag_1 AS prediction, abs(target_next_week - lag_1) AS abs_error, abs_error * abs_error AS squared_error
    FROM dataset WHERE split = 'test'
), scorecard AS (
    SELECT sku_id, count(*) AS n_rows, avg(target_next_week) AS mean_actual, avg(prediction) AS mean_prediction,
        avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse
    FROM scored GROUP BY sku_id
), worst_first AS (
    SELECT (row_number() OVER (ORDER BY round(mae, 6) DESC, sku_id))::INTEGER AS error_rank, * FROM scorecard
)"""

_WITH_SCORED = f"WITH {dataset_ctes_sql()}, {_SCORING}"

BASELINE_EVALUATION = f"""{_WITH_SCORED}
SELECT error_rank, sku_id, n_rows, mae, rmse FROM worst_first WHERE error_rank <= 10
UNION ALL SELECT 0, NULL, count(*), avg(abs_error), sqrt(avg(squared_error)) FROM scored"""

ERROR_ANALYSIS_REPORT = f"""{_WITH_SCORED}
SELECT avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
    (SELECT sku_id FROM worst_first WHERE error_rank = 1) AS worst_sku_id,
    (SELECT mae FROM worst_first WHERE error_rank = 1) AS worst_sku_mae
FROM scored"""

INVOICES_TO_FORECAST_ERRORS = f"""WITH {EXPORT_STEPS},
weeks AS (SELECT {WEEKLY_COLUMNS} FROM first_lines GROUP BY 1, 2), {dataset_ctes_sql("weeks", min_weeks=20)}, {_SCORING}
SELECT sku_id, n_train, first_test_week, last_test_week, mean_actual, mae, rmse
FROM scorecard
JOIN (SELECT sku_id, count(*) AS n_train FROM dataset WHERE split = 'train' GROUP BY 1) USING (sku_id)
JOIN (
    SELECT sku_id, min(week_start) AS first_test_week, max(week_start) AS last_test_week FROM scored GROUP BY 1
) USING (sku_id)"""

BASELINE_SCORED_ROWS = f"""{_WITH_SCORED}
SELECT week_start, sku_id, units_week, avg_net_price, avg_discount_pct, promo_flag_week,
    target_next_week, prediction, abs_error, squared_error
FROM scored"""

SKU_ERROR_SCORECARD = f"{_WITH_SCORED} SELECT * FROM scorecard"

WORST_AND_BEST_SKUS = f"""{_WITH_SCORED}
SELECT 'worst' AS side, * FROM worst_first WHERE error_rank <= 15
UNION ALL SELECT 'best', (row_number() OVER (ORDER BY round(mae, 6), sku_id))::INTEGER AS error_rank, *
FROM scorecard QUALIFY error_rank <= 15"""

LARGEST_FORECAST_ERRORS = f"""{_WITH_SCORED}
SELECT (row_number() OVER (ORDER BY abs_error DESC, sku_id, week_start))::INTEGER AS error_rank,
    week_start, sku_id, target_next_week, prediction, abs_error, avg_net_price, avg_discount_pct, promo_flag_week
FROM scored QUALIFY error_rank <= 20"""

WORST_SKU_DRILLDOWN = f"""{_WITH_SCORED}
SELECT week_start, sku_id, units_week, lag_1, target_next_week, prediction, abs_error,
    avg_net_price, avg_discount_pct, promo_flag_week
FROM scored WHERE sku_id = (SELECT sku_id FROM worst_first WHERE error_rank = 1)"""

FIRST_SKUS_SERIES = f"""{_WITH_SCORED}
SELECT sku_id, week_start, target_next_week, prediction FROM scored QUALIFY dense_rank() OVER (ORDER BY sku_id) <= 4"""

ABS_ERROR_SUMMARY = f"""{_WITH_SCORED}
SELECT count(*) AS n_rows, avg(abs_error) AS mean_error, stddev_samp(abs_error) AS std_error,
    min(abs_error) AS min_error, quantile_cont(abs_error, 0.25) AS p25_error,
    quantile_cont(abs_error, 0.5) AS p50_error, quantile_cont(abs_error, 0.75) AS p75_error,
    max(abs_error) AS max_error
FROM scored"""

ABS_ERROR_VALUE_COUNTS = f"{_WITH_SCORED} SELECT abs_error, count(*) AS n_rows FROM scored GROUP BY abs_error"

ABS_ERROR_HISTOGRAM = f"""{_WITH_SCORED},
span AS (
    SELECT if(min(abs_error) = max(abs_error), 0.5, 0) AS margin,
        min(abs_error) - margin AS low, max(abs_error) + margin - low AS width
    FROM scored HAVING count(*) > 0
), bins AS (
    SELECT *, unnest(range(1, 21))::INTEGER AS bin_no FROM span
)
SELECT bin_no, low + width * (bin_no - 1) / 20 AS lower_edge, low + width * bin_no / 20 AS upper_edge,
    count(abs_error) AS n_rows
FROM bins LEFT JOIN scored
    ON (abs_error - low) * 20 >= width * (bin_no - 1) AND ((abs_error - low) * 20 < width * bin_no OR bin_no = 20)
GROUP BY bin_no, low, width"""

ACTUAL_VS_PREDICTED_POINTS = f"""{_WITH_SCORED}
SELECT target_next_week AS actual, prediction, count(*) AS n_rows,
    (SELECT greatest(max(target_next_week), max(prediction)) FROM scored) AS max_val
FROM scored GROUP BY 1, 2"""

ERROR_BY_PROMO_FLAG = f"""{_WITH_SCORED}
SELECT promo_flag_week, count(*) AS n_rows, avg(abs_error) AS mean_abs_error,
    avg(target_next_week) AS mean_actual, avg(prediction) AS mean_prediction
FROM scored GROUP BY promo_flag_week"""

ERROR_BY_DISCOUNT_BUCKET = f"""{_WITH_SCORED},
edge_sets (edge_set, edges) AS (
    VALUES ('fraction', [-0.0001, 0, 0.05, 0.1, 0.2, 1]::DOUBLE[]), ('percent', [-0.0001, 0, 5, 10, 20, 100]::DOUBLE[])
), buckets AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS bucket_no, unnest(['0%', '0-5%', '5-10%', '10-20%', '20%+']) AS discount_bucket
    FROM edge_sets
)
SELECT edge_set, bucket_no, discount_bucket, count(abs_error) AS n_rows,
    avg(abs_error) AS mean_abs_error, avg(target_next_week) AS mean_actual
FROM buckets LEFT JOIN scored ON avg_discount_pct > edges[bucket_no] AND avg_discount_pct <= edges[bucket_no + 1]
GROUP BY 1, 2, 3"""

WEEKLY_ERROR_TREND = f"""{_WITH_SCORED}
SELECT week_start, count(*) AS n_rows, avg(abs_error) AS mean_abs_error,
    sum(target_next_week) AS total_actual, sum(prediction) AS total_prediction
FROM scored GROUP BY week_start"""

ERROR_BY_PROMO_CHANGE = f"""{_WITH_SCORED},
neighbours AS (
    SELECT sku_id, week_start,
        lag(promo_flag_week) OVER series AS promo_before, lead(promo_flag_week) OVER series AS promo_after
    FROM sku_weekly WINDOW series AS (PARTITION BY sku_id ORDER BY week_start)
)
SELECT promo_before, promo_after, count(*) AS n_rows, avg(abs_error) AS mae, avg(prediction - target_next_week) AS bias,
    sum(abs_error) / nullif((SELECT sum(abs_error) FROM scored), 0) AS error_share
FROM scored JOIN neighbours USING (sku_id, week_start) GROUP BY 1, 2"""

ERROR_BY_DEMAND_PATTERN = f"""{_WITH_SCORED}
SELECT pattern, count(DISTINCT sku_id) AS n_skus, count(*) AS n_rows,
    avg(abs_error) AS mae, sqrt(avg(squared_error)) AS rmse,
    sum(abs_error) / nullif(sum(abs(target_next_week)), 0) AS wape,
    count(*) FILTER (prediction = target_next_week) / count(*) AS exact_share
FROM scored JOIN ({INTERMITTENT_DEMAND_PROFILE}) USING (sku_id) GROUP BY pattern"""

NAIVE_RULE_COMPARISON = f"""{_WITH_SCORED}
SELECT rule_name, count(*) AS n_rows, avg(abs(guess - target_next_week)) AS mae,
    sqrt(avg(pow(guess - target_next_week, 2))) AS rmse, avg(guess - target_next_week) AS bias
FROM (UNPIVOT scored ON units_week, lag_1, lag_2, lag_4, roll_mean_4, roll_mean_8 INTO NAME rule_name VALUE guess)
GROUP BY rule_name"""

WALK_FORWARD_BASELINE = f"""WITH {dataset_ctes_sql()},
targets AS (
    SELECT sku_id, week_start, lead(week_start) OVER (PARTITION BY sku_id ORDER BY week_start) AS target_week,
        max(week_start) OVER () AS newest
    FROM sku_weekly
), folded AS (
    SELECT (1 + (newest - target_week) // 42)::INTEGER AS fold, target_week, target_next_week - lag_1 AS miss
    FROM trainable JOIN targets USING (sku_id, week_start)
)
SELECT fold, min(target_week) AS first_target_week, max(target_week) AS last_target_week,
    (SELECT count(*) FROM folded older WHERE older.fold > folded.fold) AS n_train, count(*) AS n_test,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM folded GROUP BY fold"""

BASELINE_PREDICTION_INTERVALS = f"""{_WITH_SCORED},
spans AS (
    SELECT sku_id, quantile_cont(target_next_week - lag_1, [0.1, 0.9]) AS span
    FROM dataset WHERE split = 'train' GROUP BY sku_id
)
SELECT sku_id, week_start, target_next_week AS actual, prediction,
    round(prediction + span[1], 6) AS lower_bound, round(prediction + span[2], 6) AS upper_bound,
    actual BETWEEN lower_bound AND upper_bound AS covered
FROM scored JOIN spans USING (sku_id)"""

REORDER_POINTS = f"""{_WITH_SCORED},
demand AS (
    SELECT sku_id, sum(units_week) / ((max(week_start) - min(week_start)) / 7 + 1) AS avg_weekly_demand
    FROM sku_weekly GROUP BY sku_id
), deviations AS (
    SELECT sku_id, stddev_samp(target_next_week - prediction) AS error_std FROM scored GROUP BY sku_id
), waits AS (
    SELECT sku_id, lead_time_days / 7 AS lead_time_weeks FROM lead_times
    WHERE lead_time_days > 0 AND valid_from <= (SELECT max(week_start) FROM sku_weekly)
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY valid_from DESC, lead_time_days DESC) = 1
)
SELECT *, avg_weekly_demand * lead_time_weeks + error_std AS reorder_point_1sd,
    avg_weekly_demand * lead_time_weeks + 2 * error_std AS reorder_point_2sd
FROM demand JOIN deviations USING (sku_id) LEFT JOIN waits USING (sku_id)"""

INVENTORY_PLAN_REFRESH = f"""
WITH sku_weekly AS MATERIALIZED (SELECT {WEEKLY_COLUMNS} FROM line_items GROUP BY 1, 2
), levels AS ({REORDER_POINTS}), {dataset_ctes_sql()},
spans AS (
    SELECT sku_id, quantile_cont(target_next_week - lag_1, [0.1, 0.9]) AS span
    FROM dataset WHERE split = 'train' GROUP BY sku_id
), forecasts AS (
    SELECT sku_id, max(week_start) + 7 AS forecast_week, list(units_week ORDER BY week_start DESC)[2] AS prediction
    FROM sku_weekly GROUP BY sku_id
)
SELECT sku_id, CASE WHEN span IS NULL THEN 'short_history' WHEN lead_time_weeks IS NULL THEN 'no_lead_time'
        ELSE 'planned' END AS status,
    forecast_week, prediction, round(prediction + span[1], 6) AS lower_bound,
    round(prediction + span[2], 6) AS upper_bound, levels.* EXCLUDE (sku_id)
FROM forecasts LEFT JOIN spans USING (sku_id) LEFT JOIN levels USING (sku_id)"""

REORDER_POINT_BACKTEST = """
WITH misses AS (
    SELECT *, units_week - lag(units_week, 2) OVER (PARTITION BY sku_id ORDER BY week_start) AS miss FROM sku_weekly
), known AS (
    SELECT sku_id, week_start, max(week_start) OVER (PARTITION BY sku_id) + 6 AS last_day,
        sum(units_week) OVER so_far / ((week_start - min(week_start) OVER so_far) / 7 + 1) AS rate,
        stddev_samp(miss) OVER (so_far ROWS 5 PRECEDING) AS deviation
    FROM misses WINDOW so_far AS (PARTITION BY sku_id ORDER BY week_start) QUALIFY row_number() OVER so_far > 7
), agreed AS (
    SELECT known.*, lead_time_days FROM known JOIN lead_times USING (sku_id)
    WHERE lead_time_days > 0 AND valid_from <= week_start
    QUALIFY row_number() OVER (PARTITION BY sku_id, week_start ORDER BY valid_from DESC, lead_time_days DESC) = 1
), waiting AS (
    SELECT *, week_start + 7 + unnest(range(lead_time_days))::INTEGER AS day FROM agreed
    WHERE week_start + 6 + lead_time_days <= last_day
), checks AS (
    SELECT waiting.sku_id, waiting.week_start, safety_factor,
        rate * lead_time_days / 7 + safety_factor * deviation AS point, sum(coalesce(units_week, 0) / 7) AS demand
    FROM waiting
    LEFT JOIN sku_weekly sold ON sold.sku_id = waiting.sku_id AND sold.week_start = date_trunc('week', day),
    (VALUES (1), (2)) factors(safety_factor)
    GROUP BY ALL
)
SELECT sku_id, safety_factor, count(*) AS n_checks, avg(point) AS mean_reorder_point, avg(demand) AS mean_demand,
    count(*) FILTER (demand - point > 0.000001) AS n_stockouts,
    coalesce(sum(demand - point) FILTER (demand - point > 0.000001), 0) AS units_short
FROM checks GROUP BY ALL"""

# Exact per-row errors whose percentiles ``approx_error_quantiles`` estimates.
TRAINABLE_ROW_ERRORS = f"""WITH {dataset_ctes_sql()}
SELECT promo_flag_week, abs(target_next_week - lag_1) AS abs_error FROM trainable"""
