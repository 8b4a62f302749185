"""DuckDB SQL equivalents of the ``plans.datasets`` queries, run over views named after the input tables."""

from shelfcast.plans.invoices_sql import WEEKLY_COLUMNS


def features_sql(weekly_table: str) -> str:
    """Return a SQL query that adds the feature and target columns to ``weekly_table``."""
    return f"""
    SELECT *, lag(units_week, 1) OVER series AS lag_1, lag(units_week, 2) OVER series AS lag_2,
        lag(units_week, 4) OVER series AS lag_4,
        CASE WHEN count(*) OVER last_4 = 4 THEN avg(units_week) OVER last_4 END AS roll_mean_4,
        CASE WHEN count(*) OVER last_8 = 8 THEN avg(units_week) OVER last_8 END AS roll_mean_8,
        month(week_start)::INTEGER AS "month", weekofyear(week_start)::INTEGER AS weekofyear,
        lead(units_week) OVER series AS target_next_week
    FROM {weekly_table}
    WINDOW series AS (PARTITION BY sku_id ORDER BY week_start),
        last_4 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        last_8 AS (PARTITION BY sku_id ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""


def dataset_ctes_sql(weekly_table: str = "sku_weekly", min_weeks: int = 8) -> str:
    """Return the CTEs that build the train/test dataset from ``weekly_table``."""
    return f"""
enough_history AS (
    SELECT * FROM {weekly_table} QUALIFY count(*) OVER (PARTITION BY sku_id) >= {min_weeks}
), featured AS ({features_sql("enough_history")}
), trainable AS (
    SELECT * FROM featured WHERE COLUMNS(*) IS NOT NULL
), eligible AS (
    SELECT * FROM trainable QUALIFY count(*) OVER (PARTITION BY sku_id) >= {min_weeks} + 6
), dataset AS (
    SELECT *, if(row_number() OVER (PARTITION BY sku_id ORDER BY week_start DESC) <= 6, 'test', 'train') AS split
    FROM eligible
)"""


WEEKLY_FEATURES = f"WITH {dataset_ctes_sql()} SELECT * FROM featured"

FORECAST_DATASET_BUILD = f"WITH {dataset_ctes_sql()} SELECT * FROM dataset"

LINE_ITEMS_TO_DATASET = f"""
WITH weeks AS (SELECT {WEEKLY_COLUMNS} FROM line_items GROUP BY 1, 2), {dataset_ctes_sql("weeks", min_weeks=20)}
SELECT * FROM dataset"""

GLOBAL_CUTOFF_SPLIT = f"""WITH {dataset_ctes_sql()}
SELECT *, if(week_start > cutoff_week, 'test', 'train') AS split
FROM (SELECT *, max(week_start) OVER () - 42 AS cutoff_week FROM trainable)"""

MODEL_INPUT_ENCODING = f"""
WITH at_cutoff AS ({GLOBAL_CUTOFF_SPLIT}
), vocabulary AS (
    SELECT sku_id, (row_number() OVER (ORDER BY sku_id) - 1)::INTEGER AS sku_code
    FROM at_cutoff WHERE split = 'train' GROUP BY sku_id
)
SELECT sku_id, week_start, split, sku_code, lag_1, lag_2, lag_4, roll_mean_4, roll_mean_8,
    avg_net_price, avg_discount_pct, promo_flag_week, "month", weekofyear, target_next_week
FROM at_cutoff LEFT JOIN vocabulary USING (sku_id)"""

CALENDAR_WEEK_FEATURES = f"""
WITH every_week AS (
    SELECT sku_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM sku_weekly GROUP BY sku_id
), filled AS (
    SELECT sku_id, week_start, held.units_week IS NOT NULL AS observed,
        coalesce(held.units_week, 0) AS units_week, coalesce(held.promo_flag_week, 0) AS promo_flag_week,
        last_value(avg_net_price IGNORE NULLS) OVER (PARTITION BY sku_id ORDER BY week_start) AS last_net_price
    FROM every_week LEFT JOIN sku_weekly held USING (sku_id, week_start)
)
SELECT * EXCLUDE ("month", weekofyear) FROM ({features_sql("filled")})"""

SKU_ELIGIBILITY = f"""WITH {dataset_ctes_sql()}
SELECT sku_id, count(*) AS weekly_rows, count(trainable.lag_1) AS trainable_rows,
    CASE WHEN weekly_rows < 8 THEN 'short_history' WHEN trainable_rows < 14 THEN 'too_few_trainable'
        ELSE 'eligible' END AS status,
    max(week_start) FILTER (split = 'train') AS last_train_week,
    min(week_start) FILTER (split = 'test') AS first_test_week
FROM sku_weekly LEFT JOIN trainable USING (sku_id, week_start) LEFT JOIN dataset USING (sku_id, week_start)
GROUP BY sku_id"""

_STAGE_ROWS = {
    "loaded": "sku_weekly",
    "enough_history": "enough_history",
    "trainable": "trainable",
    "eligible": "eligible",
    "train": "dataset WHERE split = 'train'",
    "test": "dataset WHERE split = 'test'",
}

DATASET_STAGE_FUNNEL = f"WITH {dataset_ctes_sql()}" + " UNION ALL ".join(
    f"""
SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT sku_id) AS n_skus,
    min(week_start) AS first_week, max(week_start) AS last_week
FROM {from_clause}"""
    for stage_no, (stage, from_clause) in enumerate(_STAGE_ROWS.items(), start=1)
)

DATASET_PREVIEW = f"""WITH {dataset_ctes_sql()}
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY sku_id, week_start))::INTEGER AS row_no,
    * EXCLUDE (split)
FROM dataset QUALIFY row_no <= 5"""
