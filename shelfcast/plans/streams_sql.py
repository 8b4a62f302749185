"""DuckDB SQL equivalents of ``plans.streams``, run against views named after the input tables."""

from shelfcast.plans.datasets_sql import features_sql
from shelfcast.plans.demand_sql import WEEKLY_TABLE_REBUILD
from shelfcast.plans.invoices_sql import (
    EXPORT_STEPS,
    LINE_VALUES,
    STAGING_STEPS,
    WEEKLY_COLUMNS,
)

STREAM_INVOICE_INGEST = f"""WITH {EXPORT_STEPS}
SELECT source_file, timezone('UTC', verdicts.received_at) AS received_at, {LINE_VALUES}
FROM cleaned JOIN verdicts USING (source_file)
QUALIFY row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY verdicts.received_at, source_file, line_no) = 1"""

STREAM_FILE_MONITOR = f"""WITH {EXPORT_STEPS}
SELECT timezone('UTC', received_at)::DATE AS received_date, status, count(*) AS n_files,
    sum(detail_rows)::BIGINT AS detail_rows, timezone('UTC', max(received_at)) AS last_received_at
FROM verdicts GROUP BY 1, 2"""

STREAM_WEEKLY_DEMAND = WEEKLY_TABLE_REBUILD

STREAM_STAGING_TO_WEEKLY = f"""WITH {STAGING_STEPS}
SELECT {WEEKLY_COLUMNS}, count(*) AS n_lines FROM first_staged GROUP BY 1, 2"""

STREAM_LATEST_FEATURES = f"""
SELECT week_start, sku_id, units_week, avg_net_price, avg_discount_pct, promo_flag_week,
    count(*) OVER (PARTITION BY sku_id) AS history_weeks,
    lag_1, lag_2, lag_4, roll_mean_4, roll_mean_8, "month", weekofyear
FROM ({features_sql("sku_weekly")}) QUALIFY target_next_week IS NULL"""

STREAM_ERROR_MONITOR = f"""
SELECT week_start, promo_flag_week, count(*) AS n_rows,
    avg(abs(units_week - lag_2)) AS mae, sqrt(avg(pow(units_week - lag_2, 2))) AS rmse,
    sum(units_week) AS total_actual, sum(lag_2) AS total_prediction
FROM ({features_sql("sku_weekly")}) WHERE lag_2 IS NOT NULL GROUP BY 1, 2"""
