"""DuckDB SQL for the dataset used by ``plans.boosted``, run over views named after the input tables."""

from shelfcast.plans.datasets_sql import dataset_ctes_sql
from shelfcast.plans.invoices_sql import LOAD_STEPS, WEEKLY_COLUMNS

DATASET_AFTER_LOAD = f"""WITH {LOAD_STEPS},
weeks AS (SELECT {WEEKLY_COLUMNS} FROM lines_after_load GROUP BY 1, 2), {dataset_ctes_sql("weeks")}
SELECT * FROM dataset"""
