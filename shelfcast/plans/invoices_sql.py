"""DuckDB SQL equivalents of ``plans.invoices``, run against views named after the input tables."""

from __future__ import annotations

from shelfcast.functions.parsing import MISSING_MARKERS
from shelfcast.schemas import LINE_ITEMS, STAGING, WEEKLY, TableSpec

_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
LINE_VALUES = """invoice_num, invoice_date, sku_id, description, units, reg_unit_price, net_unit_price,
    discount_pct, promo_flag"""


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def _parse_amount_sql(text: str) -> str:
    normalized = _trim_sql(f"replace({text}, ',', '')")
    return rf"""CASE WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST({normalized} AS DECIMAL(18, 4)) END"""


def _parse_date_sql(text: str, lenient: bool) -> str:
    trimmed = _trim_sql(text)
    day_first = f"try_strptime({trimmed}, '%d/%m/%Y')" if lenient else "NULL"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d\d\d')
            THEN coalesce(try_strptime({trimmed}, '%m/%d/%Y'), {day_first})::DATE
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d') AND {lenient}
            THEN try_strptime({trimmed}[:-3] || '20' || {trimmed}[-2:], '%m/%d/%Y')::DATE
        WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')::DATE END"""


def _parse_lines_sql(relation: str, lenient: bool = False) -> str:
    return f"""
    SELECT *, (discount_pct > 30)::INTEGER AS promo_flag,
        invoice_num IS NOT NULL AND sku_id IS NOT NULL AND invoice_date IS NOT NULL AND units IS NOT NULL AS usable
    FROM (
        SELECT *, CASE WHEN reg_unit_price > 0 AND net_unit_price IS NOT NULL THEN greatest(0, round_even(
            (reg_unit_price::DOUBLE - net_unit_price::DOUBLE) / reg_unit_price::DOUBLE * 100, 0))
            ELSE 0 END::INTEGER AS discount_pct
        FROM (
            SELECT *, inv_num AS invoice_num, sku_id_raw AS sku_id, description_raw AS description,
                {_parse_date_sql("invoice_date_raw", lenient)} AS invoice_date, {_parse_amount_sql("qty_raw")} AS units,
                {_parse_amount_sql("reg_unit_raw")} AS reg_unit_price, {_parse_amount_sql("net_unit_raw")} AS net_unit_price
            FROM {relation}))"""


# CTEs that tokenize the CSV exports into one row per field, then rebuild the records from those fields.
EXPORT_STEPS = rf"""
token_lists AS (
    SELECT source_file, regexp_extract_all(
        regexp_replace(content, '^\x{{FEFF}}', '') || chr(10), '("([^"]|"")*")?[^,\n]*[,\n]') AS tokens
    FROM invoice_files WHERE ends_with(source_file, '.csv')
), tokens AS (
    SELECT source_file, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM token_lists
), bare_tokens AS (
    SELECT source_file, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS bare,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY source_file ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens
), placed_tokens AS (
    SELECT *, token_no - min(token_no) OVER own_record AS place FROM bare_tokens
    WINDOW own_record AS (PARTITION BY source_file, record_no)
    QUALIFY count(*) OVER own_record > 1 OR NOT regexp_full_match(bare, '[ \t]*')
), fields AS MATERIALIZED (
    SELECT source_file, record_no, place,
        record_no = min(record_no) OVER (PARTITION BY source_file) AS in_header,
        bare LIKE '"%' AND NOT regexp_matches(bare, '^"([^"]|"")*"([^"]|$)') AS never_closes,
        CASE WHEN bare LIKE '"%' THEN replace(regexp_replace(bare, '^"(([^"]|"")*)"', '\1'), '""', '"')
            ELSE bare END AS cell
    FROM placed_tokens
), headers AS (
    SELECT source_file, count(*) AS width,
        min(place) FILTER (cell = 'RecType') AS type_at,
        min(place) FILTER (cell = 'InvNum') AS invoice_at,
        min(place) FILTER (cell = 'InvoiceDate') AS sku_at,
        min(place) FILTER (cell = 'CustAddr1') AS brand_at,
        min(place) FILTER (cell = 'CustAddr2') AS description_at,
        min(place) FILTER (cell = 'Trip') AS regular_at,
        min(place) FILTER (cell = 'ZipCode') AS net_at,
        count(*) FILTER (cell = '' AND place IN (28, 29)) = 2 AS has_unnamed
    FROM fields WHERE in_header GROUP BY source_file
), detail_records AS (
    SELECT source_file, record_no, row_number() OVER (PARTITION BY source_file ORDER BY record_no) AS line_no
    FROM fields JOIN headers USING (source_file)
    WHERE place = type_at AND {_trim_sql("cell")} = 'Detail'
), verdicts AS (
    SELECT source_file, received_at, CASE
            WHEN NOT ends_with(source_file, '.csv') THEN 'ignored'
            WHEN width IS NULL THEN 'empty'
            WHEN never_closes OR last_place >= width THEN 'malformed'
            WHEN details IS NULL THEN 'no_detail'
            WHEN invoice_at + sku_at + description_at + regular_at + net_at IS NULL OR NOT has_unnamed
                THEN 'missing_column'
            ELSE 'accepted' END AS status,
        CASE WHEN status = 'accepted' THEN details ELSE 0 END AS detail_rows
    FROM invoice_files
    LEFT JOIN headers USING (source_file)
    LEFT JOIN (
        SELECT source_file, bool_or(never_closes) AS never_closes, max(place) AS last_place FROM fields GROUP BY 1
    ) USING (source_file)
    LEFT JOIN (SELECT source_file, count(*) AS details FROM detail_records GROUP BY 1) USING (source_file)
), extracted AS (
    SELECT source_file, line_no::INTEGER AS line_no,
        max(cell) FILTER (place = invoice_at) AS inv_num,
        max(cell) FILTER (place = 28) AS invoice_date_raw,
        max(cell) FILTER (place = sku_at) AS sku_id_raw,
        max(cell) FILTER (place = brand_at) AS brand_raw,
        max(cell) FILTER (place = description_at) AS description_raw,
        max(cell) FILTER (place = 29) AS qty_raw,
        max(cell) FILTER (place = regular_at) AS reg_unit_raw,
        max(cell) FILTER (place = net_at) AS net_unit_raw
    FROM fields
    JOIN detail_records USING (source_file, record_no)
    JOIN headers USING (source_file)
    JOIN verdicts USING (source_file)
    WHERE status = 'accepted' AND cell NOT IN ({_MARKERS})
    GROUP BY source_file, line_no
), typed_lines AS MATERIALIZED ({_parse_lines_sql("extracted")}
), cleaned AS (
    SELECT * FROM typed_lines WHERE usable
), first_lines AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY source_file, line_no) = 1
)"""

# CTEs that compute the rows a load of the exports appends to the existing line items.
LOAD_STEPS = f"""{EXPORT_STEPS},
candidates AS (
    SELECT * FROM cleaned ANTI JOIN line_items USING (source_file)
), appended AS (
    SELECT * FROM candidates ANTI JOIN line_items USING (invoice_num, sku_id)
    QUALIFY row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY source_file, line_no) = 1
), lines_after_load AS (
    SELECT source_file, {LINE_VALUES}, false AS is_new FROM line_items
    UNION ALL SELECT source_file, {LINE_VALUES}, true FROM appended
)"""

STAGING_STEPS = f"""
typed_staging AS ({_parse_lines_sql("invoice_detail_raw")}
), first_staged AS (
    SELECT * FROM typed_staging WHERE usable
    QUALIFY row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY id) = 1
)"""

INVOICE_FILE_VALIDATION = (
    f"WITH {EXPORT_STEPS} SELECT source_file, status, detail_rows FROM verdicts"
)

INVOICE_DETAIL_EXTRACT = f"WITH {EXPORT_STEPS} SELECT * FROM extracted"

INVOICE_LINE_CLEANING = (
    f"WITH {EXPORT_STEPS} SELECT source_file, line_no, {LINE_VALUES} FROM cleaned"
)

INVOICE_LINE_QUARANTINE = f"""WITH {EXPORT_STEPS}
SELECT source_file, line_no, CASE
        WHEN inv_num IS NULL THEN 'no_invoice'
        WHEN invoice_date IS NULL THEN 'bad_date'
        WHEN sku_id_raw IS NULL THEN 'no_sku'
        ELSE 'bad_units' END AS reason,
    inv_num, invoice_date_raw, sku_id_raw, qty_raw
FROM typed_lines WHERE NOT usable"""

INVOICE_DUPLICATE_LINES = f"""WITH {EXPORT_STEPS}
SELECT lost.source_file, lost.line_no, invoice_num, sku_id, lost.units,
    kept.source_file AS kept_file, kept.line_no AS kept_line_no, kept.units AS kept_units,
    lost.invoice_date <> kept.invoice_date OR lost.units <> kept.units
        OR lost.reg_unit_price IS DISTINCT FROM kept.reg_unit_price
        OR lost.net_unit_price IS DISTINCT FROM kept.net_unit_price AS differs
FROM cleaned lost JOIN first_lines kept USING (invoice_num, sku_id)
WHERE lost.source_file <> kept.source_file OR lost.line_no <> kept.line_no"""

INVOICE_LOAD_AUDIT = f"""WITH {LOAD_STEPS}
SELECT source_file, CASE
        WHEN source_file IN (SELECT source_file FROM line_items) THEN 'already_loaded'
        WHEN status <> 'accepted' THEN 'failed'
        ELSE 'loaded' END AS outcome,
    coalesce(offered, 0) AS candidate_rows, coalesce(taken, 0) AS inserted_rows,
    candidate_rows - inserted_rows AS skipped_rows
FROM verdicts
LEFT JOIN (SELECT source_file, count(*) AS offered FROM candidates GROUP BY 1) USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS taken FROM appended GROUP BY 1) USING (source_file)
WHERE status <> 'ignored'"""

CHANGED_REDELIVERIES = f"""WITH {EXPORT_STEPS},
again AS (
    SELECT source_file FROM verdicts SEMI JOIN line_items USING (source_file) WHERE status = 'accepted'
), fresh AS (
    SELECT * FROM cleaned SEMI JOIN again USING (source_file)
    QUALIFY row_number() OVER (PARTITION BY source_file, invoice_num, sku_id ORDER BY line_no) = 1
), kept AS (
    SELECT * FROM line_items SEMI JOIN again USING (source_file)
)
SELECT source_file, invoice_num, sku_id,
    CASE WHEN kept.units IS NULL THEN 'added' WHEN fresh.units IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    kept.units AS stored_units, fresh.units AS new_units,
    kept.net_unit_price AS stored_net_price, fresh.net_unit_price AS new_net_price
FROM kept FULL JOIN fresh USING (source_file, invoice_num, sku_id)
WHERE kept.invoice_date IS DISTINCT FROM fresh.invoice_date OR kept.units IS DISTINCT FROM fresh.units
    OR kept.reg_unit_price IS DISTINCT FROM fresh.reg_unit_price
    OR kept.net_unit_price IS DISTINCT FROM fresh.net_unit_price"""

STAGING_RECOVERY_MERGE = f"""WITH {STAGING_STEPS}
SELECT id AS staging_id, source_file, {LINE_VALUES}
FROM first_staged ANTI JOIN line_items USING (invoice_num, sku_id)"""

TABLE_CONSTRAINT_CHECK = f"""WITH {STAGING_STEPS},
findings AS (
    SELECT id, source_file,
        inv_num IS NULL AS invoice_num_required,
        sku_id_raw IS NULL AS sku_id_required,
        invoice_date IS NULL AS invoice_date_required,
        units IS NULL AS units_required,
        reg_unit_raw IS NOT NULL AND reg_unit_price IS NULL AS reg_price_numeric,
        net_unit_raw IS NOT NULL AND net_unit_price IS NULL AS net_price_numeric,
        inv_num IS NOT NULL AND sku_id_raw IS NOT NULL
            AND id > min(id) OVER (PARTITION BY inv_num, sku_id_raw) AS invoice_sku_unique
    FROM typed_staging
    UNION ALL SELECT NULL, NULL, false, false, false, false, false, false, false
)
SELECT rule_name, count(*) FILTER (broken) AS violations,
    count(DISTINCT source_file) FILTER (broken) AS n_files, min(id) FILTER (broken) AS first_id
FROM (UNPIVOT findings ON COLUMNS(* EXCLUDE (id, source_file)) INTO NAME rule_name VALUE broken)
GROUP BY rule_name"""

STAGING_RECONCILIATION = f"""WITH {STAGING_STEPS}
SELECT staged.source_file, count(*) AS staged_rows,
    count(*) FILTER (NOT usable) AS invalid_rows,
    count(*) FILTER (usable AND kept.source_file = staged.source_file) AS stored_here_rows,
    count(*) FILTER (usable AND kept.source_file <> staged.source_file) AS stored_elsewhere_rows,
    count(*) FILTER (usable AND kept.source_file IS NULL) AS missing_rows,
    timezone('UTC', max(inserted_at)) AS last_inserted_at
FROM typed_staging staged LEFT JOIN line_items kept USING (invoice_num, sku_id)
GROUP BY staged.source_file"""

SKU_ID_VARIANTS = """
SELECT *, first_value(sku_id) OVER spellings AS main_sku_id, first_value(n_lines) OVER spellings AS main_lines
FROM (SELECT sku_id, count(*) AS n_lines, sum(units)::DECIMAL(28, 4) AS total_units FROM line_items GROUP BY sku_id)
WINDOW spellings AS (PARTITION BY upper(ltrim(trim(sku_id, ' '), '0')) ORDER BY n_lines DESC, sku_id)
QUALIFY sku_id <> main_sku_id"""


def _constraint_violations_sql(spec: TableSpec) -> str:
    required_columns = (column.name for column in spec.schema if not column.nullable)
    rules = {
        f"not_null({name})": f"count(*) - count({name})" for name in required_columns
    }
    rules |= {
        f"unique({key})": f"count(*) - count(DISTINCT ({key}))"
        for key in map(", ".join, spec.unique)
    }
    return " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule_name, {violations} AS violations FROM {spec.name}"
        for rule, violations in rules.items()
    )


STORED_TABLE_INTEGRITY = " UNION ALL ".join(
    map(_constraint_violations_sql, (STAGING, LINE_ITEMS, WEEKLY))
)

# Select list that aggregates line items by week and SKU. Must be followed by FROM and GROUP BY 1, 2.
WEEKLY_COLUMNS = """date_trunc('week', invoice_date)::DATE AS week_start, sku_id,
    sum(units)::DOUBLE AS units_week,
    sum(net_unit_price)::DOUBLE / count(net_unit_price) AS avg_net_price,
    sum(discount_pct)::DOUBLE / count(*) AS avg_discount_pct,
    max(promo_flag) AS promo_flag_week"""

INVOICE_FULL_REFRESH = (
    f"WITH {EXPORT_STEPS} SELECT {WEEKLY_COLUMNS} FROM first_lines GROUP BY 1, 2"
)

_REPLAYED_VALUES = LINE_VALUES.replace("description,", "")

QUARANTINE_REPLAY = f"""WITH {EXPORT_STEPS},
held AS (SELECT * FROM extracted ANTI JOIN cleaned USING (source_file, line_no)
), retyped AS ({_parse_lines_sql("held", lenient=True)}
), appended AS (
    SELECT source_file, line_no, 'recovered' AS outcome FROM retyped ANTI JOIN cleaned USING (invoice_num, sku_id)
    WHERE usable QUALIFY row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY source_file, line_no) = 1
)
SELECT source_file, line_no, coalesce(outcome, 'duplicate') AS outcome, {_REPLAYED_VALUES}
FROM retyped LEFT JOIN appended USING (source_file, line_no) WHERE usable
UNION ALL BY NAME SELECT source_file, line_no, 'unusable' AS outcome FROM retyped WHERE NOT usable"""

CORRECTED_FILE_RELOAD = f"""WITH corrected AS MATERIALIZED ({CHANGED_REDELIVERIES}), {EXPORT_STEPS},
staying AS (SELECT * FROM line_items ANTI JOIN corrected USING (source_file)
), revised AS (
    SELECT {LINE_VALUES} FROM staying
    UNION ALL SELECT {LINE_VALUES}
    FROM cleaned SEMI JOIN corrected USING (source_file) ANTI JOIN staying USING (invoice_num, sku_id)
    QUALIFY row_number() OVER (PARTITION BY invoice_num, sku_id ORDER BY source_file, line_no) = 1
), old_weeks AS (SELECT {WEEKLY_COLUMNS} FROM line_items GROUP BY 1, 2)
SELECT * FROM (SELECT week_start, sku_id, units_week AS old_units_week FROM old_weeks)
FULL JOIN (SELECT {WEEKLY_COLUMNS} FROM revised GROUP BY 1, 2) USING (week_start, sku_id)"""


def _repair_outcomes_sql(table: str, key: str, required_columns: str) -> str:
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in f"{key}, {required_columns}".split(", ")
    )
    return f"""
SELECT '{table}' AS table_name, row_no,
    CASE WHEN kept_row_no IS NULL THEN 'missing_value' WHEN kept_row_no = row_no THEN 'kept'
        ELSE 'repeated_key' END AS outcome, kept_row_no
FROM (
    SELECT row_no, if({is_complete}, min(row_no) OVER (PARTITION BY {key}, {is_complete}), NULL) AS kept_row_no
    FROM unchecked_{table})"""


# Omits the newly generated IDs, which may have gaps.
REPAIR_OUTCOMES = f"""
{_repair_outcomes_sql("line_items", "invoice_num, sku_id", "source_file, invoice_date, units, discount_pct, promo_flag")}
UNION ALL {_repair_outcomes_sql("sku_weekly", "week_start, sku_id", "units_week, promo_flag_week")}"""

# IDs may have gaps and load timestamps vary, so these queries omit both and return the new rows in ID order.
LINES_APPENDED_BY_LOAD = f"""WITH {LOAD_STEPS}
SELECT source_file, {LINE_VALUES} FROM appended ORDER BY source_file, line_no"""

LINES_AFTER_RESET = f"""WITH {EXPORT_STEPS}
SELECT source_file, {LINE_VALUES} FROM first_lines ORDER BY source_file, line_no"""

STAGING_ROWS_ADDED_BY_LOAD = f"""WITH {LOAD_STEPS}
SELECT source_file, inv_num, invoice_date_raw, sku_id_raw, description_raw, brand_raw,
    units::VARCHAR AS qty_raw, reg_unit_price::VARCHAR AS reg_unit_raw, net_unit_price::VARCHAR AS net_unit_raw
FROM candidates ORDER BY source_file, line_no"""

STAGING_ROWS_KEPT_BY_LOAD = f"""WITH {EXPORT_STEPS}
SELECT * REPLACE (timezone('UTC', inserted_at) AS inserted_at) FROM invoice_detail_raw
ANTI JOIN (
    SELECT source_file FROM verdicts ANTI JOIN line_items USING (source_file) WHERE status = 'accepted'
) USING (source_file)"""
