"""SQL statements (DuckDB dialect) of what the jobs in ``tablewash.queries`` return.

They restate the cleansing rules independently of the Spark code: dates are
checked with calendar arithmetic instead of a date parser, numbers with
patterns and casts, and totals are summed as decimals. Tables are referenced
by their stored names (``raw_orders``, ``upload_events``, ``catalog_columns``).
"""

from __future__ import annotations

_WS = r"[\s\x0B\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_DATA = "order_id, customer_name, email, order_date, product, quantity, unit_price, country, status, notes"


def _tidy(c: str) -> str:
    return f"CASE WHEN upper(trim({c}, ' ')) = 'NULL' THEN NULL ELSE trim({c}, ' ') END"


def _title(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ') END"
    )


_FORM_NAMES = ("yyyy-M-d", "d/M/yyyy", "yyyy/M/d", "MMM d yyyy", "MMMM d yyyy", "d-M-yyyy")


def _date_cases(x: str) -> list[tuple[str, str]]:
    """(accepted, yyyy-MM-dd) per form, in priority order, by shape and calendar arithmetic."""
    ws = _WS
    forms = [
        (rf"^{ws}*([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){ws}*$", 1, 2, 3, None),
        (rf"^{ws}*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){ws}*$", 3, 2, 1, None),
        (rf"^{ws}*([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}}){ws}*$", 1, 2, 3, None),
        (rf"^{ws}*([A-Za-z]{{3}}){ws}+([0-9]{{1,2}}){ws}+([0-9]{{4}}){ws}*$", 3, 1, 2, "short"),
        (rf"^{ws}*([A-Za-z]{{3,9}}){ws}+([0-9]{{1,2}}){ws}+([0-9]{{4}}){ws}*$", 3, 1, 2, "full"),
        (rf"^{ws}*([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}}){ws}*$", 3, 2, 1, None),
    ]
    shorts = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    fulls = "['january','february','march','april','may','june','july','august','september','october','november','december']"
    cases = []
    for pattern, yi, mi, di, names in forms:
        y = f"TRY_CAST(regexp_extract({x}, '{pattern}', {yi}) AS INTEGER)"
        d = f"TRY_CAST(regexp_extract({x}, '{pattern}', {di}) AS INTEGER)"
        mtext = f"regexp_extract({x}, '{pattern}', {mi})"
        if names == "short":
            m = f"NULLIF(list_position({shorts}, lower({mtext})), 0)"
        elif names == "full":
            m = f"NULLIF(list_position({fulls}, lower({mtext})), 0)"
        else:
            m = f"TRY_CAST({mtext} AS INTEGER)"
        valid = (
            f"regexp_matches({x}, '{pattern}') AND {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= "
            f"CASE WHEN {m} = 2 THEN CASE WHEN ({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0 THEN 29 ELSE 28 END "
            f"WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
        )
        cases.append((valid, f"printf('%04d-%02d-%02d', {y}, {m}, {d})"))
    return cases


def _date(x: str) -> str:
    return "CASE " + " ".join(f"WHEN {v} THEN {r}" for v, r in _date_cases(x)) + " END"


def _date_form(x: str) -> str:
    whens = " ".join(f"WHEN {v} THEN '{n}'" for (v, _), n in zip(_date_cases(x), _FORM_NAMES, strict=True))
    return f"CASE WHEN {x} IS NULL THEN 'null' {whens} ELSE 'unparsed' END"


def _quantity(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN "
        f"TRY_CAST(CASE WHEN regexp_matches(regexp_extract({x}, '^([+-]?[0-9]*)', 1), '[0-9]') "
        f"THEN regexp_extract({x}, '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END"
    )


def _price(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({x}), '[+-]?(nan|inf|infinity)') THEN "
        f"CASE WHEN contains(lower({x}), 'nan') THEN 'NaN'::DOUBLE WHEN starts_with({x}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END"
    )


def _round2(x: str) -> str:
    return (
        f"CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE COALESCE(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE), round({x}, 2)) END"
    )


_EMAIL = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}$"

# Raw rows after trimming and NULL tokens, every column, duplicates kept.
TIDY_ROWS_SQL = (
    "SELECT " + ", ".join(f"{_tidy(c)} AS {c}" for c in _DATA.split(", ")) + ", source_file FROM raw_orders"
)


def _normalized(source: str, keep: str = "") -> str:
    cols = {c: _tidy(c) for c in _DATA.split(", ")}
    cols["customer_name"] = _title(cols["customer_name"])
    cols["country"] = _title(cols["country"])
    cols["email"] = f"lower({cols['email']})"
    cols["status"] = f"lower({cols['status']})"
    cols["order_date"] = _date(cols["order_date"])
    cols["quantity"] = _quantity(cols["quantity"])
    cols["unit_price"] = _price(cols["unit_price"])
    extra = f", {keep}" if keep else ""
    return "SELECT " + ", ".join(f"{e} AS {c}" for c, e in cols.items()) + f"{extra} FROM {source}"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


_RULES = {
    "order_id_missing": _missing("order_id"),
    "customer_name_missing": _missing("customer_name"),
    "product_missing": _missing("product"),
    "country_missing": _missing("country"),
    "order_date_invalid": "order_date IS NULL",
    "email_invalid": f"(email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL}'))",
    "quantity_invalid": "NOT COALESCE(quantity BETWEEN 1 AND 10000, false)",
    "unit_price_invalid": "NOT COALESCE(unit_price > 0, false)",
}
_STAGE = (
    "CASE WHEN " + " OR ".join(_RULES[r] for r in list(_RULES)[:5]) + " THEN 'mandatory' "
    f"WHEN {_RULES['email_invalid']} THEN 'email' "
    f"WHEN {_RULES['quantity_invalid']} OR {_RULES['unit_price_invalid']} THEN 'numeric' END"
)

# Distinct raw rows with their copies, normalised, with the first failing stage.
STAGED_ROWS_SQL = (
    f"WITH g AS (SELECT {_DATA}, count(*) AS copies FROM raw_orders GROUP BY ALL), "
    f"n AS ({_normalized('g', 'copies')}) SELECT *, {_STAGE} AS stage FROM n"
)

# The clean rows without the run stamp.
CLEAN_ROWS_SQL = (
    f"WITH s AS ({STAGED_ROWS_SQL}) SELECT order_id, customer_name, email, order_date, product, quantity, "
    f"unit_price, country, notes, {_round2('quantity * unit_price')} AS order_total, '1.0.0' AS pipeline_version, "
    "NULLIF(status, '') AS status FROM s WHERE stage IS NULL"
)

TRIM_STRINGS_SQL = (
    "SELECT " + ", ".join(f"trim({c}, ' ') AS {c}" for c in _DATA.split(", ")) + ", source_file FROM raw_orders"
)
NULLIFY_NULL_TOKENS_SQL = TIDY_ROWS_SQL
TITLE_CASE_NAMES_SQL = (
    f"WITH t AS ({TIDY_ROWS_SQL}) SELECT order_id, {_title('customer_name')} AS customer_name, email, order_date, "
    f"product, quantity, unit_price, {_title('country')} AS country, status, notes, source_file FROM t"
)
LOWER_CASE_CODES_SQL = (
    f"WITH t AS ({TIDY_ROWS_SQL}) SELECT order_id, customer_name, lower(email) AS email, order_date, product, "
    "quantity, unit_price, country, lower(status) AS status, notes, source_file FROM t"
)
NORMALIZE_ORDER_DATES_SQL = (
    f"SELECT order_date AS order_date_raw, {_date('order_date')} AS order_date "
    "FROM (SELECT DISTINCT order_date FROM raw_orders WHERE order_date IS NOT NULL)"
)
CAST_QUANTITY_SQL = (
    f"SELECT quantity AS quantity_raw, {_quantity('quantity')} AS quantity "
    f"FROM (SELECT DISTINCT quantity FROM ({TIDY_ROWS_SQL}) WHERE quantity IS NOT NULL)"
)
CAST_UNIT_PRICE_SQL = (
    f"SELECT unit_price AS unit_price_raw, {_price('unit_price')} AS unit_price "
    f"FROM (SELECT DISTINCT unit_price FROM ({TIDY_ROWS_SQL}) WHERE unit_price IS NOT NULL)"
)
DERIVE_ORDER_TOTAL_SQL = (
    f"WITH t AS (SELECT order_id, {_quantity('quantity')} AS quantity, {_price('unit_price')} AS unit_price "
    f"FROM ({TIDY_ROWS_SQL})) SELECT order_id, quantity, unit_price, {_round2('quantity * unit_price')} AS order_total FROM t"
)
DROP_EXACT_DUPLICATES_SQL = f"SELECT DISTINCT {_DATA} FROM raw_orders"
REQUIRE_FIELDS_SQL = (
    f"WITH t AS ({TIDY_ROWS_SQL}) SELECT order_id, customer_name, email, {_date('order_date')} AS order_date, "
    "product, quantity, unit_price, country, status, notes, source_file FROM t WHERE "
    + " AND ".join(f"NOT {_missing(c)}" for c in ("order_id", "customer_name", "product", "country"))
    + f" AND {_date('order_date')} IS NOT NULL"
)
VALIDATE_EMAIL_SQL = (
    f"WITH t AS ({LOWER_CASE_CODES_SQL}) SELECT * FROM t WHERE email IS NULL OR regexp_full_match(email, '{_EMAIL}')"
)
VALIDATE_QUANTITY_SQL = (
    f"WITH t AS ({TIDY_ROWS_SQL}) SELECT order_id, customer_name, email, order_date, product, "
    f"{_quantity('quantity')} AS quantity, unit_price, country, status, notes, source_file FROM t "
    f"WHERE {_quantity('quantity')} BETWEEN 1 AND 10000"
)
VALIDATE_UNIT_PRICE_SQL = (
    f"WITH t AS ({TIDY_ROWS_SQL}) SELECT order_id, customer_name, email, order_date, product, quantity, "
    f"{_price('unit_price')} AS unit_price, country, status, notes, source_file FROM t WHERE {_price('unit_price')} > 0"
)
COUNT_CLEAN_ORDERS_SQL = f"SELECT count(*)::BIGINT AS total_clean_orders FROM ({CLEAN_ROWS_SQL})"
_REVENUE = (
    "CASE WHEN bool_or(isnan(order_total)) THEN 'NaN'::DOUBLE WHEN bool_or(isinf(order_total)) THEN 'inf'::DOUBLE "
    "ELSE CAST(round(sum(CAST(CASE WHEN isnan(order_total) OR isinf(order_total) THEN NULL ELSE order_total END "
    "AS DECIMAL(38, 2))), 2) AS DOUBLE) END"
)
REVENUE_BY_STATUS_SQL = (
    f"SELECT status, count(*)::BIGINT AS orders, {_REVENUE} AS revenue FROM ({CLEAN_ROWS_SQL}) GROUP BY status"
)
ORDERS_BY_COUNTRY_SQL = f"SELECT country, count(*)::BIGINT AS orders FROM ({CLEAN_ROWS_SQL}) GROUP BY country"
TOP_COUNTRIES_SQL = f"{ORDERS_BY_COUNTRY_SQL} ORDER BY orders DESC, country COLLATE \"C\" LIMIT 10"
REPEATED_ORDER_IDS_SQL = (
    f"SELECT order_id, count(*)::BIGINT AS row_count, count(DISTINCT product)::BIGINT AS distinct_products "
    f"FROM ({CLEAN_ROWS_SQL}) GROUP BY order_id HAVING count(*) > 1"
)
NORMALIZED_DUPLICATE_ROWS_SQL = (
    "SELECT order_id, customer_name, email, order_date, product, quantity, unit_price, country, status, notes, "
    f"order_total, count(*)::BIGINT AS copies FROM ({CLEAN_ROWS_SQL}) GROUP BY ALL HAVING count(*) > 1"
)
_COUNTS = (
    f"SELECT sum(copies)::BIGINT AS raw_rows, count(*)::BIGINT AS distinct_rows, "
    "count(*) FILTER (WHERE stage = 'mandatory')::BIGINT AS m, count(*) FILTER (WHERE stage = 'email')::BIGINT AS e, "
    f"count(*) FILTER (WHERE stage = 'numeric')::BIGINT AS n FROM ({STAGED_ROWS_SQL})"
)
QUALITY_FUNNEL_SQL = (
    f"WITH c AS ({_COUNTS}) "
    "SELECT 'duplicates' AS stage, raw_rows AS rows_in, raw_rows - distinct_rows AS rows_dropped, distinct_rows AS rows_out FROM c "
    "UNION ALL SELECT 'mandatory', distinct_rows, m, distinct_rows - m FROM c "
    "UNION ALL SELECT 'email', distinct_rows - m, e, distinct_rows - m - e FROM c "
    "UNION ALL SELECT 'numeric', distinct_rows - m - e, n, distinct_rows - m - e - n FROM c"
)
RUN_SUMMARY_SQL = (
    f"WITH c AS ({_COUNTS}) SELECT raw_rows, (distinct_rows - m - e - n)::BIGINT AS clean_rows, "
    "(raw_rows - (distinct_rows - m - e - n))::BIGINT AS removed_rows FROM c"
)
RULE_VIOLATION_COUNTS_SQL = (
    f"WITH n AS ({_normalized('(SELECT DISTINCT ' + _DATA + ' FROM raw_orders)')}) "
    + " UNION ALL ".join(f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {cond})::BIGINT AS row_count FROM n" for r, cond in _RULES.items())
)
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '')::BIGINT AS blank_rows, "
    f"count(*) FILTER (WHERE upper(trim({c}, ' ')) = 'NULL')::BIGINT AS token_rows FROM raw_orders"
    for c in _DATA.split(", ")
)
DATE_FORMAT_USAGE_SQL = (
    f"SELECT {_date_form('order_date')} AS date_form, count(*)::BIGINT AS row_count FROM raw_orders GROUP BY 1"
)
DUPLICATE_ROW_GROUPS_SQL = (
    f"SELECT {_DATA}, count(*)::BIGINT AS copies, count(DISTINCT source_file)::BIGINT AS files "
    "FROM raw_orders GROUP BY ALL HAVING count(*) > 1"
)
BATCH_ONLY_ROWS_SQL = (
    "SELECT source_file, count(*)::BIGINT AS row_count FROM raw_orders WHERE NOT ends_with(source_file, '.csv') GROUP BY 1"
)
_TRIGGER = "starts_with(event_name, 'ObjectCreated:') AND starts_with(object_key, 'raw/orders/') AND ends_with(object_key, '.csv')"
ARRIVAL_TRIGGER_RUNS_SQL = f"SELECT event_id, event_time, object_key AS triggered_by FROM upload_events WHERE {_TRIGGER}"
FILES_TO_PROCESS_SQL = (
    "SELECT object_key, min(event_time) AS first_event_time, max(event_time) AS last_event_time, "
    f"count(*)::BIGINT AS deliveries, count(DISTINCT event_id)::BIGINT AS uploads FROM upload_events WHERE {_TRIGGER} GROUP BY 1"
)
IGNORED_ARRIVALS_SQL = (
    "SELECT DISTINCT event_id, event_name, object_key, CASE WHEN NOT starts_with(event_name, 'ObjectCreated:') THEN 'not_created' "
    "WHEN NOT starts_with(object_key, 'raw/orders/') THEN 'outside_prefix' ELSE 'wrong_suffix' END AS reason "
    f"FROM upload_events WHERE NOT ({_TRIGGER})"
)
_FILES = (
    "SELECT f.source_file, e.first_event_time, row_number() OVER (ORDER BY e.first_event_time NULLS LAST, f.source_file) AS file_no "
    "FROM (SELECT DISTINCT source_file FROM raw_orders{where}) f LEFT JOIN "
    "(SELECT object_key, min(event_time) AS first_event_time FROM upload_events WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY 1) e "
    "ON f.source_file = e.object_key"
)


def _per_file(csv_only: bool) -> str:
    where = " WHERE ends_with(source_file, '.csv')" if csv_only else ""
    files = _FILES.format(where=where)
    counted = (
        f"SELECT {_DATA}, file_no, count(*) AS n FROM (SELECT * FROM raw_orders{where}) r "
        f"JOIN ({files}) f USING (source_file) GROUP BY ALL"
    )
    grouped = f"SELECT *, min(file_no) OVER (PARTITION BY {_DATA}) AS keeper FROM ({counted})"
    return f"WITH f AS ({files}), g AS ({grouped}), s AS (SELECT *, {_STAGE} AS stage FROM ({_normalized('g', 'file_no, n, keeper')}))"


FUNNEL_BY_SOURCE_FILE_SQL = (
    _per_file(False)
    + " SELECT f.source_file, sum(n)::BIGINT AS raw_rows, sum(n - CASE WHEN file_no = keeper THEN 1 ELSE 0 END)::BIGINT AS duplicate_rows, "
    "count(*) FILTER (WHERE file_no = keeper AND stage = 'mandatory')::BIGINT AS mandatory_drops, "
    "count(*) FILTER (WHERE file_no = keeper AND stage = 'email')::BIGINT AS email_drops, "
    "count(*) FILTER (WHERE file_no = keeper AND stage = 'numeric')::BIGINT AS numeric_drops, "
    "count(*) FILTER (WHERE file_no = keeper AND stage IS NULL)::BIGINT AS clean_rows "
    "FROM s JOIN f USING (file_no) GROUP BY f.source_file"
)
CLEAN_ROWS_ADDED_PER_FILE_SQL = (
    _per_file(True)
    + " SELECT f.source_file, f.first_event_time, "
    "(SELECT count(*) FROM s WHERE s.file_no = f.file_no AND s.keeper = s.file_no AND s.stage IS NULL)::BIGINT AS added_rows FROM f"
)
_RAW_KEEP = ", ".join(f"{c} AS r_{c}" for c in _DATA.split(", "))
_RAW_OUT = ", ".join(f"r_{c} AS {c}" for c in _DATA.split(", "))
REJECTED_ROWS_SQL = (
    f"WITH g AS (SELECT {_DATA}, count(*) AS copies FROM raw_orders GROUP BY ALL), "
    f"s AS (SELECT *, {_STAGE} AS stage FROM ({_normalized('g', 'copies, ' + _RAW_KEEP)})) "
    f"SELECT {_RAW_OUT}, 'duplicates' AS stage FROM s, unnest(range(copies - 1)) "
    f"UNION ALL SELECT {_RAW_OUT}, stage FROM s WHERE stage IS NOT NULL"
)
CRAWL_CLEAN_ORDERS_SQL = f"SELECT status, count(*)::BIGINT AS row_count FROM ({CLEAN_ROWS_SQL}) GROUP BY status"
INFER_CLEAN_SCHEMA_SQL = (
    "SELECT * FROM (VALUES (1, 'order_id', 'string'), (2, 'customer_name', 'string'), (3, 'email', 'string'), "
    "(4, 'order_date', 'string'), (5, 'product', 'string'), (6, 'quantity', 'int'), (7, 'unit_price', 'double'), "
    "(8, 'country', 'string'), (9, 'notes', 'string'), (10, 'order_total', 'double'), (11, 'cleaned_at', 'string'), "
    "(12, 'pipeline_version', 'string'), (13, 'status', 'string')) AS t(ordinal_position, column_name, data_type)"
)

def _accepts_all(c: str, test: str) -> str:
    return f"bool_and(CASE WHEN {c} IS NULL THEN true ELSE {test} END)"


def _inferred_type(c: str) -> str:
    integer = f"regexp_full_match({c}, '[+-]?[0-9]+')"
    checks = [
        ("int", f"{integer} AND TRY_CAST({c} AS INTEGER) IS NOT NULL"),
        ("bigint", f"{integer} AND TRY_CAST({c} AS BIGINT) IS NOT NULL"),
        ("double", f"regexp_full_match({c}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')"),
        ("boolean", f"lower({c}) IN ('true', 'false')"),
    ]
    whens = " ".join(f"WHEN count({c}) > 0 AND {_accepts_all(c, t)} THEN '{k}'" for k, t in checks)
    return f"CASE {whens} ELSE 'string' END"


# Discovered types of the raw columns, in header order.
DISCOVERED_RAW_DEFINITION_SQL = " UNION ALL ".join(
    f"SELECT {i} AS ordinal_position, '{c}' AS column_name, {_inferred_type(c)} AS data_type FROM raw_orders"
    for i, c in enumerate(_DATA.split(", "), start=1)
)
SYNC_RAW_SCHEMA_SQL = (
    "WITH s AS (SELECT column_name, lower(data_type) AS old_type FROM catalog_columns "
    "WHERE database_name = 'lake_db' AND table_name = 'raw_orders'), "
    f"d AS (SELECT column_name, lower(data_type) AS new_type FROM ({DISCOVERED_RAW_DEFINITION_SQL})), "
    "j AS (SELECT COALESCE(s.column_name, d.column_name) AS column_name, old_type, new_type FROM s FULL OUTER JOIN d "
    "ON s.column_name = d.column_name) "
    "SELECT column_name, CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END "
    "AS change_kind, old_type, new_type FROM j WHERE old_type IS DISTINCT FROM new_type"
)
SAVED_REPORTS_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) "
    "SELECT 'total_clean_orders' AS report, NULL::VARCHAR AS group_value, count(*)::BIGINT AS orders, NULL::DOUBLE AS revenue FROM c "
    f"UNION ALL SELECT 'revenue_by_status', status, count(*)::BIGINT, {_REVENUE} FROM c GROUP BY status "
    "UNION ALL SELECT * FROM (SELECT 'top_countries', country, count(*)::BIGINT AS orders, NULL::DOUBLE FROM c GROUP BY country "
    "ORDER BY orders DESC, country COLLATE \"C\" LIMIT 10)"
)

LATE_ORDER_PROFILE_SQL = (
    f"WITH f AS ({_FILES.format(where='')}), "
    f"g AS (SELECT {_DATA}, min(file_no) AS keeper FROM raw_orders JOIN f USING (source_file) GROUP BY ALL), "
    f"s AS (SELECT *, {_STAGE} AS stage FROM ({_normalized('g', 'keeper')})), "
    "d AS (SELECT CAST(f.first_event_time AS DATE) - CAST(s.order_date AS DATE) AS days FROM s JOIN f ON s.keeper = f.file_no "
    "WHERE s.stage IS NULL) "
    "SELECT CASE WHEN days < 0 THEN 'after upload' WHEN days <= 3 THEN '0-3 days' WHEN days <= 30 THEN '4-30 days' "
    "WHEN days <= 365 THEN '31-365 days' ELSE 'over 365 days' END AS lateness, count(*)::BIGINT AS row_count, "
    "min(days)::INTEGER AS min_days, max(days)::INTEGER AS max_days FROM d GROUP BY 1"
)
STATUS_VALUE_PROFILE_SQL = (
    f"SELECT status AS status_raw, NULLIF(lower({_tidy('status')}), '') AS stored_status, count(*)::BIGINT AS row_count "
    "FROM raw_orders GROUP BY status"
)
TOP_CUSTOMERS_SQL = (
    f"WITH c AS ({CLEAN_ROWS_SQL}) SELECT customer_name, count(*)::BIGINT AS orders, {_REVENUE} AS revenue, "
    "round(count(*) / (SELECT count(*) FROM c), 6) AS order_share FROM c GROUP BY customer_name "
    "ORDER BY orders DESC, customer_name COLLATE \"C\" LIMIT 10"
)

# Raw rows per file with the copies and the first failing stage, raw values kept as r_ columns.
_FILE_COPIES = (
    f"SELECT {_DATA}, source_file, file_no, count(*) AS n FROM raw_orders JOIN ({_FILES.format(where='')}) f USING (source_file) GROUP BY ALL"
)
REJECTED_ROWS_BY_FILE_SQL = (
    f"WITH g AS (SELECT *, file_no = min(file_no) OVER (PARTITION BY {_DATA}) AS keeper FROM ({_FILE_COPIES})), "
    f"s AS (SELECT *, {_STAGE} AS stage FROM ({_normalized('g', 'n, keeper, source_file, ' + _RAW_KEEP)})) "
    f"SELECT {_RAW_OUT}, source_file, 'duplicates' AS stage FROM s, unnest(range(n - CASE WHEN keeper THEN 1 ELSE 0 END)) "
    f"UNION ALL SELECT {_RAW_OUT}, source_file, stage FROM s WHERE keeper AND stage IS NOT NULL"
)
SALES_CUBE_SQL = (
    "SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, "
    "CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(status) = 0 THEN 'status' END), ''), 'total') AS level, "
    "month, country, status, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS units, "
    f"{_REVENUE} AS revenue FROM (SELECT *, order_date[1:7] AS month FROM ({CLEAN_ROWS_SQL})) GROUP BY CUBE (month, country, status)"
)
_HEADER = ("customer_name", "email", "order_date", "country", "status")


def _most_common(c: str) -> str:
    counts = f"SELECT order_id, {c} AS v, count(*) AS n FROM l WHERE {c} IS NOT NULL GROUP BY ALL"
    return f"(SELECT order_id, first(v ORDER BY n DESC, v) AS {c}, count(*) > 1 AS {c}_differs FROM ({counts}) GROUP BY order_id)"


ASSEMBLE_ORDERS_SQL = (
    f"WITH l AS (SELECT DISTINCT * FROM ({CLEAN_ROWS_SQL})), "
    "o AS (SELECT order_id, list({'product': product, 'quantity': quantity, 'unit_price': unit_price, 'order_total': order_total} "
    f"ORDER BY product, quantity, unit_price) AS lines, count(*)::BIGINT AS line_count, {_REVENUE} AS order_total FROM l GROUP BY order_id) "
    f"SELECT order_id, {', '.join(_HEADER)}, lines, line_count, order_total, list_filter(["
    + ", ".join(f"CASE WHEN {c}_differs THEN '{c}' END" for c in _HEADER)
    + "], lambda x: x IS NOT NULL) AS conflicts FROM o "
    + " ".join(f"LEFT JOIN {_most_common(c)} USING (order_id)" for c in _HEADER)
)

PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH b AS (SELECT DISTINCT order_id, product FROM ({CLEAN_ROWS_SQL})), e AS (SELECT product, count(*) AS n FROM b GROUP BY product), "
    "p AS (SELECT x.product AS a, y.product AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product < y.product GROUP BY ALL) "
    "SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_together, e.n AS orders_a, f.n AS orders_b, "
    "p.n * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (e.n * f.n) AS lift FROM p JOIN e ON p.a = e.product JOIN e f ON p.b = f.product"
)
REPORTED_REVENUE_SQL = (
    "WITH f AS (SELECT object_key AS source_file, date_trunc('month', min(event_time)) AS known FROM upload_events "
    "WHERE starts_with(event_name, 'ObjectCreated:') GROUP BY ALL), "
    f"g AS (SELECT {_DATA}, min(known) AS known FROM raw_orders LEFT JOIN f USING (source_file) GROUP BY ALL), "
    f"s AS (SELECT *, {_STAGE} AS stage FROM ({_normalized('g', 'known')})), "
    f"c AS (SELECT order_date[1:7] AS order_month, coalesce(known, max(known) OVER ()) AS known, {_round2('quantity * unit_price')} AS order_total FROM s WHERE stage IS NULL), "
    "m AS (SELECT order_month, unnest(generate_series(min(known), (SELECT max(known) FROM c), INTERVAL 1 MONTH)) AS report FROM c GROUP BY order_month) "
    f"SELECT m.order_month, strftime(report, '%Y-%m') AS report_month, count(*)::BIGINT AS lines, {_REVENUE} AS revenue "
    "FROM m JOIN c ON m.order_month = c.order_month AND c.known <= m.report GROUP BY ALL"
)
_SALES_ROWS = (
    "SELECT l_orderkey::VARCHAR AS order_id, c_name AS customer_name, NULL::VARCHAR AS email, strftime(o_orderdate, '%Y-%m-%d') AS order_date, p_name AS product, "
    "trunc(l_quantity)::INTEGER AS quantity, l_extendedprice / nullif(l_quantity, 0) AS unit_price, n_name AS country, o_orderstatus AS status, NULL::VARCHAR AS notes "
    "FROM (SELECT DISTINCT * FROM lineitem) LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey "
    "LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM nation GROUP BY ALL) ON c_nationkey = n_nationkey"
)
_SALES_TEXTS = {c: _tidy(c) for c in _DATA.split(", ")} | {
    "customer_name": _title(_tidy("customer_name")), "country": _title(_tidy("country")), "status": f"lower({_tidy('status')})", "quantity": "quantity", "unit_price": "unit_price"
}
# Without the run stamp.
CLEAN_SECOND_SOURCE_SQL = (
    f"SELECT *, 'files' AS source FROM ({CLEAN_ROWS_SQL}) UNION ALL SELECT order_id, customer_name, email, order_date, product, quantity, unit_price, country, notes, "
    f"{_round2('quantity * unit_price')} AS order_total, '1.0.0' AS pipeline_version, NULLIF(status, '') AS status, 'sales_system' AS source "
    f"FROM (SELECT {', '.join(f'{e} AS {c}' for c, e in _SALES_TEXTS.items())} FROM ({_SALES_ROWS})) WHERE ({_STAGE}) IS NULL"
)
