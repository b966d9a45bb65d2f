"""Reference SQL for jobs whose result plain SQL can state.

Each constant is standard SQL over the input tables registered as views under
their own names (``txn_bronze``, ``customer_silver`` ...), written for DuckDB.
The tests run it next to the Spark job and compare the results, which keeps
the Spark plans honest about NULL groups, rounding and tie-breaks.

Conventions that make the engines agree: amounts are rounded half up through
their shortest decimal text, as Spark does; means are ``double(sum) / count``;
sums of ``decimal(18,2)`` are cast to Spark's ``decimal(28,2)``.
"""

CURRENT_TRANSACTIONS_CTE = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) AS rn
    FROM txn_bronze
    WHERE transaction_id IS NOT NULL AND transaction_id <> ''
), txns AS (
    SELECT * EXCLUDE (rn) REPLACE (
        CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS transaction_date,
        TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount)
    FROM ranked WHERE rn = 1
)
"""

PRODUCT_MONTHLY_SALES_SQL = CURRENT_TRANSACTIONS_CTE + """
SELECT strftime(transaction_date, '%Y-%m') AS year_month, product_id, category,
       CAST(sum(amount) AS DECIMAL(28,2)) AS monthly_revenue,
       CAST(count(*) AS BIGINT) AS monthly_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS monthly_buyers
FROM txns
GROUP BY ALL
"""

RFM_BASE_CTE = CURRENT_TRANSACTIONS_CTE + """
, base AS (
    SELECT customer_id,
           max(transaction_date) AS last_purchase_date,
           CAST(count(*) AS BIGINT) AS frequency,
           CAST(sum(amount) AS DECIMAL(28,2)) AS monetary_value,
           CAST(date_diff('day', max(transaction_date), DATE '2025-07-01') AS INTEGER) AS recency_days
    FROM txns GROUP BY customer_id
), scores AS (
    SELECT *,
        CAST(ntile(4) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS r_score,
        CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS f_score,
        CAST(ntile(4) OVER (ORDER BY monetary_value ASC NULLS FIRST, customer_id ASC NULLS FIRST) AS INTEGER) AS m_score
    FROM base
)
"""

CUSTOMER_RFM_BASE_SQL = RFM_BASE_CTE + """
SELECT customer_id, last_purchase_date, frequency, monetary_value, recency_days FROM base
"""

CUSTOMER_RFM_SCORES_SQL = RFM_BASE_CTE + """
SELECT customer_id, recency_days, frequency, monetary_value, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score
FROM scores
"""

RFM_SEGMENT_COUNTS_SQL = RFM_BASE_CTE + """
SELECT CASE WHEN r_score + f_score + m_score BETWEEN 10 AND 12 THEN 'Champions'
            WHEN r_score + f_score + m_score BETWEEN 8 AND 9 THEN 'Loyal Customers'
            WHEN r_score + f_score + m_score BETWEEN 6 AND 7 THEN 'Potential Loyalists'
            WHEN r_score + f_score + m_score BETWEEN 4 AND 5 THEN 'At Risk'
            WHEN r_score + f_score + m_score = 3 THEN 'Lost' END AS customer_segment,
       CAST(count(*) AS BIGINT) AS customers
FROM scores GROUP BY 1
"""

DAILY_REVENUE_AS_OF_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) AS rn
    FROM txn_bronze
    WHERE transaction_id IS NOT NULL AND transaction_id <> ''
      AND _ingestion_timestamp <= TIMESTAMP '2025-04-01 00:00:00'
), txns AS (
    SELECT CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS transaction_date,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount, status
    FROM ranked WHERE rn = 1
)
SELECT transaction_date,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS refund_amount,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_count
FROM txns GROUP BY transaction_date
"""

TXN_BRONZE_COLUMNS = [
    "transaction_id", "transaction_date", "product_id", "category", "region", "channel", "customer_id",
    "merchant_id", "amount", "status", "updated_at", "_ingestion_timestamp", "_source_file", "_source_name",
    "_ingestion_date", "_record_hash",
]

# Share of non-NULL values per bronze transaction column against the 99% target.
NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS element_count,
       CAST(count(*) - count("{c}") AS BIGINT) AS null_count,
       CAST(count("{c}") AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS non_null_fraction,
       coalesce(CAST(count("{c}") AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) >= 0.99, false) AS success
FROM txn_bronze"""
    for c in TXN_BRONZE_COLUMNS
)

RANGE_CHECK_SQL = """
WITH s AS (
    SELECT count(*) AS element_count, count(amount) AS nonnull_count,
           count(*) FILTER (WHERE amount < 0 OR amount > 1000000) AS unexpected_count
    FROM txn_bronze
)
SELECT CAST(element_count AS BIGINT) AS element_count, CAST(nonnull_count AS BIGINT) AS nonnull_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       100.0::DOUBLE * unexpected_count::DOUBLE / NULLIF(nonnull_count::DOUBLE, 0) AS unexpected_percent,
       unexpected_count = 0 AS success
FROM s
"""

UNIQUENESS_CHECK_SQL = """
WITH c AS (SELECT customer_id, count(*) AS n FROM customer_silver WHERE _is_current GROUP BY customer_id),
s AS (
    SELECT coalesce(sum(n), 0) AS element_count,
           coalesce(sum(n) FILTER (WHERE customer_id IS NOT NULL), 0) AS nonnull_count,
           coalesce(sum(n) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0) AS unexpected_count
    FROM c
)
SELECT CAST(element_count AS BIGINT) AS element_count, CAST(nonnull_count AS BIGINT) AS nonnull_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       100.0::DOUBLE * unexpected_count::DOUBLE / NULLIF(nonnull_count::DOUBLE, 0) AS unexpected_percent,
       unexpected_count = 0 AS success
FROM s
"""

UNIQUE_RATIO_CHECK_SQL = """
WITH s AS (SELECT count(transaction_id) AS nonnull_count, count(DISTINCT transaction_id) AS distinct_count FROM txn_bronze)
SELECT CAST(nonnull_count AS BIGINT) AS nonnull_count, CAST(distinct_count AS BIGINT) AS distinct_count,
       distinct_count::DOUBLE / NULLIF(nonnull_count::DOUBLE, 0) AS ratio,
       coalesce(distinct_count::DOUBLE / NULLIF(nonnull_count::DOUBLE, 0) >= 0.99, false) AS success
FROM s
"""

ROW_COUNT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, count(*) BETWEEN 1 AND 100000000 AS success FROM {t}"
    for t in ["landing_events", "txn_bronze", "customer_bronze", "customer_silver", "fraud_features", "merchants"]
)

EMAIL_FORMAT_CHECK_SQL = r"""
WITH s AS (
    SELECT count(*) AS element_count, count(email) AS nonnull_count,
           count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '^[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}$')) AS unexpected_count
    FROM customer_bronze
)
SELECT CAST(element_count AS BIGINT) AS element_count, CAST(nonnull_count AS BIGINT) AS nonnull_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count,
       100.0::DOUBLE * unexpected_count::DOUBLE / NULLIF(nonnull_count::DOUBLE, 0) AS unexpected_percent,
       unexpected_count = 0 AS success
FROM s
"""

ID_FORMAT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'transaction_id' AS "column", CAST(count(transaction_id) AS BIGINT) AS nonnull_count,
       CAST(count(*) FILTER (WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id, '^TX[0-9A-F]{{16}}$')) AS BIGINT) AS unexpected_count,
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id, '^TX[0-9A-F]{{16}}$')) = 0 AS success
FROM {t}"""
    for t in ["txn_bronze", "fraud_features"]
)

COLUMN_EXISTS_CHECK_SQL = """
WITH expected(check_no, "column") AS (
    VALUES (1, 'transaction_id'), (2, 'transaction_date'), (3, 'amount'), (4, 'event_time'),
           (5, '_ingestion_timestamp'), (6, '_record_hash')
), have AS (SELECT column_name FROM (DESCRIBE SELECT * FROM txn_bronze))
SELECT CAST(check_no AS INTEGER) AS check_no, "column",
       "column" IN (SELECT column_name FROM have) AS success
FROM expected
"""

SCHEMA_CONTRACT_CHECK_SQL = """
WITH contract(name, expected_type) AS (
    VALUES ('transaction_id', 'string'), ('transaction_date', 'timestamp_ntz'), ('amount', 'decimal(18,2)'),
           ('customer_id', 'bigint'), ('status', 'string'), ('event_time', 'timestamp_ntz'),
           ('_ingestion_timestamp', 'timestamp_ntz'), ('_record_hash', 'string')
), have AS (
    SELECT column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' WHEN 'INTEGER' THEN 'int'
                            ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE SELECT * FROM txn_bronze)
), failures AS (
    SELECT 'transaction_id' AS name, 0 AS n
    UNION ALL SELECT 'transaction_date', count(*) FILTER (WHERE transaction_date IS NOT NULL AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL) FROM txn_bronze
    UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NOT NULL AND TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) IS NULL) FROM txn_bronze
    UNION ALL SELECT 'customer_id', 0 UNION ALL SELECT 'status', 0
    UNION ALL SELECT '_ingestion_timestamp', 0 UNION ALL SELECT '_record_hash', 0
)
SELECT c.name AS "column", c.expected_type, h.actual_type, h.column_name IS NOT NULL AS present,
       coalesce(h.actual_type = c.expected_type, false) AS type_ok,
       CASE WHEN h.column_name IS NULL THEN NULL ELSE CAST(coalesce(f.n, 0) AS BIGINT) END AS cast_failures
FROM contract c LEFT JOIN have h ON h.column_name = c.name LEFT JOIN failures f ON f.name = c.name
"""

FRESHNESS_SLA_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS ts_column, max({c}) AS newest,
       (CAST(epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max({c})) AS DOUBLE) / 1000000.0::DOUBLE) / 60.0::DOUBLE AS lag_minutes,
       CAST(60 AS INTEGER) AS max_lag_minutes,
       coalesce((CAST(epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max({c})) AS DOUBLE) / 1000000.0::DOUBLE) / 60.0::DOUBLE <= 60.0::DOUBLE, false) AS is_fresh
FROM {t}"""
    for t, c in [
        ("landing_events", "file_modified_at"),
        ("txn_bronze", "_ingestion_timestamp"),
        ("customer_bronze", "_ingestion_timestamp"),
        ("customer_silver", "_valid_from"),
    ]
)


def _profile_sql(table: str, cols: list[tuple[str, str]]) -> str:
    """Wide profile with exact discrete percentiles: the first value whose running count reaches ceil(q * n)."""
    ctes = []
    selects = [f"'{table}' AS \"table\""]
    for c, typ in cols:
        ctes.append(
            f"""{c}_cum AS (
    SELECT {c} AS v, sum(count(*)) OVER (ORDER BY {c}) AS cum, sum(count(*)) OVER () AS n
    FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})"""
        )
        selects += [
            f"CAST(count({c}) AS BIGINT) AS {c}_count",
            f"CAST(count(*) - count({c}) AS BIGINT) AS {c}_nulls",
            f"min({c}) AS {c}_min",
            f"max({c}) AS {c}_max",
            f"avg(CAST({c} AS DOUBLE)) AS {c}_mean",
            f"stddev_samp(CAST({c} AS DOUBLE)) AS {c}_stddev",
            f"CAST((SELECT min(v) FROM {c}_cum WHERE cum >= ceil(0.5 * n)) AS {typ}) AS {c}_p50",
            f"CAST((SELECT min(v) FROM {c}_cum WHERE cum >= ceil(0.95 * n)) AS {typ}) AS {c}_p95",
        ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT " + ",\n       ".join(selects) + f"\nFROM {table}"


NUMERIC_PROFILE_SQL = _profile_sql(
    "txn_bronze", [("product_id", "BIGINT"), ("customer_id", "BIGINT"), ("merchant_id", "BIGINT"), ("amount", "DOUBLE")]
)


def json_hash_sql(fields: list[tuple[str, str]]) -> str:
    """DuckDB text of the content hash: SHA-256 of compact JSON, NULL fields left out.

    ``fields`` are ``(column, kind)`` with kind ``int``, ``str``, ``dec``, ``ts`` or ``date``.
    """
    parts = []
    for c, kind in fields:
        if kind in ("int", "dec"):
            text = f"CAST({c} AS VARCHAR)"
        elif kind == "str":
            text = f"to_json({c})"
        elif kind == "ts":
            text = f"'\"' || strftime({c}, '%Y-%m-%dT%H:%M:%S.%f') || '\"'"
        else:
            text = f"'\"' || strftime({c}, '%Y-%m-%d') || '\"'"
        parts.append(f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || {text} END")
    return "sha256('{' || concat_ws(',', " + ", ".join(parts) + ") || '}')"


CUSTOMER_TRACKED_HASH = json_hash_sql([("full_name", "str"), ("email", "str"), ("region", "str"), ("segment", "str")])

CUSTOMER_BATCH_CTE = """
WITH cb AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) AS rn
        FROM customer_bronze WHERE customer_id IS NOT NULL AND _ingestion_timestamp IS NOT NULL)
    WHERE rn = 1
), batch AS (
    SELECT customer_id, full_name, lower(trim(email, ' ')) AS email, region, segment,
           CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
           try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
    FROM cb
)
"""

CUSTOMER_SCD2_INITIAL_SQL = CUSTOMER_BATCH_CTE + f"""
SELECT customer_id, full_name, email, region, segment, signup_date, updated_at,
       TIMESTAMP '2025-07-01 00:00:00' AS _valid_from, CAST(NULL AS TIMESTAMP) AS _valid_to, true AS _is_current,
       {CUSTOMER_TRACKED_HASH} AS _checksum
FROM batch
"""

_CUSTOMER_EQ = " AND ".join(f"c.{c} IS NOT DISTINCT FROM b.{c}" for c in ["full_name", "email", "region", "segment"])

SILVER_CUSTOMER_UPSERT_SQL = CUSTOMER_BATCH_CTE + f"""
, j AS (
    SELECT c.*, b.customer_id IS NOT NULL AS in_batch,
           (b.customer_id IS NOT NULL AND {_CUSTOMER_EQ}) AS eq
    FROM customer_silver c LEFT JOIN batch b ON c.customer_id = b.customer_id
    WHERE c._is_current
), matched AS (SELECT DISTINCT customer_id FROM j WHERE eq)
SELECT * FROM customer_silver WHERE NOT _is_current
UNION ALL
SELECT customer_id, full_name, email, region, segment, signup_date, updated_at, _valid_from,
       CASE WHEN NOT in_batch OR eq THEN _valid_to ELSE TIMESTAMP '2025-07-01 00:00:00' END AS _valid_to,
       (NOT in_batch OR eq) AS _is_current, _checksum
FROM j
UNION ALL
SELECT customer_id, full_name, email, region, segment, signup_date, updated_at,
       TIMESTAMP '2025-07-01 00:00:00', CAST(NULL AS TIMESTAMP), true, {CUSTOMER_TRACKED_HASH}
FROM batch WHERE customer_id NOT IN (SELECT customer_id FROM matched)
"""

CUSTOMER_MERGE_STATS_SQL = CUSTOMER_BATCH_CTE + f"""
, cur AS (SELECT * FROM customer_silver WHERE _is_current),
j AS (
    SELECT coalesce(c.customer_id, b.customer_id) AS k, c.customer_id IS NOT NULL AS has_cur,
           b.customer_id IS NOT NULL AS in_b,
           (c.customer_id IS NOT NULL AND b.customer_id IS NOT NULL AND {_CUSTOMER_EQ}) AS eq
    FROM cur c FULL OUTER JOIN batch b ON c.customer_id = b.customer_id
), pk AS (
    SELECT k, bool_or(has_cur) AS hc, bool_or(in_b) AS ib, bool_or(eq) AS ae,
           count(*) FILTER (WHERE has_cur AND in_b AND NOT eq) AS d
    FROM j GROUP BY k
)
SELECT CAST(count(*) FILTER (WHERE ib) AS BIGINT) AS batch_keys,
       CAST(count(*) FILTER (WHERE ib AND NOT hc) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE ib AND hc AND NOT ae) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE ib AND ae) AS BIGINT) AS unchanged,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS closed,
       CAST(count(*) FILTER (WHERE hc AND NOT ib) AS BIGINT) AS absent
FROM pk
"""

CURRENT_VERSION_AUDIT_SQL = """
WITH s AS (
    SELECT *, coalesce(_valid_to, TIMESTAMP '9999-12-31') AS e,
           coalesce(_valid_to, TIMESTAMP '9999-12-31') > _valid_from AS ne
    FROM customer_silver
), w AS (
    SELECT *,
        max(CASE WHEN ne THEN e END) OVER (PARTITION BY customer_id ORDER BY _valid_from, e
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
        min(CASE WHEN ne THEN _valid_from END) OVER (PARTITION BY customer_id ORDER BY _valid_from, e
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_start
    FROM s
), k AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE _is_current) AS cur,
           count(*) FILTER (WHERE ne AND (prev_end > _valid_from OR next_start < e)) AS ov,
           count(*) FILTER (WHERE _valid_to IS NULL AND NOT _is_current) AS onc,
           count(*) FILTER (WHERE _is_current AND _valid_to IS NOT NULL) AS cc
    FROM w GROUP BY customer_id
)
SELECT customer_id, 'several_current' AS problem, CAST(cur AS BIGINT) AS rows FROM k WHERE cur > 1
UNION ALL SELECT customer_id, 'no_current', CAST(n AS BIGINT) FROM k WHERE cur = 0
UNION ALL SELECT customer_id, 'overlap', CAST(ov AS BIGINT) FROM k WHERE ov > 0
UNION ALL SELECT customer_id, 'open_not_current', CAST(onc AS BIGINT) FROM k WHERE onc > 0
UNION ALL SELECT customer_id, 'closed_current', CAST(cc AS BIGINT) FROM k WHERE cc > 0
"""

TRANSACTION_DEDUP_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) AS rn
    FROM txn_bronze)
WHERE rn = 1
"""

TRANSACTION_TYPE_CLEANUP_SQL = """
SELECT * REPLACE (
    try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
    TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
    try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at)
FROM txn_bronze
"""

EMAIL_NORMALIZE_SQL = "SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customer_bronze"

CUSTOMER_KEY_FILTER_SQL = "SELECT * FROM customer_bronze WHERE customer_id IS NOT NULL AND _ingestion_timestamp IS NOT NULL"

CURRENT_CUSTOMER_ROWS_SQL = "SELECT * FROM customer_silver WHERE _is_current"

RECORD_HASH_SQL = "SELECT *, " + json_hash_sql(
    [("customer_id", "int"), ("full_name", "str"), ("email", "str"), ("region", "str"), ("segment", "str"),
     ("signup_date", "str"), ("updated_at", "str")]
) + " AS row_hash FROM customer_bronze"

_TXN_RULE_FAILS = [
    ("transaction_id", "NOT coalesce(transaction_id IS NOT NULL AND transaction_id <> '', false)"),
    ("transaction_date", "NOT coalesce(transaction_date IS NOT NULL, false)"),
    ("amount", "NOT coalesce(amount >= 0, false)"),
]

TRANSACTION_QUARANTINE_SPLIT_SQL = (
    "SELECT *, ("
    + " OR ".join(f"({cond})" for _, cond in _TXN_RULE_FAILS)
    + ") AS _quarantined, NULLIF(concat_ws(',', "
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _TXN_RULE_FAILS)
    + "), '') AS _quarantine_reason FROM txn_bronze"
)

BRONZE_HIGH_WATER_MARK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, coalesce(max(_ingestion_timestamp), TIMESTAMP '1970-01-01 00:00:00') AS mark,
       CAST(count(*) FILTER (WHERE _ingestion_timestamp = (SELECT max(_ingestion_timestamp) FROM {t})) AS BIGINT) AS rows_at_mark
FROM {t}"""
    for t in ["txn_bronze", "customer_bronze"]
)

BRONZE_INCREMENTAL_SLICE_SQL = """
WITH c AS (
    SELECT _ingestion_timestamp AS ts, count(*) AS n FROM txn_bronze
    WHERE _ingestion_timestamp > TIMESTAMP '2025-03-01 00:00:00' GROUP BY 1
), cum AS (SELECT ts, n, sum(n) OVER (ORDER BY ts) AS cum FROM c),
cut AS (SELECT max(ts) AS cut FROM cum WHERE cum - n < 100000)
SELECT t.* FROM txn_bronze t, cut
WHERE t._ingestion_timestamp > TIMESTAMP '2025-03-01 00:00:00' AND t._ingestion_timestamp <= cut.cut
"""

TXN_TRACKED_HASH = json_hash_sql(
    [("transaction_date", "ts"), ("product_id", "int"), ("category", "str"), ("region", "str"), ("channel", "str"),
     ("customer_id", "int"), ("merchant_id", "int"), ("amount", "dec"), ("status", "str"), ("updated_at", "ts")]
)

_TXN_VERSION_COLUMNS = (
    "transaction_id, transaction_date, product_id, category, region, channel, customer_id, merchant_id, amount, "
    "status, updated_at, _ingestion_timestamp, _record_hash"
)

# Greedy capped slices over distinct ingestion timestamps: a timestamp joins the
# current slice unless that slice already holds batch_size rows.
SILVER_BACKLOG_DRAIN_SQL = f"""
WITH RECURSIVE ts AS (
    SELECT _ingestion_timestamp AS t, count(*) AS n, row_number() OVER (ORDER BY _ingestion_timestamp) AS i
    FROM txn_bronze GROUP BY 1
), slices(i, t, slice, acc) AS (
    SELECT i, t, 1, n FROM ts WHERE i = 1
    UNION ALL
    SELECT ts.i, ts.t,
           CASE WHEN s.acc >= 100000 THEN s.slice + 1 ELSE s.slice END,
           CASE WHEN s.acc >= 100000 THEN ts.n ELSE s.acc + ts.n END
    FROM slices s JOIN ts ON ts.i = s.i + 1
), slice_time AS (SELECT slice, max(t) AS change_time FROM slices GROUP BY slice),
rows_in AS (
    SELECT b.*, s.slice, st.change_time FROM txn_bronze b
    JOIN slices s ON s.t = b._ingestion_timestamp JOIN slice_time st ON st.slice = s.slice
    WHERE b.transaction_id IS NOT NULL AND b.transaction_id <> ''
), reps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, slice
            ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) AS rn
        FROM rows_in) WHERE rn = 1
), typed AS (
    SELECT * REPLACE (
        try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
        TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
        try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at)
    FROM reps
), hashed AS (SELECT *, {TXN_TRACKED_HASH} AS ck FROM typed),
runs AS (
    SELECT * FROM (
        SELECT *, lag(ck) OVER (PARTITION BY transaction_id ORDER BY slice) AS prev_ck FROM hashed)
    WHERE prev_ck IS NULL OR prev_ck <> ck
)
SELECT {_TXN_VERSION_COLUMNS},
       change_time AS _valid_from,
       lead(change_time) OVER (PARTITION BY transaction_id ORDER BY slice) AS _valid_to,
       lead(change_time) OVER (PARTITION BY transaction_id ORDER BY slice) IS NULL AS _is_current,
       ck AS _checksum
FROM runs
"""

HISTORY_PURGE_SQL = """
SELECT * FROM customer_silver
WHERE coalesce(_is_current, false) OR _valid_to IS NULL
   OR _valid_to >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 168 HOUR
"""

CUSTOMER_CHANGE_HISTORY_SQL = """
WITH o AS (SELECT _valid_from AS change_time, count(*) AS opened FROM customer_silver GROUP BY 1),
c AS (SELECT _valid_to AS change_time, count(*) AS closed FROM customer_silver WHERE _valid_to IS NOT NULL GROUP BY 1),
i AS (
    SELECT coalesce(o.change_time, c.change_time) AS change_time, coalesce(opened, 0) AS opened, coalesce(closed, 0) AS closed
    FROM o FULL OUTER JOIN c ON o.change_time = c.change_time
), v AS (SELECT *, row_number() OVER (ORDER BY change_time) - 1 AS version FROM i)
SELECT CAST(version AS BIGINT) AS version, change_time, CAST(opened AS BIGINT) AS opened, CAST(closed AS BIGINT) AS closed
FROM v ORDER BY version DESC LIMIT 10
"""

CUSTOMER_AS_OF_READ_SQL = """
SELECT * FROM customer_silver
WHERE _valid_from <= TIMESTAMP '2024-06-30 00:00:00'
  AND (_valid_to IS NULL OR _valid_to > TIMESTAMP '2024-06-30 00:00:00')
"""

CUSTOMER_ROLLBACK_SQL = """
SELECT * REPLACE (
    CASE WHEN _valid_to IS NULL OR _valid_to > TIMESTAMP '2024-12-31 00:00:00' THEN NULL ELSE _valid_to END AS _valid_to,
    (_valid_to IS NULL OR _valid_to > TIMESTAMP '2024-12-31 00:00:00') AS _is_current)
FROM customer_silver WHERE _valid_from <= TIMESTAMP '2024-12-31 00:00:00'
"""


def _bucket_sql(col: str) -> str:
    return f"""CASE WHEN {col} IS NULL THEN 0 ELSE CAST(1 + floor(254 * (
        (rank() OVER (PARTITION BY {col} IS NULL ORDER BY {col}) - 1)::DOUBLE)
        / (count({col}) OVER ())::DOUBLE) AS INTEGER) END"""


_Z_BITS = " | ".join(
    f"(((bucket_a >> {i}) & 1) << {2 * i}) | (((bucket_b >> {i}) & 1) << {2 * i + 1})" for i in range(8)
)

ZORDER_KEY_SQL = f"""
WITH b AS (
    SELECT customer_id, _valid_from, updated_at,
           {_bucket_sql('customer_id')} AS bucket_a,
           {_bucket_sql('updated_at')} AS bucket_b
    FROM customer_silver
)
SELECT customer_id, _valid_from, updated_at, bucket_a, bucket_b, CAST({_Z_BITS} AS INTEGER) AS z_key FROM b
"""

ZORDER_CLUSTERING_SQL = "SELECT * FROM customer_silver"

TABLE_DEEP_COPY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS target_rows,
       true AS counts_match, true AS content_match
FROM customer_silver
"""

INGESTION_LAG_PROFILE_SQL = """
WITH l AS (
    SELECT _ingestion_date,
           epoch_us(_ingestion_timestamp) - epoch_us(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S')) AS us
    FROM txn_bronze
)
SELECT _ingestion_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(us) AS BIGINT) AS rows_with_lag,
       CAST(count(*) FILTER (WHERE us::DOUBLE / 3600000000.0::DOUBLE > 24) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE us::DOUBLE / 3600000000.0::DOUBLE > 480) AS BIGINT) AS very_late_rows,
       max(us::DOUBLE / 3600000000.0::DOUBLE) AS max_lag_hours,
       (sum(us)::DOUBLE / NULLIF(count(us)::DOUBLE, 0)) / 3600000000.0::DOUBLE AS mean_lag_hours
FROM l GROUP BY _ingestion_date
"""

OUT_OF_ORDER_VERSIONS_SQL = """
WITH b AS (SELECT *, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS upd FROM txn_bronze),
ing AS (
    SELECT * FROM (SELECT transaction_id, status, upd, _record_hash, row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingestion_timestamp DESC, _record_hash DESC) AS rn FROM b) WHERE rn = 1
), chg AS (
    SELECT * FROM (SELECT transaction_id, status, upd, _record_hash, row_number() OVER (
        PARTITION BY transaction_id ORDER BY upd DESC NULLS LAST, _ingestion_timestamp DESC, _record_hash DESC) AS rn
        FROM b) WHERE rn = 1
), v AS (SELECT transaction_id, count(DISTINCT _record_hash) AS versions FROM b GROUP BY 1)
SELECT ing.transaction_id, ing.status AS ingested_status, ing.upd AS ingested_updated_at,
       chg.status AS latest_status, chg.upd AS latest_updated_at, CAST(v.versions AS BIGINT) AS versions
FROM ing JOIN chg ON ing.transaction_id = chg.transaction_id JOIN v ON v.transaction_id = ing.transaction_id
WHERE ing._record_hash IS DISTINCT FROM chg._record_hash
"""

REPLAYED_RECORD_REPORT_SQL = """
WITH first_seen AS (SELECT _record_hash, min(_ingestion_timestamp) AS fs FROM txn_bronze GROUP BY 1),
fh AS (
    SELECT _source_file, _record_hash, count(*) AS n, min(_ingestion_timestamp) AS ts
    FROM txn_bronze GROUP BY 1, 2
)
SELECT _source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_records,
       CAST(sum(n) - count(*) AS BIGINT) AS repeats_in_batch,
       CAST(count(*) FILTER (WHERE f.fs < fh.ts) AS BIGINT) AS replayed_records,
       min(ts) AS first_ingestion
FROM fh LEFT JOIN first_seen f USING (_record_hash)
GROUP BY _source_file
"""

# Landing lines judged as bronze ingestion does: a strict JSON object whose
# amount is a number, customer_id an integer and device an object (or NULL).
LANDING_LINES_CTE = r"""
WITH l AS (
    SELECT *, CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$') AND coalesce(json_valid(payload), false)
                   THEN json_type(payload) = 'OBJECT' ELSE false END AS obj
    FROM landing_events
), p AS (
    SELECT *, CASE WHEN obj THEN
            coalesce(json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
            AND coalesce(json_type(payload, '$.customer_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
            AND coalesce(json_type(payload, '$.device') IN ('OBJECT', 'NULL'), true)
        ELSE false END AS ok
    FROM l
), f AS (
    SELECT *, NOT ok AS corrupt,
           CASE WHEN ok THEN json_extract_string(payload, '$.id') END AS id,
           CASE WHEN ok THEN json_extract_string(payload, '$.event_time') END AS event_time,
           CASE WHEN ok THEN CAST(json_extract(payload, '$.amount') AS DOUBLE) END AS amount
    FROM p
), r AS (
    SELECT *, NOT coalesce(id IS NOT NULL AND id <> '', false) AS f_id,
           NOT coalesce(event_time IS NOT NULL, false) AS f_time,
           NOT coalesce(amount >= 0, false) AS f_amount
    FROM f
)
"""

QUARANTINE_BY_SOURCE_FILE_SQL = LANDING_LINES_CTE + """
SELECT file_path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT (corrupt OR f_id OR f_time OR f_amount)) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE corrupt OR f_id OR f_time OR f_amount) AS BIGINT) AS quarantined_lines,
       CAST(count(*) FILTER (WHERE NOT corrupt AND f_id) AS BIGINT) AS failed_id,
       CAST(count(*) FILTER (WHERE NOT corrupt AND f_time) AS BIGINT) AS failed_event_time,
       CAST(count(*) FILTER (WHERE NOT corrupt AND f_amount) AS BIGINT) AS failed_amount,
       CAST(count(*) FILTER (WHERE corrupt) AS BIGINT) AS corrupt_lines
FROM r GROUP BY file_path
"""

# Key types of strict JSON object lines, with objects resolved one level deep.
LANDING_SCHEMA_INFERENCE_SQL = r"""
WITH l AS (
    SELECT file_modified_at, payload FROM landing_events
    WHERE regexp_matches(payload, '^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$')
      AND coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
), kv AS (
    SELECT file_modified_at, k, json_type(payload, '$."' || k || '"') AS t, json_extract(payload, '$."' || k || '"') AS v
    FROM (SELECT file_modified_at, payload, unnest(json_keys(payload)) AS k FROM l)
), nested AS (
    SELECT k, nk, CASE WHEN bool_or(nt = 'VARCHAR') THEN 'string'
                       WHEN count(DISTINCT CASE WHEN nt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'num' WHEN nt = 'NULL' THEN NULL ELSE nt END) > 1 THEN 'string'
                       WHEN bool_or(nt = 'DOUBLE') THEN 'double'
                       WHEN bool_or(nt IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                       WHEN bool_or(nt = 'BOOLEAN') THEN 'boolean'
                       ELSE 'string' END AS ntype
    FROM (SELECT k, nk, json_type(v, '$."' || nk || '"') AS nt
          FROM (SELECT k, v, unnest(json_keys(v)) AS nk FROM kv WHERE t = 'OBJECT'))
    GROUP BY k, nk
), struct_types AS (
    SELECT k, 'struct<' || string_agg(nk || ':' || ntype, ',' ORDER BY nk) || '>' AS st FROM nested GROUP BY k
), per_key AS (
    SELECT k, min(file_modified_at) AS first_seen_at, count(*) AS lines_with_key,
           bool_or(t = 'VARCHAR') AS has_str, bool_or(t = 'DOUBLE') AS has_frac,
           bool_or(t IN ('BIGINT', 'UBIGINT')) AS has_int, bool_or(t = 'BOOLEAN') AS has_bool,
           bool_or(t = 'OBJECT') AS has_obj, bool_or(t = 'ARRAY') AS has_arr
    FROM kv GROUP BY k
)
SELECT p.k AS column_name,
       CASE WHEN has_str THEN 'string'
            WHEN (CAST(has_frac OR has_int AS INT) + CAST(has_bool AS INT) + CAST(has_obj AS INT) + CAST(has_arr AS INT)) <> 1 THEN 'string'
            WHEN has_frac THEN 'double' WHEN has_int THEN 'bigint' WHEN has_bool THEN 'boolean'
            WHEN has_obj THEN s.st ELSE 'array' END AS data_type,
       first_seen_at, CAST(lines_with_key AS BIGINT) AS lines_with_key
FROM per_key p LEFT JOIN struct_types s ON s.k = p.k
"""

_FRAUD_FEATURES = [
    "amount", "hour_of_day", "txn_count_24h", "avg_amount_30d", "amount_to_avg_ratio",
    "distance_km", "account_age_days", "is_foreign", "device_risk", "rule_score",
]

FRAUD_TRAINING_SET_SQL = "SELECT transaction_id, _valid_from, is_fraud, " + ", ".join(
    f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0 ELSE CAST({c} AS DOUBLE) END, 0)::DOUBLE AS {c}"
    for c in _FRAUD_FEATURES
) + " FROM fraud_features WHERE _is_current"

RULE_FLAGS_CTE = """
WITH f AS (
    SELECT is_fraud, rule_score, CAST(rule_score >= 0.5 AS INTEGER) AS prediction
    FROM fraud_features WHERE _is_current
), conf AS (SELECT is_fraud, prediction, count(*) AS n FROM f GROUP BY 1, 2),
sides AS (
    SELECT is_fraud AS k, n AS actual, 0 AS predicted, CASE WHEN is_fraud = prediction THEN n ELSE 0 END AS tp FROM conf
    UNION ALL SELECT prediction, 0, n, 0 FROM conf
), per AS (SELECT k, sum(actual) AS support, sum(predicted) AS pred, sum(tp) AS tp FROM sides GROUP BY k),
rep AS (
    SELECT k, support, tp,
           CASE WHEN pred > 0 THEN tp::DOUBLE / pred::DOUBLE ELSE 0.0::DOUBLE END AS precision,
           CASE WHEN support > 0 THEN tp::DOUBLE / support::DOUBLE ELSE 0.0::DOUBLE END AS recall
    FROM per
), rep2 AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2.0::DOUBLE * precision * recall / (precision + recall) ELSE 0.0::DOUBLE END AS f1
    FROM rep
)
"""

RULE_SCORE_CLASS_REPORT_SQL = RULE_FLAGS_CTE + """
SELECT CAST(k AS INTEGER) AS class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM rep2
"""

RULE_SCORE_METRICS_SQL = RULE_FLAGS_CTE + """
SELECT sum(tp)::DOUBLE / sum(support)::DOUBLE AS accuracy,
       sum(precision * support::DOUBLE) / sum(support)::DOUBLE AS precision,
       sum(recall * support::DOUBLE) / sum(support)::DOUBLE AS recall,
       sum(f1 * support::DOUBLE) / sum(support)::DOUBLE AS f1,
       CAST(sum(support) AS BIGINT) AS support
FROM rep2
"""

RULE_SCORE_AUC_SQL = """
WITH g AS (
    SELECT rule_score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud <> 1) AS neg
    FROM fraud_features WHERE _is_current AND rule_score IS NOT NULL AND is_fraud IS NOT NULL GROUP BY rule_score
), c AS (SELECT *, sum(neg) OVER (ORDER BY rule_score) AS neg_upto FROM g),
s AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(CAST(pos AS HUGEINT) * (2 * (neg_upto - neg) + neg)) AS twice FROM c)
SELECT CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN CAST(twice AS DOUBLE) / (2.0::DOUBLE * p::DOUBLE * n::DOUBLE) END AS roc_auc
FROM s
"""

# One merge per delivery (ingestion timestamp), in ingestion order.
STREAM_BRONZE_TO_SILVER_SQL = f"""
WITH reps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id, _ingestion_timestamp ORDER BY _record_hash DESC NULLS LAST) AS rn
        FROM txn_bronze
        WHERE transaction_id IS NOT NULL AND transaction_id <> '' AND _ingestion_timestamp IS NOT NULL)
    WHERE rn = 1
), typed AS (
    SELECT * REPLACE (
        try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
        TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount,
        try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at)
    FROM reps
), hashed AS (SELECT *, {TXN_TRACKED_HASH} AS ck FROM typed),
runs AS (
    SELECT * FROM (
        SELECT *, lag(ck) OVER (PARTITION BY transaction_id ORDER BY _ingestion_timestamp) AS prev_ck FROM hashed)
    WHERE prev_ck IS NULL OR prev_ck <> ck
)
SELECT {_TXN_VERSION_COLUMNS},
       _ingestion_timestamp AS _valid_from,
       lead(_ingestion_timestamp) OVER (PARTITION BY transaction_id ORDER BY _ingestion_timestamp) AS _valid_to,
       lead(_ingestion_timestamp) OVER (PARTITION BY transaction_id ORDER BY _ingestion_timestamp) IS NULL AS _is_current,
       ck AS _checksum
FROM runs
"""

_CUSTOMER_EQ_FIRST = " AND ".join(f"c.{c} IS NOT DISTINCT FROM f.{c}" for c in ["full_name", "email", "region", "segment"])

STREAM_CUSTOMER_UPSERT_SQL = f"""
WITH reps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, _ingestion_timestamp ORDER BY _record_hash DESC NULLS LAST) AS rn
        FROM customer_bronze WHERE customer_id IS NOT NULL AND _ingestion_timestamp IS NOT NULL)
    WHERE rn = 1
), typed AS (
    SELECT customer_id, full_name, lower(trim(email, ' ')) AS email, region, segment,
           CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
           try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at, _ingestion_timestamp AS t
    FROM reps
), hashed AS (SELECT *, {CUSTOMER_TRACKED_HASH} AS ck FROM typed),
seqd AS (
    SELECT *, lag(ck) OVER (PARTITION BY customer_id ORDER BY t) AS prev_ck,
           row_number() OVER (PARTITION BY customer_id ORDER BY t) AS seq
    FROM hashed
), runs AS (
    SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS next_t
    FROM seqd WHERE prev_ck IS NULL OR prev_ck <> ck
), f AS (SELECT * FROM runs WHERE seq = 1),
j AS (
    SELECT c.*, f.customer_id IS NOT NULL AS in_batch, f.t AS t1, f.next_t AS t1_end,
           (f.customer_id IS NOT NULL AND {_CUSTOMER_EQ_FIRST}) AS eq
    FROM customer_silver c LEFT JOIN f ON c.customer_id = f.customer_id
    WHERE c._is_current
), matched AS (SELECT DISTINCT customer_id FROM j WHERE eq)
SELECT * FROM customer_silver WHERE NOT _is_current
UNION ALL
SELECT customer_id, full_name, email, region, segment, signup_date, updated_at, _valid_from,
       CASE WHEN NOT in_batch THEN _valid_to WHEN eq THEN coalesce(t1_end, _valid_to) ELSE t1 END AS _valid_to,
       CASE WHEN NOT in_batch THEN true WHEN eq THEN t1_end IS NULL ELSE false END AS _is_current,
       _checksum
FROM j
UNION ALL
SELECT customer_id, full_name, email, region, segment, signup_date, updated_at, t, next_t, next_t IS NULL, ck
FROM runs WHERE NOT (seq = 1 AND customer_id IN (SELECT customer_id FROM matched))
"""

STREAM_COMPLETED_REVENUE_SQL = """
WITH c AS (
    SELECT * FROM txn_bronze WHERE status = 'completed' AND transaction_id IS NOT NULL AND transaction_id <> ''
), f AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingestion_timestamp, _record_hash) AS rn FROM c)
    WHERE rn = 1
)
SELECT CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS transaction_date,
       CAST(count(*) AS BIGINT) AS completed_orders,
       CAST(sum(TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS completed_amount
FROM f GROUP BY 1
"""

STREAM_HOURLY_COUNTS_WATERMARK_SQL = """
WITH k AS (
    SELECT _ingestion_timestamp AS ts, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS ev FROM txn_bronze
    WHERE try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), d AS (SELECT ts, max(ev) AS mx FROM k GROUP BY ts),
w AS (
    SELECT ts, max(mx) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS wm FROM d
), kept AS (SELECT k.ev FROM k JOIN w ON k.ts = w.ts WHERE w.wm IS NULL OR k.ev > w.wm)
SELECT date_trunc('hour', ev) AS window_start, date_trunc('hour', ev) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS records
FROM kept GROUP BY 1, 2
"""

STREAM_EVENT_DEDUP_SQL = LANDING_LINES_CTE + """
, v AS (SELECT * FROM r WHERE NOT (corrupt OR f_id OR f_time OR f_amount)),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_modified_at, file_path, line_no) AS rn FROM v)
    WHERE rn = 1
)
SELECT id, event_time, amount, json_extract_string(payload, '$.status') AS status,
       CAST(json_extract(payload, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(payload, '$.updated_at') AS updated_at,
       json_extract_string(payload, '$.email') AS email, file_path AS _source_file
FROM firsts
"""

STREAM_QUARANTINE_COUNTS_SQL = LANDING_LINES_CTE + """
SELECT CAST(file_modified_at AS DATE) AS file_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE NOT (corrupt OR f_id OR f_time OR f_amount)) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE corrupt OR f_id OR f_time OR f_amount) AS BIGINT) AS quarantined_lines,
       CAST(count(*) FILTER (WHERE corrupt) AS BIGINT) AS corrupt_lines
FROM r GROUP BY 1
"""

MERCHANT_RISK_SUMMARY_SQL = CURRENT_TRANSACTIONS_CTE + """
, labels AS (
    SELECT transaction_id, is_fraud FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id ORDER BY _valid_from DESC NULLS LAST, _checksum DESC NULLS LAST) AS rn
        FROM fraud_features WHERE _is_current)
    WHERE rn = 1
), j AS (
    SELECT t.*, m.risk_tier, m.country, l.is_fraud
    FROM txns t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
    LEFT JOIN labels l ON l.transaction_id = t.transaction_id
), g AS (
    SELECT risk_tier, country, count(DISTINCT merchant_id) AS merchants, count(*) AS transactions,
           sum(amount) AS revenue, sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS refund_amount,
           count(*) FILTER (WHERE status = 'completed') AS completed, count(is_fraud) AS labelled,
           count(*) FILTER (WHERE is_fraud = 1) AS fraud
    FROM j GROUP BY risk_tier, country
)
SELECT risk_tier, country, CAST(merchants AS BIGINT) AS merchants, CAST(transactions AS BIGINT) AS transactions,
       CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(refund_amount AS DECIMAL(28,2)) AS refund_amount,
       CAST(refund_amount AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0) AS refund_share,
       CAST(completed AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0) AS completed_share,
       CAST(labelled AS BIGINT) AS labelled,
       CAST(fraud AS DOUBLE) / NULLIF(CAST(labelled AS DOUBLE), 0) AS fraud_rate
FROM g
"""

CUSTOMER_SEGMENT_DRIFT_SQL = """
WITH v AS (
    SELECT strftime(_valid_from, '%Y-%m') AS change_month,
           lag(segment) OVER (PARTITION BY customer_id ORDER BY _valid_from, _checksum) AS from_segment,
           segment AS to_segment,
           lag(_valid_from) OVER (PARTITION BY customer_id ORDER BY _valid_from, _checksum) IS NOT NULL AS has_prev
    FROM customer_silver
)
SELECT change_month, from_segment, to_segment, CAST(count(*) AS BIGINT) AS customers
FROM v WHERE has_prev AND from_segment IS DISTINCT FROM to_segment
GROUP BY ALL
"""

# The eight silver checks on the newest bronze row per transaction id.
SILVER_QUALITY_GATE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) AS rn
    FROM txn_bronze
), t AS (
    SELECT transaction_id, try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS transaction_date,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
    FROM ranked WHERE rn = 1
), s AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE transaction_id IS NULL) AS id_nulls,
           count(*) FILTER (WHERE transaction_date IS NULL) AS date_nulls,
           count(*) FILTER (WHERE amount IS NOT NULL AND (amount < 0 OR amount > 1000000)) AS oob,
           count(transaction_id) AS nn, count(DISTINCT transaction_id) AS nd
    FROM t
), d AS (
    SELECT coalesce(sum(c), 0) AS rep FROM (
        SELECT transaction_id, count(*) AS c FROM t WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
), checks AS (
    SELECT 1 AS check_no, 'exists' AS expectation, 'transaction_id' AS "column", true AS success, n AS element_count,
           NULL AS unexpected_count, NULL AS observed_value FROM s
    UNION ALL SELECT 2, 'not_null', 'transaction_id', id_nulls = 0, n, id_nulls, NULL FROM s
    UNION ALL SELECT 3, 'unique', 'transaction_id', rep = 0, n, rep, NULL FROM s, d
    UNION ALL SELECT 4, 'exists', 'transaction_date', true, n, NULL, NULL FROM s
    UNION ALL SELECT 5, 'not_null', 'transaction_date', date_nulls = 0, n, date_nulls, NULL FROM s
    UNION ALL SELECT 6, 'between', 'amount', oob = 0, n, oob, NULL FROM s
    UNION ALL SELECT 7, 'row_count', NULL, n BETWEEN 1 AND 100000000, n, NULL, CAST(n AS DOUBLE) FROM s
    UNION ALL SELECT 8, 'unique_ratio', 'transaction_id',
                     coalesce(CAST(nd AS DOUBLE) / NULLIF(CAST(nn AS DOUBLE), 0) >= 0.99, false), n, NULL,
                     CAST(nd AS DOUBLE) / NULLIF(CAST(nn AS DOUBLE), 0) FROM s
)
SELECT CAST(check_no AS INTEGER) AS check_no, expectation, "column", success, CAST(element_count AS BIGINT) AS element_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count, CAST(observed_value AS DOUBLE) AS observed_value
FROM checks
"""

TIMED_TRANSACTIONS_CTE = """
WITH txns AS (
    SELECT transaction_id, customer_id, merchant_id,
           try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS t,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
    FROM txn_bronze
    WHERE transaction_id IS NOT NULL AND transaction_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY _ingestion_timestamp DESC NULLS LAST, _record_hash DESC NULLS LAST) = 1
)
"""

TRANSACTION_FEATURES_SQL = TIMED_TRANSACTIONS_CTE + """
, signups AS (
    SELECT customer_id, min(signup_date) AS signup_date FROM customer_silver GROUP BY customer_id
), dated AS (
    SELECT transaction_id,
           count(*) OVER day AS n,
           CAST(sum(amount) OVER month AS DOUBLE) / nullif(count(amount) OVER month, 0) AS mean
    FROM txns WHERE t IS NOT NULL AND customer_id IS NOT NULL
    WINDOW day AS (PARTITION BY customer_id ORDER BY t RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP),
           month AS (PARTITION BY customer_id ORDER BY t RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW EXCLUDE GROUP)
)
SELECT transaction_id, customer_id, amount, CAST(hour(t) AS INTEGER) AS hour_of_day,
       CAST(n AS BIGINT) AS txn_count_24h, mean AS avg_amount_30d,
       CASE WHEN mean > 0 THEN CAST(amount AS DOUBLE) / mean END AS amount_to_avg_ratio,
       CAST(date_diff('day', signup_date, CAST(t AS DATE)) AS INTEGER) AS account_age_days
FROM txns LEFT JOIN dated USING (transaction_id) LEFT JOIN signups USING (customer_id)
"""

REVENUE_BY_SEGMENT_SQL = TIMED_TRANSACTIONS_CTE + """
, segmented AS (
    SELECT x.transaction_id, arg_max(h.segment, h._valid_from) AS segment
    FROM txns x JOIN customer_silver h
      ON h.customer_id = x.customer_id AND h._valid_from <= x.t AND (h._valid_to IS NULL OR h._valid_to > x.t)
    GROUP BY x.transaction_id
)
SELECT strftime(t, '%Y-%m') AS year_month, segment, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS buyers, CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue
FROM txns LEFT JOIN segmented USING (transaction_id)
GROUP BY ALL
"""

MERCHANT_ONBOARDING_COHORTS_SQL = TIMED_TRANSACTIONS_CTE + """
, sizes AS (
    SELECT date_trunc('month', onboarded_at) AS onboarded, count(*) AS cohort_merchants FROM merchants GROUP BY ALL
)
SELECT strftime(onboarded, '%Y-%m') AS onboarding_month, strftime(t, '%Y-%m') AS activity_month,
       CAST(date_diff('month', onboarded, date_trunc('month', t)) AS INTEGER) AS months_since_onboarding,
       any_value(cohort_merchants) AS cohort_merchants, count(DISTINCT merchant_id) AS active_merchants,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM txns JOIN merchants USING (merchant_id) JOIN sizes ON onboarded = date_trunc('month', onboarded_at)
WHERE t IS NOT NULL
GROUP BY onboarding_month, activity_month, months_since_onboarding
"""

LANDING_DELIVERY_REPORT_SQL = """
WITH landed AS (
    SELECT file_path, count(*) AS n, sum(strlen(payload) + 1) AS size FROM landing_events GROUP BY file_path
), rows AS (
    SELECT d.delivery_id, d.file_bytes, d.load_started_at, d.load_finished_at, f.n, f.size
    FROM (SELECT DISTINCT * FROM landing_deliveries) d LEFT JOIN landed f USING (file_path)
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, n, size FROM landed
    WHERE file_path NOT IN (SELECT file_path FROM landing_deliveries)
), per AS (
    SELECT delivery_id, count(*) AS files, count_if(n IS NULL) AS missing_files,
           coalesce(count_if(size <> file_bytes), 0) AS size_mismatches,
           coalesce(sum(n), 0) AS lines, coalesce(sum(size), 0) AS landed_bytes,
           date_diff('microsecond', min(load_started_at), max(load_finished_at)) / 1000000.0 AS load_seconds
    FROM rows GROUP BY delivery_id
)
SELECT delivery_id, CAST(files AS BIGINT) AS files, CAST(missing_files AS BIGINT) AS missing_files,
       CAST(size_mismatches AS BIGINT) AS size_mismatches, CAST(lines AS BIGINT) AS lines,
       CAST(landed_bytes AS BIGINT) AS landed_bytes, CAST(load_seconds AS DOUBLE) AS load_seconds,
       CASE WHEN load_seconds > 0 THEN lines / CAST(load_seconds AS DOUBLE) END AS lines_per_second,
       CASE WHEN load_seconds > 0 THEN landed_bytes / CAST(load_seconds AS DOUBLE) END AS bytes_per_second
FROM per
"""

DAILY_REVENUE_RESTATEMENTS_SQL = """
WITH daily AS (
    SELECT transaction_id, CAST(_ingestion_timestamp AS DATE) AS seen, status,
           CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS transaction_date,
           TRY_CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS amount
    FROM txn_bronze WHERE transaction_id IS NOT NULL AND transaction_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, CAST(_ingestion_timestamp AS DATE) ORDER BY _ingestion_timestamp DESC, _record_hash DESC) = 1
), versions AS (
    SELECT *, lead(seen) OVER (PARTITION BY transaction_id ORDER BY seen) AS replaced FROM daily
), days AS (SELECT DISTINCT seen AS changed_on FROM daily), dates AS (SELECT DISTINCT transaction_date FROM daily),
states AS (
    SELECT d.transaction_date, changed_on, count(transaction_id) AS n, sum(amount) AS revenue,
           sum(amount) - coalesce(sum(amount) FILTER (status = 'refunded'), 0) AS net
    FROM dates d CROSS JOIN days
    LEFT JOIN versions v ON v.transaction_date IS NOT DISTINCT FROM d.transaction_date
        AND seen <= changed_on AND (replaced IS NULL OR replaced > changed_on)
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(n) OVER w, 0) AS n0, lag(revenue) OVER w AS revenue0, lag(net) OVER w AS net0
    FROM states WINDOW w AS (PARTITION BY transaction_date ORDER BY changed_on)
)
SELECT transaction_date, changed_on, CAST(n0 AS BIGINT) AS previous_count, CAST(n AS BIGINT) AS transaction_count,
       CAST(revenue0 AS DECIMAL(28,2)) AS previous_revenue, CAST(revenue AS DECIMAL(28,2)) AS total_revenue,
       CAST(net0 AS DECIMAL(29,2)) AS previous_net_revenue, CAST(net AS DECIMAL(29,2)) AS net_revenue
FROM compared
WHERE n IS DISTINCT FROM n0 OR revenue IS DISTINCT FROM revenue0 OR net IS DISTINCT FROM net0
"""

CUSTOMER_HISTORY_REBUILD_SQL = f"""
WITH states AS (
    SELECT customer_id, full_name, lower(trim(email, ' ')) AS email, region, segment, signup_date, updated_at,
           1 AS source, _valid_from AS seen, '' AS hash
    FROM customer_silver WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, full_name, lower(trim(email, ' ')), region, segment,
           CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE),
           coalesce(try_strptime(updated_at, '%Y-%m-%d %H:%M:%S'), _ingestion_timestamp), 0, _ingestion_timestamp, _record_hash
    FROM customer_bronze WHERE customer_id IS NOT NULL
), single AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY source, seen DESC, hash DESC) = 1
), changed AS (
    SELECT * FROM single
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY lag(1) OVER w IS NULL OR lag(full_name) OVER w IS DISTINCT FROM full_name OR lag(email) OVER w IS DISTINCT FROM email
        OR lag(region) OVER w IS DISTINCT FROM region OR lag(segment) OVER w IS DISTINCT FROM segment
)
SELECT customer_id, full_name, email, region, segment, signup_date, updated_at, updated_at AS _valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS _valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS _is_current,
       {CUSTOMER_TRACKED_HASH} AS _checksum
FROM changed
"""
