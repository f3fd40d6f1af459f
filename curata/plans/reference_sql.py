"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one SELECT over the input tables registered as views
under their own names (order_landing, order_feed_v2, products, event_log).
The test suite runs them in DuckDB and compares with the Spark jobs.  They
are independent statements of the semantics: window functions, DISTINCT
and JSON functions where the Spark jobs use aggregates and parsers.
"""

from __future__ import annotations


def money_sum(x: str) -> str:
    return f"SUM({x})"


ALLOWED = "('US', 'IN', 'UK', 'CA')"

# Row rules of the split, as (name, failure predicate), in reason order.
RULES = [
    ("null_order_id", "order_id IS NULL"),
    ("null_customer_id", "customer_id IS NULL"),
    ("null_product_id", "product_id IS NULL"),
    ("null_amount", "amount IS NULL"),
    ("negative_amount", "amount < 0"),
    ("invalid_country", f"country IS NOT NULL AND country NOT IN {ALLOWED}"),
    ("null_country", "country IS NULL"),
]
VALID = " AND ".join(f"NOT coalesce({p}, false)" for _, p in RULES)
REASONS = ("list_filter([" + ", ".join(f"CASE WHEN {p} THEN '{n}' END" for n, p in RULES)
           + "], lambda x: x IS NOT NULL)")

# Feed alignment: cust_id -> customer_id, int-range product ids, strict amount text.
FEED_ALIGNED = """
SELECT order_id, cust_id AS customer_id,
  CASE WHEN product_id BETWEEN -2147483648 AND 2147483647 THEN CAST(product_id AS INTEGER) END AS product_id,
  CASE WHEN trim("Amount", ' ') = 'NaN' THEN 'NaN'::DOUBLE
       WHEN regexp_full_match(trim("Amount", ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim("Amount", ' ') AS DOUBLE) END AS amount,
  CAST(NULL AS VARCHAR) AS country, ingested_at, batch_id
FROM order_feed_v2"""

LANDING_ALIGNED = "SELECT order_id, customer_id, product_id, amount, country, ingested_at, batch_id FROM order_landing"

# Clean rows: valid, first arrival per order_id (ties: values, then batch).
CLEAN = f"""
SELECT * FROM ({LANDING_ALIGNED}) a WHERE {VALID}
QUALIFY row_number() OVER (PARTITION BY order_id
  ORDER BY ingested_at, customer_id, product_id, amount, country, batch_id) = 1"""

QUARANTINE = f"""
SELECT order_id, customer_id, product_id, amount, country, {REASONS} AS reasons FROM ({LANDING_ALIGNED}) a
WHERE NOT ({VALID})
UNION ALL
SELECT order_id, customer_id, product_id, amount, country, ['duplicate_order_id'] AS reasons
FROM ({LANDING_ALIGNED}) a WHERE {VALID}
QUALIFY row_number() OVER (PARTITION BY order_id
  ORDER BY ingested_at, customer_id, product_id, amount, country, batch_id) > 1"""

ENRICHED = f"""
SELECT c.order_id, c.customer_id, c.product_id, c.amount, c.country, p.category
FROM ({CLEAN}) c LEFT JOIN products p ON CAST(c.product_id AS BIGINT) = p.product_id"""

ALIGN_LANDING_TO_CONTRACT = "SELECT order_id, customer_id, product_id, amount, country FROM order_landing"

ALIGN_FEED_TO_CONTRACT = f"SELECT order_id, customer_id, product_id, amount, country FROM ({FEED_ALIGNED}) f"

DRIFT_REPORT_LANDING = """
SELECT * FROM (VALUES ('coupon_code', 'extra', 'string', CAST(NULL AS VARCHAR), CAST(0 AS BIGINT)),
  ('batch_id', 'extra', 'int', NULL, 0), ('ingested_at', 'extra', 'timestamp', NULL, 0))
  t(column_name, change, actual_type, expected_type, cast_failures)"""

DRIFT_REPORT_FEED = f"""
WITH f AS ({FEED_ALIGNED}),
counts AS (SELECT
  count(*) FILTER (WHERE o.product_id IS NOT NULL AND f.product_id IS NULL) AS product_fail,
  count(*) FILTER (WHERE o."Amount" IS NOT NULL AND f.amount IS NULL) AS amount_fail
  FROM (SELECT row_number() OVER () AS rn, * FROM order_feed_v2) o
  JOIN (SELECT row_number() OVER () AS rn, * FROM f) f USING (rn))
SELECT 'customer_id' AS column_name, 'renamed' AS change, 'int' AS actual_type, 'int' AS expected_type,
  CAST(0 AS BIGINT) AS cast_failures
UNION ALL SELECT 'product_id', 'type_changed', 'bigint', 'int', product_fail FROM counts
UNION ALL SELECT 'amount', 'type_changed', 'string', 'double', amount_fail FROM counts
UNION ALL SELECT 'country', 'missing', NULL, 'string', 0
UNION ALL SELECT 'coupon_code', 'extra', 'string', NULL, 0
UNION ALL SELECT 'channel', 'extra', 'string', NULL, 0
UNION ALL SELECT 'batch_id', 'extra', 'int', NULL, 0
UNION ALL SELECT 'ingested_at', 'extra', 'timestamp', NULL, 0"""

STRICT_SCHEMA_CHECK = """
SELECT * FROM (VALUES ('landing', 'coupon_code', 'extra'), ('landing', 'batch_id', 'extra'),
  ('landing', 'ingested_at', 'extra'), ('feed_v2', 'customer_id', 'missing'),
  ('feed_v2', 'country', 'missing'), ('feed_v2', 'product_id', 'type_changed'),
  ('feed_v2', 'amount', 'type_changed'), ('feed_v2', 'cust_id', 'extra'), ('feed_v2', 'coupon_code', 'extra'),
  ('feed_v2', 'channel', 'extra'), ('feed_v2', 'batch_id', 'extra'), ('feed_v2', 'ingested_at', 'extra'))
  t(source, column_name, change)"""


def _check_counts(src: str) -> str:
    return f"""
SELECT count(*) AS total_count,
  count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount,
  count(*) FILTER (WHERE amount < 0) AS negative_amount,
  count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN {ALLOWED}) AS invalid_country,
  count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS duplicate_order_id
FROM ({src}) s"""


def quality_report(src: str, dataset: str) -> str:
    """The seven-row report without its run-time column."""
    checks = ["null_order_id", "null_customer_id", "null_product_id", "null_amount",
              "negative_amount", "invalid_country", "duplicate_order_id"]
    body = " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS check_name, CAST({c} AS BIGINT) AS failed_count, "
        f"CAST(total_count AS BIGINT) AS total_count FROM k" for c in checks)
    return f"WITH k AS ({_check_counts(src)}) {body}"


QUALITY_REPORT_LANDING = quality_report(LANDING_ALIGNED, "orders")
QUALITY_REPORT_FEED = quality_report(FEED_ALIGNED, "orders_feed_v2")
CURATE_ORDERS_CLOUD_RUN = quality_report(LANDING_ALIGNED, "orders_aligned")

CLEAN_ORDERS = f"SELECT order_id, customer_id, product_id, amount, country FROM ({CLEAN}) c"

QUARANTINE_ORDERS = QUARANTINE

SPLIT_COUNTS = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(DISTINCT order_id) FILTER (WHERE {VALID}) AS BIGINT) AS clean_rows,
  CAST(count(*) FILTER (WHERE NOT ({VALID})) AS BIGINT) AS quarantined_by_rule,
  CAST(count(*) FILTER (WHERE {VALID}) - count(DISTINCT order_id) FILTER (WHERE {VALID}) AS BIGINT)
    AS quarantined_as_duplicate
FROM ({LANDING_ALIGNED}) a"""

DEDUP_ORDERS_FIRST_ARRIVAL = """
SELECT order_id, customer_id, product_id, amount, country, ingested_at FROM order_landing
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST,
  customer_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST, country NULLS FIRST) = 1
UNION ALL
SELECT order_id, customer_id, product_id, amount, country, ingested_at FROM order_landing WHERE order_id IS NULL"""

DUPLICATE_ORDER_IDS = """
SELECT order_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT {'c': customer_id, 'p': product_id, 'a': amount, 'k': country}) AS BIGINT) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_landing WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"""

QUALITY_ON_WRITE_SINGLE_PASS = f"""
SELECT CAST(total_count AS BIGINT) AS total_count, CAST(null_order_id AS BIGINT) AS null_order_id,
  CAST(null_customer_id AS BIGINT) AS null_customer_id, CAST(null_product_id AS BIGINT) AS null_product_id,
  CAST(null_amount AS BIGINT) AS null_amount, CAST(negative_amount AS BIGINT) AS negative_amount,
  CAST(invalid_country AS BIGINT) AS invalid_country
FROM ({_check_counts(LANDING_ALIGNED)}) k"""

QUALITY_POLICY_OUTCOMES = f"""
WITH s AS ({SPLIT_COUNTS}), k AS ({_check_counts(LANDING_ALIGNED)}),
g AS (SELECT null_order_id + null_customer_id + null_product_id + null_amount + negative_amount
        + invalid_country + duplicate_order_id AS failed FROM k)
SELECT 'drop' AS policy, true AS proceeds, clean_rows AS published_rows, CAST(0 AS BIGINT) AS quarantined_rows,
  raw_rows - clean_rows AS dropped_rows FROM s
UNION ALL SELECT 'quarantine', true, clean_rows, raw_rows - clean_rows, 0 FROM s
UNION ALL SELECT 'fail_fast', failed = 0, CASE WHEN failed = 0 THEN clean_rows ELSE 0 END,
  CASE WHEN failed = 0 THEN raw_rows - clean_rows ELSE 0 END, 0 FROM s, g
UNION ALL SELECT 'continue', true, raw_rows, 0, 0 FROM s"""

QUARANTINE_REASON_COUNTS = f"""
SELECT reason, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS only_reason
FROM (SELECT unnest(reasons) AS reason, len(reasons) AS n FROM ({QUARANTINE}) q) t GROUP BY reason"""

QUARANTINE_BY_BATCH = f"""
WITH q AS (SELECT {REASONS} AS reasons, batch_id FROM ({LANDING_ALIGNED}) a WHERE NOT ({VALID})
           UNION ALL
           SELECT ['duplicate_order_id'], batch_id FROM ({LANDING_ALIGNED}) a WHERE {VALID}
           QUALIFY row_number() OVER (PARTITION BY order_id
             ORDER BY ingested_at, customer_id, product_id, amount, country, batch_id) > 1),
t AS (SELECT batch_id, count(*) AS n FROM order_landing GROUP BY batch_id)
SELECT batch_id, reason, CAST(count(*) AS BIGINT) AS rows, count(*) / any_value(n) AS share
FROM (SELECT batch_id, unnest(reasons) AS reason FROM q) r JOIN t USING (batch_id) GROUP BY batch_id, reason"""

INVALID_COUNTRY_VALUES = f"""
SELECT country AS country_value, CAST(count(*) AS BIGINT) AS rows, CAST(length(country) AS INTEGER) AS chars
FROM order_landing WHERE country IS NOT NULL AND country NOT IN {ALLOWED} GROUP BY country"""

LATE_ARRIVALS_BY_BATCH = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE lag_us > 48 * 3600000000) AS BIGINT) AS late_rows,
  max(lag_us) / 3600000000.0 AS max_lag_hours
FROM (SELECT batch_id, epoch_us(ingested_at)
        - epoch_us(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d')) AS lag_us FROM order_landing) t
GROUP BY batch_id"""

DISTINCT_CUSTOMERS = f"""
SELECT CAST((SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
             FROM order_landing) AS BIGINT) AS raw_distinct,
  CAST((SELECT count(DISTINCT customer_id) FROM ({CLEAN}) c) AS BIGINT) AS clean_distinct"""

ENRICH_ORDERS_WITH_CATEGORY = ENRICHED
ENRICH_SORT_MERGE = ENRICHED
ENRICH_SHUFFLE_HASH = ENRICHED
SALTED_ENRICH_JOIN = ENRICHED
SKEW_SPLIT_SHUFFLE_JOIN = ENRICHED

ORDERS_PRODUCTS_INNER_JOIN = f"""
SELECT c.order_id, c.customer_id, c.product_id, c.amount, c.country, p.category
FROM ({CLEAN}) c JOIN products p ON CAST(c.product_id AS BIGINT) = p.product_id"""

ORDERS_PRODUCTS_FULL_JOIN = f"""
SELECT c.order_id, c.customer_id, c.product_id, c.amount, c.country, p.product_id AS product_key, p.category
FROM ({CLEAN}) c FULL JOIN products p ON CAST(c.product_id AS BIGINT) = p.product_id"""

PRODUCT_ORDER_COUNTS = f"""
SELECT p.product_id, p.category, CAST(count(c.order_id) AS BIGINT) AS orders,
  CASE WHEN count(c.order_id) > 0 THEN {money_sum('c.amount')} END AS total_amount
FROM products p LEFT JOIN ({CLEAN}) c ON CAST(c.product_id AS BIGINT) = p.product_id
GROUP BY p.product_id, p.category"""

REVENUE = f"""
SELECT country, category, CAST(count(*) AS BIGINT) AS order_count, {money_sum('amount')} AS total_amount
FROM ({ENRICHED}) e GROUP BY country, category"""

REVENUE_BY_COUNTRY_CATEGORY = REVENUE
CURATE_ORDERS_RUN = REVENUE

# "place" ranks the copies of an order; equal copies share a place.
LOAD_ORDERS_BY_BATCH = f"""
WITH copies AS (SELECT order_id, batch_id, rank() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST,
    customer_id NULLS FIRST, product_id NULLS FIRST, amount NULLS FIRST, country NULLS FIRST) AS place
  FROM ({LANDING_ALIGNED}) a WHERE {VALID}),
firsts AS (SELECT order_id, batch_id, min(place) AS place FROM copies GROUP BY ALL),
met AS (SELECT batch_id, place, min(place) OVER (PARTITION BY order_id ORDER BY batch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS published FROM firsts),
changes AS (SELECT batch_id, count(*) FILTER (WHERE published IS NULL) AS new_orders,
    count(*) FILTER (WHERE place < published) AS replaced_orders FROM met GROUP BY batch_id),
landed AS (SELECT batch_id, count(*) AS landed_rows FROM order_landing WHERE batch_id IS NOT NULL GROUP BY batch_id),
loads AS (SELECT batch_id, landed_rows, coalesce(new_orders, 0) AS new_orders,
    coalesce(replaced_orders, 0) AS replaced_orders FROM landed LEFT JOIN changes USING (batch_id))
SELECT batch_id, landed_rows, new_orders, replaced_orders,
  CAST(sum(new_orders) OVER so_far AS BIGINT) AS clean_rows,
  CAST(sum(landed_rows - new_orders) OVER so_far AS BIGINT) AS quarantine_rows
FROM loads WINDOW so_far AS (ORDER BY batch_id)"""

REVENUE_TOP_GROUPS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, country, category NULLS LAST) AS INTEGER) AS rank,
  country, category, order_count, total_amount
FROM ({REVENUE}) r ORDER BY total_amount DESC, country, category NULLS LAST LIMIT 10"""

LATE_REVENUE_BY_BATCH = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS orders, {money_sum('amount')} AS total_amount,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_orders,
  coalesce({money_sum('CASE WHEN late THEN amount END')}, 0.0) AS late_amount
FROM (SELECT *, epoch_us(ingested_at) - epoch_us(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d'))
        > 48 * 3600000000 AS late FROM ({CLEAN}) c0) c
GROUP BY batch_id"""

REVENUE_BY_BATCH = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS orders, {money_sum('amount')} AS total_amount
FROM ({CLEAN}) c GROUP BY batch_id"""

COUNTRY_CATEGORY_GRID = f"""
WITH g AS (SELECT country, category FROM (SELECT DISTINCT category FROM products) p,
             (VALUES ('US'), ('IN'), ('UK'), ('CA')) v(country)),
r AS (SELECT country, category, count(*) AS n, {money_sum('amount')} AS t
      FROM ({ENRICHED}) e WHERE category IS NOT NULL GROUP BY country, category)
SELECT g.country, g.category, CAST(coalesce(r.n, 0) AS BIGINT) AS order_count,
  coalesce(r.t, 0.0) AS total_amount FROM g LEFT JOIN r USING (country, category)"""

ORDERS_BY_AMOUNT_BAND = f"""
WITH b(band, lo, hi) AS (VALUES ('small', 0.0, 50.0), ('medium', 50.0, 200.0), ('large', 200.0, 500.0),
                                ('outlier', 500.0, NULL)),
m AS (SELECT b.band, count(*) AS n, {money_sum('c.amount')} AS t FROM ({CLEAN}) c
      JOIN b ON c.amount >= b.lo AND (b.hi IS NULL OR c.amount < b.hi) AND NOT isnan(c.amount)
      GROUP BY b.band)
SELECT b.band, CAST(coalesce(m.n, 0) AS BIGINT) AS orders, coalesce(m.t, 0.0) AS total_amount
FROM b LEFT JOIN m USING (band)"""

ORDERS_WITHOUT_PRODUCT = f"""
SELECT c.product_id, CAST(count(*) AS BIGINT) AS orders, {money_sum('c.amount')} AS total_amount
FROM ({CLEAN}) c WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = CAST(c.product_id AS BIGINT))
GROUP BY c.product_id"""

CROSS_SOURCE_DUPLICATES = """
SELECT l.order_id, l.n AS landing_rows, f.n AS feed_rows
FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM order_landing WHERE order_id IS NOT NULL GROUP BY 1) l
JOIN (SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM order_feed_v2 WHERE order_id IS NOT NULL GROUP BY 1) f
USING (order_id)"""

# Spark's hash partitioner for a 32-bit int key: Murmur3 x86_32, seed 42, in 64-bit arithmetic mod 2^32.
_M = "4294967296"
def murmur3_int_partition(key: str, n: int) -> str:
    """pmod(murmur3_x86_32(key, seed 42), n) for an INTEGER key, as DuckDB arithmetic."""
    k = f"((CAST({key} AS HUGEINT) + {_M}) % {_M})"
    k1 = f"(({k}) * 3432918353 % {_M})"
    k1 = f"(((({k1}) << 15) | (({k1}) >> 17)) % {_M})"
    k1 = f"(({k1}) * 461845907 % {_M})"
    h = f"xor(CAST(42 AS HUGEINT), {k1})"
    h = f"(((({h}) << 13) | (({h}) >> 19)) % {_M})"
    h = f"((({h}) * 5 + 3864292196) % {_M})"
    h = f"xor({h}, CAST(4 AS HUGEINT))"
    h = f"(xor({h}, ({h}) >> 16) * 2246822507 % {_M})"
    h = f"(xor({h}, ({h}) >> 13) * 3266489909 % {_M})"
    h = f"xor({h}, ({h}) >> 16)"
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - {_M} ELSE {h} END)"
    return f"((({signed}) % {n} + {n}) % {n})"


PARTITION_HISTOGRAM_BY_PRODUCT = f"""
SELECT CAST({murmur3_int_partition('product_id', 8)} AS INTEGER) AS partition_id, CAST(count(*) AS BIGINT) AS rows
FROM ({CLEAN}) c GROUP BY 1"""

_KEY_VALUES = f"""
SELECT 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value FROM ({CLEAN}) c
UNION ALL SELECT 'customer_id', CAST(customer_id AS VARCHAR) FROM ({CLEAN}) c
UNION ALL SELECT 'country', country FROM ({CLEAN}) c"""

HOT_KEYS = f"""
WITH v AS (SELECT key_column, key_value, count(*) AS rows FROM ({_KEY_VALUES}) k GROUP BY 1, 2),
t AS (SELECT count(*) AS n FROM ({CLEAN}) c)
SELECT key_column, key_value, CAST(rows AS BIGINT) AS rows, rows / n AS share FROM v, t
WHERE rows / n >= 0.05 AND key_value IS NOT NULL"""

SKEW_PROFILE = f"""
WITH v AS (SELECT key_column, key_value, count(*) AS rows FROM ({_KEY_VALUES}) k
           WHERE key_value IS NOT NULL GROUP BY 1, 2),
t AS (SELECT count(*) AS n FROM ({CLEAN}) c),
p AS (SELECT key_column, count(*) AS distinct_values, arg_min(key_value, (-rows, key_value)) AS top_value,
             max(rows) AS top_rows FROM v GROUP BY key_column)
SELECT key_column, CAST(distinct_values AS BIGINT) AS distinct_values, top_value,
  CAST(top_rows AS BIGINT) AS top_rows, top_rows / n AS top_share,
  top_rows / (n / least(8, distinct_values)) AS min_max_over_mean FROM p, t"""

COALESCE_PARTITIONS = CLEAN_ORDERS

CURATE_ORDERS_FAIL_FAST = f"""
SELECT CAST(null_order_id + null_customer_id + null_product_id + null_amount + negative_amount
  + invalid_country + duplicate_order_id AS BIGINT) AS failed_total,
  null_order_id + null_customer_id + null_product_id + null_amount + negative_amount
  + invalid_country + duplicate_order_id > 0 AS gate_tripped
FROM ({_check_counts(LANDING_ALIGNED)}) k"""

CURATE_FEED_V2_RUN = f"""
WITH f AS ({FEED_ALIGNED})
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT unnest({REASONS}) AS reason FROM f WHERE NOT ({VALID})
  UNION ALL
  SELECT 'duplicate_order_id' FROM f WHERE {VALID}
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, customer_id, product_id, amount,
                                                            country, batch_id) > 1) r
GROUP BY reason"""

ARCHIVE_RAW_BATCHES = """
SELECT 'landing' AS source, batch_id, CAST(count(*) AS BIGINT) AS rows FROM order_landing GROUP BY batch_id
UNION ALL
SELECT 'feed_v2', batch_id, CAST(count(*) AS BIGINT) FROM order_feed_v2 GROUP BY batch_id"""

REPLAY_ARCHIVED_BATCHES = f"""
WITH r AS (SELECT batch_id, count(*) AS raw_rows FROM order_landing GROUP BY batch_id),
c AS (SELECT batch_id, count(*) AS clean_rows FROM ({CLEAN}) c GROUP BY batch_id)
SELECT r.batch_id, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(coalesce(clean_rows, 0) AS BIGINT) AS clean_rows,
  CAST(raw_rows - coalesce(clean_rows, 0) AS BIGINT) AS quarantine_rows FROM r LEFT JOIN c USING (batch_id)"""

ZONE_BALANCE_CHECK = f"""
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(clean_rows AS BIGINT) AS clean_rows,
  CAST(raw_rows - clean_rows AS BIGINT) AS quarantine_rows, true AS balanced FROM ({SPLIT_COUNTS}) s"""

STREAM_CURATE_ORDERS = CLEAN_ORDERS

STREAM_QUALITY_BY_BATCH = f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS total_count,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_id,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id,
  CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_product_id,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
  CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amount,
  CAST(count(*) FILTER (WHERE country IS NOT NULL AND country NOT IN {ALLOWED}) AS BIGINT) AS invalid_country,
  CAST(count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS duplicate_order_id
FROM order_landing GROUP BY batch_id"""


# --- event logs -------------------------------------------------------------

_SQL = "org.apache.spark.sql.execution.ui."
EVENTS = """
WITH d AS (SELECT log_file, line_no, any_value(line) AS line, count(*) AS copies
           FROM event_log GROUP BY log_file, line_no),
p AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid FROM d),
ev AS (SELECT log_file, line_no, line, copies, valid,
         CASE WHEN valid AND json_type(line, '$.Event') = 'VARCHAR' THEN line->>'$.Event' END AS event FROM p),
apps AS (SELECT log_file, min(line->>'$."App ID"') AS app_id FROM ev
         WHERE event = 'SparkListenerApplicationStart' GROUP BY log_file HAVING min(line->>'$."App ID"') IS NOT NULL)
SELECT ev.log_file, ev.line_no, ev.line, ev.event, apps.app_id FROM ev JOIN apps USING (log_file)
WHERE ev.event IS NOT NULL"""


def _j(path: str, typ: str) -> str:
    return f"CAST(json_extract_string(line, '$.{path}') AS {typ})"


TASKS = f"""
SELECT app_id, {_j('"Stage ID"', 'INTEGER')} AS stage_id, {_j('"Stage Attempt ID"', 'INTEGER')} AS stage_attempt,
  {_j('"Task Info"."Task ID"', 'BIGINT')} AS task_id, {_j('"Task Info"."Attempt"', 'INTEGER')} AS attempt,
  json_extract_string(line, '$."Task Info"."Executor ID"') AS executor_id,
  epoch_ms({_j('"Task Info"."Launch Time"', 'BIGINT')}) AS launch_time,
  epoch_ms({_j('"Task Info"."Finish Time"', 'BIGINT')}) AS finish_time,
  coalesce({_j('"Task Metrics"."Executor Run Time"', 'BIGINT')}, 0) AS run_ms,
  coalesce({_j('"Task Metrics"."JVM GC Time"', 'BIGINT')}, 0) AS gc_ms,
  coalesce({_j('"Task Metrics"."Input Metrics"."Bytes Read"', 'BIGINT')}, 0) AS input_bytes,
  coalesce({_j('"Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"', 'BIGINT')}, 0)
    + coalesce({_j('"Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"', 'BIGINT')}, 0) AS shuffle_read_bytes,
  coalesce({_j('"Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"', 'BIGINT')}, 0) AS shuffle_write_bytes,
  coalesce({_j('"Task Metrics"."Memory Bytes Spilled"', 'BIGINT')}, 0) AS memory_spill_bytes,
  coalesce({_j('"Task Metrics"."Disk Bytes Spilled"', 'BIGINT')}, 0) AS disk_spill_bytes,
  coalesce({_j('"Task Info"."Failed"', 'BOOLEAN')}, false) AS failed
FROM ({EVENTS}) e WHERE event = 'SparkListenerTaskEnd'"""

EVENT_LOG_TASKS = TASKS
STREAM_EVENT_LOG_TASKS = TASKS

EVENT_LOG_BAD_LINES = """
WITH d AS (SELECT log_file, line_no, any_value(line) AS line, count(*) AS copies
           FROM event_log GROUP BY log_file, line_no),
p AS (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid FROM d)
SELECT log_file, line_no, reason, CAST(copies AS BIGINT) AS copies, CAST(length(line) AS INTEGER) AS chars FROM (
  SELECT *, CASE WHEN NOT valid THEN 'unparseable'
                 WHEN json_type(line, '$.Event') IS DISTINCT FROM 'VARCHAR' THEN 'no_event'
                 WHEN copies > 1 THEN 'repeated' END AS reason FROM p) t
WHERE reason IS NOT NULL"""

APPLICATION_SUMMARY = f"""
SELECT app_id,
  min(line->>'$."App Name"') FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
  max(json_extract_string(line, '$."Spark Properties"."spark.curation.run_label"'))
    FILTER (WHERE event = 'SparkListenerEnvironmentUpdate') AS run_label,
  epoch_ms(min({_j('Timestamp', 'BIGINT')}) FILTER (WHERE event = 'SparkListenerApplicationStart')) AS start_time,
  epoch_ms(max({_j('Timestamp', 'BIGINT')}) FILTER (WHERE event = 'SparkListenerApplicationEnd')) AS end_time,
  count(*) FILTER (WHERE event = 'SparkListenerApplicationEnd') > 0 AS finished,
  max({_j('Timestamp', 'BIGINT')}) FILTER (WHERE event = 'SparkListenerApplicationEnd')
    - min({_j('Timestamp', 'BIGINT')}) FILTER (WHERE event = 'SparkListenerApplicationStart') AS duration_ms,
  CAST(count(*) FILTER (WHERE event = 'SparkListenerJobStart') AS BIGINT) AS jobs,
  CAST(count(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS BIGINT) AS tasks,
  CAST(count(*) FILTER (WHERE event = 'SparkListenerTaskEnd'
                         AND coalesce({_j('"Task Info"."Failed"', 'BOOLEAN')}, false)) AS BIGINT) AS failed_tasks
FROM ({EVENTS}) e GROUP BY app_id"""

JOB_SUMMARY = f"""
WITH s AS (SELECT app_id, {_j('"Job ID"', 'INTEGER')} AS job_id,
             json_extract_string(line, '$.Properties."spark.job.description"') AS description,
             {_j('"Submission Time"', 'BIGINT')} AS sub_ms, json_array_length(line, '$."Stage IDs"') AS stage_count
           FROM ({EVENTS}) e WHERE event = 'SparkListenerJobStart'),
f AS (SELECT app_id, {_j('"Job ID"', 'INTEGER')} AS job_id, max({_j('"Completion Time"', 'BIGINT')}) AS end_ms,
             max(json_extract_string(line, '$."Job Result".Result')) AS result
      FROM ({EVENTS}) e WHERE event = 'SparkListenerJobEnd' GROUP BY 1, 2)
SELECT s.app_id, s.job_id, min(description) AS description, epoch_ms(min(sub_ms)) AS submission_time,
  epoch_ms(max(end_ms)) AS completion_time, max(end_ms) - min(sub_ms) AS duration_ms,
  CAST(max(stage_count) AS INTEGER) AS stage_count, max(result) AS result
FROM s LEFT JOIN f USING (app_id, job_id) GROUP BY s.app_id, s.job_id"""

_STAGES_DONE = f"""
SELECT app_id, {_j('"Stage Info"."Stage ID"', 'INTEGER')} AS stage_id,
  {_j('"Stage Info"."Stage Attempt ID"', 'INTEGER')} AS stage_attempt,
  {_j('"Stage Info"."Completion Time"', 'BIGINT')} - {_j('"Stage Info"."Submission Time"', 'BIGINT')} AS dur,
  json_extract_string(line, '$."Stage Info"."Failure Reason"') AS reason,
  {_j('"Stage Info"."Number of Tasks"', 'INTEGER')} AS ntasks
FROM ({EVENTS}) e WHERE event = 'SparkListenerStageCompleted'"""

STAGE_SUMMARY = f"""
WITH t AS (SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
             sum(run_ms) AS run_ms, sum(gc_ms) AS gc_ms, sum(input_bytes) AS input_bytes,
             sum(shuffle_read_bytes) AS shuffle_read_bytes, sum(shuffle_write_bytes) AS shuffle_write_bytes,
             sum(memory_spill_bytes) AS memory_spill_bytes, sum(disk_spill_bytes) AS disk_spill_bytes
           FROM ({TASKS}) x GROUP BY 1, 2, 3),
s AS (SELECT app_id, stage_id, stage_attempt, max(dur) AS duration_ms, max(reason) AS failure_reason
      FROM ({_STAGES_DONE}) y GROUP BY 1, 2, 3)
SELECT app_id, stage_id, stage_attempt, CAST(coalesce(tasks, 0) AS BIGINT) AS tasks,
  CAST(coalesce(failed_tasks, 0) AS BIGINT) AS failed_tasks, CAST(duration_ms AS BIGINT) AS duration_ms,
  CAST(coalesce(run_ms, 0) AS BIGINT) AS run_ms, CAST(coalesce(gc_ms, 0) AS BIGINT) AS gc_ms,
  CAST(coalesce(input_bytes, 0) AS BIGINT) AS input_bytes,
  CAST(coalesce(shuffle_read_bytes, 0) AS BIGINT) AS shuffle_read_bytes,
  CAST(coalesce(shuffle_write_bytes, 0) AS BIGINT) AS shuffle_write_bytes,
  CAST(coalesce(memory_spill_bytes, 0) AS BIGINT) AS memory_spill_bytes,
  CAST(coalesce(disk_spill_bytes, 0) AS BIGINT) AS disk_spill_bytes, failure_reason
FROM t FULL JOIN s USING (app_id, stage_id, stage_attempt)"""

TASK_SKEW = f"""
SELECT app_id, stage_id, stage_attempt, CAST(count(*) AS BIGINT) AS tasks, max(run_ms) AS max_run_ms,
  CAST(quantile_cont(run_ms, 0.5) AS DOUBLE) AS median_run_ms,
  CASE WHEN quantile_cont(run_ms, 0.5) <> 0 THEN max(run_ms) / quantile_cont(run_ms, 0.5) END AS run_ratio,
  max(shuffle_read_bytes) AS max_shuffle_read_bytes,
  CAST(quantile_cont(shuffle_read_bytes, 0.5) AS DOUBLE) AS median_shuffle_read_bytes,
  coalesce(CASE WHEN quantile_cont(run_ms, 0.5) <> 0 THEN max(run_ms) / quantile_cont(run_ms, 0.5) END >= 5,
           false) AS straggler
FROM ({TASKS}) t GROUP BY 1, 2, 3"""

EXECUTOR_HEALTH = f"""
WITH e AS (SELECT app_id, executor_id, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks,
             sum(run_ms) AS run_ms, sum(gc_ms) AS gc_ms, sum(input_bytes) AS input_bytes,
             sum(shuffle_read_bytes) AS shuffle_read_bytes FROM ({TASKS}) t GROUP BY 1, 2)
SELECT app_id, executor_id, CAST(tasks AS BIGINT) AS tasks, CAST(failed_tasks AS BIGINT) AS failed_tasks,
  CAST(run_ms AS BIGINT) AS run_ms, CAST(gc_ms AS BIGINT) AS gc_ms,
  CASE WHEN run_ms <> 0 THEN gc_ms / run_ms END AS gc_share,
  CAST(input_bytes AS BIGINT) AS input_bytes, CAST(shuffle_read_bytes AS BIGINT) AS shuffle_read_bytes,
  CASE WHEN sum(run_ms) OVER (PARTITION BY app_id) <> 0
       THEN run_ms / sum(run_ms) OVER (PARTITION BY app_id) END AS work_share
FROM e"""

FAILED_TASKS = f"""
WITH t AS (SELECT app_id, {_j('"Task Info"."Task ID"', 'BIGINT')} AS task_id, {_j('"Stage ID"', 'INTEGER')} AS stage_id,
             {_j('"Stage Attempt ID"', 'INTEGER')} AS stage_attempt, {_j('"Task Info"."Index"', 'INTEGER')} AS task_index,
             json_extract_string(line, '$."Task Info"."Executor ID"') AS executor_id,
             json_extract_string(line, '$."Task End Reason".Reason') AS reason,
             json_extract_string(line, '$."Task End Reason"."Class Name"') AS error_class,
             {_j('"Task Info"."Launch Time"', 'BIGINT')} AS launch_ms,
             coalesce({_j('"Task Info"."Failed"', 'BOOLEAN')}, false) AS failed
           FROM ({EVENTS}) e WHERE event = 'SparkListenerTaskEnd')
SELECT f.app_id, f.task_id, f.stage_id, f.stage_attempt, f.task_index, f.executor_id, f.reason, f.error_class,
  EXISTS (SELECT 1 FROM t o WHERE NOT o.failed AND o.app_id = f.app_id AND o.stage_id = f.stage_id
          AND o.stage_attempt = f.stage_attempt AND o.task_index = f.task_index AND o.launch_ms > f.launch_ms)
    AS recovered
FROM t f WHERE f.failed"""

STAGE_RETRIES = f"""
WITH s AS ({_STAGES_DONE})
SELECT f.app_id, f.stage_id, f.stage_attempt, f.reason AS failure_reason, f.ntasks AS tasks,
  EXISTS (SELECT 1 FROM s o WHERE o.app_id = f.app_id AND o.stage_id = f.stage_id
          AND o.stage_attempt > f.stage_attempt) AS retried,
  EXISTS (SELECT 1 FROM s o WHERE o.app_id = f.app_id AND o.stage_id = f.stage_id
          AND o.stage_attempt > f.stage_attempt AND o.reason IS NULL) AS retry_succeeded
FROM s f WHERE f.reason IS NOT NULL"""


def _nodes(plan: str, node: str) -> str:
    return f"CAST(len(regexp_extract_all({plan}, '\"nodeName\"\\s*:\\s*\"{node}\"')) AS INTEGER)"


_PLANS = f"""
WITH q AS (SELECT app_id, line_no, event, {_j('executionId', 'BIGINT')} AS execution_id,
             json_extract_string(line, '$.description') AS description,
             CAST(json_extract(line, '$.sparkPlanInfo') AS VARCHAR) AS plan
           FROM ({EVENTS}) e WHERE event IN ('{_SQL}SparkListenerSQLExecutionStart',
                                             '{_SQL}SparkListenerSQLAdaptiveExecutionUpdate'))
SELECT app_id, execution_id,
  min(description) FILTER (WHERE event = '{_SQL}SparkListenerSQLExecutionStart') AS description,
  arg_max(plan, line_no) FILTER (WHERE event = '{_SQL}SparkListenerSQLExecutionStart') AS initial_plan,
  coalesce(arg_max(plan, line_no) FILTER (WHERE event = '{_SQL}SparkListenerSQLAdaptiveExecutionUpdate'),
           arg_max(plan, line_no) FILTER (WHERE event = '{_SQL}SparkListenerSQLExecutionStart')) AS final_plan
FROM q GROUP BY app_id, execution_id
HAVING count(*) FILTER (WHERE event = '{_SQL}SparkListenerSQLExecutionStart') > 0"""

PLAN_CENSUS = f"""
SELECT app_id, execution_id, description, {_nodes('final_plan', 'BroadcastHashJoin')} AS broadcast_hash_joins,
  {_nodes('final_plan', 'SortMergeJoin')} AS sort_merge_joins, {_nodes('final_plan', 'Exchange')} AS exchanges,
  {_nodes('final_plan', 'HashAggregate')} AS hash_aggregates, {_nodes('final_plan', 'Sort')} AS sorts
FROM ({_PLANS}) p"""

ADAPTIVE_PLAN_CHANGES = f"""
SELECT * FROM (SELECT app_id, execution_id,
  {_nodes('initial_plan', 'SortMergeJoin')} AS initial_sort_merge_joins,
  {_nodes('final_plan', 'SortMergeJoin')} AS final_sort_merge_joins,
  {_nodes('initial_plan', 'BroadcastHashJoin')} AS initial_broadcast_hash_joins,
  {_nodes('final_plan', 'BroadcastHashJoin')} AS final_broadcast_hash_joins FROM ({_PLANS}) p) c
WHERE initial_sort_merge_joins <> final_sort_merge_joins
   OR initial_broadcast_hash_joins <> final_broadcast_hash_joins"""

CACHE_FOOTPRINT = f"""
WITH b AS (SELECT app_id, json_extract_string(line, '$."Block Updated Info"."Block ID"') AS block_id,
             json_extract_string(line, '$."Block Updated Info"."Block Manager ID"."Executor ID"') AS executor_id,
             line_no, coalesce({_j('"Block Updated Info"."Memory Size"', 'BIGINT')}, 0) AS mem,
             coalesce({_j('"Block Updated Info"."Disk Size"', 'BIGINT')}, 0) AS disk
           FROM ({EVENTS}) e WHERE event = 'SparkListenerBlockUpdated'),
l AS (SELECT app_id, block_id, arg_max(mem, line_no) AS mem, arg_max(disk, line_no) AS disk
      FROM b WHERE starts_with(block_id, 'rdd_') GROUP BY app_id, block_id, executor_id)
SELECT app_id, TRY_CAST(split_part(block_id, '_', 2) AS INTEGER) AS rdd_id,
  CAST(count(*) FILTER (WHERE mem + disk > 0) AS BIGINT) AS blocks, CAST(sum(mem) AS BIGINT) AS memory_bytes,
  CAST(sum(disk) AS BIGINT) AS disk_bytes, sum(disk) = 0 AS fits_in_memory
FROM l GROUP BY 1, 2"""

_SETTINGS = ("('spark.sql.shuffle.partitions'), ('spark.sql.adaptive.enabled'), ('spark.executor.memory'), "
             "('spark.driver.memory'), ('spark.sql.autoBroadcastJoinThreshold')")

CONFIG_AUDIT = f"""
WITH s(setting) AS (VALUES {_SETTINGS}),
a AS (SELECT DISTINCT app_id FROM ({EVENTS}) e WHERE event = 'SparkListenerApplicationStart'),
env AS (SELECT app_id, setting, arg_max(json_extract_string(line, '$."Spark Properties"."' || setting || '"'), line_no)
          FILTER (WHERE json_extract_string(line, '$."Spark Properties"."' || setting || '"') IS NOT NULL) AS v
        FROM ({EVENTS}) e, s WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY 1, 2),
m AS (SELECT app_id, setting, arg_max(json_extract_string(line, '$.modifiedConfigs."' || setting || '"'), line_no)
          FILTER (WHERE json_extract_string(line, '$.modifiedConfigs."' || setting || '"') IS NOT NULL) AS v
      FROM ({EVENTS}) e, s WHERE event = '{_SQL}SparkListenerSQLExecutionStart' GROUP BY 1, 2)
SELECT a.app_id, s.setting, env.v AS configured_value, m.v AS modified_value,
  coalesce(m.v, env.v) AS effective_value
FROM a, s LEFT JOIN env ON env.app_id = a.app_id AND env.setting = s.setting
  LEFT JOIN m ON m.app_id = a.app_id AND m.setting = s.setting"""

RUN_COMPARISON = f"""
WITH a AS ({APPLICATION_SUMMARY}),
t AS (SELECT app_id, sum(run_ms) AS run_ms, sum(shuffle_read_bytes) AS shuffle_read_bytes,
        sum(disk_spill_bytes) AS disk_spill_bytes, sum(gc_ms) AS gc_ms FROM ({TASKS}) x GROUP BY app_id),
r AS (SELECT a.run_label, a.duration_ms, a.tasks, coalesce(t.run_ms, 0) AS run_ms,
        coalesce(t.shuffle_read_bytes, 0) AS shuffle_read_bytes, coalesce(t.disk_spill_bytes, 0) AS disk_spill_bytes,
        coalesce(t.gc_ms, 0) AS gc_ms FROM a LEFT JOIN t USING (app_id) WHERE a.finished AND a.run_label IS NOT NULL),
l AS (SELECT run_label, CAST(count(*) AS BIGINT) AS runs, avg(duration_ms) AS avg_duration_ms,
        avg(tasks) AS avg_tasks, avg(run_ms) AS avg_run_ms, avg(shuffle_read_bytes) AS avg_shuffle_read_bytes,
        avg(disk_spill_bytes) AS avg_disk_spill_bytes, avg(gc_ms) AS avg_gc_ms FROM r GROUP BY run_label)
SELECT *, avg_duration_ms / (SELECT max(avg_duration_ms) FROM l WHERE run_label = 'baseline') - 1.0
  AS duration_change FROM l"""

TUNING_ADVICE_SYMPTOMS = f"""
WITH st AS ({STAGE_SUMMARY}), sk AS ({TASK_SKEW}),
c AS (SELECT app_id,
        coalesce(max(TRY_CAST(json_extract_string(line, '$."Spark Properties"."spark.executor.instances"') AS INTEGER)), 1)
        * coalesce(max(TRY_CAST(json_extract_string(line, '$."Spark Properties"."spark.executor.cores"') AS INTEGER)), 1)
        AS cores FROM ({EVENTS}) e WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY app_id),
j AS (SELECT st.*, sk.median_run_ms, sk.median_shuffle_read_bytes, sk.run_ratio, coalesce(c.cores, 1) AS cores
      FROM st LEFT JOIN sk USING (app_id, stage_id, stage_attempt) LEFT JOIN c USING (app_id)),
f AS (SELECT *, coalesce(run_ratio >= 5, false) AS s1, disk_spill_bytes > 0 AS s2,
        run_ms > 0 AND gc_ms >= 0.1 * run_ms AS s3, coalesce(median_run_ms < 100 AND tasks > cores, false) AS s4,
        coalesce(median_run_ms >= 300000, false) AS s5, coalesce(median_shuffle_read_bytes >= 134217728, false) AS s6
      FROM j)
SELECT app_id, stage_id, stage_attempt, symptom FROM (
  SELECT app_id, stage_id, stage_attempt, unnest(list_filter([
    CASE WHEN s1 THEN 'straggler' END, CASE WHEN s2 THEN 'spill' END, CASE WHEN s3 THEN 'gc' END,
    CASE WHEN s4 THEN 'tiny_tasks' END, CASE WHEN s5 THEN 'huge_tasks' END, CASE WHEN s6 THEN 'heavy_shuffle' END,
    CASE WHEN tasks > 4 * cores AND NOT (s1 OR s2 OR s3 OR s4 OR s5 OR s6) THEN 'backlog' END],
    lambda x: x IS NOT NULL)) AS symptom FROM f) u"""


# Job name -> reference SQL, for every job whose result the SQL states exactly.
# Quarantined rows whose repaired country makes them valid, the first of each order without a clean row.
REPAIR_QUARANTINED_ORDERS = f"""
WITH clean AS ({CLEAN}),
fixed AS (SELECT * REPLACE (CASE WHEN regexp_full_match(country, ' *([uU][sS]|[iI][nN]|[uU][kK]|[cC][aA]) *')
                                 THEN upper(trim(country, ' ')) ELSE country END AS country)
          FROM ({LANDING_ALIGNED}) a)
SELECT order_id, customer_id, product_id, amount, country FROM fixed
WHERE {VALID} AND order_id NOT IN (SELECT order_id FROM clean)
QUALIFY row_number() OVER (PARTITION BY order_id
  ORDER BY ingested_at, customer_id, product_id, amount, country, batch_id) = 1"""

BY_JOB = {
    "align_landing_to_contract": ALIGN_LANDING_TO_CONTRACT,
    "align_feed_to_contract": ALIGN_FEED_TO_CONTRACT,
    "drift_report_landing": DRIFT_REPORT_LANDING,
    "drift_report_feed": DRIFT_REPORT_FEED,
    "strict_schema_check": STRICT_SCHEMA_CHECK,
    "clean_orders": CLEAN_ORDERS,
    "quarantine_orders": QUARANTINE_ORDERS,
    "split_counts": SPLIT_COUNTS,
    "dedup_orders_first_arrival": DEDUP_ORDERS_FIRST_ARRIVAL,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS,
    "quality_policy_outcomes": QUALITY_POLICY_OUTCOMES,
    "quality_on_write_single_pass": QUALITY_ON_WRITE_SINGLE_PASS,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "quarantine_by_batch": QUARANTINE_BY_BATCH,
    "invalid_country_values": INVALID_COUNTRY_VALUES,
    "late_arrivals_by_batch": LATE_ARRIVALS_BY_BATCH,
    "distinct_customers": DISTINCT_CUSTOMERS,
    "enrich_orders_with_category": ENRICH_ORDERS_WITH_CATEGORY,
    "orders_products_inner_join": ORDERS_PRODUCTS_INNER_JOIN,
    "orders_products_full_join": ORDERS_PRODUCTS_FULL_JOIN,
    "product_order_counts": PRODUCT_ORDER_COUNTS,
    "enrich_sort_merge": ENRICH_SORT_MERGE,
    "enrich_shuffle_hash": ENRICH_SHUFFLE_HASH,
    "salted_enrich_join": SALTED_ENRICH_JOIN,
    "skew_split_shuffle_join": SKEW_SPLIT_SHUFFLE_JOIN,
    "country_category_grid": COUNTRY_CATEGORY_GRID,
    "orders_by_amount_band": ORDERS_BY_AMOUNT_BAND,
    "orders_without_product": ORDERS_WITHOUT_PRODUCT,
    "cross_source_duplicates": CROSS_SOURCE_DUPLICATES,
    "partition_histogram_by_product": PARTITION_HISTOGRAM_BY_PRODUCT,
    "hot_keys": HOT_KEYS,
    "skew_profile": SKEW_PROFILE,
    "coalesce_partitions": COALESCE_PARTITIONS,
    "revenue_by_country_category": REVENUE_BY_COUNTRY_CATEGORY,
    "revenue_top_groups": REVENUE_TOP_GROUPS,
    "revenue_by_batch": REVENUE_BY_BATCH,
    "late_revenue_by_batch": LATE_REVENUE_BY_BATCH,
    "load_orders_by_batch": LOAD_ORDERS_BY_BATCH,
    "stream_curate_orders": STREAM_CURATE_ORDERS,
    "stream_quality_by_batch": STREAM_QUALITY_BY_BATCH,
    "stream_event_log_tasks": STREAM_EVENT_LOG_TASKS,
    "event_log_tasks": EVENT_LOG_TASKS,
    "event_log_bad_lines": EVENT_LOG_BAD_LINES,
    "application_summary": APPLICATION_SUMMARY,
    "job_summary": JOB_SUMMARY,
    "stage_summary": STAGE_SUMMARY,
    "task_skew": TASK_SKEW,
    "executor_health": EXECUTOR_HEALTH,
    "failed_tasks": FAILED_TASKS,
    "stage_retries": STAGE_RETRIES,
    "plan_census": PLAN_CENSUS,
    "adaptive_plan_changes": ADAPTIVE_PLAN_CHANGES,
    "cache_footprint": CACHE_FOOTPRINT,
    "config_audit": CONFIG_AUDIT,
    "run_comparison": RUN_COMPARISON,
}
