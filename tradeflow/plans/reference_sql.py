"""DuckDB SQL stating what the batch jobs return, used as test oracles.

Each constant is one query over the input tables registered as views under
their table names.  ``{lo}``/``{hi}`` (hour keys or timestamp text),
``{config_id}``, ``{start}``/``{end}`` are filled in with ``str.format``; constants
without placeholders are used as they are.
"""

# Subscribed symbols per config: string elements of a JSON array under the
# top-level key "currencies" of a valid JSON object body, kept as written.
SUBSCRIPTION_CTE = """
cfg AS (
  SELECT config_id, json_extract(body, '$.currencies') AS cur
  FROM sub_configs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), elems AS (
  SELECT config_id, unnest(json_extract(cur, '$[*]')) AS e
  FROM cfg WHERE json_type(cur) = 'ARRAY'
), subscription AS (
  SELECT DISTINCT config_id, json_extract_string(e, '$') AS symbol
  FROM elems WHERE json_type(e) = 'VARCHAR'
)"""

SUBSCRIPTION_SYMBOLS_SQL = "WITH" + SUBSCRIPTION_CTE + "\nSELECT config_id, symbol FROM subscription"

SIX_HOUR_REPORT_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT r.symbol, r.num_transactions, r.total_volume
FROM hour_rollups r
WHERE r.hour >= '{lo}' AND r.hour < '{hi}'
  AND r.symbol IN (SELECT symbol FROM subscription WHERE config_id = {config_id})"""
)

SIX_HOUR_REPORT_WITH_HOUR_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT r.symbol, r.hour, r.num_transactions, r.total_volume
FROM hour_rollups r
WHERE r.hour >= '{lo}' AND r.hour < '{hi}'
  AND r.symbol IN (SELECT symbol FROM subscription WHERE config_id = {config_id})"""
)

SIX_HOUR_REPORT_ALL_CONFIGS_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT s.config_id, r.symbol, r.hour, r.num_transactions, r.total_volume
FROM hour_rollups r JOIN subscription s ON r.symbol = s.symbol
WHERE r.hour >= '{lo}' AND r.hour < '{hi}'"""
)

LOG_SIX_HOUR_REPORT_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT symbol, substr(timestamp, 1, 13) AS hour,
       count(*) AS num_transactions, CAST(sum(size) AS BIGINT) AS total_volume
FROM trade_log
WHERE symbol IN (SELECT symbol FROM subscription WHERE config_id = {config_id})
GROUP BY 1, 2
HAVING hour >= '{lo}' AND hour < '{hi}'"""
)

SUBSCRIBED_TRADES_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT * FROM trade_log
WHERE symbol IN (SELECT symbol FROM subscription WHERE config_id = {config_id})"""
)

FIRST_ROLLUP_DOCS_SQL = "SELECT * FROM hour_rollups ORDER BY doc_id LIMIT 10"

HOURLY_ROLLUP_SQL = """
SELECT symbol, substr(timestamp, 1, 13) AS hour,
       count(*) AS num_transactions, CAST(sum(size) AS BIGINT) AS total_volume
FROM trade_log GROUP BY 1, 2"""

ROLLUP_GAPS_SQL = """
WITH s AS (
  SELECT symbol, hour, count(*) AS stored_rows, max(num_transactions) AS stored_max
  FROM hour_rollups GROUP BY 1, 2
), l AS (
  SELECT symbol, substr(timestamp, 1, 13) AS hour, count(*) AS log_count FROM trade_log GROUP BY 1, 2
)
SELECT coalesce(s.symbol, l.symbol) AS symbol, coalesce(s.hour, l.hour) AS hour,
       s.stored_rows, s.stored_max, l.log_count
FROM s FULL OUTER JOIN l
  ON s.symbol IS NOT DISTINCT FROM l.symbol AND s.hour IS NOT DISTINCT FROM l.hour"""

KEY_COLLISIONS_SQL = """
WITH t AS (
  SELECT timestamp, symbol, count(*) AS n
  FROM trade_log WHERE timestamp IS NOT NULL
  GROUP BY timestamp, symbol, side, size, price, tickdirection, grossvalue,
           homenotional, foreignnotional, trdtype
)
SELECT timestamp, CAST(sum(n) AS BIGINT) AS num_rows, count(*) AS num_trades,
       count(DISTINCT symbol) AS num_symbols
FROM t GROUP BY timestamp HAVING count(*) >= 2"""

EVENT_TIME_EXPR = """CASE WHEN regexp_full_match(trim(timestamp),
      '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?')
    THEN TRY_CAST(CASE WHEN regexp_matches(trim(timestamp), '(Z|[+-]\\d{2}:\\d{2})$')
                       THEN trim(timestamp) ELSE trim(timestamp) || 'Z' END AS TIMESTAMPTZ) END"""

LATE_TRADES_SQL = (
    """
WITH t AS (SELECT symbol, substr(timestamp, 1, 13) AS hour, written_at, """
    + EVENT_TIME_EXPR
    + """ AS et FROM trade_log)
SELECT symbol, hour, count(*) AS num_rows,
       count(*) FILTER (WHERE written_at > et + INTERVAL 1 HOUR) AS late_rows
FROM t GROUP BY 1, 2"""
)

CONFORMED_TRADES_SQL = """
SELECT written_at, timestamp, symbol, side, size, price, tickdirection,
       TRY_CAST(grossvalue AS INTEGER) AS grossvalue, homenotional, foreignnotional, trdtype,
       CASE WHEN timestamp IS NULL THEN 'null_key:timestamp'
            WHEN grossvalue NOT BETWEEN -2147483648 AND 2147483647 THEN 'cast:grossvalue' END AS reject_reason
FROM trade_log"""

_TIEBREAK = """symbol DESC NULLS LAST, side DESC NULLS LAST, size DESC NULLS LAST, price DESC NULLS LAST,
           tickdirection DESC NULLS LAST, grossvalue DESC NULLS LAST, homenotional DESC NULLS LAST,
           foreignnotional DESC NULLS LAST, trdtype DESC NULLS LAST"""

KEYED_REBUILD_SQL = (
    """
SELECT timestamp, symbol, side, size, price, tickdirection, CAST(grossvalue AS INTEGER) AS grossvalue,
       homenotional, foreignnotional, trdtype
FROM trade_log
WHERE timestamp IS NOT NULL AND (grossvalue IS NULL OR grossvalue BETWEEN -2147483648 AND 2147483647)
QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY written_at DESC NULLS LAST, """
    + _TIEBREAK
    + """) = 1"""
)

KEYED_MERGE_SQL = (
    """
WITH u AS (
  SELECT timestamp, symbol, side, size, price, tickdirection, CAST(grossvalue AS INTEGER) AS grossvalue,
         homenotional, foreignnotional, trdtype, written_at AS arrived_at
  FROM trade_log
  WHERE timestamp IS NOT NULL AND (grossvalue IS NULL OR grossvalue BETWEEN -2147483648 AND 2147483647)
  UNION ALL
  SELECT *, CAST(NULL AS TIMESTAMPTZ) AS arrived_at FROM stored_trades
)
SELECT * EXCLUDE (arrived_at) FROM u
QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY arrived_at DESC NULLS LAST, """
    + _TIEBREAK
    + """) = 1"""
)

TRAILING_ROLLUP_APPEND_SQL = """
SELECT symbol, hour, num_transactions, total_volume FROM hour_rollups
UNION ALL
SELECT symbol, substr(timestamp, 1, 13) AS hour, count(*), CAST(sum(size) AS BIGINT)
FROM trade_log WHERE timestamp >= '{lo}' AND timestamp < '{hi}' GROUP BY 1, 2"""

ROLLUP_REPLACE_HOURS_SQL = """
SELECT symbol, hour, num_transactions, total_volume FROM hour_rollups
WHERE hour IS NULL OR hour NOT IN ({hours})
UNION ALL
SELECT symbol, substr(timestamp, 1, 13) AS hour, count(*), CAST(sum(size) AS BIGINT)
FROM trade_log WHERE timestamp >= '{lo}' AND timestamp < '{hi}' GROUP BY 1, 2"""

ROLLUP_CATCHUP_SQL = """
SELECT symbol, hour, num_transactions, total_volume FROM hour_rollups
WHERE NOT (hour >= '{start}' AND hour < '{end}') OR hour IS NULL
UNION ALL
SELECT symbol, substr(timestamp, 1, 13) AS hour, count(*), CAST(sum(size) AS BIGINT)
FROM trade_log WHERE substr(timestamp, 1, 13) >= '{start}' AND substr(timestamp, 1, 13) < '{end}' GROUP BY 1, 2"""

FRAME_ENTRY_COUNTS_SQL = """
SELECT frame_id,
       CAST(CASE WHEN json_type(value, '$.data') = 'ARRAY' THEN json_array_length(value, '$.data') ELSE 0 END AS INTEGER)
         AS num_entries
FROM feed_frames
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.data')"""

REPEATED_MESSAGES_SQL = """
WITH m AS (
  SELECT value, "partition", "offset", "timestamp",
         first_value("partition") OVER w AS first_partition,
         first_value("offset") OVER w AS first_offset,
         first_value("timestamp") OVER w AS first_timestamp,
         row_number() OVER w AS k
  FROM trade_messages WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY value ORDER BY "timestamp", "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", "timestamp", first_partition, first_offset, first_timestamp,
       (epoch_us("timestamp") - epoch_us(first_timestamp)) / 1e6 AS delay_seconds
FROM m WHERE k > 1"""

LANDED_FRAMES_SQL = "SELECT frame_id, conn_id, received_at, value FROM feed_frames"

FRAMES_WITH_DATA_SQL = """
SELECT frame_id FROM feed_frames
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_exists(value, '$.data')"""

NONEMPTY_FRAME_SIZES_SQL = """
SELECT frame_id, CAST(json_array_length(value, '$.data') AS INTEGER) AS num_entries
FROM feed_frames
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
  AND json_array_length(value, '$.data') > 0"""

TRAILING_TRADES_SQL = "SELECT * FROM trade_log WHERE timestamp >= '{lo}' AND timestamp < '{hi}'"

TRAILING_COUNT_SQL = "SELECT count(*) AS num_records FROM trade_log WHERE timestamp >= '{lo}' AND timestamp < '{hi}'"

COMPLETED_HOUR_DOCS_SQL = "SELECT * FROM hour_rollups WHERE hour >= '{lo}' AND hour < '{hi}'"

STORED_REPORT_ROWS_SQL = "SELECT symbol, num_transactions, total_volume FROM hour_rollups"

STORED_ROLLUP_SQL = "SELECT symbol, hour, num_transactions, total_volume FROM hour_rollups"

SIX_HOURS_APPENDED_TWICE_SQL = """
SELECT symbol, hour, num_transactions, total_volume FROM hour_rollups WHERE hour >= '{lo}' AND hour < '{hi}'
UNION ALL
SELECT symbol, hour, num_transactions, total_volume FROM hour_rollups WHERE hour >= '{lo}' AND hour < '{hi}'"""

HOUR_KEYS_SQL = "SELECT timestamp, substr(timestamp, 1, 13) AS hour FROM trade_log"

LAST_WRITTEN_PER_TIMESTAMP_SQL = (
    """
SELECT * FROM trade_log
QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY written_at DESC NULLS LAST, """
    + _TIEBREAK
    + """) = 1"""
)

REPORT_BOUNDS_SQL = """
SELECT "partition", "offset",
       strftime(date_trunc('hour', timezone('UTC', "timestamp")) - INTERVAL 6 HOUR, '%Y-%m-%dT%H') AS lo,
       strftime(date_trunc('hour', timezone('UTC', "timestamp")), '%Y-%m-%dT%H') AS hi
FROM trade_messages"""

TRAILING_BOUNDS_SQL = """
SELECT "partition", "offset",
       replace(strftime(timezone('UTC', "timestamp") - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS lo,
       replace(strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS hi
FROM trade_messages"""

HOURLY_VWAP_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT symbol, substr(timestamp, 1, 13) AS hour, count(*) AS num_trades, CAST(sum(size) AS BIGINT) AS total_volume,
       sum(CAST(foreignnotional AS DOUBLE)) AS notional,
       sum(CAST(price AS DOUBLE) * size) / sum(CASE WHEN price IS NOT NULL THEN CAST(size AS DOUBLE) END) AS vwap
FROM trade_log
WHERE timestamp >= '{lo}' AND timestamp < '{hi}'
  AND symbol IN (SELECT symbol FROM subscription WHERE config_id = {config_id})
GROUP BY 1, 2"""
)

SYMBOL_SPELLINGS_SQL = (
    "WITH"
    + SUBSCRIPTION_CTE
    + """
SELECT s.symbol, t.symbol AS spelling, count(*) AS num_trades
FROM trade_log t JOIN subscription s ON upper(trim(t.symbol)) = upper(trim(s.symbol))
WHERE s.config_id = {config_id} AND t.symbol <> s.symbol
GROUP BY 1, 2"""
)
