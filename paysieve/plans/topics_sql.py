"""DuckDB SQL equivalents of `plans.topics`."""

from paysieve.plans.common_sql import (
    ARRIVED_AT,
    DECISIONS,
    DISPLAY_ROWS,
    ENGLISH,
    COMBINED_TOPICS,
    SPANISH,
    STATISTICS,
    TRANSACTION_COLUMNS,
    parse_timestamp,
)

_DECODED_COLUMNS = f"msg_partition, msg_offset, {TRANSACTION_COLUMNS}, corrupt"

DECODE_TRANSACTIONS_EN = f"SELECT {_DECODED_COLUMNS} FROM {ENGLISH}"

DECODE_TRANSACTIONS_ES = f"SELECT {_DECODED_COLUMNS} FROM {SPANISH}"

DECODE_DECISIONS = f"""
SELECT msg_partition, msg_offset, id, ts_text, transaction_type, amount, source_entity, status,
       corrupt
FROM {DECISIONS}
"""

DECODE_STATS = f"SELECT * FROM {STATISTICS}"

FEED_ROWS = f"SELECT * EXCLUDE (arrived_at) FROM {DISPLAY_ROWS}"

STATS_FEED_AUDIT = f"""
SELECT msg_partition, msg_offset,
       CASE WHEN window_start IS NULL OR window_end IS NULL THEN 'no_window'
            WHEN window_start <> date_trunc('minute', window_start)
                OR window_end <> window_start + INTERVAL 1 MINUTE THEN 'bad_window'
            WHEN total_transactions IS NULL OR rejected_count IS NULL THEN 'no_count'
            WHEN total_transactions < 1
                OR rejected_count NOT BETWEEN 0 AND total_transactions THEN 'bad_count'
            WHEN isfinite(min_amount) AND isfinite(max_amount)
                AND min_amount > max_amount THEN 'bad_amounts'
            WHEN msg_offset > min(msg_offset) OVER (PARTITION BY msg_partition, window_start)
                THEN 'repeat' END AS finding,
       window_start, rejected_count
FROM {STATISTICS} QUALIFY finding IS NOT NULL
"""

STATS_HOURLY_ROLLUP = f"""
WITH kept AS (
    SELECT * FROM {STATISTICS} WHERE window_start IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_partition, window_start)
)
SELECT date_trunc('hour', window_start) AS hour_start,
       coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
       coalesce(sum(rejected_count), 0)::BIGINT AS rejected_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount,
       min(min_amount) FILTER (isfinite(min_amount)) AS min_amount,
       max(max_amount) FILTER (isfinite(max_amount)) AS max_amount,
       count(DISTINCT window_start) AS minutes,
       count(DISTINCT window_start) FILTER (in_minute > 5) AS alert_minutes
FROM (SELECT *, sum(rejected_count) OVER (PARTITION BY window_start) AS in_minute FROM kept)
GROUP BY hour_start
"""

MONITOR_SILENCES = f"""
WITH reported AS (
    SELECT * FROM {STATISTICS} WHERE window_start = date_trunc('minute', window_start)
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, window_start ORDER BY msg_offset DESC) = 1
)
SELECT * FROM (
    SELECT msg_partition, window_start + INTERVAL 1 MINUTE AS gap_start,
           coalesce(lead(window_start) OVER by_time,
                    max(window_start) OVER () + INTERVAL 1 MINUTE) AS gap_end,
           date_diff('minute', gap_start, gap_end) AS empty_minutes,
           total_transactions AS transactions_before,
           lead(total_transactions) OVER by_time AS transactions_after,
           lead(window_start) OVER by_time IS NULL AS ongoing
    FROM reported WINDOW by_time AS (PARTITION BY msg_partition ORDER BY window_start))
WHERE empty_minutes >= 15
"""

DECISION_TIMELINESS = f"""
WITH waits AS (
    SELECT date_trunc('hour', {ARRIVED_AT}) AS hour_start,
           epoch_us(arrived_at) - epoch_us({parse_timestamp("ts_text")}) AS waited
    FROM {DECISIONS}
)
SELECT hour_start, count(*) AS decisions,
       count(*) FILTER (waited BETWEEN 0 AND 60000000) AS on_time,
       count(*) FILTER (waited > 60000000) AS overdue,
       decisions - on_time - overdue AS unmeasured,
       on_time / nullif(on_time + overdue, 0) AS on_time_share
FROM waits GROUP BY hour_start
"""

PAYLOAD_KEY_CENSUS = f"""
SELECT topic, json_key,
       CASE json_type(body, '/' || json_key)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_kind,
       count(*) AS messages, min({ARRIVED_AT}) AS first_seen, max({ARRIVED_AT}) AS last_seen,
       json_key IN ('id', 'timestamp') OR if(
           topic = 'en',
           json_key IN
               ('customer', 'source_entity', 'destination_entity', 'transaction_type', 'amount'),
           json_key IN ('cliente', 'entidad_origen', 'entidad_destino', 'tipo', 'monto')
       ) AS declared
FROM (SELECT topic, arrived_at, body, unnest(json_keys(body)) AS json_key FROM {COMBINED_TOPICS})
GROUP BY topic, json_key, value_kind
"""

TOPIC_OFFSET_AUDIT = """
WITH stored AS (
    SELECT 'txn_topic_en' AS topic, * FROM txn_topic_en
    UNION ALL SELECT 'txn_topic_es', * FROM txn_topic_es
    UNION ALL SELECT 'decision_topic', * FROM decision_topic
    UNION ALL SELECT 'stats_topic', * FROM stats_topic
), stepped AS (
    SELECT *, coalesce(lead(msg_offset) OVER in_order - msg_offset - 1, 0) AS skipped
    FROM stored WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (skipped > 0) AS gaps,
       last_offset - first_offset + 1 - messages AS missing_offsets, max(skipped) AS largest_gap,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM stepped GROUP BY topic, msg_partition
"""

_VALIDATED = f"""(
    SELECT *,
           CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
                WHEN corrupt THEN 'corrupt'
                WHEN amount IS NULL AND foreign_amount IS NOT NULL THEN 'wrong_dialect'
                WHEN id IS NULL OR id = '' THEN 'no_id'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount' END AS reason
    FROM {COMBINED_TOPICS})"""

QUARANTINE_MESSAGES = f"""
SELECT topic, msg_partition, msg_offset, reason, coalesce(octet_length(payload), 0) AS payload_bytes
FROM {_VALIDATED} WHERE reason IS NOT NULL
"""

QUARANTINE_RECOVERY_JOB = f"""
WITH repaired AS (
    SELECT *, body ->> if(topic = 'en', 'amount', 'monto') AS written,
           CASE WHEN reason = 'wrong_dialect' THEN foreign_amount
                WHEN amount IS NOT NULL THEN amount
                WHEN regexp_full_match(written, '-?[0-9]+([.][0-9]+)?')
                    THEN TRY_CAST(written AS DOUBLE) END AS new_amount,
           if(ts_text[11] = ' ', ts_text[:10] || 'T' || ts_text[12:], ts_text) AS new_text,
           {parse_timestamp("new_text")} AS new_time,
           coalesce(id <> '' AND new_time IS NOT NULL AND isfinite(new_amount), false) AS usable
    FROM {_VALIDATED}
)
SELECT topic, msg_partition, msg_offset, reason,
       CASE WHEN NOT usable THEN 'unrecoverable'
            WHEN row_number() OVER last_first = 1 THEN 'applied' ELSE 'superseded' END AS outcome,
       if(usable, r.id, NULL) AS id, if(usable, new_time, NULL) AS event_time,
       if(usable, new_amount, NULL) AS amount,
       if(usable, if(new_amount > 10000, 'Rechazada', 'Aceptada'), NULL) AS status
FROM repaired r
WINDOW last_first AS (
    PARTITION BY r.id, usable
    ORDER BY arrived_at DESC, topic DESC, msg_partition DESC, msg_offset DESC)
QUALIFY reason IS NOT NULL
"""

BACKFILL_HISTORY = f"""
SELECT event_time::DATE AS event_date, count(*) AS messages,
       count(*) FILTER (rejected) AS rejected_count, count(DISTINCT window_start) AS windows,
       count(DISTINCT window_start) FILTER (in_minute > 5) AS alerts
FROM (SELECT *, sum(rejected::INT) OVER (PARTITION BY window_start) AS in_minute FROM {COMBINED_TOPICS})
GROUP BY event_date
"""
