"""DuckDB SQL equivalents of `plans.services`, excluding wall-clock times and storage sizes."""

from paysieve.plans.common_sql import (
    ALERT_MESSAGE,
    ARCHIVE,
    ARRIVED_AT,
    DISPLAY_ROWS,
    DRIFTING,
    ENGLISH,
    LAST_ARRIVAL_FIRST,
    LEDGER,
    SPANISH,
    STATISTICS,
    TRANSACTION_COLUMNS,
    closed_windows,
    on_time_rows_across_restart,
    rows_before_stop,
    latest,
    watermark,
)


def _monitor_totals(messages: str, ledger: str, windows: str) -> str:
    return f"""
        SELECT 'decisions' AS output_name, count(*) AS row_count,
               count(*) FILTER (rejected) AS rejected_count FROM {messages}
        UNION ALL SELECT 'ledger', count(*), count(*) FILTER (rejected) FROM {ledger}
        UNION ALL SELECT 'statistics', count(*), coalesce(sum(rejected_count), 0)::BIGINT
                  FROM {windows}
        UNION ALL SELECT 'alerts', count(*), coalesce(sum(rejected_count), 0)::BIGINT
                  FROM {windows} WHERE rejected_count > 5"""


MONITOR_JOB_ES = f"""
SELECT * FROM {closed_windows(SPANISH)} AS csv(
    ventana_inicio, ventana_fin, total_transacciones, monto_total, monto_promedio, monto_minimo,
    monto_maximo, rechazados_ventana)
"""

CLOSED_ENGLISH_ALERTS = f"""
SELECT window_start, window_end, rejected_count FROM {closed_windows(ENGLISH)}
WHERE rejected_count > 5
"""

STREAM_PUBLISH_DECISIONS = f"""
SELECT id, ts_text, transaction_type AS tipo, amount AS monto, source_entity AS entidad_origen,
       status AS estado
FROM {SPANISH}
"""

STREAM_PUBLISH_STATS = f"SELECT * FROM {closed_windows(ENGLISH)}"

STREAM_LEDGER_UPSERT = f"""
WITH writes AS (
    SELECT *, 0 AS stage FROM ledger_opening UNION ALL BY NAME SELECT *, 1 AS stage FROM {ENGLISH}
)
SELECT {TRANSACTION_COLUMNS}, status
FROM {latest("writes", f"stage DESC, row_id DESC, {LAST_ARRIVAL_FIRST}")}
"""

MONITOR_RESTART = f"""
WITH messages AS {ENGLISH}, counted AS {on_time_rows_across_restart("messages")}
SELECT *, if(window_end <= {watermark(rows_before_stop("messages"))}, 1, 2) AS closed_in_run
FROM {closed_windows("counted")}
"""

MONITOR_CLOCK_GUARD = f"""
WITH judged AS (
    SELECT *, event_time > {ARRIVED_AT} + INTERVAL 10 SECOND AS ahead,
           if(ahead, {ARRIVED_AT}, event_time) AS guarded
    FROM {DRIFTING}
), messages AS (
    SELECT * REPLACE (guarded AS event_time, date_trunc('minute', guarded) AS window_start)
    FROM judged
), counted AS {on_time_rows_across_restart("messages")}
SELECT *, if(window_end <= {watermark(rows_before_stop("messages"))}, 1, 2) AS closed_in_run
FROM {closed_windows("counted")}
JOIN (SELECT window_start, count(*) FILTER (ahead) AS ahead_count FROM counted GROUP BY ALL)
    USING (window_start)
"""

STATS_REPAIR_JOB = f"""
WITH messages AS {ENGLISH}, counted AS {on_time_rows_across_restart("messages")}
SELECT window_start, coalesce(p.total_transactions, 0) AS published_transactions,
       coalesce(p.rejected_count, 0) AS published_rejected, r.* EXCLUDE (window_start, window_end),
       r.rejected_count > 5 AND published_rejected <= 5 AS missed_alert
FROM {closed_windows("messages")} r LEFT JOIN {closed_windows("counted")} p USING (window_start)
WHERE r.total_transactions <> published_transactions
"""

DAILY_LEDGER_COUNTS = f"""
WITH writes AS (
    SELECT NULL::DATE AS day, row_id AS place, id, status FROM ledger_opening
    UNION ALL SELECT {ARRIVED_AT}::DATE, seq, id, status FROM {ARCHIVE}
), linked AS (
    SELECT *, if(id IS NULL, NULL, lag(status) OVER (
        PARTITION BY id ORDER BY day NULLS FIRST, place)) AS replaced
    FROM writes
)
SELECT day AS arrival_date, count(*) - count(replaced) AS rows_added,
       count(replaced) AS rows_replaced,
       (sum(count(*) - count(replaced)) OVER calendar)::BIGINT AS ledger_rows,
       (sum(count(*) FILTER (status = 'Rechazada') - count(*) FILTER (replaced = 'Rechazada'))
           OVER calendar)::BIGINT AS rejected_count
FROM linked GROUP BY day WINDOW calendar AS (ORDER BY day NULLS FIRST) QUALIFY day IS NOT NULL
"""

MONITOR_CRASH_REPLAY = f"""
WITH messages AS {SPANISH}, counted AS {on_time_rows_across_restart("messages")}
{_monitor_totals("messages", latest("messages", LAST_ARRIVAL_FIRST), closed_windows("counted"))}
"""

MONITOR_FROM_LATEST = f"""
SELECT msg_partition, msg_offset, id, amount, status FROM {ENGLISH}
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER ({ARRIVED_AT} < TIMESTAMP '2024-03-02 00:00:00')
        OVER (PARTITION BY msg_partition),
    true)
"""

MONITOR_LIVE_BROKER = f"""
SELECT msg_partition, msg_offset, id, ts_text, transaction_type, amount, source_entity, status
FROM {ENGLISH}
"""

ALERTING_MESSAGES = f"""
SELECT msg_partition, msg_offset, window_start, window_end, rejected_count, {ALERT_MESSAGE}
FROM {STATISTICS} WHERE rejected_count > 5
"""

LIVE_FEED_JOB = f"""
SELECT row_number() OVER (ORDER BY {LAST_ARRIVAL_FIRST})::INT AS feed_rank, * EXCLUDE (arrived_at)
FROM {DISPLAY_ROWS} QUALIFY feed_rank <= 100
"""

PUBLISHED_FIELDS = f"SELECT seq, {TRANSACTION_COLUMNS} FROM txn_archive"

BRIDGE_TOPIC_EN_TO_ES = f"""
SELECT msg_partition, msg_offset, id, strftime(event_time, '%Y-%m-%dT%H:%M:%S') AS ts_text,
       customer AS cliente, source_entity AS entidad_origen, destination_entity AS entidad_destino,
       transaction_type AS tipo, amount AS monto
FROM (SELECT * FROM {ENGLISH}
      WHERE NOT corrupt AND coalesce({TRANSACTION_COLUMNS}::VARCHAR) IS NOT NULL)
"""

END_TO_END_JOB = f"""
{_monitor_totals(ARCHIVE, LEDGER, closed_windows(ARCHIVE))}
UNION ALL SELECT 'transactions', count(*), NULL FROM txn_archive
UNION ALL SELECT 'feed', count(*), count(*) FILTER (rejected)
          FROM (SELECT * FROM {ARCHIVE} WHERE isfinite(amount) ORDER BY seq DESC LIMIT 100)
"""
