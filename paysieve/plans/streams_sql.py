"""DuckDB SQL equivalents of `plans.streams`, excluding the wall-clock column `logged_at`."""

from paysieve.plans.common_sql import (
    ARCHIVE,
    ARRIVED_AT,
    CENTS,
    COUNT_AGGREGATES,
    ENGLISH,
    LEDGER,
    SPANISH,
    STATISTICS,
    TRANSACTION_COLUMNS,
    closed_windows,
    on_time_rows_across_restart,
    watermark,
)

CLOSED_REJECTION_COUNTS = f"""
SELECT window_start, window_end, rejected_count FROM {closed_windows(ARCHIVE)}
"""

STREAM_BANK_ALERTS = f"""
SELECT window_start, side, bank, {COUNT_AGGREGATES}
FROM (SELECT window_start, rejected, unnest(['source', 'destination']) AS side,
             unnest([source_entity, destination_entity]) AS bank FROM {ARCHIVE})
WHERE bank IS NOT NULL AND window_start + INTERVAL 1 MINUTE <= {watermark(ARCHIVE)}
GROUP BY ALL HAVING rejected_count > 5
"""

STREAM_SLIDING_ALERTS = f"""
WITH copies AS (
    SELECT rejected, time_bucket(INTERVAL 10 SECOND, event_time)
               - to_seconds(unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM {ARCHIVE}
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, {COUNT_AGGREGATES}
FROM copies WHERE window_end <= {watermark(ARCHIVE)} GROUP BY ALL HAVING rejected_count > 5
"""

STREAM_CUSTOMER_SESSIONS = f"""
WITH used AS (
    SELECT *, event_time - INTERVAL 10 MINUTE
        > lag(event_time) OVER (PARTITION BY customer ORDER BY event_time) AS opens
    FROM {ARCHIVE} WHERE customer IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer ORDER BY event_time) AS spell
    FROM used
)
SELECT customer, min(event_time) AS session_start,
       max(event_time) + INTERVAL 10 MINUTE AS session_end, {COUNT_AGGREGATES},
       max(amount) FILTER (isfinite(amount)) AS max_amount
FROM numbered GROUP BY customer, spell
HAVING session_end <= date_trunc('millisecond', {watermark("used")})
"""

STREAM_LIVE_WINDOWS = f"""
SELECT window_start, {COUNT_AGGREGATES}, rejected_count > 5 AS alert,
       window_start + INTERVAL 1 MINUTE <= {watermark(ARCHIVE, "1 HOUR")} AS settled
FROM {on_time_rows_across_restart(ARCHIVE, "1 HOUR")} WHERE event_time IS NOT NULL GROUP BY window_start
"""

STREAM_DAILY_LIMIT = f"""
WITH RECURSIVE payments AS (
    SELECT seq, customer, event_time::DATE AS event_date, {CENTS} AS cents,
           row_number() OVER (PARTITION BY customer, event_date ORDER BY seq) AS turn
    FROM {ARCHIVE}
    WHERE customer IS NOT NULL AND event_time IS NOT NULL AND amount > 0 AND NOT rejected
), decided AS (
    SELECT *, true AS fits, cents AS spent_cents FROM payments WHERE turn = 1
    UNION ALL
    SELECT p.*, spent_cents + p.cents <= 1000000,
           spent_cents + if(spent_cents + p.cents <= 1000000, p.cents, 0)
    FROM decided d JOIN payments p
        ON p.customer = d.customer AND p.event_date = d.event_date AND p.turn = d.turn + 1
)
SELECT seq, customer, event_date, cents, if(fits, 'Aceptada', 'Rechazada') AS status, spent_cents
FROM decided
"""

STREAM_LEDGER_TOTALS = f"""
SELECT source_entity, status, count(*) AS total_transactions,
       sum(if(abs(amount) < 1e12, {CENTS}, 0))::BIGINT AS total_cents
FROM {LEDGER} GROUP BY ALL
"""

STREAM_ALERT_COOLDOWN = f"""
WITH RECURSIVE alerts AS (
    SELECT msg_partition, msg_offset, window_start, rejected_count,
           row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS turn
    FROM {STATISTICS} WHERE window_start IS NOT NULL AND rejected_count > 5
), decided AS (
    SELECT *, window_start + INTERVAL 10 MINUTE AS muted_until, msg_offset AS notified_offset
    FROM alerts WHERE turn = 1
    UNION ALL
    SELECT a.*,
           if(a.window_start < muted_until, muted_until, a.window_start + INTERVAL 10 MINUTE),
           if(a.window_start < muted_until, notified_offset, a.msg_offset)
    FROM decided d JOIN alerts a ON a.msg_partition = d.msg_partition AND a.turn = d.turn + 1
)
SELECT msg_partition, msg_offset, window_start, rejected_count,
       notified_offset = msg_offset AS notified, notified_offset
FROM decided
"""

STREAM_DROP_RESENDS = f"""
WITH sent AS (SELECT {TRANSACTION_COLUMNS}, status FROM {ENGLISH})
SELECT DISTINCT * FROM sent WHERE id IS NOT NULL UNION ALL SELECT * FROM sent WHERE id IS NULL
"""

STREAM_CROSS_TOPIC_MATCH = f"""
SELECT en.msg_partition AS en_partition, en.msg_offset AS en_offset,
       es.msg_partition AS es_partition, es.msg_offset AS es_offset, id,
       en.amount AS en_amount, es.amount AS es_amount, en.rejected = es.rejected AS same_status
FROM {ENGLISH} en JOIN {SPANISH} es USING (id)
WHERE id <> '' AND abs(epoch_us(en.arrived_at) - epoch_us(es.arrived_at)) <= 600000000
"""

STREAM_FRAUD_WATCHLIST = f"""
WITH confirmations AS (
    SELECT customer, id, make_timestamp(epoch_us(reviewed_at)) AS confirmed_at
    FROM fraud_reviews JOIN txn_archive USING (id)
    WHERE fraud = 1 AND arrived_at <= reviewed_at
    QUALIFY seq = max(seq) OVER (PARTITION BY review_id)
)
SELECT seq, t.id, t.customer, status, min(confirmed_at) AS listed_at,
       count(DISTINCT c.id) AS confirmed_frauds
FROM {ARCHIVE} t JOIN confirmations c ON c.customer = t.customer AND confirmed_at < {ARRIVED_AT}
GROUP BY ALL
"""
