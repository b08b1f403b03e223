"""DuckDB SQL equivalents of the plans in `plans.screening`."""

from paysieve.plans.common_sql import (
    ALERT_MESSAGE,
    ARCHIVE,
    ARRIVED_AT,
    LEDGER,
    minutes,
)

_MINUTE_WINDOWS = minutes(ARCHIVE)
_EVENT_TIME_PROGRESS = f"""(
    SELECT *, max(event_time) OVER (
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until
    FROM {ARCHIVE} WHERE event_time IS NOT NULL)"""

SCREEN_TRANSACTIONS = (
    f"SELECT seq, id, ts_text, event_time, amount, status FROM {ARCHIVE}"
)

WINDOW_STATS = f"SELECT * FROM {_MINUTE_WINDOWS}"

WINDOW_ALERTS = f"""
SELECT window_start, window_end, rejected_count, {ALERT_MESSAGE},
       TIMESTAMP '2024-03-15 00:00:00' AS detected_at
FROM {_MINUTE_WINDOWS} WHERE rejected_count > 5
"""

ALERT_EPISODES = f"""
WITH alerts AS (
    SELECT *, lag(window_end) OVER (ORDER BY window_start) IS DISTINCT FROM window_start AS opens
    FROM {_MINUTE_WINDOWS} WHERE rejected_count > 5
), numbered AS (
    SELECT *, sum(opens::INT) OVER (ORDER BY window_start) AS episode FROM alerts
)
SELECT min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS minutes,
       sum(n.rejected_count)::BIGINT AS rejected_count, max(n.rejected_count) AS peak_rejected,
       first(window_start ORDER BY n.rejected_count DESC, window_start) AS peak_start
FROM numbered n GROUP BY episode
"""

ALERT_DRILLDOWN = f"""
WITH rejections AS (
    SELECT *, count(*) OVER (PARTITION BY window_start) AS in_minute
    FROM {ARCHIVE} WHERE rejected AND event_time IS NOT NULL
), parties AS (
    SELECT window_start, in_minute,
           unnest(['customer', 'source_entity', 'destination_entity']) AS dimension,
           unnest([customer, source_entity, destination_entity]) AS party
    FROM rejections WHERE in_minute > 5
)
SELECT window_start, dimension,
       row_number() OVER (
           PARTITION BY window_start, dimension ORDER BY count(*) DESC, party)::INT AS party_rank,
       party, count(*) AS rejected_count, count(*) / in_minute AS share
FROM parties WHERE party IS NOT NULL
GROUP BY window_start, in_minute, dimension, party QUALIFY party_rank <= 3
"""

REJECTION_SPIKES = f"""
WITH based AS (
    SELECT window_start, total_transactions, rejected_count,
           coalesce(sum(total_transactions) OVER hour_before, 0)::BIGINT AS base_transactions,
           coalesce(sum(rejected_count) OVER hour_before, 0)::BIGINT AS base_rejected
    FROM {_MINUTE_WINDOWS}
    WINDOW hour_before AS (ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT *,
       (rejected_count / total_transactions)
           / (nullif(base_rejected, 0) / base_transactions) AS lift,
       base_rejected = 0
           OR rejected_count * base_transactions > 3 * base_rejected * total_transactions AS spike
FROM based WHERE rejected_count > 5
"""

WINDOW_RESTATEMENT = f"""
SELECT window_start, s.total_transactions AS streamed_count, s.rejected_count AS streamed_rejected,
       coalesce(l.total_transactions, 0) AS ledger_count,
       coalesce(l.rejected_count, 0) AS ledger_rejected,
       streamed_rejected > 5 AND ledger_rejected <= 5 AS alert_withdrawn
FROM {_MINUTE_WINDOWS} s LEFT JOIN {minutes(LEDGER)} l USING (window_start)
WHERE streamed_count <> ledger_count
"""

LATE_ROWS_AUDIT = f"""
SELECT seq, id, source_entity, event_time, status, window_start, seen_until
FROM {_EVENT_TIME_PROGRESS} WHERE window_start + INTERVAL 1 MINUTE <= seen_until - INTERVAL 10 SECOND
"""

WATERMARK_BACKTEST = f"""
WITH judged AS (
    SELECT *, coalesce(
        window_start + INTERVAL 1 MINUTE <= seen_until - to_seconds(delay_seconds), false) AS late
    FROM unnest([0, 10, 30, 60, 300, 3600]) d(delay_seconds) LEFT JOIN {_EVENT_TIME_PROGRESS} ON true
), per_minute AS (
    SELECT delay_seconds, count(*) FILTER (late) AS missed,
           count(*) FILTER (late AND rejected) AS lost,
           count(*) FILTER (NOT late AND rejected) AS kept
    FROM judged GROUP BY delay_seconds, window_start
)
SELECT delay_seconds, sum(missed)::BIGINT AS late_rows, sum(lost)::BIGINT AS late_rejected,
       count(*) FILTER (kept > 5) AS alerts_kept,
       count(*) FILTER (kept <= 5 AND kept + lost > 5) AS alerts_lost
FROM per_minute GROUP BY delay_seconds
"""

FAST_CLOCK_LOSSES = f"""
WITH progress AS {_EVENT_TIME_PROGRESS}, advances AS (
    SELECT *, (epoch_us(event_time) - epoch_us({ARRIVED_AT})) / 1e6 AS lead_seconds
    FROM progress WHERE seen_until IS NULL OR event_time > seen_until
), in_time AS (
    SELECT * FROM progress
    QUALIFY coalesce(window_start + INTERVAL 70 SECOND > max(least(event_time, {ARRIVED_AT})) OVER (
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT closer.source_entity, count(DISTINCT closer.seq) AS closing_rows,
       max(lead_seconds) AS max_lead_seconds, count(*) AS late_rows,
       count(*) FILTER (late.rejected) AS late_rejected
FROM in_time late ASOF JOIN advances closer
    ON late.window_start + INTERVAL 70 SECOND <= closer.event_time
WHERE closer.seq < late.seq AND lead_seconds > 0 GROUP BY ALL
"""

THRESHOLD_BACKTEST = f"""
WITH limits AS (
    SELECT unnest([1000, 5000, 10000, 20000, 50000]) AS amount_limit
), refused AS (
    SELECT amount_limit AS at_limit, customer, window_start
    FROM limits JOIN {ARCHIVE} ON isnan(amount) OR amount > amount_limit
), per_minute AS (
    SELECT at_limit, window_start, count(*) AS n
    FROM refused WHERE window_start IS NOT NULL GROUP BY ALL
)
SELECT amount_limit, max_rejections,
       (SELECT count(*) FROM refused WHERE at_limit = amount_limit) AS rejected_count,
       (SELECT count(DISTINCT customer) FROM refused
        WHERE at_limit = amount_limit) AS customers_affected,
       (SELECT count(*) FROM per_minute
        WHERE at_limit = amount_limit AND n > max_rejections) AS alerts,
       (SELECT count(DISTINCT window_start::DATE) FROM per_minute
        WHERE at_limit = amount_limit AND n > max_rejections) AS alert_days
FROM (SELECT amount_limit, unnest([3, 5, 10, 20]) AS max_rejections FROM limits)
"""

LIMIT_EFFECTIVENESS = f"""
WITH verdicts AS (
    SELECT id, fraud FROM fraud_reviews WHERE fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reviewed_at DESC, review_id DESC) = 1
), judged AS (
    SELECT amount_limit, fraud, coalesce(isnan(amount) OR amount > amount_limit, false) AS stopped
    FROM unnest([1000, 5000, 10000, 20000, 50000]) l(amount_limit)
    LEFT JOIN (SELECT amount, fraud FROM {LEDGER} JOIN verdicts USING (id)) ON true
)
SELECT amount_limit,
       count(*) FILTER (fraud = 1 AND stopped) AS frauds_rejected,
       count(*) FILTER (fraud = 1 AND NOT stopped) AS frauds_accepted,
       count(*) FILTER (fraud = 0 AND stopped) AS honest_rejected,
       count(*) FILTER (fraud = 0 AND NOT stopped) AS honest_accepted,
       frauds_rejected / nullif(frauds_rejected + honest_rejected, 0) AS "precision",
       frauds_rejected / nullif(frauds_rejected + frauds_accepted, 0) AS recall
FROM judged GROUP BY amount_limit
"""

TRAFFIC_GAPS = f"""
SELECT * FROM (
    SELECT window_end AS gap_start, lead(window_start) OVER by_time AS gap_end,
           date_diff('minute', gap_start, gap_end) AS empty_minutes,
           total_transactions AS transactions_before,
           lead(total_transactions) OVER by_time AS transactions_after
    FROM {_MINUTE_WINDOWS} WINDOW by_time AS (ORDER BY window_start))
WHERE empty_minutes >= 5
"""
