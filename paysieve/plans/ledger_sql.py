"""DuckDB SQL equivalents of the plans in `plans.ledger`."""

from paysieve.plans.common_sql import (
    ARCHIVE,
    ARRIVED_AT,
    CENTS,
    COUNT_AGGREGATES,
    DECISIONS,
    LAST_ARRIVAL_FIRST,
    LEDGER,
    COMBINED_TOPICS,
    TRANSACTION_COLUMNS,
    latest,
)

_OPENING_LEDGER = latest(
    "(SELECT * FROM ledger_opening WHERE id IS NOT NULL)", "row_id DESC"
)

LEDGER_LATEST = f"SELECT seq, {TRANSACTION_COLUMNS}, status FROM {LEDGER}"

LEDGER_BOTH_DIALECTS = f"""
WITH counted AS (
    SELECT *, (topic = 'en')::BIGINT AS en, (topic = 'es')::BIGINT AS es,
           if(id IS NULL, en, sum(en) OVER (PARTITION BY id))::BIGINT AS messages_en,
           if(id IS NULL, es, sum(es) OVER (PARTITION BY id))::BIGINT AS messages_es
    FROM {COMBINED_TOPICS}
)
SELECT topic, msg_partition, msg_offset, {TRANSACTION_COLUMNS}, status, messages_en, messages_es
FROM {latest("counted", "arrived_at DESC, topic DESC, msg_partition DESC, msg_offset DESC")}
"""

LEDGER_MERGE_CHANGES = f"""
WITH n AS (SELECT *, row({TRANSACTION_COLUMNS}, status) AS whole FROM {LEDGER}),
     o AS (SELECT *, row({TRANSACTION_COLUMNS}, status) AS whole FROM {_OPENING_LEDGER})
SELECT n.id,
       CASE WHEN o.id IS NULL THEN 'insert'
            WHEN o.whole IS NOT DISTINCT FROM n.whole THEN 'unchanged'
            ELSE 'update' END AS action,
       o.amount AS old_amount, n.amount AS new_amount,
       o.status AS old_status, n.status AS new_status
FROM n LEFT JOIN o ON n.id = o.id WHERE n.id IS NOT NULL
"""

LEDGER_RESCREEN = """
SELECT row_id, id, amount, status AS old_status,
       if(isnan(amount) OR amount > 10000, 'Rechazada', 'Aceptada') AS new_status
FROM ledger_opening WHERE status <> new_status
"""

LEDGER_COMPACTION = f"""
SELECT {ARRIVED_AT}::DATE AS arrival_date, count(*) AS rows_logged, count(rejected) AS rows_kept,
       count(*) FILTER (rejected) AS rejected_kept
FROM txn_archive LEFT JOIN (SELECT seq, rejected FROM {LEDGER}) USING (seq)
GROUP BY arrival_date
"""

LEDGER_VERSION_HISTORY = f"""
WITH compared AS (
    SELECT *, row({TRANSACTION_COLUMNS}) AS whole,
           whole IS DISTINCT FROM lag(whole) OVER (PARTITION BY id ORDER BY seq) AS differs
    FROM {ARCHIVE} WHERE id IS NOT NULL
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY id ORDER BY seq)::BIGINT AS version
    FROM compared
), versions AS (
    SELECT id, version, min(seq) AS first_seq, arg_min({ARRIVED_AT}, seq) AS valid_from,
           count(*) AS copies, first(amount) AS amount, first(status) AS status
    FROM numbered GROUP BY id, version
)
SELECT id, version, first_seq, valid_from, lead(valid_from) OVER in_order AS valid_to, copies,
       amount, status, coalesce(status <> lag(status) OVER in_order, false) AS status_changed
FROM versions WINDOW in_order AS (PARTITION BY id ORDER BY version)
"""

LEDGER_DAILY_CLOSE = f"""
WITH known AS (
    SELECT * FROM (SELECT DISTINCT {ARRIVED_AT}::DATE AS close_date FROM txn_archive)
    JOIN {ARCHIVE} ON {ARRIVED_AT}::DATE <= close_date
    QUALIFY id IS NULL OR seq = max(seq) OVER (PARTITION BY close_date, id)
)
SELECT close_date, count(*) AS ledger_rows, count(*) FILTER (rejected) AS rejected_count,
       coalesce(sum(amount) FILTER (NOT rejected AND isfinite(amount)), 0) AS accepted_amount,
       count(*) - lag(count(*), 1, 0) OVER (ORDER BY close_date) AS new_rows
FROM known GROUP BY close_date
"""

LEDGER_DECISION_RECONCILIATION = f"""
WITH sent AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS times FROM {DECISIONS} WHERE id IS NOT NULL
)
SELECT coalesce(l.id, d.id) AS id,
       CASE WHEN d.id IS NULL THEN 'no_decision' WHEN l.id IS NULL THEN 'not_in_ledger'
            WHEN l.status IS DISTINCT FROM d.status THEN 'status_differs'
            WHEN l.amount IS DISTINCT FROM d.amount THEN 'amount_differs' END AS finding,
       l.status AS ledger_status, l.amount AS ledger_amount,
       d.status AS decision_status, d.amount AS decision_amount,
       coalesce(times, 0) AS decision_count
FROM {_OPENING_LEDGER} l FULL JOIN {latest("sent", LAST_ARRIVAL_FIRST)} d ON l.id = d.id
WHERE finding IS NOT NULL
"""

LEDGER_BANK_REPORT = f"""
WITH entries AS (
    SELECT *, event_time::DATE AS event_date, if(isfinite(amount) AND amount > 0, amount, 0) AS paid
    FROM {LEDGER}
)
SELECT (3 - grouping(event_date) - grouping(source_entity) - grouping(transaction_type))::INT
           AS level,
       event_date, source_entity, transaction_type, {COUNT_AGGREGATES},
       avg(rejected::INT) AS rejection_rate,
       sum(if(rejected, 0, paid)) AS accepted_amount, sum(if(rejected, paid, 0)) AS rejected_amount
FROM entries GROUP BY ROLLUP (event_date, source_entity, transaction_type) HAVING count(*) > 0
"""

INTERBANK_NET_FLOWS = f"""
WITH flows AS (
    SELECT event_time::DATE AS event_date, source_entity, {CENTS} AS cents,
           least(source_entity, destination_entity) AS bank_a,
           greatest(source_entity, destination_entity) AS bank_b
    FROM {LEDGER}
    WHERE NOT rejected AND amount > 0 AND event_time IS NOT NULL
      AND source_entity <> destination_entity
)
SELECT event_date, bank_a, bank_b, count(*) AS transfers,
       sum(if(source_entity = bank_a, cents, 0))::BIGINT AS a_to_b_cents,
       sum(if(source_entity = bank_b, cents, 0))::BIGINT AS b_to_a_cents,
       a_to_b_cents - b_to_a_cents AS net_cents
FROM flows GROUP BY event_date, bank_a, bank_b
"""

LEDGER_AS_OF = f"""
WITH history AS (
    SELECT 'opening' AS origin, row_id AS origin_key, 0 AS stage, * FROM ledger_opening
    UNION ALL BY NAME SELECT 'archive' AS origin, seq AS origin_key, 1 AS stage, * FROM {ARCHIVE}
), repeated AS (
    SELECT *, unnest([TIMESTAMP '2024-03-08 12:00:30', TIMESTAMP '2024-03-15']) AS as_of
    FROM history
)
SELECT as_of, origin, origin_key, {TRANSACTION_COLUMNS}, status
FROM repeated WHERE stage = 0 OR {ARRIVED_AT} <= as_of
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY as_of, id ORDER BY stage DESC, origin_key DESC) = 1
"""
