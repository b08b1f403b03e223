"""DuckDB reference queries for `plans.customers`."""

from paysieve.plans.common_sql import CENTS, COUNT_AGGREGATES, LEDGER

_WITH_EVENT_TIME = (
    f"(SELECT * FROM {LEDGER} WHERE customer IS NOT NULL AND event_time IS NOT NULL)"
)
_WITH_DESTINATION = (
    f"(SELECT * FROM {_WITH_EVENT_TIME} WHERE destination_entity IS NOT NULL)"
)

TOP_REJECTED_CUSTOMERS = f"""
WITH totals AS (
    SELECT source_entity, customer, {COUNT_AGGREGATES},
           coalesce(sum(amount) FILTER (rejected AND isfinite(amount)), 0) AS rejected_amount
    FROM {LEDGER} WHERE source_entity IS NOT NULL AND customer IS NOT NULL GROUP BY ALL
)
SELECT source_entity,
       row_number() OVER (
           PARTITION BY source_entity ORDER BY rejected_count DESC, customer)::INT AS customer_rank,
       customer, total_transactions, rejected_count, rejected_amount
FROM totals WHERE rejected_count > 0 QUALIFY customer_rank <= 10
"""

CUSTOMER_PROFILES = f"""
WITH entries AS (
    SELECT *, if(isfinite(amount) AND amount > 0, amount, NULL) AS paid,
           count(source_entity) OVER (PARTITION BY customer, source_entity) AS bank_uses
    FROM {LEDGER} WHERE customer IS NOT NULL
)
SELECT customer, {COUNT_AGGREGATES}, avg(paid) AS avg_amount, median(paid) AS median_amount,
       max(paid) AS max_amount, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT destination_entity) AS destinations,
       first(source_entity ORDER BY bank_uses DESC, source_entity) AS usual_bank
FROM entries GROUP BY customer
"""

CUSTOMER_VELOCITY = f"""
SELECT seq, id, customer, event_time, count(*) OVER recent AS recent_count,
       count(*) FILTER (rejected) OVER recent AS recent_rejected
FROM {_WITH_EVENT_TIME}
WINDOW recent AS (PARTITION BY customer ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING)
QUALIFY recent_count > 5
"""

SPLIT_PAYMENTS = f"""
SELECT seq, customer, destination_entity, event_time, count(*) OVER recent AS pieces,
       sum({CENTS}) OVER recent::BIGINT AS total_cents
FROM {_WITH_DESTINATION} WHERE NOT rejected AND amount > 0
WINDOW recent AS (PARTITION BY customer, destination_entity
    ORDER BY epoch_us(event_time) RANGE 86399999999 PRECEDING)
QUALIFY total_cents > 1000000
"""

RETRY_AFTER_REJECTION = f"""
WITH routed AS {_WITH_DESTINATION}
SELECT r.seq, r.customer, r.event_time, r.amount,
       a.seq AS retry_seq, a.event_time AS retry_time, a.amount AS retry_amount
FROM (SELECT * FROM routed WHERE rejected) r
LEFT JOIN (SELECT * FROM routed WHERE NOT rejected AND amount > 0) a
    ON a.customer = r.customer AND a.destination_entity = r.destination_entity
    AND a.event_time > r.event_time AND a.event_time <= r.event_time + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY a.event_time, a.seq) = 1
"""

DOUBLE_CHARGES = f"""
SELECT id, customer, amount, event_time,
       lag(id) OVER alike AS previous_id, lag(event_time) OVER alike AS previous_time
FROM {_WITH_EVENT_TIME} WHERE id IS NOT NULL AND isfinite(amount) AND amount > 0
WINDOW alike AS (PARTITION BY customer, source_entity, destination_entity, transaction_type, amount
    ORDER BY event_time, seq)
QUALIFY event_time <= previous_time + INTERVAL 60 SECOND
"""

UNUSUAL_PAYMENTS = f"""
SELECT seq, id, customer, event_time, {CENTS} AS cents,
       count(*) OVER earlier AS earlier_payments, sum(cents) OVER earlier::BIGINT AS earlier_cents
FROM {LEDGER}
WHERE NOT rejected AND amount > 0 AND customer IS NOT NULL AND event_time IS NOT NULL
WINDOW earlier AS (PARTITION BY customer ORDER BY event_time, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_payments >= 5 AND cents * earlier_payments > 10 * earlier_cents
"""

REJECTION_RINGS = f"""
WITH RECURSIVE refused AS (
    SELECT customer, destination_entity, window_start FROM {_WITH_DESTINATION} WHERE rejected
), links AS (
    SELECT DISTINCT x.customer AS a, y.customer AS b
    FROM refused x JOIN refused y USING (destination_entity, window_start)
), reached(seed, customer) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT seed, b FROM reached JOIN links ON a = customer WHERE b > seed
)
SELECT customer, ring, count(*) OVER (PARTITION BY ring) AS ring_size, rejected_count
FROM (SELECT customer, min(seed) AS ring FROM reached GROUP BY customer)
JOIN (SELECT customer, count(*) AS rejected_count FROM refused GROUP BY customer) USING (customer)
QUALIFY ring_size > 1
"""

TRANSFER_CHAINS = f"""
WITH RECURSIVE transfers AS (
    SELECT * FROM {_WITH_EVENT_TIME} WHERE NOT rejected AND amount > 0 AND source_entity <> destination_entity
), parents AS (
    SELECT t.seq, p.seq AS parent_seq
    FROM transfers t JOIN transfers p
        ON p.customer = t.customer AND p.amount = t.amount
        AND p.destination_entity = t.source_entity
        AND p.event_time < t.event_time AND p.event_time >= t.event_time - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY t.seq ORDER BY p.event_time DESC, p.seq DESC) = 1
), descent(seq, root_seq, origin_bank, hops) AS (
    SELECT seq, seq, source_entity, 0::BIGINT FROM transfers ANTI JOIN parents USING (seq)
    UNION ALL
    SELECT p.seq, root_seq, origin_bank, hops + 1
    FROM descent d JOIN parents p ON parent_seq = d.seq
)
SELECT seq, customer, parent_seq, root_seq, origin_bank, hops,
       destination_entity = origin_bank AS returned
FROM descent JOIN parents USING (seq) JOIN transfers USING (seq)
"""

FRAUD_RISK_SPREAD = f"""
WITH RECURSIVE payments AS (
    SELECT customer, destination_entity AS bank,
           coalesce(id IN (SELECT id FROM fraud_reviews WHERE fraud = 1), false)::INT AS fraud
    FROM {LEDGER} WHERE customer IS NOT NULL AND destination_entity IS NOT NULL
), links AS (
    SELECT 'customer' AS kind, customer AS name, fraud, 'bank' AS other_kind, bank AS other
    FROM payments
    UNION ALL
    SELECT 'bank', bank, 0, 'customer', customer FROM payments
), scores(iteration, kind, name, known, score) AS (
    SELECT 0, kind, name, max(fraud), max(fraud)::DOUBLE FROM links GROUP BY kind, name
    UNION ALL
    SELECT iteration + 1, l.kind, l.name, max(fraud), 0.15 * max(fraud) + 0.85 * avg(score)
    FROM links l JOIN scores s ON s.kind = other_kind AND s.name = other
    WHERE iteration < 10 GROUP BY iteration, l.kind, l.name
)
SELECT kind, name, known, score FROM scores WHERE iteration = 10
"""
