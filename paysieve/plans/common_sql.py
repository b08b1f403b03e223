"""Shared SQL fragments for the DuckDB reference queries, which expect one view per stored table.

The queries use the simplest implementation of each result, without the Spark code's handling of
large or skewed data, so the two share no logic. Timestamps are timezone-naive UTC.
"""

TRANSACTION_COLUMNS = (
    "id, ts_text, customer, source_entity, destination_entity, transaction_type, amount"
)
ARRIVED_AT = "make_timestamp(epoch_us(arrived_at))"
LAST_ARRIVAL_FIRST = "arrived_at DESC, msg_partition DESC, msg_offset DESC"
STOP_AT = "TIMESTAMP '2024-03-08 12:00:30'"
CENTS = "(TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) * 100)::BIGINT"
COUNT_AGGREGATES = (
    "count(*) AS total_transactions, count(*) FILTER (rejected) AS rejected_count"
)


def parse_timestamp(expr: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"""CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN TRY_CAST({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{datetime_pattern}{offset_pattern}')
            THEN make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ))) END"""


def screened(transactions: str) -> str:
    return f"""(
        SELECT *, {parse_timestamp("ts_text")} AS event_time,
               date_trunc('minute', event_time) AS window_start,
               coalesce(isnan(amount) OR amount > 10000, false) AS rejected,
               if(rejected, 'Rechazada', 'Aceptada') AS status
        FROM {transactions})"""


def latest(relation: str, order_by: str) -> str:
    return f"""(
        SELECT * FROM {relation}
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1)"""


def minutes(relation: str) -> str:
    return f"""(
        SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
               count(*) AS total_transactions, sum(amount) AS total_amount,
               avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
               count(*) FILTER (rejected) AS rejected_count
        FROM {relation} WHERE event_time IS NOT NULL GROUP BY window_start)"""


def watermark(relation: str, delay: str = "10 SECOND") -> str:
    return f"(SELECT max(event_time) - INTERVAL {delay} FROM {relation})"


def closed_windows(relation: str) -> str:
    return (
        f"(SELECT * FROM {minutes(relation)} WHERE window_end <= {watermark(relation)})"
    )


def rows_before_stop(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE {ARRIVED_AT} < {STOP_AT})"


def on_time_rows_across_restart(relation: str, delay: str = "10 SECOND") -> str:
    """Build a subquery for the rows not dropped as late when the stream restarts once at `STOP_AT`."""
    return f"""(
        SELECT * FROM {relation}
        WHERE {ARRIVED_AT} < {STOP_AT} OR coalesce(
            window_start + INTERVAL 1 MINUTE > {watermark(rows_before_stop(relation), delay)}, true))"""


def _parse_json_objects(topic: str) -> str:
    return rf"""(
        SELECT *, try(decode(payload)) AS text,
               CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body,
               payload IS NULL OR coalesce(regexp_full_match(text, '\s*'), false) AS blank
        FROM {topic})"""


def _is_number(key: str) -> str:
    return f"json_type(body, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _extract_double(key: str) -> str:
    return f"""CASE WHEN {_is_number(key)} OR (body ->> '{key}') IN ('NaN', 'Infinity', '-Infinity')
        THEN TRY_CAST(body ->> '{key}' AS DOUBLE) END"""


def _count(key: str) -> str:
    return f"CASE WHEN {_is_number(key)} THEN TRY_CAST(trunc({_extract_double(key)}) AS BIGINT) END"


def _decode_topic(
    topic: str, amount_key: str, foreign_amount_key: str, string_cols: str
) -> str:
    return f"""(
        SELECT arrived_at, msg_partition, msg_offset, payload, body,
               body ->> 'id' AS id, body ->> 'timestamp' AS ts_text, {string_cols},
               {_extract_double(amount_key)} AS amount, {_extract_double(foreign_amount_key)} AS foreign_amount,
               if(body IS NULL, NOT blank,
                  amount IS NULL AND coalesce(json_type(body, '{amount_key}'), 'NULL') <> 'NULL'
               ) AS corrupt
        FROM {_parse_json_objects(topic)})"""


_ENGLISH_STRING_COLUMNS = """body ->> 'customer' AS customer,
    coalesce(body ->> 'source_entity', body ->> 'Source_entity') AS source_entity,
    coalesce(body ->> 'destination_entity', body ->> 'Destination_entity') AS destination_entity,
    body ->> 'transaction_type' AS transaction_type"""

ENGLISH = screened(
    _decode_topic("txn_topic_en", "amount", "monto", _ENGLISH_STRING_COLUMNS)
)
DRIFTING = screened(
    _decode_topic("txn_topic_drift", "amount", "monto", _ENGLISH_STRING_COLUMNS)
)
SPANISH = screened(
    _decode_topic(
        "txn_topic_es",
        "monto",
        "amount",
        """body ->> 'cliente' AS customer, body ->> 'entidad_origen' AS source_entity,
        body ->> 'entidad_destino' AS destination_entity, body ->> 'tipo' AS transaction_type""",
    )
)
COMBINED_TOPICS = (
    f"(SELECT 'en' AS topic, * FROM {ENGLISH} UNION ALL SELECT 'es', * FROM {SPANISH})"
)
DECISIONS = _decode_topic(
    "decision_topic",
    "monto",
    "amount",
    """body ->> 'tipo' AS transaction_type, body ->> 'entidad_origen' AS source_entity,
    body ->> 'estado' AS status""",
)
STATISTICS = f"""(
    SELECT msg_partition, msg_offset,
           {parse_timestamp("(body ->> 'ventana_inicio')")} AS window_start,
           {parse_timestamp("(body ->> 'ventana_fin')")} AS window_end,
           {_count("total_transacciones")} AS total_transactions,
           {_extract_double("monto_total")} AS total_amount, {_extract_double("monto_promedio")} AS avg_amount,
           {_extract_double("monto_minimo")} AS min_amount, {_extract_double("monto_maximo")} AS max_amount,
           {_count("rechazados_ventana")} AS rejected_count
    FROM {_parse_json_objects("stats_topic")})"""

ARCHIVE = screened("txn_archive")
LEDGER = latest(ARCHIVE, "seq DESC")

ALERT_MESSAGE = """'ALERTA: ' || rejected_count || ' rechazos en ventana '
    || coalesce(strftime(window_start, '%Y-%m-%d %H:%M:%S'), 'null') || ' - '
    || coalesce(strftime(window_end, '%Y-%m-%d %H:%M:%S'), 'null') AS message"""

DISPLAY_ROWS = f"""(
    SELECT arrived_at, msg_partition, msg_offset,
           strftime({parse_timestamp("ts_text")}, '%Y-%m-%d %H:%M:%S') AS shown_time, transaction_type,
           TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2))::VARCHAR AS amount_text, source_entity,
           status, if(status = 'Aceptada', 'aceptada', 'rechazada') AS style
    FROM {DECISIONS} WHERE isfinite(amount))"""
