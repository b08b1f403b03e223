"""Schemas of the records that services exchange, and their field names in each dialect.

Internally, every record uses one set of canonical column names. Dialects apply only at I/O
boundaries: in JSON messages and in tables that other systems read.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# A message's position in its topic. Sorting by these columns gives arrival order.
ARRIVAL_SCHEMA: Schema = {
    "arrived_at": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
}
MESSAGE_KEY = ("msg_partition", "msg_offset")
MESSAGE_SCHEMA: Schema = {**ARRIVAL_SCHEMA, "key": "binary", "payload": "binary"}

TRANSACTION_SCHEMA: Schema = {
    "id": "string",
    "ts_text": "string",
    "customer": "string",
    "source_entity": "string",
    "destination_entity": "string",
    "transaction_type": "string",
    "amount": "double",
}
LEDGER_SCHEMA: Schema = {**TRANSACTION_SCHEMA, "status": "string"}
DECISION_SCHEMA: Schema = {
    name: LEDGER_SCHEMA[name]
    for name in (
        "id",
        "ts_text",
        "transaction_type",
        "amount",
        "source_entity",
        "status",
    )
}
WINDOW: Schema = {"window_start": "timestamp", "window_end": "timestamp"}
COUNTS_SCHEMA: Schema = {"total_transactions": "bigint", "rejected_count": "bigint"}
STATISTICS_SCHEMA: Schema = {
    **WINDOW,
    "total_transactions": "bigint",
    "total_amount": "double",
    "avg_amount": "double",
    "min_amount": "double",
    "max_amount": "double",
    "rejected_count": "bigint",
}
ALERT_SCHEMA: Schema = {
    **WINDOW,
    "rejected_count": "bigint",
    "message": "string",
    "detected_at": "timestamp",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


@dataclass(frozen=True)
class Record:
    """A record's schema and its field name mapping for one dialect.

    Attributes:
        schema: Canonical column names and types, in serialization order.
        spelling: Mapping from canonical to dialect column names, where they differ.
        fallbacks: Alternate key to read when a column's own key is missing or null.
    """

    schema: Schema
    spelling: Mapping[str, str] = field(default_factory=dict)
    fallbacks: Mapping[str, str] = field(default_factory=dict)

    def key(self, column: str) -> str:
        return self.spelling.get(column, column)

    @property
    def spelled_schema(self) -> Schema:
        return {self.key(name): dtype for name, dtype in self.schema.items()}

    def only(self, *columns: str) -> "Record":
        """Project the record onto the given columns, so that decoding skips the rest."""
        return Record(
            {name: self.schema[name] for name in columns}, self.spelling, self.fallbacks
        )

    def spell(self, df: DataFrame) -> DataFrame:
        """Rename canonical columns to the dialect's names."""
        return df.withColumnsRenamed({name: self.key(name) for name in self.schema})

    def canonical(self, df: DataFrame) -> DataFrame:
        """Rename the dialect's columns to the canonical names."""
        return df.withColumnsRenamed({self.key(name): name for name in self.schema})


@dataclass(frozen=True)
class Dialect:
    """Record definitions and topic names for one language.

    `transaction` is the monitor's read schema; `published` is the producers' write schema.
    """

    name: str
    transaction: Record
    published: Record
    ledger_row: Record
    decision: Record
    statistics: Record
    alert: Record
    transactions_topic: str
    decisions_topic: str


# Key, column and topic names that existing producers and consumers rely on.
_ENGLISH_KEYS = {"ts_text": "timestamp"}
_CAPITALISED_BANK_KEYS = {
    "source_entity": "Source_entity",
    "destination_entity": "Destination_entity",
}
_ENGLISH_PRODUCER_FIELD_ORDER = (
    "id",
    "customer",
    "source_entity",
    "destination_entity",
    "transaction_type",
    "amount",
    "ts_text",
)
_SPANISH_KEYS = {
    "ts_text": "timestamp",
    "customer": "cliente",
    "source_entity": "entidad_origen",
    "destination_entity": "entidad_destino",
    "transaction_type": "tipo",
    "amount": "monto",
    "status": "estado",
}
_SPANISH_STATISTICS_KEYS = {
    "window_start": "ventana_inicio",
    "window_end": "ventana_fin",
    "total_transactions": "total_transacciones",
    "total_amount": "monto_total",
    "avg_amount": "monto_promedio",
    "min_amount": "monto_minimo",
    "max_amount": "monto_maximo",
    "rejected_count": "rechazados_ventana",
}
_SPANISH_ALERT_KEYS = {
    "window_start": "ventana_inicio",
    "window_end": "ventana_fin",
    "rejected_count": "rechazados",
    "message": "mensaje",
    "detected_at": "timestamp_deteccion",
}
STATISTICS_TOPIC = "estadisticas_ventana"

ENGLISH = Dialect(
    name="en",
    transaction=Record(
        TRANSACTION_SCHEMA, _ENGLISH_KEYS, fallbacks=_CAPITALISED_BANK_KEYS
    ),
    published=Record(TRANSACTION_SCHEMA, _ENGLISH_KEYS | _CAPITALISED_BANK_KEYS).only(
        *_ENGLISH_PRODUCER_FIELD_ORDER
    ),
    ledger_row=Record(LEDGER_SCHEMA, _ENGLISH_KEYS),
    decision=Record(DECISION_SCHEMA, _ENGLISH_KEYS),
    statistics=Record(STATISTICS_SCHEMA),
    alert=Record(ALERT_SCHEMA),
    transactions_topic="transactions",
    decisions_topic="decisions",
)

SPANISH = Dialect(
    name="es",
    transaction=Record(TRANSACTION_SCHEMA, _SPANISH_KEYS),
    published=Record(TRANSACTION_SCHEMA, _SPANISH_KEYS),
    ledger_row=Record(LEDGER_SCHEMA, _SPANISH_KEYS),
    decision=Record(DECISION_SCHEMA, _SPANISH_KEYS),
    statistics=Record(STATISTICS_SCHEMA, _SPANISH_STATISTICS_KEYS),
    alert=Record(ALERT_SCHEMA, _SPANISH_ALERT_KEYS),
    transactions_topic="transacciones",
    decisions_topic="decisiones",
)

DIALECTS = {dialect.name: dialect for dialect in (ENGLISH, SPANISH)}
