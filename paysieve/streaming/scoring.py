"""Streaming fraud scoring for incoming transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysieve.models.scorecard import Scorecard
from paysieve.sources.tables import AppendTable
from paysieve.streaming.group import QueryGroup


@dataclass(frozen=True)
class FraudScorer:
    """Stateless job that writes the saved `model`'s score alongside the amount-limit decision."""

    path: str
    model: str

    @property
    def table(self) -> AppendTable:
        schema = {
            "seq": "bigint",
            "id": "string",
            "status": "string",
            "score": "double",
        }
        return AppendTable(self.path, schema)

    def start(self, group: QueryGroup, screened_df: DataFrame) -> None:
        scored_df = (
            Scorecard.load(group.spark, self.model)
            .score(screened_df)
            .select(*self.table.schema)
        )
        group.start("fraud-scorer", scored_df, self.table.create(group.spark).append)
