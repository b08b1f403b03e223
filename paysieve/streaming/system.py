"""Publisher, monitor, alert service and live feed, connected by matching topics and dialects."""

from dataclasses import dataclass

from paysieve.operators.feed import FEED_SIZE
from paysieve.records import ENGLISH, STATISTICS_TOPIC, Dialect
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.tables import AppendTable
from paysieve.sources.topics import Topic, open_topic
from paysieve.streaming.group import QueryGroup
from paysieve.streaming.monitor import Monitor
from paysieve.streaming.services import AlertService, LiveFeed, Publisher


@dataclass(frozen=True, kw_only=True)
class System:
    """The end-to-end pipeline. Consumers start from the earliest offset, so no message is missed.

    Attributes:
        source: Transaction table to publish.
        output: Root directory for the ledger, statistics, alerts and feed.
        topics: `kafka://host:port` or a directory. Defaults to a directory under `output`.
    """

    source: AppendTable
    output: str
    topics: str | None = None
    dialect: Dialect = ENGLISH
    rules: Rules = DEFAULT_RULES
    feed_size: int = FEED_SIZE

    @property
    def publisher(self) -> Publisher:
        topic = self._topic(self.dialect.transactions_topic)
        return Publisher(source=self.source, topic=topic, dialect=self.dialect)

    @property
    def monitor(self) -> Monitor:
        return Monitor(
            source=self.publisher.topic,
            dialect=self.dialect,
            rules=self.rules,
            start_from="earliest",
            ledger=f"{self.output}/ledger",
            decisions=self._topic(self.dialect.decisions_topic),
            statistics=f"{self.output}/statistics",
            statistics_topic=self._topic(STATISTICS_TOPIC),
        )

    @property
    def alert_service(self) -> AlertService:
        return AlertService(
            source=self.monitor.statistics_topic,
            alerts=f"{self.output}/alerts",
            dialect=self.dialect,
            rules=self.rules,
            start_from="earliest",
        )

    @property
    def live_feed(self) -> LiveFeed:
        return LiveFeed(
            source=self.monitor.decisions,
            feed=f"{self.output}/feed",
            size=self.feed_size,
            dialect=self.dialect,
            start_from="earliest",
        )

    def start(self, group: QueryGroup) -> None:
        """Start all services. With no trigger interval, each stage waits for the one upstream."""
        for stage in (
            [self.publisher],
            [self.monitor],
            [self.alert_service, self.live_feed],
        ):
            if group.interval is None:
                group.wait()
            for service in stage:
                service.start(group)

    def _topic(self, name: str) -> Topic:
        return open_topic(f"{self.topics or self.output + '/topics'}/{name}")
