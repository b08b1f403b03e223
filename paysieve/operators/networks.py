"""Graph analysis of the customers, banks and transfers in the ledger."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, to_micros, micros_between, period_number
from paysieve.operators.graphs import connected_components, find_roots
from paysieve.operators.ordered import Previous, add_group_measures
from paysieve.operators.reports import filter_interbank_transfers
from paysieve.operators.screening import is_rejected
from paysieve.operators.verdicts import join_by_id
from paysieve.rules import DEFAULT_RULES, Rules
from paysieve.sources.scratch import cached, materialize


def find_rejection_rings(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find connected components of customers with rejections at the same bank in the same window.

    A ring is identified by its smallest member. Customers who share a bank and window are linked
    to one hub customer rather than pairwise, so the edge count is linear in the size of the group.
    """
    bank_window_keys = ["destination_entity", "window"]
    rejections = materialize(
        ledger.filter(is_rejected())
        .dropna(subset=["customer", "destination_entity", "event_time"])
        .withColumn("window", period_number("event_time", rules.window))
        .groupBy("customer", *bank_window_keys)
        .count()
    )
    hubs = materialize(
        rejections.groupBy(bank_window_keys)
        .agg(F.min("customer").alias("a"), F.count("*").alias("customers"))
        .filter(F.col("customers") > 1)
    )
    edges = rejections.join(hubs, bank_window_keys).select(
        "a", F.col("customer").alias("b")
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer")
    )
    rings = materialize(
        members.groupBy("component").agg(
            F.min("customer").alias("ring"), F.count("*").alias("ring_size")
        )
    )
    customer_totals = rejections.groupBy("customer").agg(
        F.sum("count").alias("rejected_count")
    )
    return (
        members.join(rings, "component")
        .drop("component")
        .join(customer_totals, "customer")
    )


def find_transfer_chains(ledger: DataFrame, max_gap: timedelta = DAY) -> DataFrame:
    """Trace amounts that a customer moves between banks back to the originating transfer.

    A transfer's parent is the customer's latest strictly earlier transfer of the same amount into
    its source bank, at most `max_gap` before it. Transfers without a parent are omitted.
    """
    transfers = materialize(
        filter_interbank_transfers(ledger)
        .dropna(subset=["customer"])
        .select(
            "seq",
            "customer",
            "amount",
            "source_entity",
            "destination_entity",
            "event_time",
        )
    )
    # Explode each transfer into an outbound leg at its source and an inbound leg at its destination.
    # Inbound legs sort last on equal timestamps, so the previous inbound leg is strictly earlier.
    is_inbound = F.col("arrives")
    legs = transfers.withColumn("arrives", F.explode(F.lit([False, True]))).withColumn(
        "bank",
        F.when(is_inbound, F.col("destination_entity")).otherwise(
            F.col("source_entity")
        ),
    )
    inbound_leg = F.when(
        is_inbound, F.struct(F.col("seq").alias("node"), "source_entity", "event_time")
    )
    with_parent = add_group_measures(
        legs,
        ["customer", "amount", "bank"],
        ["event_time", "arrives", "seq"],
        parent=Previous(inbound_leg),
    )
    within_max_gap = micros_between("parent.event_time", "event_time") <= to_micros(
        max_gap
    )
    edges = with_parent.filter(~is_inbound & within_max_gap).select(
        F.col("seq").alias("node"), "parent", "customer", "destination_entity"
    )
    return find_roots(edges).select(
        F.col("node").alias("seq"),
        "customer",
        F.col("parent.node").alias("parent_seq"),
        F.col("root.node").alias("root_seq"),
        F.col("root.source_entity").alias("origin_bank"),
        "hops",
        (F.col("destination_entity") == F.col("root.source_entity")).alias("returned"),
    )


def propagate_risk(
    ledger: DataFrame, verdicts: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk scores from customers with confirmed fraud over the customer-bank graph.

    Scores start at `known`. In each iteration every node's score becomes `damping` times the mean
    of its neighbours' scores, weighted by transaction count, plus `(1 - damping) * known`.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    fraud_verdicts = (
        verdicts.filter(F.col("fraud") == 1).select("id", "fraud").distinct()
    )
    payments = ledger.select(
        "id", "seq", "customer", F.col("destination_entity").alias("bank")
    )
    materialized_edges = materialize(
        join_by_id(payments.dropna(subset=["customer", "bank"]), fraud_verdicts)
        .groupBy("customer", "bank")
        .agg(
            F.count("*").alias("weight"),
            F.coalesce(F.max("fraud"), F.lit(0)).alias("fraud"),
        )
    )
    # A customer has at most one edge per bank. With edges partitioned by customer, an iteration
    # shuffles only the banks' partial sums.
    edges = materialized_edges.repartition("customer").sortWithinPartitions("customer")

    # The graph is bipartite, so customer scores depend only on banks and vice versa. Tracking the
    # scores of two consecutive iterations lets one join per iteration update both node types.
    def update_scores(node_type: str, neighbours: DataFrame) -> DataFrame:
        known_fraud = F.max("fraud") if node_type == "customer" else F.lit(0)
        means = (
            F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
            for name in ("now", "next")
        )
        current_score, next_score = (
            (1 - damping) * known_fraud + damping * mean for mean in means
        )
        return (
            edges.join(neighbours.drop("known"), neighbours.columns[0])
            .groupBy(node_type)
            .agg(
                known_fraud.alias("known"),
                current_score.alias("now"),
                next_score.alias("next"),
            )
        )

    known_fraud = F.col("known")
    scores = (
        edges.groupBy("customer")
        .agg(F.max("fraud").alias("known"))
        .withColumns({"now": known_fraud * 1.0, "next": known_fraud * (1 - damping)})
    )
    with cached(edges):
        for iteration in range(iterations):
            previous_scores = scores
            if iteration % 2:
                scores = update_scores("customer", previous_scores)
            else:
                scores = materialize(update_scores("bank", previous_scores))
    return _select_node_scores(scores, "now").unionByName(
        _select_node_scores(previous_scores, "next")
    )


def _select_node_scores(scores: DataFrame, score_column: str) -> DataFrame:
    node_type = scores.columns[0]
    return scores.select(
        F.lit(node_type).alias("kind"),
        F.col(node_type).alias("name"),
        "known",
        F.col(score_column).alias("score"),
    )
