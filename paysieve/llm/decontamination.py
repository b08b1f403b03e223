"""Find and drop training documents that overlap a benchmark, using a positional inverted index."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.expressions import ascii_lower, document_key, unique_column_name
from paysieve.llm.positional_index import PositionalIndex, tokenise_for_index
from paysieve.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_result,
    scratch_folder,
)


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    Attributes:
        window_words: Length in words of the sliding window over each benchmark item. A shorter,
            non-empty item forms a single window.
        min_hit_percent: Minimum percentage of a document's words covered by exact window matches.
        slop: Maximum positional offset of words in a near match. Near matches suggest paraphrased
            items; they are reported but do not affect the contamination flag.
    """

    window_words: int = 13
    min_hit_percent: int = 5
    slop: int = 1


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compare the full text of each document with the benchmark items (`item_id`, `text`).

    Returns one row per input row with `doc_id`, `doc_key`, `n_words`, `n_hit` (words covered by an
    exact match), `item_ids` (sorted ids of the exactly matched items), `near_item_ids` (items with
    near matches only) and `contaminated`. The contamination threshold is inclusive.

    A null text has zero words. Duplicate rows get identical results, and rows with a shared or null
    id are evaluated on their own text. An item with a null id produces hits but is not listed. An
    empty benchmark flags no documents. Other columns are ignored.
    """
    windows_df = materialize(_build_benchmark_windows(benchmark_df, rule.window_words))
    phrases_df = materialize(windows_df.select("phrase_id", "words").distinct())

    def search() -> DataFrame:
        path = f"{scratch_folder(docs_df.sparkSession, 'index')}/postings"
        return PositionalIndex.build(docs_df, path, for_phrases=phrases_df).search(
            phrases_df, rule.slop
        )

    matches_df = materialize_result(docs_df.sparkSession, search)
    # Materialize so that the final join can broadcast it or split partitions skewed by duplicates.
    hits_df = materialize(
        _collect_matched_items(matches_df, windows_df).join(
            _count_matched_words(matches_df), "doc_key", "left"
        )
    )
    word_counts_df = docs_df.select(
        "doc_id",
        document_key().alias("doc_key"),
        F.size(tokenise_for_index(F.col("text"))).cast("bigint").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= rule.min_hit_percent * F.col("n_words")
    )
    return word_counts_df.join(hits_df, "doc_key", "left").select(
        *word_counts_df.columns,
        n_hit.alias("n_hit"),
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("item_ids", "near_item_ids")
        ),
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination` and return the rest unchanged."""
    key_col = unique_column_name(docs_df, "doc_key")
    contamination_df = measure_contamination(
        docs_df, benchmark_df, replace(rule, slop=0)
    )
    contaminated_keys_df = materialize(
        contamination_df.filter("contaminated")
        .select("doc_key")
        .distinct()
        .toDF(key_col)
    )
    return docs_df.join(
        broadcast_if_small(contaminated_keys_df),
        document_key() == F.col(key_col),
        "left_anti",
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Explode each item into sliding word windows. Identical windows share a `phrase_id`."""
    items_df = benchmark_df.select(
        "item_id", tokenise_for_index(ascii_lower(F.col("text"))).alias("words")
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items_df.filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id", F.slice("words", F.col("start"), window_words).alias("words")
        )
        .withColumn("phrase_id", F.xxhash64("words"))
    )


def _count_matched_words(matches_df: DataFrame) -> DataFrame:
    covered_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    positions_df = matches_df.filter("exact").select(
        "doc_key", F.explode(covered_positions).alias("position")
    )
    return positions_df.groupBy("doc_key").agg(
        F.count_distinct("position").alias("n_hit")
    )


def _collect_matched_items(matches_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    phrase_items_df = broadcast_if_small(windows_df.select("phrase_id", "item_id"))
    exact_ids = F.collect_set(F.when(F.col("exact"), F.col("item_id")))
    near_ids = F.array_except(F.collect_set("item_id"), exact_ids)
    return (
        matches_df.join(phrase_items_df, "phrase_id")
        .groupBy("doc_key")
        .agg(
            F.sort_array(exact_ids).alias("item_ids"),
            F.sort_array(near_ids).alias("near_item_ids"),
        )
    )
