"""Mix sources by target weight into shards of fixed-length word blocks.

1. Concatenate each source's documents in pseudorandom order and split them into blocks.
2. Sample each shard's block count per source from a multinomial distribution.
3. Number each source's slots across all shards. Map slots to blocks with a new pseudorandom
   permutation for each pass over the source, so no block repeats until all have been used.
4. Join slots to blocks on the block index.

Planning uses only word counts; text is not shuffled until the blocks are assembled. All sampling
is hash-based, so the mix is deterministic across reruns, task retries and partitionings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import sum_or_zero, with_column_evaluated_once
from paysieve.llm.crowds import COPIES_PER_TASK, find_hot_keys, deduplicate_hot_keys
from paysieve.llm.expressions import regex_matches
from paysieve.session import task_count
from paysieve.sources.scratch import broadcast_if_small, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Prefix sums are computed in 2 ** 12 buckets so that no single task processes an entire source.
_BUCKET_BITS = 12
# Bins for the range join of draws to sources. A draw is only compared with sources in its bin.
_SAMPLING_BINS = 1_024
_PERMUTATION_ROUNDS = 48


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    Attributes:
        volume: Output word count, as a multiple of the input word count.
        max_passes: Maximum number of times a source, and therefore a document, is used. Any excess
            is redistributed among the other sources by weight.
        block_words: Words per block. At most two blocks per source are shorter: its trailing
            block, and the last one sampled, which is truncated to meet the target.
        shard_blocks: Number of block draws per shard.
        seed: Random seed. Changing it gives a different mix with the same targets.
    """

    volume: float = 1.5
    max_passes: int = 2
    block_words: int = 1_024
    shard_blocks: int = 512
    seed: int = 0


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. Unlisted sources are excluded from the mix."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


@dataclass(frozen=True)
class MixPlan:
    """The sampling and packing plan for a mix.

    Attributes:
        texts: The `text` of each `doc_key`.
        sources: Each source's `source_size` and `target` in words.
        layout: Each document's `size` and word offset (`before`) within its source. Duplicate rows
            are numbered by `copy`, and each `batch` of copies is processed by one task.
        pieces: The word spans that fill each slot: `length` words starting at offset `first` in a
            `copy` of the document `doc_key`.
    """

    texts: DataFrame
    sources: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per row."""
        row_keys = ["doc_key", "copy"]
        words_used = self.pieces.groupBy(*row_keys).agg(F.sum("length").alias("taken"))
        targets = broadcast_if_small(
            self.sources.select("source_key", "source_size", "target")
        )
        usage_df = (
            self.layout.join(targets, "source_key")
            .join(words_used, row_keys, "left")
            .fillna(0, "taken")
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Assemble the blocks: `shard`, `position`, `source`, `doc_ids`, `n_words` and `text`.

        Words are joined by single spaces. Each shard is in a single partition, sorted by position.
        """
        batch_keys = ["doc_key", "batch"]
        spans_by_batch = self.pieces.groupBy(batch_keys).agg(
            F.collect_list(F.struct("*")).alias("pieces")
        )
        # Repartition before deduplicating to avoid a map-side sort of the texts.
        texts = (
            self._texts_by_batch().repartition(*batch_keys).dropDuplicates(batch_keys)
        )
        tokenised = with_column_evaluated_once(
            texts.join(spans_by_batch, batch_keys), "words", _tokenise()
        )
        span_text = F.array_join(
            F.slice("words", F.col("first") + 1, F.col("length")), " "
        )
        span = F.struct("before", "doc_id", span_text.alias("text"))
        sorted_spans = F.sort_array(F.collect_list("part"))
        return (
            tokenised.select("doc_id", "source", "words", F.inline("pieces"))
            .select("shard", "position", "source", "length", span.alias("part"))
            .repartition("shard")
            .groupBy("shard", "position", "source")
            .agg(
                sorted_spans["doc_id"].alias("doc_ids"),
                F.sum("length").alias("n_words"),
                F.array_join(sorted_spans["text"], " ").alias("text"),
            )
            .sortWithinPartitions("shard", "position")
        )

    def _texts_by_batch(self) -> DataFrame:
        """Return the text for each `batch` of copies, with at most `COPIES_PER_TASK` rows each."""
        hot_keys = find_hot_keys(self.layout)
        texts = deduplicate_hot_keys(self.texts, hot_keys).join(
            broadcast_if_small(hot_keys), "doc_key", "left"
        )
        return (
            texts.fillna(1, "copies")
            .withColumn("batch", _explode_copy_batches())
            .drop("copies")
        )


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of documents in which each `source` meets its target word count exactly.

    `weight` is evaluated over one row per source, with `source` and `source_size`. Sources with a
    null or non-positive weight are excluded. If all sources reach `max_passes`, the mix is
    smaller than requested.

    Words are split on ASCII whitespace; null and empty texts have none and are never sampled.
    A null source is treated as its own source. Every row counts as a document, including duplicates
    and rows with a null id, and long documents span multiple blocks. Empty input gives an empty
    mix. Other columns are ignored.
    """
    source_key = F.xxhash64(F.lit(settings.seed), "source")
    texts = docs.select(
        "doc_id",
        "source",
        "text",
        F.xxhash64(source_key, "doc_id", "text").alias("doc_key"),
    )
    word_count = F.size(_tokenise()).cast("bigint")
    layout = _build_layout(
        texts.withColumns({"source_key": source_key, "size": word_count}).drop("text")
    )
    sources = materialize(
        _with_quotas(
            _compute_source_targets(layout, weight, settings), settings.block_words
        )
    )
    slots = _assign_slots(
        _sample_shard_counts(sources, settings), sources, settings.block_words
    )
    return MixPlan(
        texts,
        sources,
        layout,
        _join_slots_to_documents(slots, layout, settings.block_words),
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `count - 1`, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, "An enciphering scheme based on a
    card shuffle", 2012), which works for any count and needs no lookup table or sort.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), count) - position, count)
        should_swap = F.xxhash64(key, round_num, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _tokenise() -> Column:
    return regex_matches(F.col("text"), _WORD_PATTERN)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _explode_copy_batches() -> Column:
    return F.explode(
        F.sequence(F.lit(0), _integer_divide(F.col("copies") - 1, COPIES_PER_TASK))
    )


def _build_layout(doc_sizes: DataFrame) -> DataFrame:
    """Materialize each row's offset in its source, collapsing and then re-expanding duplicates."""
    distinct_docs = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("copies"))
    )
    runs = distinct_docs.withColumn("run_size", F.col("size") * F.col("copies"))
    first_copy = F.col("batch") * COPIES_PER_TASK
    last_copy = F.least(first_copy + COPIES_PER_TASK, "copies") - 1
    return materialize(
        _with_exclusive_prefix_sum(
            runs, "run_size", "doc_key", F.shiftright("doc_key", 64 - _BUCKET_BITS)
        )
        .withColumn("batch", _explode_copy_batches())
        .repartition(task_count(doc_sizes.sparkSession), "doc_key", "batch")
        .withColumn("copy", F.explode(F.sequence(first_copy, last_copy)))
        .withColumn("before", F.col("before") + F.col("copy") * F.col("size"))
        .select(*doc_sizes.columns, "batch", "copy", "before")
    )


def _with_exclusive_prefix_sum(
    df: DataFrame, value_col: str, order_col: str, bucket: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each source.

    `bucket` must be non-decreasing in `order_col`.
    """

    def sum_preceding(keys: list[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    keys = ["source_key", "lane"]
    bucketed = df.withColumn("lane", bucket)
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding(["source_key"], "lane").alias("base")
    )
    prefix_sum = F.col("base") + sum_preceding(keys, order_col)
    return bucketed.join(bucket_offsets, keys).select(
        *df.columns, prefix_sum.alias("before")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling.

    Sources are ordered by when they reach capacity. Each gives a candidate rate of words per unit
    weight for the rest, assuming all earlier sources are saturated. The true rate is the maximum.
    """
    source_sizes = doc_sizes.groupBy("source", "source_key").agg(
        F.sum("size").alias("source_size")
    )
    capacity = settings.max_passes * F.col("source_size")
    saturation_window = Window.orderBy(
        F.try_divide(capacity, F.col("weight")).asc_nulls_last(), "source_key"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        return (
            F.sum(value).over(
                saturation_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - value
        )

    remaining_words = settings.volume * F.sum("source_size").over(
        full_window
    ) - sum_preceding(capacity)
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding(
        F.col("weight")
    )
    uncapped_target = F.col("weight") * F.coalesce(
        F.max("rate").over(full_window), F.lit(0)
    )
    return (
        source_sizes.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "rate",
            F.when(
                F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
            ),
        )
        .select(
            *source_sizes.columns,
            "weight",
            F.least(uncapped_target, capacity).alias("target"),
        )
    )


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add `wanted` (rounded word target), `blocks` (per pass) and `quota` (slots to fill)."""

    def count_blocks(num_words: Column) -> Column:
        return _integer_divide(num_words + block_words - 1, block_words)

    target_words = F.round("target").cast("bigint")
    size = F.greatest("source_size", F.lit(1))
    quota = _integer_divide(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    return targets.withColumns(
        {"wanted": target_words, "blocks": count_blocks(size), "quota": quota}
    )


def _sample_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample multinomial counts by `shard` and source, with probabilities proportional to quota.

    A source that has a quota but is never drawn still gets a count of one in a single shard.
    """
    total_quota = sources.agg(sum_or_zero("quota")).first()[0]
    bin_size = total_quota // _SAMPLING_BINS + 1
    quotas = sources.filter(F.col("quota") > 0).select("source_key", "quota")
    cumulative_quota = F.sum("quota").over(Window.orderBy("source_key"))
    bins = F.sequence(
        _integer_divide(F.col("low"), bin_size),
        _integer_divide(F.col("high"), bin_size),
    )
    ranges = quotas.withColumns(
        {"low": cumulative_quota - F.col("quota"), "high": cumulative_quota - 1}
    )
    ranges = materialize(ranges.withColumn("cell", F.explode(bins)))

    def draw_uniform(key_col: str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(settings.seed), key_col), F.lit(max(total_quota, 1))
        )

    draw = F.col("ticket")
    in_bin = _integer_divide(draw, bin_size) == F.col("cell")
    counts = materialize(
        sources.sparkSession.range(total_quota)
        .withColumn("ticket", draw_uniform("id"))
        .join(
            broadcast_if_small(ranges),
            in_bin & draw.between(F.col("low"), F.col("high")),
        )
        .groupBy(
            "source_key",
            _integer_divide(F.col("id"), settings.shard_blocks).alias("shard"),
        )
        .count()
    )
    unsampled = quotas.join(
        counts.select("source_key").distinct(), "source_key", "left_anti"
    )
    fallback_shard = _integer_divide(draw_uniform("source_key"), settings.shard_blocks)
    return materialize(
        counts.union(unsampled.select("source_key", fallback_shard, F.lit(1)))
    )


def _assign_slots(counts: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a source, a `block` and a word limit (`room`) to each `position` of each `shard`.

    Sampling variance leaves a source slightly above or below its quota. Its counts are rescaled to
    match the quota, which spreads the difference across all shards.
    """
    draw_totals = counts.groupBy("source_key").agg(F.sum("count").alias("drawn"))
    source_plans = broadcast_if_small(
        materialize(sources.drop("source").join(draw_totals, "source_key"))
    )
    shard_offsets = _with_exclusive_prefix_sum(
        counts, "count", "shard", F.shiftright("shard", _BUCKET_BITS)
    )

    def scale_to_quota(draws: Column) -> Column:
        return F.round(draws / F.col("drawn") * F.col("quota")).cast("bigint")

    start_slot = scale_to_quota(F.col("before"))
    end_slot = scale_to_quota(F.col("before") + F.col("count"))
    pass_index = _integer_divide(F.col("slot"), F.col("blocks"))
    slot_in_pass = F.col("slot") % F.col("blocks")
    # Only full blocks are permuted; a source's trailing partial block comes last in each pass.
    num_full_blocks = _integer_divide(F.col("source_size"), block_words)
    permuted_block = permute_index(slot_in_pass, num_full_blocks, F.col("pass_key"))
    remaining_words = (
        F.col("wanted") - pass_index * F.col("source_size") - slot_in_pass * block_words
    )
    interleave_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source_key", "slot")
    )
    return (
        shard_offsets.join(source_plans, "source_key")
        .filter(start_slot < end_slot)
        # Each row explodes into many slots, so input size must not determine the partition count.
        .repartition(task_count(counts.sparkSession), "shard")
        .withColumn("slot", F.explode(F.sequence(start_slot, end_slot - 1)))
        .withColumn("pass_key", F.xxhash64("source_key", pass_index))
        .select(
            "shard",
            (F.row_number().over(interleave_window) - 1).alias("position"),
            "source_key",
            F.when(slot_in_pass < num_full_blocks, permuted_block)
            .otherwise(slot_in_pass)
            .alias("block"),
            F.least(remaining_words, F.lit(block_words)).alias("room"),
        )
    )


def _join_slots_to_documents(
    slots: DataFrame, layout: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot to the documents that overlap its block."""
    doc_start = F.col("before")
    doc_end = F.col("before") + F.col("size")
    spanned_blocks = F.sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    doc_blocks = layout.filter(F.col("size") > 0).withColumn(
        "block", F.explode(spanned_blocks)
    )
    span_start = F.greatest(doc_start, F.col("block") * block_words)
    span_end = F.least(doc_end, F.col("block") * block_words + F.col("room"))
    offset = (span_start - doc_start).cast("int")
    length = (span_end - span_start).cast("int")
    return (
        doc_blocks.join(slots, ["source_key", "block"])
        .filter(span_start < span_end)
        .withColumns({"first": offset, "length": length})
        .select(
            "shard", "position", "doc_key", "batch", "copy", "before", "first", "length"
        )
    )
