"""Text quality filters based on word statistics and compression ratio bands.

The Zstandard compression ratio of prose depends mostly on its length. A much lower ratio indicates
repetitive text, and a much higher one indicates noise or encoded data. The two can cancel out over
a whole text, so its fixed-size chunks are checked too.

Bands that fit all prose are too wide to detect padding between words. `reject_padded` derives a
tighter lower threshold for each length from the corpus itself.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from paysieve.llm.expressions import array_literal, text_bytes, unique_column_name
from paysieve.sources.scratch import materialize

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_MIN_BAND_TEXTS = 50
# Text lengths are binned on a log scale with this many bins per doubling, giving at most 250 bins.
_LENGTH_BINS_PER_OCTAVE = 8
_NUM_LENGTH_BINS = 250
# A bin's threshold is the median of its own and those of this many bins on either side.
_NEIGHBOURHOOD_RADIUS = 2
_NEIGHBOURHOOD_SIZE = 2 * _NEIGHBOURHOOD_RADIUS + 1
# Corpus ratios may decrease faster than the bands do, by this fraction per doubling of length.
_DRIFT_PER_OCTAVE = 0.02

_ASSESSMENT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "n_bytes": pa.int64(),
        "char_width": pa.int64(),
        "ratio": pa.float64(),
        "n_chunks": pa.int64(),
        "n_repetitive_chunks": pa.int64(),
        "n_incompressible_chunks": pa.int64(),
    }
)


class CompressionBand(NamedTuple):
    """The allowed range of compressed-to-uncompressed size ratios for a text of `size` bytes."""

    size: int
    low: float
    high: float


# Wide bands for prose in alphabetic scripts. Frame header overhead puts short texts above 1.
PROSE_BANDS = (
    CompressionBand(16, 0.60, 2.00),
    CompressionBand(64, 0.50, 1.40),
    CompressionBand(128, 0.42, 1.15),
    CompressionBand(256, 0.35, 0.92),
    CompressionBand(512, 0.30, 0.78),
    CompressionBand(1_024, 0.26, 0.72),
    CompressionBand(4_096, 0.20, 0.66),
    CompressionBand(16_384, 0.16, 0.62),
    CompressionBand(65_536, 0.13, 0.58),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        repeat_window: Length of the word n-grams. Words in a recurring n-gram count as repeated.
        max_repeat_percent: Maximum percentage of repeated words to pass the base rules.
        bands: Ratio bounds in ascending order of size. They are interpolated on a log scale between
            sizes, and the nearest band applies outside their range.
        chunk_bytes: Chunk size. The last chunk is aligned to the end of the text and may overlap.
        max_odd_chunk_share: Maximum fraction of a text's chunks that may fall outside their band.
        level: The Zstandard compression level that the bands are calibrated for.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3
    level: int = 3


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a `kept` flag over each full `text`, without a shuffle.

    Words are split on ASCII whitespace. Adds these columns, overwriting any of the same name:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`;
    - `base_failed`, set when there are too few words or too many repeated words;
    - `n_bytes` and `char_width` (mean bytes per word character, rounded);
    - `ratio`, `n_chunks`, `n_repetitive_chunks` and `n_incompressible_chunks`;
    - `kept` and the rejection `reason`: `too_short`, `repeated_words`, `repetitive`,
      `incompressible` or `odd_chunks`, whichever applies first.

    A value equal to a threshold passes. Null text is treated as empty: it is too short and has a
    null ratio. A text shorter than one chunk has no chunks. Rows are assessed independently,
    including duplicates.
    """

    @F.arrow_udf(from_arrow_type(_ASSESSMENT_TYPE))
    def assess_batch(texts: pa.Array) -> pa.Array:
        assessor = _QualityAssessor(rules)
        return pa.array(
            [assessor.assess(text.as_py()) for text in texts], _ASSESSMENT_TYPE
        )

    assessment = assess_batch(text_bytes())
    return docs.withColumns(
        {field.name: assessment[field.name] for field in _ASSESSMENT_TYPE}
    )


def reject_padded(
    assessed: DataFrame, iqr_multiplier: float = 2.0, margin: float = 0.05
) -> DataFrame:
    """Reject texts as `padded` if their ratio is a low outlier for their length and script.

    `assessed` is the output of `assess_quality`; materialize it first, since it is read twice. The
    threshold, added as `least_ratio`, is `iqr_multiplier` interquartile ranges below the first
    quartile of the kept texts with the same length bin and `char_width`, and at least a fraction
    `margin` below their median. Smoothing over neighbouring bins guards against a bin dominated by
    duplicates. Names and numbers make good text less compressible, so the upper bounds stay wide.

    Every length gets a threshold, since sparse bins are pooled with the nearest ones. It is null
    only for empty text or a `char_width` with no kept texts. A ratio equal to the threshold passes.
    All rows and other columns are preserved, and already rejected rows keep their reason.
    """

    def compute_lower_fence(ratio: Column, frequency: Column) -> Column:
        quartiles = F.percentile(ratio, [0.25, 0.5, 0.75], frequency)
        q1, median, q3 = (quartiles[i] for i in range(3))
        return F.least(q1 - iqr_multiplier * (q3 - q1), median * (1 - margin))

    length_bin = F.round(_LENGTH_BINS_PER_OCTAVE * F.log2("n_bytes")).cast("int")
    # Rounded ratios have low cardinality, so partial aggregation keeps the shuffle small.
    histogram = materialize(
        assessed.where("kept")
        .groupBy(
            "char_width", length_bin.alias("class"), F.round("ratio", 3).alias("ratio")
        )
        .count()
    )
    threshold_col = unique_column_name(assessed, "limit")
    thresholds = _compute_ratio_thresholds(histogram, compute_lower_fence).select(
        F.struct("*").alias(threshold_col)
    )
    threshold = F.col(threshold_col)
    join_condition = (threshold["char_width"] == F.col("char_width")) & (
        threshold["target"] == length_bin
    )
    reason = F.coalesce("reason", F.when(F.col("ratio") < threshold["least"], "padded"))
    result_columns = {
        "kept": reason.isNull(),
        "reason": reason,
        "least_ratio": threshold["least"],
    }
    return (
        assessed.join(F.broadcast(thresholds), join_condition, "left")
        .withColumns(result_columns)
        .drop(threshold_col)
    )


def fit_bands(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    margin: float = 0.02,
) -> QualityRules:
    """Return `rules` with compression bands fitted to known-good documents.

    Each doubling of size gets a band that covers 99% of its texts, widened by `margin`. The
    original bands are retained below and above the sizes that have enough samples.
    """
    size = F.octet_length("text")
    ratio_bounds = F.percentile_approx("ratio", [0.005, 0.995])
    octave_stats = (
        assess_quality(reference_docs.select("text"), rules)
        .where(~F.col("base_failed") & (size > 0))
        .groupBy(F.round(F.log2(size)).alias("octave"))
        .agg(F.count("*").alias("texts"), ratio_bounds.alias("ratios"))
        .where(F.col("texts") >= _MIN_BAND_TEXTS)
        .collect()
    )
    fitted_bands = [
        CompressionBand(int(2**octave), low * (1 - margin), high * (1 + margin))
        for octave, _, (low, high) in sorted(octave_stats)
    ]
    if not fitted_bands:
        return rules
    min_size = fitted_bands[0].size
    max_size = fitted_bands[-1].size
    bands_below = [band for band in rules.bands if band.size < min_size]
    bands_above = [band for band in rules.bands if band.size > max_size]
    bands_above = bands_above or [rules.bands[-1]._replace(size=2 * max_size)]
    return replace(rules, bands=[*bands_below, *fitted_bands, *bands_above])


def _compute_ratio_thresholds(
    histogram: DataFrame, threshold_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute the minimum ratio (`least`) for each `char_width` and `target` length bin.

    Uses the median threshold of the neighbouring bins or, where those are sparse, pools the nearest
    bins until there are enough texts. Each bin's weight is capped at the per-bin sample size that
    the median requires, so a bin of duplicates can neither fill the pool nor dominate its quartiles.
    """
    source_keys = ["char_width", "class"]
    target_keys = ["char_width", "target"]
    ratio, count = F.col("ratio"), F.col("count")
    bin_pairs = (
        histogram.groupBy(source_keys)
        .agg(F.sum(count).alias("texts"), threshold_fn(ratio, count).alias("least"))
        .withColumn(
            "target", F.explode(F.sequence(F.lit(0), F.lit(_NUM_LENGTH_BINS - 1)))
        )
        .withColumn("distance", F.abs(F.col("class") - F.col("target")))
    )
    is_neighbour = F.col("distance") <= _NEIGHBOURHOOD_RADIUS
    has_enough_samples = (F.count("*") == _NEIGHBOURHOOD_SIZE) & (
        _NEIGHBOURHOOD_SIZE * F.median("texts") >= _MIN_BAND_TEXTS
    )
    median_threshold = F.when(has_enough_samples, F.median("least"))
    smoothed = (
        bin_pairs.where(is_neighbour)
        .groupBy(target_keys)
        .agg(median_threshold.alias("voted"))
    )

    weight = F.least("texts", F.lit(_MIN_BAND_TEXTS // _NEIGHBOURHOOD_SIZE))
    distance_window = Window.partitionBy(target_keys).orderBy("distance")
    preceding_weight = F.sum(weight).over(
        distance_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    # Percentile frequencies must be integers, so scale the weighted counts by 1,000.
    frequency = F.ceil(1_000 * count * weight / F.col("texts"))
    pooled = (
        bin_pairs.withColumn("nearer", F.coalesce(preceding_weight, F.lit(0)))
        .where(is_neighbour | (F.col("nearer") < _MIN_BAND_TEXTS))
        .join(F.broadcast(histogram), source_keys)
        .groupBy(target_keys)
        .agg(
            threshold_fn(ratio * _length_adjustment_factor(), frequency).alias("pooled")
        )
    )
    threshold = F.coalesce("voted", "pooled").alias("least")
    return pooled.join(smoothed, target_keys, "left").select(*target_keys, threshold)


def _length_adjustment_factor() -> Column:
    """Return the factor that rescales a ratio from length bin `class` to bin `target`.

    It follows the upper bounds of the prose bands and is deliberately biased low.
    """
    sizes, _, highs = np.array(PROSE_BANDS).T
    octaves = np.arange(_NUM_LENGTH_BINS) / _LENGTH_BINS_PER_OCTAVE
    trend = array_literal(
        np.interp(octaves, np.log2(sizes), highs).tolist(), "array<double>"
    )
    drift_factor = F.pow(
        1 - _DRIFT_PER_OCTAVE, F.col("distance") / _LENGTH_BINS_PER_OCTAVE
    )
    return trend[F.col("target")] / trend[F.col("class")] * drift_factor


class _QualityAssessor:
    """Applies the quality rules to a batch of texts, reusing a single compressor."""

    def __init__(self, rules: QualityRules) -> None:
        self._rules = rules
        self._compressor = zstandard.ZstdCompressor(level=rules.level)
        sizes, self._lows, self._highs = np.array(rules.bands).T
        self._log_sizes = np.log(sizes)
        self._chunk_band = self._band(rules.chunk_bytes)

    def assess(self, text: bytes) -> dict:
        rules = self._rules
        stats = _compute_word_stats(text, rules.repeat_window) | self._chunk_counts(
            text
        )
        ratio = self._ratio(text) if text else None
        band = self._band(len(text) or 1)
        scaled_repeat_limit = rules.max_repeat_percent * stats["n_words"]
        n_outlier_chunks = (
            stats["n_repetitive_chunks"] + stats["n_incompressible_chunks"]
        )
        violations = {
            "too_short": stats["n_words"] < rules.min_words,
            "repeated_words": 100 * stats["n_repeat_words"] > scaled_repeat_limit,
            "repetitive": ratio is not None and ratio < band.low,
            "incompressible": ratio is not None and ratio > band.high,
            "odd_chunks": n_outlier_chunks
            > rules.max_odd_chunk_share * stats["n_chunks"],
        }
        reason = next(
            (rule_name for rule_name, violated in violations.items() if violated), None
        )
        return stats | {
            "base_failed": violations["too_short"] or violations["repeated_words"],
            "kept": reason is None,
            "reason": reason,
            "n_bytes": len(text),
            "ratio": ratio,
        }

    def _chunk_counts(self, text: bytes) -> dict[str, int]:
        size, low, high = self._chunk_band
        last_start = len(text) - size
        starts = [*range(0, last_start, size), last_start] if last_start >= 0 else []
        ratios = [self._ratio(text[start : start + size]) for start in starts]
        return {
            "n_chunks": len(ratios),
            "n_repetitive_chunks": sum(ratio < low for ratio in ratios),
            "n_incompressible_chunks": sum(ratio > high for ratio in ratios),
        }

    def _ratio(self, text: bytes) -> float:
        return len(self._compressor.compress(text)) / len(text)

    def _band(self, size: int) -> CompressionBand:
        low = np.interp(np.log(size), self._log_sizes, self._lows)
        high = np.interp(np.log(size), self._log_sizes, self._highs)
        return CompressionBand(size, float(low), float(high))


def _compute_word_stats(text: bytes, repeat_window: int) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_bytes = text.translate(None, _SPACES)
    word_chars = len(word_bytes.decode(errors="replace"))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "char_width": round(len(word_bytes) / max(word_chars, 1)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words, repeat_window),
    }


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by a recurring n-gram. N-grams are compared by 64-bit hash."""
    ngrams = zip(*(islice(words, offset, None) for offset in range(ngram_size)))
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not duplicate_hashes.size:
        return 0
    return int(
        np.count_nonzero(
            np.convolve(np.isin(hashes, duplicate_hashes), np.ones(ngram_size))
        )
    )
