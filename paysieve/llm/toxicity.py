"""Toxicity scoring with a linear classifier over character n-grams, scaled by naive Bayes ratios.

N-gram counts are clipped and multiplied by the log ratio of their document frequencies in toxic and
clean texts. A logistic regression over these values then only has to correct naive Bayes for
correlated n-grams (Wang and Manning, "Baselines and bigrams", 2012).

A long enough text contains every weakly toxic feature by chance, so long texts are split into
passages and scored by the mean of the passage odds. The mean does not grow with the length of a
clean text, but one clearly toxic passage still outweighs many clean ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from paysieve.functions.columns import sum_or_zero
from paysieve.llm.char_ngrams import (
    CharNgrams,
    SparseCounts,
    decode_texts,
    compute_partial_counts,
)
from paysieve.llm.expressions import text_bytes
from paysieve.llm.sampling import sample_by_hash
from paysieve.sources.scratch import materialize

# Pseudocount added to each n-gram, split between the classes in proportion to their sizes.
_SMOOTHING = 2.0
# Scales the number of tasks with the training sample rather than the source corpus.
_EXAMPLES_PER_TASK = 3_500
# Overlap in characters, so a word that spans a boundary appears intact in one of the passages.
_PASSAGE_OVERLAP = 32


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_per_class: Maximum number of labelled ids per class, sampled by hash. Both classes are
            weighted equally during fitting.
        max_repeats: Cap on the count of an n-gram within an example or passage.
        min_evidence: G statistic an n-gram must exceed, under the null hypothesis that it is
            equally common in both classes. A value of 11 corresponds to a p-value of about 0.001.
        min_log_ratio: Absolute log-count ratio an n-gram must also exceed, since weak features
            accumulate in long texts.
        max_features: Maximum number of n-grams to select, by descending G statistic.
        penalty: L2 regularization strength, relative to the loss summed over all examples.
    """

    ngrams: CharNgrams = CharNgrams(orders=(3, 5, 8), bits=22)
    max_per_class: int = 10_000
    max_repeats: int = 3
    min_evidence: float = 11.0
    min_log_ratio: float = 1.5
    max_features: int = 1 << 16
    penalty: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a passage's log-odds are `bias` plus the weighted sum of its feature counts.

    Each count is clipped to `max_repeats`.
    """

    ngrams: CharNgrams
    max_repeats: int
    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train a model on the full text of documents whose `doc_id` has a `toxic` label of 0 or 1.

    An id with both labels is treated as toxic. Null ids, texts and labels are ignored, and
    documents are not deduplicated. If either class is empty or no n-gram is selected, the model
    always predicts the smoothed fraction of toxic examples, which is 0.5 with no examples at all.
    """
    examples = _sample_examples(docs, labels, settings.max_per_class)
    num_clean, num_toxic = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    num_examples = num_clean + num_toxic
    num_partitions = num_examples // _EXAMPLES_PER_TASK + 1
    features = np.zeros(0, np.intp)
    log_ratios = np.zeros(0)
    if num_clean and num_toxic:
        features, log_ratios = _select_discriminative_features(
            examples.coalesce(num_partitions), settings
        )
    if not features.size:
        prior = np.log((num_toxic + 1) / (num_clean + 1))
        return ToxicityModel(
            settings.ngrams, settings.max_repeats, features, log_ratios, prior
        )

    class_weight = F.when(
        F.col("label") == 1, num_examples / (2 * num_toxic)
    ).otherwise(num_examples / (2 * num_clean))
    vectors = materialize(
        _build_scaled_vectors(examples, settings, features, log_ratios)
    )
    lr = LogisticRegression(
        regParam=settings.penalty / num_examples,
        standardization=False,
        weightCol="weight",
        tol=1e-4,
    )
    lr_model = lr.fit(
        vectors.withColumn("weight", class_weight).coalesce(num_partitions)
    )
    weights = lr_model.coefficients.toArray() * log_ratios
    return ToxicityModel(
        settings.ngrams, settings.max_repeats, features, weights, lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, passage_chars: int = 5_000
) -> DataFrame:
    """Add a `score` from 0 to 1 for each `text`, and a `predicted` label that is 1 if score >= 0.5.

    Texts longer than `passage_chars` are split into equal passages, all of which are scored. Null
    texts are treated as empty and scored by the bias alone. All rows and columns are preserved,
    except that existing `score` and `predicted` columns are overwritten. No shuffle is required.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    ngrams = model.ngrams
    max_repeats = model.max_repeats
    bias = model.bias

    @F.arrow_udf("double")
    def compute_log_odds(texts: pa.Array) -> pa.Array:
        weights = np.zeros(ngrams.width, np.float32)
        np.put(weights, *broadcast_weights.value)
        passages = (
            passage
            for text in decode_texts(texts)
            for passage in _split_passages(text, passage_chars)
        )
        passage_scores = [
            matrix.row_sums(
                weights[matrix.features] * matrix.counts.clip(max=max_repeats)
            )
            for matrix in ngrams.matrices(passages)
        ]
        passage_counts = np.array(
            [_count_passages(text, passage_chars) for text in decode_texts(texts)]
        )
        log_sums = np.logaddexp.reduceat(
            np.concatenate(passage_scores), passage_counts.cumsum() - passage_counts
        )
        return pa.array(bias + log_sums - np.log(passage_counts))

    score = 1 / (1 + F.exp(-compute_log_odds(text_bytes())))
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _count_passages(text: str, passage_chars: int) -> int:
    return max(ceil(len(text) / passage_chars), 1)


def _split_passages(text: str, passage_chars: int) -> Iterator[str]:
    num_passages = _count_passages(text, passage_chars)
    boundaries = (len(text) * i // num_passages for i in range(num_passages + 1))
    return (text[start : end + _PASSAGE_OVERLAP] for start, end in pairwise(boundaries))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    deduplicated_labels = materialize(
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    samples = (
        sample_by_hash(
            deduplicated_labels.where(F.col("label") == label),
            F.xxhash64("doc_id"),
            max_per_class,
        )
        for label in (0, 1)
    )
    # Small enough to broadcast: at most 2 * `max_per_class` rows.
    sampled_labels = F.broadcast(reduce(DataFrame.union, samples))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return materialize(texts.join(sampled_labels, "doc_id").select("label", "text"))


def _select_discriminative_features(
    examples: DataFrame, settings: ToxicityTrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of the most discriminative features and their log-count ratios."""
    classes = ("clean", "toxic")
    counts = materialize(
        compute_partial_counts(
            examples, F.col("label"), settings.ngrams, once_per_text=True
        )
        .groupBy("feature")
        .agg(
            *(
                sum_or_zero(F.when(F.col("label") == label, F.col("count")))
                for label in (0, 1)
            )
        )
        .toDF("feature", *classes)
    )
    totals = [total + 1 for total in counts.agg(*map(sum_or_zero, classes)).first()]
    # Normalize for class size by scaling each class's counts to the combined total.
    scaled_counts = {
        name: F.col(name) * (sum(totals) / total)
        for name, total in zip(classes, totals)
    }
    doc_frequency = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(scaled_counts[name] / doc_frequency))
        for name in classes
    )
    log_ratio = F.log(
        (scaled_counts["toxic"] + _SMOOTHING) / (scaled_counts["clean"] + _SMOOTHING)
    )
    top_features = (
        counts.where(
            (g_statistic > settings.min_evidence)
            & (F.abs(log_ratio) > settings.min_log_ratio)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(settings.max_features)
        .select("feature", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()


def _build_scaled_vectors(
    examples: DataFrame,
    settings: ToxicityTrainingSettings,
    features: np.ndarray,
    log_ratios: np.ndarray,
) -> DataFrame:
    """Return each example's `label` and a `features` vector of clipped counts times log ratios."""
    ngrams = settings.ngrams
    vector_type = to_arrow_type(VectorUDT())

    def to_sparse_vectors(
        matrix: SparseCounts, feature_to_column: np.ndarray
    ) -> Iterator[dict]:
        is_selected = feature_to_column[matrix.features] >= 0
        row_starts = np.searchsorted(
            matrix.rows[is_selected], np.arange(1, matrix.height)
        )
        column_indices = feature_to_column[matrix.features[is_selected]]
        scaled_counts = log_ratios[column_indices] * matrix.counts[is_selected].clip(
            max=settings.max_repeats
        )
        for indices, values in zip(
            np.split(column_indices, row_starts), np.split(scaled_counts, row_starts)
        ):
            yield {
                "type": 0,
                "size": len(log_ratios),
                "indices": indices,
                "values": values,
            }

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_to_column = np.full(ngrams.width, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        for batch in batches:
            matrices = ngrams.matrices(decode_texts(batch["text"]))
            vectors = [
                vector
                for matrix in matrices
                for vector in to_sparse_vectors(matrix, feature_to_column)
            ]
            yield pa.record_batch(
                [batch["label"], pa.array(vectors, vector_type)], schema.names
            )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.select("label", text_bytes().alias("text")).mapInArrow(
        vectorize_batches, schema
    )
