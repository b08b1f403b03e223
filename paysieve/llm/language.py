"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.char_ngrams import (
    CharNgrams,
    SparseCounts,
    decode_texts,
    compute_partial_counts,
)
from paysieve.llm.expressions import array_literal, text_bytes

UNDETERMINED = "und"
DEFAULT_NGRAMS = CharNgrams(orders=(1, 2, 3, 4), bits=17)

# With the default n-grams, this caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

# Interpolation weight for smoothing each language towards the average of all languages. Additive
# smoothing would make every unseen n-gram favour the language with the least training text.
_BACKGROUND_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """`log_likelihoods` has a row for each of the sorted `languages` and a column per feature."""

    ngrams: CharNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs_df: DataFrame, ngrams: CharNgrams = DEFAULT_NGRAMS
) -> LanguageModel:
    """Train a naive Bayes model on the n-gram counts of each full `text`, labelled by `lang`.

    Rows with a null text or a null or undetermined language are ignored, and duplicate rows are
    counted each time. With no usable rows, the model is empty. Raises `ValueError` if there are
    more than `MAX_LANGUAGES` languages.
    """
    labelled_df = docs_df.filter(
        F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED)
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not doc_counts:
        return LanguageModel(
            ngrams, (), np.zeros(0), np.zeros((0, ngrams.width), np.float32)
        )

    label_id = (
        F.array_position(
            array_literal(list(doc_counts), "array<string>"), F.col("lang")
        )
        - 1
    )
    feature_counts_df = (
        compute_partial_counts(labelled_df, label_id, ngrams)
        .groupBy("label", "feature")
        .sum("count")
    )
    label_ids, feature_ids, totals = (
        column.to_numpy() for column in feature_counts_df.toArrow().columns
    )
    counts = np.zeros((len(doc_counts), ngrams.width))
    counts[label_ids, feature_ids] = totals
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    background = (frequencies.mean(axis=0) + 1 / ngrams.width) / 2
    likelihoods = (
        1 - _BACKGROUND_WEIGHT
    ) * frequencies + _BACKGROUND_WEIGHT * background
    priors = np.array(list(doc_counts.values())) / sum(doc_counts.values())
    return LanguageModel(
        ngrams, tuple(doc_counts), np.log(priors), np.log(likelihoods, dtype="float32")
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, based only on each row's full `text`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    is empty. Ties resolve to the first language in sort order. All rows and columns are preserved,
    except that existing `lang_pred` and `score` columns are overwritten. No shuffle is required.
    """
    prediction = _predict_language(docs_df.sparkSession, model)
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_confidence(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiar: float = 0.2,
) -> DataFrame:
    """Keep the rows, unchanged, whose language is identified with a score of at least `min_score`.

    The score is relative to the model's languages, so it can be high for text in an unseen one. To
    guard against this, at least a fraction `min_familiar` of the text's n-grams must be more likely
    under the predicted language than under a uniform distribution. With an empty model, only texts
    without letters are dropped.
    """
    if not model.languages:
        return docs_df.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs_df.sparkSession, model)
    is_identified = prediction["lang_pred"] != UNDETERMINED
    has_min_coverage = prediction["familiar"] >= min_familiar
    return docs_df.filter(
        is_identified & has_min_coverage & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    log_likelihoods_bc = spark.sparkContext.broadcast(model.log_likelihoods)
    ngrams = model.ngrams
    languages = np.array(model.languages)
    log_priors = model.log_priors

    @F.arrow_udf("lang_pred string, score double, familiar double")
    def predict(texts: pa.Array) -> pa.Array:
        matrices = ngrams.matrices(decode_texts(texts))
        text_log_likelihoods, coverage = np.hstack(
            [
                _compute_language_scores(matrix, log_likelihoods_bc.value)
                for matrix in matrices
            ]
        )
        # All n-gram orders cover the same characters, so average them to avoid double counting.
        log_joint = log_priors + text_log_likelihoods / len(ngrams.orders)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in decode_texts(texts)]
        )
        best_indices = log_joint.argmax(axis=1)
        predicted_languages = np.where(
            has_letter, languages[best_indices], UNDETERMINED
        )
        columns = [
            predicted_languages,
            posterior * has_letter,
            coverage[np.arange(len(best_indices)), best_indices],
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "familiar"])

    return predict(text_bytes())


def _compute_language_scores(
    matrix: SparseCounts, log_likelihoods: np.ndarray
) -> np.ndarray:
    """Return two text-by-language matrices: log-likelihood and n-gram coverage.

    Coverage is the fraction of a text's n-grams that are more likely under the language than under
    a uniform distribution.
    """
    uniform_log_prob = -np.log(log_likelihoods.shape[1])
    ngram_totals = matrix.row_sums(matrix.counts).clip(min=1)

    def score_language(language_log_probs: np.ndarray) -> np.ndarray:
        ngram_log_probs = language_log_probs[matrix.features]
        coverage = (
            matrix.row_sums((ngram_log_probs > uniform_log_prob) * matrix.counts)
            / ngram_totals
        )
        return np.stack([matrix.row_sums(ngram_log_probs * matrix.counts), coverage])

    return np.dstack(list(map(score_language, log_likelihoods)))
