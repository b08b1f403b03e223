"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression over template unigrams and bigrams predicts each paragraph's
licence family, or `unknown`. Its probabilities are calibrated on held-out examples.
A prediction is confirmed if the paragraph also covers most of one of that family's templates.
The remaining features are then reclassified until no further family is detected.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from math import inf

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import with_column_evaluated_once
from paysieve.llm.expressions import array_literal, document_key, let, regex_matches
from paysieve.llm.licence_templates import LICENCE_TEMPLATES, HARD_NEGATIVES
from paysieve.llm.sampling import sample_by_hash
from paysieve.sources.scratch import materialize

UNKNOWN = "unknown"

# A blank line, or a line break after the end of a sentence. Other line breaks are soft wraps.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)"
_WORD_PATTERN = "[a-z0-9]+"
# N-grams made up entirely of these English stop words carry no signal about the licence.
_STOP_WORDS = (
    "a all and any are as be by can for in into is it may more no not of one or that the this to "
    "with you"
).split()

# Each template yields one training example per word dropout percentage, from 0 up to this value.
_MAX_DROPPED_PERCENT = 70
# Examples with template coverage below this threshold are treated as negatives.
_WEAK_MATCH_THRESHOLD = 0.2
_CALIBRATION_FOLDS = 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_LOGIT_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
_EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier whose size depends only on the templates.

    Attributes:
        classes: `unknown`, followed by the licence families.
        vocabulary: N-gram hashes. A feature is an index into this list.
        templates: The features of each template, grouped by class.
        weights: Coefficients, indexed by feature and then by class.
        intercepts: The logit of each class for a paragraph with no features.
    """

    classes: list[str]
    vocabulary: list[int]
    templates: list[list[list[int]]]
    weights: list[list[float]]
    intercepts: list[float]


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENCE_TEMPLATES,
    max_background_docs: int = 500,
) -> LicenceModel:
    """Train a classifier on augmented templates, with negative examples from the corpus.

    The `unknown` class is trained on `HARD_NEGATIVES`, augmented examples that no longer match
    their family, and paragraphs from a hash-based sample of up to `max_background_docs` documents,
    excluding paragraphs that resemble a template. `docs` may be empty.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *templates]
    templates_df = _create_templates_df(spark, [HARD_NEGATIVES, *templates.values()])
    notices = templates_df.filter(F.col("label") > 0)
    vocabulary = _build_vocabulary(notices)
    templates_by_class = [[] for _ in classes]
    for row in (
        _extract_features(notices, ["label", "text"], vocabulary)
        .orderBy("text")
        .collect()
    ):
        templates_by_class[row.label].append(row.features)

    sample = sample_by_hash(
        docs.select("doc_id", "text"), document_key(), max_background_docs
    )
    background = _split_paragraphs(sample).select(
        F.lit(0).alias("label"),
        F.xxhash64("doc_key", "paragraph").alias("example"),
        "words",
    )
    family_labels = F.sequence(F.lit(1), F.lit(len(templates)))
    matches_no_template = F.forall(
        family_labels,
        lambda label: _best_template_coverage(templates_by_class, label)
        < _WEAK_MATCH_THRESHOLD,
    )
    matches_own_family = (
        _best_template_coverage(templates_by_class, F.col("label"))
        >= _WEAK_MATCH_THRESHOLD
    )
    examples = materialize(
        _build_examples(_augment_with_word_dropout(templates_df), vocabulary)
        .withColumn("label", F.when(matches_own_family, F.col("label")).otherwise(0))
        .union(_build_examples(background, vocabulary).filter(matches_no_template))
    )
    is_holdout = F.pmod("example", F.lit(_CALIBRATION_FOLDS)) == 0
    weights, intercepts = _fit_regression(examples.filter(~is_holdout), len(vocabulary))
    model = LicenceModel(classes, vocabulary, templates_by_class, weights, intercepts)
    return _calibrate(model, examples.filter(is_holdout))


def classify_paragraphs(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Classify every paragraph and return one row per paragraph and detected licence family.

    Returns `doc_key`, `paragraph` (zero-based), `family`, `probability`, `template_match` (coverage
    of the family's best template, from 0 to 1) and `confirmed` (coverage of at least `min_match`).
    Ties go to the first class. Paragraphs with no in-vocabulary n-grams are treated as unknown and
    filtered out before the shuffle.
    """
    features_df = _extract_features(
        _split_paragraphs(docs), ["doc_key", "paragraph"], model.vocabulary
    )
    family = F.lit(model.classes)[F.col("label")].alias("family")
    return (
        features_df.select(
            "doc_key", "paragraph", F.inline(_detect_notices(model, min_match))
        )
        .select("doc_key", "paragraph", family, "probability", "template_match")
        .withColumn("confirmed", F.col("template_match") >= min_match)
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Return each row's `doc_id`, sorted confirmed `licences` and `findings` in paragraph order.

    Both arrays are empty if the text is null, empty or has no notice. Duplicate rows each get the
    same result, and rows with a shared or null id are classified by their own text. Other columns
    are ignored.
    """
    predictions = classify_paragraphs(docs, model, min_match)
    finding = F.struct(*predictions.drop("doc_key").columns)
    per_document = predictions.groupBy("doc_key").agg(
        F.sort_array(F.collect_set(F.when(F.col("confirmed"), F.col("family")))).alias(
            "licences"
        ),
        F.sort_array(F.collect_list(finding)).alias("findings"),
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("licences", "findings")
    )
    doc_keys = docs.select("doc_id", document_key().alias("doc_key"))
    return doc_keys.join(per_document, "doc_key", "left").select("doc_id", *array_cols)


def _detect_notices(model: LicenceModel, min_match: float) -> Column:
    """Return the `label`, `probability` and `template_match` of each family found in `features`."""

    def make_state(features: Column, notices: Column) -> Column:
        return F.struct(features.alias("features"), notices.alias("notices"))

    def detect_next(state: Column, _: Column) -> Column:
        features = state["features"]
        notices = state["notices"]

        def mask_detected(logit: Column, label: Column) -> Column:
            return F.when(F.array_contains(notices["label"], label), -inf).otherwise(
                logit
            )

        def get_top_prediction(probabilities: Column) -> Column:
            max_prob = F.array_max(probabilities)
            label = (F.array_position(probabilities, max_prob) - 1).cast("int")
            coverage = _best_template_coverage(model.templates, label, features).alias(
                "template_match"
            )
            return F.struct(
                label.alias("label"), max_prob.alias("probability"), coverage
            )

        def update_state(notice: Column) -> Column:
            detected = F.concat(notices, F.array(notice))
            next_state = make_state(
                _residual_features(model.templates, detected["label"], min_match),
                detected,
            )
            return F.when(notice["label"] > 0, next_state).otherwise(
                make_state(F.array(), notices)
            )

        notice = let(
            _softmax(F.transform(_logits(model, features), mask_detected)),
            get_top_prediction,
        )
        return F.when(F.size(features) > 0, let(notice, update_state)).otherwise(state)

    empty_notices = array_literal(
        [], "array<struct<label: int, probability: double, template_match: double>>"
    )
    initial_state = make_state(F.col("features").cast("array<int>"), empty_notices)
    iterations = F.sequence(F.lit(1), F.lit(len(model.classes) - 1))
    return F.aggregate(iterations, initial_state, detect_next)["notices"]


def _residual_features(
    templates: list[list[list[int]]], labels: Column, min_match: float
) -> Column:
    """Remove the features of the families in `labels` from a paragraph's `features`.

    Notices can share n-grams, such as "licensed under the". A template's shared features are kept
    if the paragraph also covers at least `min_match` of the rest of that template.
    """
    templates_by_class = array_literal(templates, "array<array<array<int>>>")

    def remove_explained(explained: Column) -> Column:
        def is_present(template: Column) -> Column:
            return (
                _weighted_coverage(
                    templates, F.array_except(template, explained), "features"
                )
                >= min_match
            )

        shared = F.flatten(F.filter(F.flatten(templates_by_class), is_present))
        return F.array_except("features", F.array_except(explained, shared))

    return let(
        F.flatten(
            F.transform(labels, lambda label: F.flatten(templates_by_class[label]))
        ),
        remove_explained,
    )


def _tokenise(text: Column) -> Column:
    return regex_matches(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), _WORD_PATTERN
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "piece"
    )
    return (
        docs.select(document_key().alias("doc_key"), "text")
        .select("doc_key", paragraphs)
        .select("doc_key", "paragraph", _tokenise(F.col("piece")).alias("words"))
    )


def _extract_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Explode into unigrams and bigrams: `word`, `next` (null for unigrams) and `ngram` hash."""
    next_word = F.get("words", F.col("at") + 1)
    return (
        paragraphs.select("*", F.posexplode_outer("words").alias("at", "word"))
        .withColumn("is_pair", F.explode(F.lit([False, True])))
        .withColumn("next", F.when(F.col("is_pair"), next_word))
        .withColumn("ngram", F.xxhash64("word", "next"))
    )


def _build_vocabulary(notices: DataFrame) -> list[int]:
    has_content_word = ~F.col("word").isin(_STOP_WORDS) | ~F.col("next").isin(
        _STOP_WORDS
    )
    return (
        _extract_ngrams(notices)
        .filter(has_content_word)
        .agg(F.sort_array(F.collect_set("ngram")))
        .first()[0]
    )


def _extract_features(
    paragraphs: DataFrame, keys: list[str], vocabulary: list[int]
) -> DataFrame:
    """Return the sorted `features` of each paragraph, omitting paragraphs that have none."""
    indexed_ngrams = F.posexplode(array_literal(vocabulary, "array<bigint>")).alias(
        "feature", "ngram"
    )
    vocabulary_df = F.broadcast(
        _create_single_row_df(paragraphs.sparkSession).select(indexed_ngrams)
    )
    matched = _extract_ngrams(paragraphs).join(vocabulary_df, "ngram")
    return matched.groupBy(keys).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )


def _create_single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _create_templates_df(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    labelled_texts = F.posexplode(
        array_literal(list(texts_by_class), "array<array<string>>")
    ).alias("label", "texts")
    texts = (
        _create_single_row_df(spark)
        .select(labelled_texts)
        .select("label", F.explode("texts").alias("text"))
    )
    return texts.withColumn("words", _tokenise(F.col("text")))


def _augment_with_word_dropout(templates_df: DataFrame) -> DataFrame:
    """Generate variants of each template by dropping random words or one contiguous span."""

    def should_keep(word: Column, index: Column) -> Column:
        span_position = F.hash("example") + F.floor(100 * index / F.size("words"))
        draw = F.when(F.col("dropped") % 2 == 0, span_position).otherwise(
            F.xxhash64("example", index)
        )
        return F.pmod(draw, F.lit(100)) >= F.col("dropped")

    return (
        templates_df.withColumn(
            "dropped", F.explode(F.sequence(F.lit(0), F.lit(_MAX_DROPPED_PERCENT)))
        )
        .withColumn("example", F.xxhash64("text", "dropped"))
        .select("label", "example", F.filter("words", should_keep).alias("words"))
    )


def _build_examples(paragraphs: DataFrame, vocabulary: list[int]) -> DataFrame:
    keys = ["label", "example"]
    materialized = materialize(paragraphs)
    features_df = materialized.join(
        _extract_features(materialized, keys, vocabulary), keys, "left"
    )
    return features_df.select(
        *keys, F.coalesce("features", F.array()).alias("features")
    )


def _fit_regression(
    examples: DataFrame, num_features: int
) -> tuple[list[list[float]], list[float]]:
    """Fit the weights and intercepts, collapsing duplicate examples into weighted rows."""
    example_counts = materialize(examples.groupBy("label", "features").count())
    multi_hot = F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)),
        lambda feature: F.array_contains("features", feature).cast("double"),
    )
    num_rows, num_examples = example_counts.agg(F.count("*"), F.sum("count")).first()
    vectors = example_counts.withColumn("features", array_to_vector(multi_hot))
    regression = LogisticRegression(
        family="multinomial",
        regParam=1 / num_examples,
        standardization=False,
        weightCol="count",
        tol=1e-3,
    )
    model = regression.fit(vectors.coalesce(num_rows // _EXAMPLES_PER_TASK + 1))
    return (
        model.coefficientMatrix.toArray().T.tolist(),
        model.interceptVector.toArray().tolist(),
    )


def _calibrate(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Apply the temperature and `unknown` logit offset that minimise log loss on `holdout`."""
    param_grid = array_literal(
        list(product(_TEMPERATURES, _UNKNOWN_LOGIT_OFFSETS)), "array<array<double>>"
    )
    params = F.col("setting")

    def adjust_logit(logit: Column, label: Column) -> Column:
        return logit / params[0] + F.when(label == 0, params[1]).otherwise(0.0)

    likelihood = _softmax(F.transform("logits", adjust_logit))[F.col("label")]
    temperature, unknown_offset = (
        holdout.groupBy("label", "features")
        .count()
        .withColumn("logits", _logits(model))
        .withColumn("setting", F.explode(param_grid))
        .groupBy("setting")
        .agg(F.sum(-F.log(likelihood) * F.col("count")).alias("loss"))
        .orderBy("loss", "setting")
        .first()["setting"]
    )
    intercepts = [intercept / temperature for intercept in model.intercepts]
    intercepts[0] += unknown_offset
    weights = [[weight / temperature for weight in row] for row in model.weights]
    return replace(model, weights=weights, intercepts=intercepts)


def _logits(model: LicenceModel, features: Column | str = "features") -> Column:
    weights = array_literal(model.weights, "array<array<double>>")
    return F.aggregate(
        features,
        array_literal(model.intercepts, "array<double>"),
        lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
    )


def _softmax(logits: Column) -> Column:
    def normalise(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda a, b: a + b)
        return let(
            total,
            lambda denominator: F.transform(exp_logits, lambda x: x / denominator),
        )

    def shift_and_exponentiate(values: Column) -> Column:
        return F.transform(values, lambda x: F.exp(x - F.array_max(values)))

    return let(let(logits, shift_and_exponentiate), normalise)


def _best_template_coverage(
    templates: list[list[list[int]]], label: Column, features: Column | str = "features"
) -> Column:
    """Return the highest weighted coverage by `features` of any template in class `label`."""
    class_templates = array_literal(templates, "array<array<array<int>>>")[label]
    return F.array_max(
        F.transform(
            class_templates,
            lambda template: _weighted_coverage(templates, template, features),
        )
    )


def _weighted_coverage(
    templates: list[list[list[int]]], target_features: Column, features: Column | str
) -> Column:
    """Return the weighted fraction of `target_features` in `features`, or null for an empty target.

    N-grams are weighted by inverse family frequency, so "licensed under the" alone is not a match.
    """
    family_counts = Counter(
        feature
        for class_templates in templates
        for feature in set().union(*class_templates)
    )
    weights = array_literal(
        [1 / count for _, count in sorted(family_counts.items())], "array<double>"
    )

    def sum_weights(ngrams: Column) -> Column:
        return F.aggregate(
            ngrams, F.lit(0.0), lambda acc, feature: acc + weights[feature]
        )

    return F.try_divide(
        sum_weights(F.array_intersect(target_features, features)),
        sum_weights(target_features),
    )
