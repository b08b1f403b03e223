"""A positional inverted index of documents, stored as Parquet and searched with joins.

The index is partitioned by document and sorted by term within each partition. This avoids
shuffling postings at build time and spreads a common term's posting list across all partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.llm.crowds import find_hot_keys, deduplicate_hot_keys
from paysieve.llm.expressions import ascii_lower, document_key, regex_matches
from paysieve.sources.scratch import MAX_BROADCAST_ROWS, broadcast_if_small, materialize

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSTING_SCHEMA = "term bigint, doc_key bigint, position int"
_MATCH_KEYS = ["phrase_id", "doc_key", "start"]


def tokenise_for_index(text: Column) -> Column:
    """Split text into the words used by the index. Null text yields no words."""
    return regex_matches(text, _WORD_PATTERN)


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one posting per word occurrence: `term`, `doc_key` and zero-based `position`.

    A term is the 64-bit hash of the ASCII-lowercased word.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, for_phrases: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index the full `text` of every document and write it to the new directory `path`.

        If `for_phrases` is given and its vocabulary is small enough to broadcast, only the terms in
        those phrases are indexed. Hot keys (many rows with the same id and text) are deduplicated
        first, since duplicates produce the same matches.
        """
        keyed_docs = docs.select(document_key().alias("doc_key"), "text")
        postings = (
            deduplicate_hot_keys(keyed_docs, find_hot_keys(keyed_docs))
            .select(
                "doc_key",
                F.posexplode(tokenise_for_index(F.col("text"))).alias(
                    "position", "word"
                ),
            )
            .select(_hash_term(), "doc_key", "position")
        )
        if for_phrases is not None:
            vocabulary = materialize(
                _extract_phrase_terms(for_phrases).select("term").distinct()
            )
            if vocabulary.count() <= MAX_BROADCAST_ROWS:
                postings = postings.join(F.broadcast(vocabulary), "term")
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTING_SCHEMA).parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, where each row has a unique `phrase_id` and its `words`.

        A phrase is anchored at each occurrence of its rarest term. It matches if every term is
        within `slop` of its expected position, and is `exact` if all are at exactly that position.
        Returns `phrase_id`, `doc_key`, `start` (expected position of the first term), `length`
        and `exact`.

        The posting lists of the two rarest terms are intersected first. The longer lists of the
        other terms are then joined only for the candidate documents.
        """
        terms = materialize(self._by_rarity(_extract_phrase_terms(phrases)))
        shift = F.explode(F.sequence(F.lit(-slop), F.lit(slop)))

        rarest_starts = self._starts(terms.filter(F.col("rarity") == 1))
        second_rarest_starts = self._starts(
            terms.filter(F.col("rarity") == F.least("length", F.lit(2)))
        )
        join_keys = ["phrase_id", "doc_key", "nearby"]
        candidates = materialize(
            rarest_starts.withColumn("shift", shift)
            .withColumn("nearby", F.col("start") + F.col("shift"))
            .join(second_rarest_starts.toDF(*join_keys), join_keys, "left_semi")
            .select(*_MATCH_KEYS)
            .distinct()
        )

        candidate_docs = broadcast_if_small(
            materialize(candidates.select("doc_key").distinct())
        )
        candidate_postings = self.postings.join(candidate_docs, "doc_key", "left_semi")
        return (
            candidates.join(broadcast_if_small(terms), "phrase_id")
            .withColumn("shift", shift)
            .withColumn("position", F.col("start") + F.col("offset") + F.col("shift"))
            .join(candidate_postings, ["doc_key", "position", "term"], "left_semi")
            .groupBy(*_MATCH_KEYS, "length")
            .agg(
                F.size(F.collect_set("offset")).alias("found"),
                F.count_if(F.col("shift") == 0).alias("in_place"),
            )
            .filter(F.col("found") == F.col("length"))
            .select(
                *_MATCH_KEYS,
                "length",
                (F.col("in_place") == F.col("length")).alias("exact")
            )
        )

    def _by_rarity(self, terms: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending frequency in the index, breaking ties by offset."""
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        query_terms = terms.select("term").distinct()
        term_counts = materialize(
            self.postings.groupBy("term").count().join(query_terms, "term")
        )
        terms_with_counts = terms.join(broadcast_if_small(term_counts), "term", "left")
        return terms_with_counts.withColumn(
            "rarity", F.row_number().over(rarity_window)
        ).drop("count")

    def _starts(self, terms: DataFrame) -> DataFrame:
        """Return the phrase start positions implied by the postings of one term per phrase."""
        start = (F.col("position") - F.col("offset")).alias("start")
        term_postings = self.postings.join(broadcast_if_small(terms), "term")
        return term_postings.select("phrase_id", "doc_key", start)


def _extract_phrase_terms(phrases: DataFrame) -> DataFrame:
    exploded_words = F.posexplode("words").alias("offset", "word")
    words = phrases.select("phrase_id", F.size("words").alias("length"), exploded_words)
    return words.select("phrase_id", "length", "offset", _hash_term())


def _hash_term() -> Column:
    return F.xxhash64(ascii_lower(F.col("word"))).alias("term")
