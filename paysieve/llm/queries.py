"""Predefined reports that each apply one operator to an entire stored corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.corpus import read_table
from paysieve.llm.decontamination import measure_contamination
from paysieve.llm.expressions import is_held_out
from paysieve.llm.identifiers import IDENTIFIER_KINDS
from paysieve.llm.language import identify_language, train_language_model
from paysieve.llm.licences import UNKNOWN, scan_licences, train_licence_model
from paysieve.llm.mixing import round_robin_weights, mix_sources
from paysieve.llm.quality import assess_quality, reject_padded
from paysieve.llm.sanitisation import sanitise
from paysieve.llm.simhash import find_near_duplicate_groups
from paysieve.llm.toxicity import score_toxicity, train_toxicity_model
from paysieve.llm.warc import archive_pages, list_records, read_chunks
from paysieve.sources.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the mix uses from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).usage()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list their records."""
    archive_dir = f"{scratch_folder(spark, 'web-archive')}/pages"
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return list_records(read_chunks(spark, archive_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document: identifier counts by kind, their span digest, and all spans to mask."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's confirmed licence families, with the most probable as `licence`."""
    docs = read_table(spark, data_dir, "documents")
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    scored_findings = F.transform(
        confirmed, lambda finding: F.struct(finding["probability"], finding.alias("of"))
    )
    top_finding = F.array_max(scored_findings)["of"]
    return scan_licences(docs, train_licence_model(docs)).select(
        "doc_id",
        F.coalesce(top_finding["family"], F.lit(UNKNOWN)).alias("licence"),
        top_finding["probability"].alias("probability"),
        top_finding["template_match"].alias("template_match"),
        F.array_join("licences", ",").alias("licences"),
        (F.size("findings") - F.size(confirmed)).cast("bigint").alias("n_unconfirmed"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% held-out split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter(~is_held_out()))
    held_out = is_held_out().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts and compression ratios, using only the fixed bands."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs.select("doc_id", "text")).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and `kept` flag after corpus-level thresholds."""
    return reject_padded(materialize(quality_measures(spark, data_dir)))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
