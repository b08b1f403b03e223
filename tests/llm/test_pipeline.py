"""Corpus pipeline tests on synthetic cases. All texts and the email address are fictitious."""

import re

import pytest

import corpus_pipeline
from paysieve.llm import queries
from paysieve.llm.__main__ import main
from paysieve.sources.scratch import materialize
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_df, collect_tuples, values

BENCHMARK_QUESTION = generate_text(30, 99)
CLEAN_DOCS = {n: generate_text(300, n, "oo" if n % 2 else "aa") for n in range(10)} | {
    10: generate_text(40_000, 10)
}
DIRTY_DOCS = {
    20: None,
    21: "1234 !!",
    22: CLEAN_DOCS[2],
    23: CLEAN_DOCS[10] + " bake",
    24: f"{generate_text(100, 24)} {BENCHMARK_QUESTION}",
    25: f"{generate_text(100, 25)} nobody@example.org",
}


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark,
        [{"item_id": 1, "text": BENCHMARK_QUESTION}],
        {"item_id": "bigint", "text": "string"},
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, corpus_dir):
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": "ab"[n % 2],
            "lang": "oo" if n % 2 else "aa",
        }
        for n, text in CLEAN_DOCS.items()
    ]
    rows += [rows[0], *({"doc_id": n, "text": text} for n, text in DIRTY_DOCS.items())]
    rows += [{"doc_id": None, "text": generate_text(50, 26)}]
    docs = with_conflicting_columns(documents(spark, rows))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    remaining_ids = values(docs, "doc_id")
    for (_, stage), dropped_ids in zip(
        filter_stages, ([20, 21], [0, 22, 23], [24], []), strict=True
    ):
        result = materialize(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert result.dtypes == docs.dtypes
        assert values(result, "doc_id") == remaining_ids
        docs = result

    rows_by_id = {
        n: rest
        for n, *rest in collect_tuples(docs, "doc_id", "text", "n_chars", "spans")
    }
    masked = f"{generate_text(100, 25)} [EMAIL]"
    assert rows_by_id[25] == [masked, len(masked), "theirs"]
    assert all(
        rows_by_id[n] == [text, None, "theirs"] for n, text in CLEAN_DOCS.items()
    )

    total_words = sum(len(text.split()) for text, *_ in rows_by_id.values())
    assert sum(values(mix_stage(spark, docs, corpus_dir), "n_words")) == pytest.approx(
        1.5 * total_words, abs=2
    )


def test_empty_corpus_produces_no_blocks(spark, corpus_dir):
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []


def test_cli_runs_report(spark, tmp_path):
    documents(spark, [generate_text(50), None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_verdicts", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert values(spark.read.parquet(f"{tmp_path}/out"), "kept") == [False, True]


@pytest.mark.parametrize(
    "query",
    [queries.language_predictions, queries.quality_measures, queries.toxicity_scores],
)
def test_scoring_uses_single_python_udf_and_no_shuffle(
    spark, history_dir, capsys, query
):
    query(spark, history_dir).explain()
    plan = capsys.readouterr().out
    assert re.search(r"ArrowEvalPython \[.*\], \[pythonUDF0#\d+\]", plan)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_quality_thresholds_shuffle_only_aggregates_and_use_no_python_udf(
    spark, history_dir, capsys
):
    queries.quality_verdicts(spark, history_dir).explain()
    main_plan, broadcast, thresholds_plan = capsys.readouterr().out.partition(
        "BroadcastExchange"
    )
    assert (
        broadcast
        and "Exchange" not in main_plan
        and "Python" not in main_plan + thresholds_plan
    )
    assert "partial_percentile" in thresholds_plan
