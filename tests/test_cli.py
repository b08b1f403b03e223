"""Test every CLI subcommand with non-default settings."""

import pytest

from paysieve.cli import COMMANDS, main
from paysieve.rules import ACCEPTED, REJECTED
from paysieve.sources.dataset import OPENING_LEDGER_SCHEMA
from paysieve.streaming.running import HeavyHitterTracker
from tests.support import (
    TopicProducer,
    archive,
    at,
    create_df,
    make_payment,
    collect_tuples,
    values,
)

PARTIES = {"customer": "c", "source_entity": "Sur", "destination_entity": "Norte"}
TRANSACTIONS = [
    make_payment("a", "09:00:10", 150.0, **PARTIES),
    make_payment("b", "09:01:50", 150.0, **PARTIES),
    make_payment("a", "09:30:00", 60.0, **PARTIES),
    make_payment("c", "09:30:00", 60.0, **PARTIES),
]
STRICT_ARGS = "--amount-limit 100 --max-rejections 1 --window 120"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""

    def run_cli(*parts: str) -> None:
        main([arg.replace("@", f"{tmp_path}/") for arg in " ".join(parts).split()])

    return run_cli


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


@pytest.fixture
def table(spark, tmp_path) -> None:
    archive(spark, TRANSACTIONS).write.parquet(f"{tmp_path}/table")


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.name, "--help"])
    assert f"paysieve {command.name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "monitor --source s",
        "monitor --source s --checkpoint c --dialect fr",
        "backfill --topic nameless --output o",
        "query no_such_query --data d",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_services_run_as_separate_chained_jobs(run, written, table):
    run("publish --source @table --topic @en --checkpoint @c")
    stream_args = "--checkpoint @c --start-from earliest"
    run("bridge --source @en --target @es --set-aside @aside", stream_args)
    run(
        "monitor --source @es --dialect es --decisions @decisions --statistics-topic @windows",
        STRICT_ARGS,
        stream_args,
    )
    run(
        "alert-service --source @windows --alerts @alerts --max-rejections 1",
        stream_args,
    )
    run(
        "alert-cooldown --source @windows --output @muted --max-rejections 1 --pause 60",
        stream_args,
    )
    run("live-feed --source @decisions --feed @feed --feed-size 3", stream_args)

    alerts = collect_tuples(
        written("alerts"), "ventana_inicio", "ventana_fin", "rechazados"
    )
    assert alerts == [(at("09:00"), at("09:02"), 2)]
    assert values(written("muted/alerts"), "notified") == [True]
    assert values(written("feed"), "status") == [ACCEPTED, ACCEPTED, REJECTED]


def test_system_runs_as_single_job(run, written, table, caplog, capsys):
    run(
        "system --source @table --output @out --checkpoint @c --feed-size 1",
        STRICT_ARGS,
    )
    assert values(written("out/alerts"), "rejected_count") == [2]
    assert written("out/feed").count() == 1
    assert "publisher: batch 0 took 4 rows" in caplog.text
    assert "live-feed/rows: batch 0 took" in caplog.text
    assert "alert-service/alerts: batch 0 took" in caplog.text

    run("show-feed --feed @out/feed")
    assert "2024-03-01 09:30:00" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("view", "folder", "rows"),
    [
        ("rejection-log", "out", 1),
        ("bank-alerts", "out", 2),
        ("sliding-alerts", "out", 2),
        ("sessions", "out", 1),
        ("live-windows", "out/log", 2),
        ("resend-filter", "out", 4),
    ],
)
def test_watch_topic_views_write_expected_row_counts(
    run, written, sender, view, folder, rows
):
    sender.send(*TRANSACTIONS)
    source_args = "--source @source --start-from earliest --checkpoint @c"
    run("watch-topic", view, source_args, "--output @out", STRICT_ARGS)
    assert written(folder).count() == rows


def test_watch_topic_tracks_heavy_hitters(spark, run, sender, tmp_path):
    sender.send(*TRANSACTIONS)
    source_args = "--source @source --start-from earliest --checkpoint @c"
    run("watch-topic heavy-customers --output @out", source_args)
    assert collect_tuples(HeavyHitterTracker(f"{tmp_path}/out").read(spark)) == [
        ("c", 4, 4)
    ]


def test_watch_table_views_write_decisions_and_totals(run, written, table):
    for view in ("daily-limit", "ledger-totals"):
        run(
            "watch-table",
            view,
            "--source @table --output @out --checkpoint @c --amount-limit 100",
        )
    assert collect_tuples(written("out/decisions"), "seq", "status") == [
        (2, ACCEPTED),
        (3, REJECTED),
    ]
    totals = collect_tuples(written("out/totals"), "status", "total_cents")
    assert totals == [(ACCEPTED, 12_000), (REJECTED, 15_000)]


def test_match_topics_joins_messages_within_tolerance(spark, run, written, tmp_path):
    for topic, arrival_time in (("en", "09:00"), ("es", "09:30")):
        TopicProducer(spark, tmp_path / topic).send(
            {"id": "a"}, arrived_at=at(arrival_time)
        )
    source_args = "--english @en --spanish @es --start-from earliest --checkpoint @c"
    run("match-topics", source_args, "--output @out --tolerance 1800")
    assert values(written("out"), "id") == ["a"]


def test_ledger_maintenance_commands(spark, run, written, table, tmp_path):
    opening_rows = [{"row_id": 1, **make_payment("a", "08:00", 150.0, status=ACCEPTED)}]
    create_df(spark, opening_rows, OPENING_LEDGER_SCHEMA).write.parquet(
        f"{tmp_path}/old"
    )
    ledger_args = "--ledger @ledger --dialect es"
    run(
        "rescreen --source @old --output @corrected --report @reversed --amount-limit 100"
    )
    run("open-ledger --source @corrected", ledger_args)
    run(
        "merge-ledger --source @table --report @changes --amount-limit 100", ledger_args
    )
    run("compact-ledger --ledger @ledger")
    run("export-ledger --ledger @ledger --output @export")

    assert values(written("reversed"), "new_status") == [REJECTED]
    assert values(written("changes"), "action") == ["insert", "insert", "update"]
    exported = collect_tuples(written("export"), "id", "estado")
    assert exported == [("a", ACCEPTED), ("b", REJECTED), ("c", ACCEPTED)]


def test_batch_limit_does_not_drop_rows_from_windowed_view(run, written, sender):
    for transaction in reversed(TRANSACTIONS):
        sender.send(transaction)
    source_args = (
        "--source @source --start-from earliest --checkpoint @c --batch-limit 1"
    )
    run("watch-topic rejection-log --output @out", source_args, STRICT_ARGS)
    assert values(written("out"), "rejected_count") == [2]


def test_window_repair_and_message_recovery_commands(run, written, sender):
    sender.send(*TRANSACTIONS, make_payment("d", "09:30", "150"))
    output_args = "--statistics @statistics --alerts @alerts --report @corrected"
    run(
        "repair-windows --source @source --closed-until 2024-03-01T09:02",
        output_args,
        STRICT_ARGS,
    )
    assert values(written("corrected"), "missed_alert") == [True]

    run("quarantine --topic en=@source --output @sorted")
    run("recover-messages --quarantine @sorted --report @outcomes --amount-limit 100")
    assert collect_tuples(written("outcomes"), "outcome", "status") == [
        ("applied", REJECTED)
    ]


def test_ledger_and_watchlist_commands_with_table_source(
    spark, run, written, table, tmp_path
):
    maintenance_args = "--audit @audit --compact-after 1 --grace 0"
    run(
        "keep-ledger --source @table --ledger @ledger --checkpoint @c", maintenance_args
    )
    assert collect_tuples(
        written("audit"), "batch_rows", "ledger_rows", "stored_rows"
    ) == [(4, 3, 3)]

    create_df(spark, [], OPENING_LEDGER_SCHEMA).write.parquet(f"{tmp_path}/none")
    as_of_args = "--at 2024-03-01T11:59 --at 2024-03-01T12:00"
    run("ledger-as-of --source @table --opening @none --output @then", as_of_args)
    assert values(written("then"), "as_of") == [at("12:00")] * 3

    run(
        "watch-frauds --source @table --verdicts @none --output @watched --checkpoint @c"
    )
    assert written("watched/payers/log").count() == len(TRANSACTIONS)


def test_trained_model_scores_stream(run, written, table, awkward_dir):
    run(
        f"train-fraud-model --source {awkward_dir}/txn_archive.parquet",
        f"--verdicts {awkward_dir}/fraud_reviews.parquet",
        "--held-out-from 2024-03-08 --output @model",
    )
    run("score-fraud --source @table --model @model --output @scores --checkpoint @c")
    assert values(written("model/quality"), "method") == ["amount_limit", "model"]
    assert written("scores").filter("score BETWEEN 0 AND 1").count() == len(
        TRANSACTIONS
    )


def test_query_prints_or_writes_results(run, written, awkward_dir, capsys):
    run("query limit_effectiveness --data", awkward_dir)
    assert "frauds_rejected" in capsys.readouterr().out
    run("query limit_effectiveness --output @result --data", awkward_dir)
    assert written("result").count() == 5
