"""End-to-end tests of warehouse workflows through the CLI. All chat content is synthetic."""

import json

import pytest

from tertulia import cli
from tertulia.clock import LOAD_TIME
from tertulia.model import service
from tertulia.model.star import FACT_REACTIONS
from tests.helpers import page, collect_rows, write_snapshot

MESSAGE = {
    "id": 1,
    "chat_id": 1,
    "sender_id": 2,
    "body": "hola",
    "created_at": "2024-02-01",
}
SEND_ACTION = {
    "user_id": 2,
    "chat_id": 1,
    "props": {"body": "una mesa mañana a las 9:30"},
}
TABLES = {
    service.API_PAGES: [
        page(1, "users", [{"id": 2, "handle": "ana"}]),
        page(2, "chats", [{"id": 1, "type": "dm"}]),
        page(3, "messages", [MESSAGE]),
    ],
    service.USER_ACTIONS: [
        {"action_id": 1, "kind": "send_message", "ts": LOAD_TIME, **SEND_ACTION}
    ],
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_pipeline_runs_from_full_load_to_sql_query(spark, tmp_path):
    snapshot_args = ["--snapshot", write_snapshot(tmp_path / "snapshot", TABLES)]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    run_time_args = ["--run-time", "2024-02-04"]
    statement = """
        SELECT handle, booking_type, (SELECT count(*) FROM fact_messages) AS messages
        FROM fact_bookings JOIN dim_users USING (user_id)
    """

    cli.main(["full-load", *snapshot_args, *warehouse_args, *run_time_args])
    cli.main(["apply-requests", *snapshot_args, *warehouse_args, "--batch", "sunday"])
    cli.main(
        ["book", *warehouse_args, *run_time_args, "--rule", "detailed", "--confirm"]
    )
    cli.main(["stream", *snapshot_args, *warehouse_args, "--job", "track-visits"])
    cli.main(
        [
            "sql",
            *warehouse_args,
            "--statement",
            statement,
            "--output",
            str(tmp_path / "answer"),
        ]
    )

    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("ana", "table", 3)
    ]
    assert spark.read.parquet(str(tmp_path / "warehouse" / "visits")).count() == 1


def test_monitor_reads_ingested_metrics(spark, tmp_path):
    samples = [("pg_replication_lag", "postgres-db", "db", {}, LOAD_TIME, 3.0)]
    snapshot_path = write_snapshot(
        tmp_path / "snapshot", {service.METRIC_SAMPLES: samples}
    )
    common_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--run-time",
        "2024-02-04T00:01",
    ]
    output_path = str(tmp_path / "lag")
    cli.main(["ingest-metrics", "--snapshot", snapshot_path, *common_args])
    cli.main(
        [
            "monitor",
            "--signal",
            "database_gauges",
            *common_args,
            "--output",
            output_path,
        ]
    )
    assert collect_rows(spark.read.parquet(output_path), "value") == [(3.0,), (3.0,)]


@pytest.mark.parametrize(
    "arguments", [[], ["full-load"], ["query", "--name=x", "--snapshot=y"]]
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)
