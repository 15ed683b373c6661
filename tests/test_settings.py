"""Test settings, Kafka sink options and the CLI. All credentials are fake."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from accountwire import cli
from accountwire.jobs.publish import reconcile_topic
from accountwire.operators.envelope import decode_messages
from accountwire.schemas import TOPIC_MESSAGES_SCHEMA
from accountwire.settings import Environment, SettingsError, load_environment
from accountwire.sinks.topics import (
    MESSAGE_SCHEMA,
    Credentials,
    FolderTopic,
    KafkaTopic,
)
from accountwire.sources.tables import scratch_database
from tests.brokers import FlakyBroker
from tests.support import parse_timestamp, bag, extract, create_df, records

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "conf" / "environments.toml")
SECRETS = {"KAFKA_API_KEY": "made-up-key", "KAFKA_API_SECRET": 'made"up\\secret'}


def test_local_environment_needs_no_credentials():
    local = load_environment(EXAMPLE_CONFIG_PATH, "LOCAL", {})
    assert (local.database, local.csv_root, local.topic) == (
        "",
        "data/input",
        FolderTopic("data/topic"),
    )


def test_kafka_options_come_from_settings_and_secrets():
    qa = load_environment(EXAMPLE_CONFIG_PATH, "qa", SECRETS)
    assert qa.database == "accounts_qa"
    assert qa.topic.options() == {
        "kafka.bootstrap.servers": "kafka-qa.example.com:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.client.dns.lookup": "use_all_dns_ips",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule "
        'required username="made-up-key" password="made\\"up\\\\secret";',
    }
    assert "made" not in repr(qa)


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ({"topic": {"folder": "x"}}, "neither a database nor"),
        ({"database": "x"}, "A topic needs"),
        ({"databse": "x", "topic": {"folder": "x"}}, "unknown settings: databse"),
    ],
)
def test_rejects_invalid_settings(settings, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Environment.from_settings("test", settings)


def test_rejects_unknown_environment_and_missing_credentials():
    with pytest.raises(SettingsError, match="local, qa, prod"):
        load_environment(EXAMPLE_CONFIG_PATH, "staging", SECRETS)
    with pytest.raises(SettingsError, match="KAFKA_API_SECRET"):
        load_environment(EXAMPLE_CONFIG_PATH, "prod", {"KAFKA_API_KEY": "made-up-key"})
    with pytest.raises(ValueError, match="key and a secret"):
        Credentials("made-up-key", "")


def test_send_passes_records_and_options_to_kafka_connector(spark, monkeypatch):
    calls = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: calls.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: calls.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: calls.update(rows=bag(writer._df))
    )
    topic = KafkaTopic("contracts", {"bootstrap.servers": "broker.invalid:9092"})
    topic.send(create_df(spark, [("1", "{}"), ("2", None)], MESSAGE_SCHEMA), "batch")
    assert calls == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "rows": {("contracts", "1", "{}"): 1, ("contracts", "2", None): 1},
    }


@pytest.mark.parametrize("reader", [DataFrameReader, DataStreamReader])
def test_read_subscribes_to_topic_and_decodes_kafka_records(spark, monkeypatch, reader):
    sent_at = parse_timestamp("2025-03-03T02:00:00Z")
    kafka_df = create_df(
        spark,
        [(b"1", "é".encode(), 3, 7, sent_at), (b"2", None, 0, 8, sent_at)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    reader_options = {}
    monkeypatch.setattr(
        reader,
        "options",
        lambda self, **options: reader_options.update(options) or self,
    )
    monkeypatch.setattr(reader, "load", lambda self: kafka_df)
    topic = KafkaTopic("contracts", {"bootstrap.servers": "broker.invalid:9092"})
    if reader is DataFrameReader:
        assert bag(topic.read(spark)) == {
            ("1", "é", 7, 3, sent_at): 1,
            ("2", None, 8, 0, sent_at): 1,
        }
        repair_broker = FlakyBroker()
        reconcile_topic(extract(spark), topic.read(spark), repair_broker)
        assert repair_broker.received == [{"key": "1", "value": None}]
    else:
        messages_df = topic.stream(spark)
        assert messages_df.schema == TOPIC_MESSAGES_SCHEMA
        assert bag(messages_df) == {
            (7, 3, sent_at, "1", "é"): 1,
            (8, 0, sent_at, "2", None): 1,
        }
    assert (
        reader_options.items() >= {"subscribe": "contracts", **topic.options()}.items()
    )


@pytest.mark.parametrize(
    "argv", [[], ["publish"], ["publish", "local"], ["publish", "local", "2025-13-01"]]
)
def test_cli_rejects_missing_or_invalid_arguments(argv):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(argv)
    assert exc_info.value.code == 2


@pytest.fixture
def config(spark, tmp_path, monkeypatch):
    """Return a config path for 30 synthetic accounts and patch the CLI to use the test session."""
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    cli.main(["generate", "30", "2025-06-30", str(tmp_path / "input")])
    path = tmp_path / "environments.toml"
    path.write_text(f"""
        [local]
        csv_root = "{tmp_path}/input"
        topic.folder = "{tmp_path}/topic"
        event_type = "Other"
    """)
    return str(path)


def test_publish_with_outbox_is_idempotent_per_load_date(
    spark, config, tmp_path, capsys, monkeypatch
):
    monkeypatch.setenv(cli.MASK_SECRET_VARIABLE, "made-up-secret")
    for _ in range(2):
        cli.main(
            [
                "publish",
                "local",
                "2025-06-30",
                "--config",
                config,
                "--mask",
                "--outbox",
                str(tmp_path / "out"),
            ]
        )
    assert capsys.readouterr().out.startswith("run-")
    published = records(
        decode_messages(FolderTopic(str(tmp_path / "topic")).read(spark))
    )
    assert len(published) == 30
    assert all(
        '"taxId":"****' in row["payload"] and "addressLine1" not in row["payload"]
        for row in published
    )


def test_masked_csv_run_writes_no_plaintext_pii(spark, config, tmp_path, monkeypatch):
    written = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        written.append(str(spark.read.parquet(path).collect()))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setenv(cli.MASK_SECRET_VARIABLE, "made-up-secret")
    cli.main(["publish", "local", "2025-06-30", "--mask", "--config", config])
    accounts_df = spark.read.csv(str(tmp_path / "input" / "accounts"), header=True)
    pii_values = {
        value
        for row in accounts_df.select("legal_title_1", "tax_id").collect()
        for value in row
    }
    assert written and not any(
        value in text for value in pii_values for text in written
    )


def test_malformed_record_aborts_run_before_publishing(config, tmp_path):
    (tmp_path / "input" / "parties" / "extra.csv").write_text("header\ntoo,few\n")
    with pytest.raises(SystemExit, match="1 in parties"):
        cli.main(["publish", "local", "2025-06-30", "--config", config])
    assert not (tmp_path / "topic").exists()


def test_cli_publishes_changes_between_load_dates(spark, config, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no accounts of load date 2025-07-07"):
        cli.main(["changes", "local", "2025-06-30", "2025-07-07", "--config", config])
    assert not (tmp_path / "topic").exists()

    (tmp_path / "input" / "accounts" / "later.csv").write_text(
        "header\n2025-07-07,1,new,,,,,,,,\n"
    )
    cli.main(["changes", "local", "2025-06-30", "2025-07-07", "--config", config])
    assert capsys.readouterr().out == "DELETE: 30\nINSERT: 1\n"
    published_df = decode_messages(FolderTopic(str(tmp_path / "topic")).read(spark))
    assert bag(published_df, "event_type") == {(None,): 30, ("Other",): 1}


def test_cli_backfill_query_and_list(spark, config, tmp_path, capsys, awkward_dir):
    cli.main(["backfill", "local", str(tmp_path / "archive"), "--config", config])
    assert capsys.readouterr().out == "2025-06-30\n"
    archived_df = decode_messages(spark.read.parquet(str(tmp_path / "archive")))
    assert bag(archived_df, "event_type") == {("Other",): 30}
    cli.main(
        [
            "query",
            "active_account_count",
            awkward_dir,
            "--output",
            str(tmp_path / "count"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "count")).columns == [
        "active_rows",
        "all_rows",
    ]
    cli.main(["list"])
    assert (
        "publish_contracts_from_catalog: Run the daily job" in capsys.readouterr().out
    )


def test_cli_export_load_and_lookalike(spark, config, tmp_path, capsys):
    export_dir = str(tmp_path / "exported")
    synthetic_dir = str(tmp_path / "invented")
    with scratch_database(spark) as database:
        with open(config, "a") as file:
            file.write(
                f'\n[qa]\ndatabase = "{database}"\nbuckets = 2\ntopic.folder = "unused"\n'
            )
        cli.main(["export", "local", export_dir, "--config", config])
        cli.main(["load", "qa", export_dir, "--config", config])
        cli.main(
            ["lookalike", "qa", "1.5", "2025-06-30", synthetic_dir, "--config", config]
        )
    assert capsys.readouterr().out == "2025-06-30\n"
    assert spark.read.csv(f"{synthetic_dir}/accounts", header=True).count() == 45
