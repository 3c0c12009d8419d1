"""Tests for JSON input, JSON output and the CLI. All addresses and malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from ledgerscore.cli import main
from ledgerscore.errors import InputError
from ledgerscore.model import ScoreBand, ScoringModel
from ledgerscore.operators.files import validate_files
from ledgerscore.plans import file_scoring, ingest, scoring
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources import score_json
from ledgerscore.sources.json_input import read_json_files, read_json_lines
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.score_json import ScoreExport, read_scores, write_score_object
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import Table
from ledgerscore.stores.landing import LandingZone
from tests.helpers import (
    Outage,
    assert_same_rows,
    run_sql_definition,
    list_files_recursively,
    inject_commit_failure,
    setting,
)

RECORD = '{"userWallet": "a", "timestamp": 1, "action": "deposit", "actionData": {}}'
STATUSES = {
    f"\n [ {RECORD} ] \n": "ok",
    '[{"from": null}, {"timestamp": null, "action": null, "actionData": null}]': "ok",
    '[{"userWallet": "a", "action": "deposit"}]': "missing_field",
    '[{"userwallet": "a"}]': "no_wallet_key",
    "[{}, {}]": "empty",
    RECORD: "unreadable",
    f"[{RECORD}, 1]": "unreadable",
    f"[{RECORD}, null]": "unreadable",
    f'[{RECORD}, ""]': "unreadable",
    f"[{RECORD},]": "unreadable",
    f"[{RECORD}] []": "unreadable",
    f"[{RECORD}], []": "unreadable",
    f"[{RECORD}]]}}": "unreadable",
    f'[{{"actionData": {{"amount": 01}}}}, {RECORD}]': "unreadable",
    f'[{{"action": "\\x"}}, {RECORD}]': "unreadable",
    f'[{{"other": NaN}}, {RECORD}]': "unreadable",
    f"[{{'other': 1}}, {RECORD}]": "unreadable",
}


def make_transactions(*wallets, key="userWallet"):
    return [
        {
            key: wallet,
            "timestamp": 1709251200000 + 86400000 * day,
            "action": "deposit",
            "actionData": {"amount": "5"},
        }
        for day, wallet in enumerate(wallets)
    ]


def make_scores_df(spark, scores):
    return create_local_df(
        spark, scores.items(), "walletaddress STRING, credit_score INT"
    )


def read_written_objects(directory):
    """Return each file's contents by name, skipping the local file system's ``.crc`` checksum files."""
    return {
        path.name: path.read_text()
        for path in Path(directory).iterdir()
        if path.suffix != ".crc"
    }


@pytest.fixture
def model_dir(spark, sample_dir, tmp_path):
    ModelFolder(spark, tmp_path / "models").save(Inputs(spark, sample_dir).model)
    return str(tmp_path / "models")


def test_validate_files_assigns_expected_statuses(spark):
    files = create_local_df(spark, [[text] for text in STATUSES], "json_text STRING")

    assert (
        dict(validate_files(files).select("json_text", "status").collect()) == STATUSES
    )


def test_reads_each_file_once_regardless_of_name(spark, tmp_path):
    contents = {
        "plain.json": "[]",
        "with space.json": "[1]",
        "100%25 ü+.json": "[2]",
        "nothing here.json": "",
    }
    contents |= {
        "_b.json": "[3]",
        ".c+ %.json": "[4]",
        "_empty": "",
        "x/_y/x.json": "[5]",
        "x/_a=b": "[6]",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    files = read_json_files(spark, tmp_path).select("file_name", "json_text").collect()

    assert sorted(files) == sorted(
        (f"file:{tmp_path}/{name}", text) for name, text in contents.items()
    )
    assert [
        row.json_text for row in read_json_files(spark, tmp_path / "_b.json").collect()
    ] == ["[3]"]


def test_oversized_file_raises_input_error(spark, tmp_path):
    (tmp_path / "large.json").write_text(json.dumps(make_transactions(*"abc")))

    with pytest.raises(InputError, match="large.json .* JSON Lines"):
        read_json_files(spark, tmp_path, max_bytes=100)


def test_score_command_combines_valid_files_and_reports_rejected_files(
    spark, model_dir, tmp_path
):
    input_dir = tmp_path / "in box"
    output = tmp_path / "my scores.json"
    input_dir.mkdir()
    (input_dir / "one.json").write_text(
        json.dumps(make_transactions("b", "a", None), indent=2)
    )
    (input_dir / "two.json").write_text(
        json.dumps(make_transactions("B", "a", key="from"))
    )
    (input_dir / "cut.json").write_text(json.dumps(make_transactions("lost"))[:-9])
    (input_dir / "blank.json").write_text("")

    assert main(["score", str(input_dir), str(output), "--model-dir", model_dir]) == 0

    scores = json.loads(output.read_text())
    assert list(scores) == ["B", "a", "b"]
    assert output.read_text() == json.dumps(scores, indent=4)
    rejected = Table(spark, f"{output}.d/rejected").read().collect()
    reasons = {Path(row.file_name).name: row.status for row in rejected}
    assert reasons == {"cut.json": "unreadable", "blank.json": "unreadable"}

    assert (
        main(
            [
                "score",
                str(input_dir / "two.json"),
                str(output),
                "--model-dir",
                model_dir,
            ]
        )
        == 0
    )
    assert list(json.loads(output.read_text())) == ["B", "a"]
    assert Table(spark, f"{output}.d/rejected").read().isEmpty()


def test_score_command_requires_input_path(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["score"])

    assert exc_info.value.code != 0 and "usage:" in capsys.readouterr().err


def test_score_command_writes_nothing_without_model_or_wallets(
    spark, model_dir, tmp_path, capsys
):
    (tmp_path / "in.json").write_text(json.dumps(make_transactions(None)))
    files_before = list_files_recursively(tmp_path)
    args = [
        "score",
        str(tmp_path / "in.json"),
        str(tmp_path / "out.json"),
        "--model-dir",
    ]

    assert main([*args, str(tmp_path / "nowhere")]) == 1
    assert "is missing its" in capsys.readouterr().err
    assert main([*args, model_dir]) == 0
    assert list_files_recursively(tmp_path) == files_before


def test_train_then_score_on_json_lines(spark, tmp_path):
    log_path = tmp_path / "log.jsonl"
    log_path.write_text("\n".join(map(json.dumps, make_transactions(*"aaaaaabbc"))))
    common_args = ["--json-lines", "--model-dir", str(tmp_path / "models")]

    assert main(["train", str(log_path), "--clusters", "2", *common_args]) == 0
    assert main(["score", str(log_path), str(tmp_path / "out.json"), *common_args]) == 0

    assert len(ModelFolder(spark, tmp_path / "models").load().centroids) == 2
    assert set(json.loads((tmp_path / "out.json").read_text()).values()) == {250, 750}


def test_score_command_supports_epoch_seconds_and_as_of_date(spark, tmp_path):
    bands = {0: ScoreBand(900, 900), 1: ScoreBand(100, 100)}
    recency_model = ScoringModel(
        ["last_transaction_recency_days"],
        [0.0],
        [1.0],
        [0.0],
        [[1.0]],
        [[0.0], [9.0]],
        bands,
    )
    ModelFolder(spark, tmp_path / "models").save(recency_model)
    records_in_seconds = [
        record | {"timestamp": record["timestamp"] // 1000}
        for record in make_transactions("a", "b")
    ]
    (tmp_path / "in.json").write_text(json.dumps(records_in_seconds))
    path_args = [
        str(tmp_path / "in.json"),
        str(tmp_path / "out.json"),
        "--model-dir",
        str(tmp_path / "models"),
    ]

    assert main(["score", *path_args, "--seconds", "--as-of", "2024-03-06"]) == 0

    assert json.loads((tmp_path / "out.json").read_text()) == {"a": 100, "b": 900}


def test_run_command_passes_options_to_the_job(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "rows")

    assert (
        main(
            [
                "run",
                "wallet_drilldown",
                awkward_dir,
                "--transactions",
                "2",
                "--result",
                result_path,
            ]
        )
        == 0
    )

    assert {row.tx_rank for row in spark.read.parquet(result_path).collect()} == {1, 2}


def test_read_json_lines_requires_wallet_key(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text(
        json.dumps(make_transactions("a", key="account")[0])
    )

    with pytest.raises(InputError, match="walletaddress"):
        read_json_lines(spark, tmp_path)


def test_each_scored_file_gets_one_sorted_score_file(spark, awkward_dir, tmp_path):
    expected = {}
    for row in sorted(
        file_scoring.score_each_file(spark, awkward_dir, tmp_path).collect()
    ):
        expected.setdefault(f"file-{row.file_id}.json", []).append(
            (row.walletaddress, row.credit_score)
        )

    written = read_written_objects(*tmp_path.glob("scores/0*"))
    assert {
        name: list(json.loads(text).items()) for name, text in written.items()
    } == expected


def test_export_directory_contains_valid_json_shards(spark, awkward_dir, tmp_path):
    rows = scoring.export_score_shards(spark, awkward_dir, tmp_path).collect()

    shards = [
        json.loads(text) for text in read_written_objects(*tmp_path.glob("0*")).values()
    ]
    assert len(shards) == len({row.shard for row in rows})
    assert all(
        list(scores) == sorted(scores) and len({wallet[:4] for wallet in scores}) == 1
        for scores in shards
    )
    assert sum(map(len, shards)) == len(rows)


def test_export_fully_replaces_previous_version(spark, tmp_path):
    export = ScoreExport(spark, tmp_path)
    assert export.write(
        make_scores_df(spark, {}), "walletaddress"
    ) is None and not list_files_recursively(tmp_path)
    export.write(make_scores_df(spark, {"old": 1, "kept": 2}), "walletaddress")

    export_dir = export.write(make_scores_df(spark, {"kept": 3}), "walletaddress")

    assert list(read_written_objects(export_dir)) == ["kept.json"]
    assert export.read().collect() == [("kept", "kept", 3, 1)]
    export.write(make_scores_df(spark, {}), "walletaddress")
    assert export.read().isEmpty()


def test_task_failure_after_write_leaves_no_orphan_files(spark, tmp_path, monkeypatch):
    write_files = score_json._write_files

    def fail_on_first_attempt(*args):
        counts = list(write_files(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return iter(counts)

    monkeypatch.setattr(score_json, "_write_files", fail_on_first_attempt)
    shards = {f"{name}.json": {f"{name}{i}": i for i in range(3)} for name in "abcd"}
    scores = {
        wallet: score
        for entries in shards.values()
        for wallet, score in entries.items()
    }

    export_dir = ScoreExport(spark, tmp_path).write(
        make_scores_df(spark, scores), "left(walletaddress, 1)"
    )

    assert read_written_objects(export_dir) == {
        name: json.dumps(entries, indent=4) for name, entries in shards.items()
    }


def test_export_round_trips_arbitrary_addresses(spark, tmp_path):
    scores = {
        "": 0,
        "x" * 60_000: 1,
        '": 5, "': 2,
        "\\": 3,
        "\x00\r\u2028$1": 4,
        '\\"' * 5000: 5,
    }
    export = ScoreExport(spark, tmp_path)

    export_dir = export.write(make_scores_df(spark, scores), "'all'")

    assert json.loads(Path(export_dir, "all.json").read_text()) == scores
    assert (
        dict(export.read().select("walletaddress", "credit_score").collect()) == scores
    )


def test_large_score_object_is_sorted_across_partitions_and_overwrites_existing_file(
    spark, tmp_path
):
    scores = spark.range(600_000).selectExpr(
        "hex(id * 7919) AS walletaddress", "int(id % 1000) AS credit_score"
    )
    (tmp_path / "scores.json").write_text('{"stale": 1}')

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert write_score_object(scores, tmp_path / "scores.json")

    expected = dict(sorted((f"{i * 7919:X}", i % 1000) for i in range(600_000)))
    assert read_written_objects(tmp_path) == {
        "scores.json": json.dumps(expected, indent=4)
    }
    assert (
        dict(
            zip(
                *read_scores(spark, tmp_path / "scores.json")
                .toArrow()
                .to_pydict()
                .values()
            )
        )
        == expected
    )


def test_multi_partition_shard_round_trips_as_single_json_object(spark, tmp_path):
    large_shard = {f'a{i:03d}"}},': i for i in range(500)}
    export = ScoreExport(spark, tmp_path)

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        export_dir = export.write(
            make_scores_df(spark, large_shard | {"b": 7}), "left(walletaddress, 1)"
        )

    assert read_written_objects(export_dir) == {
        "a.json": json.dumps(large_shard, indent=4),
        "b.json": json.dumps({"b": 7}, indent=4),
    }
    expected = [
        ("a", wallet, score, score + 1) for wallet, score in large_shard.items()
    ] + [("b", "b", 7, 1)]
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        assert sorted(export.read().collect()) == expected


def test_shard_parts_are_concatenated_by_retryable_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(score_json.Storage, "join_files")
    shards = {
        f"{name}.json": {f"{name}{i:040d}": i for i in range(30_000)} for name in "ab"
    }
    scores = make_scores_df(spark, shards["a.json"] | shards["b.json"])
    export_dirs = [ScoreExport(spark, tmp_path).write(scores, "left(walletaddress, 1)")]
    join_files = score_json._join_files

    def fail_on_first_attempt(*args):
        results = list(join_files(*args))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return iter(results)

    monkeypatch.setattr(score_json, "_join_files", fail_on_first_attempt)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        export_dirs.append(
            ScoreExport(spark, tmp_path).write(scores, "left(walletaddress, 1)")
        )

    expected = {name: json.dumps(entries, indent=4) for name, entries in shards.items()}
    assert all(
        read_written_objects(export_dir) == expected for export_dir in export_dirs
    )


def test_ingest_recovers_from_commit_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    with inject_commit_failure(2), pytest.raises(Outage):
        ingest.ingest_transaction_files(spark, awkward_dir, tmp_path)

    ingest.ingest_transaction_files(spark, awkward_dir, tmp_path)
    ingested_df = ingest.ingest_transaction_files(spark, awkward_dir, tmp_path)

    assert_same_rows(
        ingested_df, run_sql_definition(awkward_dir, "ingest_transaction_files")
    )
    statuses = run_sql_definition(awkward_dir, "validate_transaction_files")
    quarantined = (
        LandingZone(spark, tmp_path)
        .quarantine.read()
        .select("file_id", "status")
        .collect()
    )
    assert sorted(quarantined) == sorted(
        (row["file_id"], row["status"]) for row in statuses if row["status"] != "ok"
    )
