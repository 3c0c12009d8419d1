"""Tests for ingesting and scoring JSON Lines directories. All addresses and malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from ledgerscore.cli import main
from ledgerscore.errors import InputError
from ledgerscore.plans.ingest import land_json_lines
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.versioned import Table
from tests.helpers import list_files_recursively
from tests.small_world import write_small_dataset

RECORD = {
    "from": "a",
    "timestamp": 5,
    "action": "deposit",
    "actionData": {"amount": "7"},
}
MAPPING = {
    "wallet": ["who's", "by"],
    "time": ["at"],
    "action": ["did"],
    "amount": ["sum.raw?"],
    "token": ["sum.of"],
}


def write_lines(directory, files):
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "\n".join(
                line if isinstance(line, str) else json.dumps(line) for line in lines
            )
        )
    return str(directory)


def test_ingests_each_file_once_and_rejects_modified_files(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in",
        {"_a": [RECORD, "", "{,", RECORD], ".b": [RECORD, {"userWallet": "b"}]},
    )
    land_json_lines(spark, input_dir, tmp_path / "out")
    write_lines(tmp_path / "in", {"c": [{"from": "c"}]})

    landing_zone = land_json_lines(spark, input_dir, tmp_path / "out")

    assert sorted(
        landing_zone.records()
        .select("wallet_key", "amount", "walletaddress", "token")
        .collect()
    ) == [
        *[("from", 7, "a", "UNKNOWN")] * 2,
        *[("userWallet", 0, "b", "UNKNOWN"), ("userWallet", 7, None, "UNKNOWN")],
    ]
    quarantined = landing_zone.quarantine().drop("file_id").collect()
    assert sorted(quarantined) == [
        ("missing_field", '{"from": "c"}'),
        ("unreadable", "{,"),
    ]
    with pytest.raises(InputError, match="in/c changed"):
        land_json_lines(
            spark, write_lines(tmp_path / "in", {"c": [RECORD]}), tmp_path / "out"
        )


def test_score_mapped_applies_field_mapping_and_reports_missing_fields(
    spark, sample_dir, tmp_path, capsys
):
    ModelFolder(spark, tmp_path / "model").save(
        Inputs(spark, write_small_dataset(tmp_path / "data", sample_dir)).model
    )
    valid_record = {"by": "a", "at": 5, "did": "deposit", "sum": {"raw?": 7, "of": "X"}}
    files = {
        "one": [
            valid_record,
            valid_record | {"sum": 3},
            valid_record | {"sum": {"of": None}},
        ]
    }
    files |= {"two": [valid_record, {"who's": None}], "bad": [{}, "x"]}
    input_dir = write_lines(tmp_path / "in", files)
    output = tmp_path / "out"

    def run_score_mapped(mapping, model_subdir):
        return main(
            [
                "score-mapped",
                input_dir,
                json.dumps(mapping),
                str(tmp_path / model_subdir),
                str(output),
            ]
        )

    assert (
        run_score_mapped(MAPPING | {"token": []}, "model") == 1
        and "keys for token" in capsys.readouterr().err
    )
    assert run_score_mapped(MAPPING, "nowhere") == 1 and not list_files_recursively(
        output
    )
    assert run_score_mapped(MAPPING, "model") == 0

    assert Table(spark, output / "scores").read().collect() == [
        ("a", 3, 1, 2, 7, 0, 1, 900)
    ]
    report = {
        Path(row.file_name).name: row
        for row in Table(spark, output / "files").read().collect()
    }
    assert {
        name: (row.wallet_key, row.missing_fields, row.unreadable_lines)
        for name, row in report.items()
    } == {
        **{
            "one": ("by", [], 0),
            "two": ("who's", [], 0),
            "bad": (None, list(MAPPING), 1),
        }
    }
