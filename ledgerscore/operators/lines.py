"""Validate and parse JSON Lines files stored as rows with ``file_id``, ``file_name`` and ``line_text``.

For each field, a file uses the highest-priority candidate key present in any of its records. Each line is parsed
once, independently, recording the rank and value of its first matching candidate. The file's key is then resolved
as the minimum rank, so a file's lines never need to be collected in one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerscore.errors import InputError
from ledgerscore.functions import payload
from ledgerscore.functions.literals import (
    aliased_exprs,
    array_expr,
    aliased_columns,
    string,
    strings,
)
from ledgerscore.functions.numbers import parse_number
from ledgerscore.functions.records import WALLET_KEYS, parse_event_time
from ledgerscore.operators.files import file_status
from ledgerscore.operators.joins import skew_aware_join
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import WALLET

# Maps each field to its candidate keys in priority order. Nested keys use dot notation.
FieldMapping = Mapping[str, Sequence[str]]

NESTED_FIELDS = {
    "wallet": WALLET_KEYS,
    "time": ("timestamp",),
    "action": ("action",),
    "amount": ("actionData.amount",),
    "token": ("actionData.assetSymbol",),
}
COMMON_FIELDS = NESTED_FIELDS | {
    "action": ("action", "actionType"),
    "amount": ("actionData.amount", "value"),
    "token": ("actionData.assetSymbol", "asset"),
}

# Maps each field to (event column, expression that parses its variant value, default when the field is missing).
_EVENT_FIELDS = {
    "wallet": (WALLET, payload.value_if_type("wallet_value", "STRING"), "NULL"),
    "time": ("event_time", parse_event_time("time_value"), "NULL"),
    "action": ("action_name", payload.value_if_type("action_value", "STRING"), "NULL"),
    "amount": (
        "amount",
        f"coalesce({parse_number('try_cast(amount_value AS STRING)')}, 0D)",
        "0D",
    ),
    "token": (
        "token",
        "try_cast(token_value AS STRING)",
        string(payload.UNKNOWN_TOKEN),
    ),
}
_OBJECT = "MAP<STRING, VARIANT>"


def parse_lines_with_rejections(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into an event or ``rejected_text``, with its ``status`` and ``wallet_key``.

    A line that is not exactly one JSON object is ``unreadable`` and does not affect other lines. Records get the
    status that ``validate_files`` would assign to an array of all the records in their file.
    """
    mapping = NESTED_FIELDS | {"payload": ("actionData",)}
    required = {"action": "action", "payload": "actionData", "time": "timestamp"}
    # A complete record guarantees that its file is accepted, so its raw text can be dropped.
    is_complete = " AND ".join(
        f"{field}_rank IS NOT NULL" for field in ("wallet", *required)
    )
    parsed = materialize(
        _parse_candidate_fields(
            lines, mapping, f"IF({is_complete}, NULL, line_text) AS line_text"
        )
    )
    missing = array_expr(
        f"IF({field}_choice IS NULL, '{key}', NULL)" for field, key in required.items()
    )
    files = _resolve_file_keys(parsed, mapping).selectExpr(
        "* EXCEPT (file_name)",
        _resolved_key_expr("wallet", mapping),
        f"array_compact({missing}) AS missing_fields",
    )
    validated = skew_aware_join(parsed, materialize(files), ["file_id"]).selectExpr(
        "*",
        f"{file_status(is_readable='keys IS NOT NULL', has_keys='has_keys')} AS status",
    )
    return validated.selectExpr(
        "file_id",
        "status",
        "IF(status = 'unreadable', NULL, wallet_key) AS wallet_key",
        *(
            f"IF(status = 'ok', {value}, NULL) AS {column}"
            for column, value in _event_value_exprs().items()
        ),
        "IF(status = 'ok', NULL, line_text) AS rejected_text",
    )


def map_records(lines: DataFrame, mapping: FieldMapping) -> tuple[DataFrame, DataFrame]:
    """Return events from files that contain every mapped field, and a report with one row per file.

    The report lists the resolved key for each field, any ``missing_fields`` that caused the file to be rejected,
    and the counts of ``records`` and ``unreadable_lines``.
    """
    if unmapped := [
        field
        for field in _EVENT_FIELDS
        if not mapping.get(field) or isinstance(mapping[field], str)
    ]:
        raise InputError(
            f"the field mapping has no list of keys for {', '.join(unmapped)}"
        )
    mapping = {field: mapping[field] for field in _EVENT_FIELDS}
    parsed = materialize(_parse_candidate_fields(lines, mapping))
    missing = array_expr(
        f"IF({field}_choice IS NULL, '{field}', NULL)" for field in mapping
    )
    files = materialize(
        _resolve_file_keys(parsed, mapping).selectExpr(
            "*", f"array_compact({missing}) AS missing_fields"
        )
    )
    accepted = files.filter("size(missing_fields) = 0").drop("file_name")
    events = skew_aware_join(
        parsed.filter("keys IS NOT NULL"), accepted, ["file_id"]
    ).selectExpr(*aliased_exprs(_event_value_exprs()))
    key_exprs = (_resolved_key_expr(field, mapping) for field in mapping)
    return events, files.selectExpr(
        "file_id",
        "file_name",
        *key_exprs,
        "missing_fields",
        "records",
        "unreadable_lines",
    )


def _parse_candidate_fields(
    lines: DataFrame, mapping: FieldMapping, *extra_columns: str
) -> DataFrame:
    """Extract the rank and value of each field's first matching key, plus a ``keys`` count (null if unreadable)."""

    def value_at(path: str) -> str:
        parent, _, key = path.rpartition(".")
        return f"try_element_at({f'try_cast({value_at(parent)} AS {_OBJECT})' if parent else 'record'}, {string(key)})"

    match_exprs = {}
    for field, paths in mapping.items():
        rank_cases = " ".join(
            f"WHEN {value_at(path)} IS NOT NULL THEN {rank}"
            for rank, path in enumerate(paths)
        )
        match_exprs[f"{field}_rank"] = f"CASE {rank_cases} END"
        match_exprs[f"{field}_value"] = f"coalesce({', '.join(map(value_at, paths))})"
    return (
        lines.filter(r"btrim(line_text, ' \t') <> ''")
        .selectExpr(
            "*",
            f"{payload.parse_json_with_checksum('try_validate_utf8(line_text)')} AS sealed",
        )
        .selectExpr(
            "*",
            f"{payload.extract_verified_value('sealed', 'line_text', _OBJECT)} AS record",
        )
        .selectExpr("*", *aliased_exprs(match_exprs))
        .selectExpr(
            "file_id",
            "file_name",
            "array_size(map_keys(record)) AS keys",
            *(f"{field}_rank" for field in mapping),
            *(f"{value} AS {column}" for column, value, _ in _EVENT_FIELDS.values()),
            *extra_columns,
        )
    )


def _resolve_file_keys(parsed: DataFrame, mapping: FieldMapping) -> DataFrame:
    min_ranks = {f"{field}_choice": f"min({field}_rank)" for field in mapping}
    counts = {
        "has_keys": "max(keys) > 0",
        "records": "count(keys)",
        "unreadable_lines": "count_if(keys IS NULL)",
    }
    return parsed.groupBy("file_id", "file_name").agg(
        *aliased_columns(**min_ranks, **counts)
    )


def _resolved_key_expr(field: str, mapping: FieldMapping) -> str:
    return f"get({strings(mapping[field])}, {field}_choice) AS {field}_key"


def _event_value_exprs() -> dict[str, str]:
    return {
        column: f"IF({field}_rank = {field}_choice, {column}, {default})"
        for field, (column, _, default) in _EVENT_FIELDS.items()
    }
