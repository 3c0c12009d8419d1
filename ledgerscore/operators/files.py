"""Validate and parse JSON transaction files stored as rows with a ``json_text`` column."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerscore.functions.literals import array_expr
from ledgerscore.functions.records import (
    RECORD_SCHEMA,
    REQUIRED_FIELDS,
    STRICT_JSON,
    WALLET_KEYS,
    event_columns,
)

VALIDATION_COLUMNS = ("status", "wallet_key", "record_count", "missing_fields")
REJECTION_TYPE = "STRUCT<file_id: BIGINT, file_name: STRING, status: STRING, missing_fields: ARRAY<STRING>>"


def validate_files(files: DataFrame) -> DataFrame:
    """Add ``VALIDATION_COLUMNS`` and the parsed ``records`` to each file.

    ``status`` is ``unreadable`` unless the text is exactly one JSON array of objects. Otherwise it is ``empty``,
    ``no_wallet_key``, ``missing_field`` or ``ok``. A key counts as present if any record has it, even with a
    null value.
    """

    def has_key_expr(key: str) -> str:
        return f"exists(records, record -> record.`{key}` IS NOT NULL)"

    # A well-formed array of objects contains a key if and only if it contains a double quote.
    status = file_status(
        is_readable="records IS NOT NULL", has_keys="""contains(json_text, '"')"""
    )
    return (
        _with_records(files)
        .selectExpr(
            "*",
            f"{_first_wallet_key(has_key_expr)} AS wallet_key",
            "bigint(array_size(records)) AS record_count",
            f"IF(records IS NULL, NULL, {_missing_fields(has_key_expr)}) AS missing_fields",
        )
        .selectExpr("*", f"{status} AS status")
    )


def file_status(is_readable: str, has_keys: str) -> str:
    """Build the SQL expression for a file's status. Requires the ``wallet_key`` and ``missing_fields`` columns."""
    return f"""CASE WHEN NOT ({is_readable}) THEN 'unreadable'
        WHEN NOT ({has_keys}) THEN 'empty'
        WHEN wallet_key IS NULL THEN 'no_wallet_key'
        WHEN array_size(missing_fields) > 0 THEN 'missing_field'
        ELSE 'ok' END"""


def _first_wallet_key(has_key_expr: Callable[[str], str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {has_key_expr(key)} THEN '{key}'" for key in WALLET_KEYS)
        + " END"
    )


def _missing_fields(has_key_expr: Callable[[str], str]) -> str:
    return (
        "array_compact("
        + array_expr(
            f"IF({has_key_expr(key)}, NULL, '{key}')" for key in REQUIRED_FIELDS
        )
        + ")"
    )


def _with_records(files: DataFrame) -> DataFrame:
    """Add the parsed ``records`` column, which is null unless the text is exactly one JSON array of objects.

    Spark's parser ignores text after the first value and returns partial results on error. To detect both, the
    text is wrapped in an envelope with a trailing checksum. The result is valid only if the checksum directly
    follows the array and the corrupt record column is null.
    """
    checksum = "xxhash64(json_text)"
    envelope = f"""concat('{{"body":[', json_text, ',[{{"timestamp":', string({checksum}), '}}]]}}')"""
    schema = f"body ARRAY<ARRAY<STRUCT<{RECORD_SCHEMA}>>>, error STRING"
    options = ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON.items())
    is_valid = f"""parsed.error IS NULL
        AND try_cast(get(get(parsed.body, 1), 0).timestamp AS BIGINT) = {checksum}
        AND NOT exists(get(parsed.body, 0), record -> record IS NULL)"""
    return files.selectExpr(
        "*",
        f"from_json({envelope}, '{schema}', map({options}, 'columnNameOfCorruptRecord', 'error')) AS parsed",
    ).selectExpr(
        "* EXCEPT (parsed)", f"IF({is_valid}, get(parsed.body, 0), NULL) AS records"
    )


def explode_files(
    files: DataFrame, keep_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Explode accepted files into one event per record, with ``record_index`` and the file's ``keep_columns``."""
    return _explode_records(
        files, keep_columns, "posexplode(IF(status = 'ok', records, NULL))"
    )


def parse_files_with_rejections(
    files: DataFrame, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse files once, returning the events of accepted files and a placeholder row for each rejected file.

    Every row has ``file_id`` and the file's ``keep_columns``. Placeholder rows have a non-null ``rejection``,
    which ``get_rejected_files`` reads. Use it as a grouping key to preserve it through downstream aggregations.
    """
    metadata = ("file_id", "file_name", "status", "missing_fields")
    rows = _explode_records(
        files,
        [*metadata, *keep_columns],
        "posexplode_outer(IF(status = 'ok', records, NULL))",
    )
    rejection = f"IF(status = 'ok', NULL, struct({', '.join(metadata)})) AS rejection"
    return rows.selectExpr(f"* EXCEPT ({', '.join(metadata[1:])})", rejection)


def get_rejected_files(rows: DataFrame) -> DataFrame:
    """Return the id, name, status and missing fields of each file rejected by ``parse_files_with_rejections``."""
    return rows.filter("rejection IS NOT NULL").select("rejection.*")


def _explode_records(
    files: DataFrame, keep_columns: Sequence[str], generator_expr: str
) -> DataFrame:
    wallet_expr = (
        "CASE wallet_key "
        + " ".join(f"WHEN '{key}' THEN record.`{key}`" for key in WALLET_KEYS)
        + " END"
    )
    return (
        validate_files(files)
        .selectExpr("*", f"{generator_expr} AS (record_index, record)")
        .selectExpr(*keep_columns, "record_index", *event_columns(wallet_expr))
    )
