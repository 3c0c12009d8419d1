"""Schemas and readers for the Parquet input tables, and a helper for building small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "wallet_transactions": """tx_id BIGINT, user_wallet STRING, from_address STRING, to_address STRING,
        timestamp_ms BIGINT, action_name STRING, action_data STRING, ingested_at TIMESTAMP""",
    "transaction_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP, json_text STRING",
    "transaction_lines": "line_id BIGINT, file_id BIGINT, line_text STRING",
    "model_bundles": """model_name STRING, feature_names ARRAY<STRING>, scaler_means ARRAY<DOUBLE>,
        scaler_scales ARRAY<DOUBLE>, pca_means ARRAY<DOUBLE>, pca_components ARRAY<ARRAY<DOUBLE>>,
        centroids ARRAY<ARRAY<DOUBLE>>,
        score_bands ARRAY<STRUCT<cluster_id: INT, min_score: INT, max_score: INT>>""",
    "goodness_weights": "feature STRING, weight DOUBLE",
    "assets": "asset_symbol STRING, decimals INT, reference_rate DOUBLE",
    "asset_prices": "quote_id BIGINT, asset_symbol STRING, quoted_at TIMESTAMP, price DOUBLE",
    "protocol_events": """event_id BIGINT, protocol STRING, from_address STRING, to_address STRING,
        timestamp_s BIGINT, action_type STRING, asset_symbol STRING, raw_value STRING""",
    "action_mappings": "protocol STRING, action_type STRING, action_name STRING",
    "offchain_signals": """signal_id BIGINT, walletaddress STRING, observed_at TIMESTAMP,
        account_age_days STRING, reputation DOUBLE""",
    "review_requests": "request_id BIGINT, walletaddress STRING, requested_at TIMESTAMP",
    "wallet_labels": "walletaddress STRING, defaulted BOOLEAN, analyst_rating INT, is_holdout BOOLEAN",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's ``<name>.parquet`` file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files so that a missing column is an error."""
    return spark.read.parquet(get_table_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow provides size statistics and avoids Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
