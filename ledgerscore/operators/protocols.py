"""Unify event logs across lending protocols and report on their wallets and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerscore.functions.flows import is_action
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.numbers import parse_number
from ledgerscore.functions.payload import UNKNOWN_TOKEN
from ledgerscore.functions.text import normalize_address, normalize_ascii
from ledgerscore.functions.windows import over
from ledgerscore.model import ScoringModel
from ledgerscore.operators.features import features_per_scope
from ledgerscore.operators.joins import broadcast_if_small
from ledgerscore.operators.scoring import apply_model
from ledgerscore.sources.tables import create_local_df
from ledgerscore.vocabulary import ACTIONS, WALLET

MAIN_PROTOCOL = "main"
UNMAPPED_ACTION = "other"


def unify_logs(
    events_df: DataFrame, protocol_events_df: DataFrame, mappings_df: DataFrame
) -> DataFrame:
    """Union the main log and the other protocols' logs into one event table, without dropping rows.

    Addresses are normalised, and each protocol-specific name (``source_action``) is mapped to a canonical action.
    """
    main_df = events_df.selectExpr(
        f"'{MAIN_PROTOCOL}' AS protocol",
        "tx_id AS source_id",
        f"{normalize_address(WALLET)} AS {WALLET}",
        "event_time",
        "action_name AS source_action",
        "action_name",
        "amount",
        "token",
    )
    other_protocols_df = protocol_events_df.join(
        broadcast_if_small(mappings_df), ["protocol", "action_type"], "left"
    ).selectExpr(
        "protocol",
        "event_id AS source_id",
        f"{normalize_address('from_address')} AS {WALLET}",
        "timestamp_seconds(timestamp_s) AS event_time",
        "action_type AS source_action",
        f"IF(action_type IS NULL, NULL, coalesce(action_name, '{UNMAPPED_ACTION}')) AS action_name",
        f"coalesce({parse_number('raw_value')}, 0D) AS amount",
        f"coalesce(asset_symbol, '{UNKNOWN_TOKEN}') AS token",
    )
    return main_df.unionByName(other_protocols_df)


def compute_cross_protocol_scores(
    unified_df: DataFrame, model: ScoringModel
) -> DataFrame:
    """Score each wallet across all protocols and on the main protocol alone."""
    scopes = {"all": "true", "main": f"protocol = '{MAIN_PROTOCOL}'"}
    features_df = features_per_scope(unified_df, scopes, model.feature_columns)
    output_columns = ("total_transactions", "cluster_id", "credit_score")
    overall_aggs = {
        name: f"max(IF(scope = 'all', {name}, NULL))" for name in output_columns
    }
    scores_df = (
        apply_model(features_df, model, ["scope", WALLET])
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                **overall_aggs,
                main_only_score="max(IF(scope = 'main', credit_score, NULL))",
            )
        )
    )
    return (
        unified_df.groupBy(WALLET)
        .agg(*aliased_columns(protocols="count(DISTINCT protocol)"))
        .join(scores_df, WALLET)
    )


def compute_scores_by_role(events_df: DataFrame, model: ScoringModel) -> DataFrame:
    """Return each address's transaction count and score in two roles: wallet and sender (``from_address``)."""
    stack_expr = (
        f"stack(2, true, {WALLET}, false, from_address) AS (is_owner, {WALLET})"
    )
    role_events_df = events_df.selectExpr(
        "event_time", "action_name", "amount", "token", stack_expr
    )
    roles = {"wallet": "is_owner", "sender": "NOT is_owner"}
    return (
        apply_model(
            features_per_scope(role_events_df, roles, model.feature_columns),
            model,
            ["scope", WALLET],
        )
        .groupBy(WALLET)
        .pivot("scope", list(roles))
        .agg(
            *aliased_columns(
                transactions="max(total_transactions)", score="max(credit_score)"
            )
        )
    )


def summarize_protocol_activity(unified_df: DataFrame) -> DataFrame:
    """Aggregate each wallet's activity per protocol, ranking its protocols by first use and flagging the busiest."""
    return (
        unified_df.filter(f"{WALLET} IS NOT NULL")
        .groupBy(WALLET, "protocol")
        .agg(
            *aliased_columns(
                event_count="count(*)",
                first_time="min(event_time)",
                last_time="max(event_time)",
            )
        )
        .selectExpr(
            WALLET,
            "protocol",
            "event_count",
            f"event_count / sum(event_count) {over([WALLET])} AS event_share",
            "first_time",
            "last_time",
            f"row_number() {over([WALLET], 'event_count DESC, protocol')} = 1 AS is_busiest",
            f"row_number() {over([WALLET], 'first_time NULLS LAST, protocol')} AS entry_order",
        )
    )


def find_unknown_actions(unified_df: DataFrame, mappings_df: DataFrame) -> DataFrame:
    """Report source actions that no feature covers, suggesting a match where only case or padding differs."""
    main_mappings_df = create_local_df(
        unified_df.sparkSession,
        [(MAIN_PROTOCOL, action, action) for action in ACTIONS],
        "protocol STRING, action_type STRING, action_name STRING",
    )
    suggestions_df = (
        main_mappings_df.unionByName(
            mappings_df.filter(f"protocol <> '{MAIN_PROTOCOL}'").select(
                *main_mappings_df.columns
            )
        )
        .groupBy("protocol", *aliased_columns(folded=normalize_ascii("action_type")))
        .agg(*aliased_columns(suggested_action="min(action_name)"))
    )
    protocol_counts_df = unified_df.groupBy("protocol").agg(
        *aliased_columns(protocol_events="count(*)")
    )
    return (
        unified_df.filter(f"NOT {is_action(ACTIONS)}")
        .groupBy("protocol", "source_action")
        .agg(
            *aliased_columns(
                event_count="count(*)",
                wallets=f"count(DISTINCT {WALLET})",
                first_time="min(event_time)",
                last_time="max(event_time)",
            )
        )
        .selectExpr("*", f"{normalize_ascii('source_action')} AS folded")
        .join(protocol_counts_df, "protocol")
        .join(broadcast_if_small(suggestions_df), ["protocol", "folded"], "left")
        .selectExpr(
            "protocol",
            "source_action",
            "event_count",
            "wallets",
            "event_count / protocol_events AS protocol_share",
            "first_time",
            "last_time",
            "suggested_action",
        )
    )
