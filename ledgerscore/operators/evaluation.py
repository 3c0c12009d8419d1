"""Evaluate scores against outcomes, other scores and open positions.

Windows over distinct scores stay small: a model has at most one score per cluster, plus the neutral score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerscore.functions.flows import (
    DEBT_SIGNS,
    SUPPLY_SIGNS,
    is_action,
    signed_amount,
)
from ledgerscore.functions.literals import double_literal, aliased_columns
from ledgerscore.functions.numbers import safe_divide
from ledgerscore.functions.windows import PRECEDING_ROWS_FRAME, over
from ledgerscore.vocabulary import WALLET

_NORMAL_QUANTILE_95 = 1.96


def with_liquidation_outcome(wallets: DataFrame, later_events: DataFrame) -> DataFrame:
    """Add a ``liquidated`` flag indicating whether the wallet has a liquidation in ``later_events``."""
    liquidated = (
        later_events.filter(is_action(["liquidationcall"]))
        .selectExpr(WALLET, "true AS liquidated")
        .distinct()
    )
    return wallets.join(liquidated, WALLET, "left").fillna(False, ["liquidated"])


def liquidation_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the wallet liquidation rate per score and its lift over the overall rate."""
    overall_rate = "sum(liquidated_wallets) OVER () / sum(wallets) OVER ()"
    return (
        outcomes.groupBy("credit_score")
        .agg(
            *aliased_columns(
                wallets="count(*)", liquidated_wallets="count_if(liquidated)"
            )
        )
        .selectExpr("*", "liquidated_wallets / wallets AS liquidation_rate")
        .selectExpr("*", f"{safe_divide('liquidation_rate', overall_rate)} AS lift")
    )


def outcomes_per_score(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the observed default rate, its 95% Wilson interval and the mean analyst rating per score.

    The interval shows how uncertain a band's default rate is when its cluster has few wallets.
    """
    z_squared = double_literal(_NORMAL_QUANTILE_95**2)
    center = f"(defaults + {z_squared} / 2)"
    margin = f"sqrt({z_squared} * (defaults * (1 - default_rate) + {z_squared} / 4))"
    return (
        scores.join(labels, WALLET, "left")
        .groupBy("credit_score")
        .agg(
            *aliased_columns(
                wallets="count(*)",
                mean_analyst_rating="avg(analyst_rating)",
                decided_wallets="count(defaulted)",
                defaults="count_if(defaulted)",
                default_rate="avg(double(defaulted))",
            )
        )
        .selectExpr(
            "*",
            f"({center} - {margin}) / (decided_wallets + {z_squared}) AS default_rate_low",
            f"({center} + {margin}) / (decided_wallets + {z_squared}) AS default_rate_high",
        )
    )


def default_separation(labelled_scores: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC and Kolmogorov-Smirnov statistic for good versus defaulted wallets.

    Both are derived from per-score counts, which avoids a pairwise comparison of wallets.
    """
    cumulative_window = over(["model_name"], "credit_score")
    model_window = over(["model_name"])
    cdf_diff = " - ".join(
        safe_divide(f"sum({label}) {cumulative_window}", f"sum({label}) {model_window}")
        for label in ("good", "bad")
    )
    return (
        labelled_scores.groupBy("model_name", "credit_score")
        .agg(
            *aliased_columns(good="count_if(NOT defaulted)", bad="count_if(defaulted)")
        )
        .selectExpr(
            "*",
            f"good * (sum(bad) {cumulative_window} - bad / 2D) AS pairs_won",
            f"abs({cdf_diff}) AS gap",
        )
        .groupBy("model_name")
        .agg(
            *aliased_columns(
                good_wallets="sum(good)",
                defaulted_wallets="sum(bad)",
                auc=safe_divide("sum(pairs_won)", "double(sum(good)) * sum(bad)"),
                ks="max(gap)",
            )
        )
    )


def probability_auc(
    predictions: DataFrame,
    probability_column: str,
    label_column: str,
    ranges: int = 1 << 16,
) -> DataFrame:
    """Return one row with the ``positives`` and ``negatives`` counts and the exact ``roc_auc`` of the predictions.

    Probabilities may all be distinct, so they are split into ``ranges`` equal-width buckets and sorted only
    within each bucket. Cross-bucket pairs are counted from the bucket totals.
    """
    negatives_below = f"coalesce(sum(negatives) {over(['part'], probability_column, PRECEDING_ROWS_FRAME)}, 0L)"
    lower_bucket_negatives = (
        f"coalesce(sum(negatives) OVER (ORDER BY part {PRECEDING_ROWS_FRAME}), 0L)"
    )
    return (
        predictions.groupBy(probability_column)
        .agg(
            *aliased_columns(
                positives=f"count_if({label_column})",
                negatives=f"count_if(NOT {label_column})",
            )
        )
        .selectExpr("*", f"floor({probability_column} * {ranges}) AS part")
        .selectExpr(
            "*", f"positives * ({negatives_below} + negatives / 2D) AS pairs_won"
        )
        .groupBy("part")
        .agg(
            *aliased_columns(
                positives="sum(positives)",
                negatives="sum(negatives)",
                pairs_won="sum(pairs_won)",
            )
        )
        .selectExpr(
            "positives",
            "negatives",
            f"pairs_won + double(positives) * {lower_bucket_negatives} AS pairs_won",
        )
        .selectExpr(
            "coalesce(sum(positives), 0L) AS positives",
            "coalesce(sum(negatives), 0L) AS negatives",
            f"{safe_divide('sum(pairs_won)', 'double(sum(positives)) * sum(negatives)')} AS roc_auc",
        )
    )


def score_transitions(rescored: DataFrame) -> DataFrame:
    """Count wallets and transactions for each transition from ``previous_score`` to ``credit_score``."""
    return (
        rescored.groupBy(
            "previous_score", *aliased_columns(current_score="credit_score")
        )
        .agg(
            *aliased_columns(wallets="count(*)", transactions="sum(total_transactions)")
        )
        .selectExpr(
            "previous_score",
            "current_score",
            "wallets",
            f"wallets / sum(wallets) {over(['previous_score'])} AS share_of_previous",
            "transactions",
        )
    )


def exposure_by_score(valued_events: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute outstanding supply and debt per score and token. Events without a valuation must have a null amount.

    Each wallet's per-token position is floored at 0, so one wallet's surplus cannot offset another's debt.
    """
    positions = (
        valued_events.filter(is_action([*SUPPLY_SIGNS, *DEBT_SIGNS]))
        .groupBy(WALLET, "token")
        .agg(
            *aliased_columns(
                valued_rows="count(amount)",
                borrows="count_if(action_name = 'borrow' AND amount IS NOT NULL)",
                supply=f"greatest(sum({signed_amount(SUPPLY_SIGNS, 'amount')}), 0D)",
                debt=f"greatest(sum({signed_amount(DEBT_SIGNS, 'amount')}), 0D)",
            )
        )
        .filter("valued_rows > 0")
    )
    return (
        positions.join(scores.select(WALLET, "credit_score"), WALLET)
        .groupBy("credit_score", "token")
        .agg(
            *aliased_columns(
                wallets="count(*)",
                borrowers="count_if(borrows > 0)",
                total_supply="sum(supply)",
                total_debt="sum(debt)",
                largest_debt="max(debt)",
            )
        )
    )
