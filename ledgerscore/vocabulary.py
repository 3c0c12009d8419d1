"""Column names and constants shared by all jobs."""

WALLET = "walletaddress"

# Lending actions with dedicated features, mapped to the label used in their amount feature names.
ACTIONS = {
    "deposit": "deposit",
    "borrow": "borrow",
    "repay": "repay",
    "redeemunderlying": "redeem",
    "liquidationcall": "liquidation_call",
}

# The columns of the feature table, in order. Saved models refer to them by these names.
FEATURES = (
    "total_transactions",
    "active_days",
    "duration_days",
    "unique_tokens_interacted",
    "transactions_per_day",
    "avg_time_between_tx_hours",
    "last_transaction_recency_days",
    "total_deposit_amount",
    "total_borrow_amount",
    "total_repay_amount",
    "total_redeem_amount",
    "total_liquidation_call_amount",
    "count_deposit",
    "count_borrow",
    "count_repay",
    "count_redeemunderlying",
    "count_liquidationcall",
    "avg_deposit_amount",
    "avg_borrow_amount",
    "avg_repay_amount",
    "avg_redeem_amount",
    "borrow_to_deposit_ratio",
    "repay_to_borrow_ratio",
    "redeem_to_deposit_ratio",
    "net_borrow_repay",
    "std_deposit_amount",
    "std_borrow_amount",
    "std_repay_amount",
)

# Optional features, computed only on request.
EXTRA_FEATURES = (
    "deposit_to_borrow_ratio",
    "net_value_change",
    "avg_transaction_value",
    "liquidation_flag",
)

# Added to the denominator of every ratio feature, so that a zero total gives a large finite ratio.
RATIO_EPSILON = 1e-9

# Scores range from 0 to MAX_SCORE. A wallet that the model cannot score defaults to NEUTRAL_SCORE.
MAX_SCORE = 1000
NEUTRAL_SCORE = 500
