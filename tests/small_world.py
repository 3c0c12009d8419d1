"""A synthetic lending protocol dataset small enough to compute expected results by hand."""

from tests.helpers import time_at, make_log_row, write_tables

# The only PCA component is the transaction count. Wallets with up to 2 score 100; those with 3 or more score 900.
ACTIVITY_MODEL_BUNDLE = {
    "model_name": "current",
    "feature_names": ["total_transactions", "active_days"],
    "scaler_means": [0.0, 2.0],
    "scaler_scales": [1.0, 0.5],
    "pca_means": [0.0, 0.0],
    "pca_components": [[1.0, 0.0]],
    "centroids": [[1.0], [4.0]],
    "score_bands": [
        {"cluster_id": 0, "min_score": 0, "max_score": 200},
        {"cluster_id": 1, "min_score": 800, "max_score": 1000},
    ],
}

# Timestamps are relative to 1 March 2024. One AAA token is 10 base units and has a price of 2.
LOG = [
    make_log_row("ann", time_at(), "deposit", "100", tx_id=1),
    make_log_row("ann", time_at(days=1), "borrow", "60", tx_id=2),
    make_log_row(
        "ann", time_at(days=3), "repay", "20", tx_id=3, ingested_at=time_at(days=5)
    ),
    make_log_row("bob", time_at(days=1), "deposit", "50", tx_id=4, from_address="bob"),
    make_log_row("cy", time_at(days=31), "borrow", "junk", tx_id=5, from_address="bob"),
]


def write_small_dataset(output_dir, template_dir, **overrides):
    tables = {
        "wallet_transactions": LOG,
        "model_bundles": [ACTIVITY_MODEL_BUNDLE],
        "goodness_weights": [
            ("total_transactions", 0.5),
            ("active_days", 0.25),
            ("unknown", 9.0),
        ],
        "assets": [("AAA", 1, 2.0)],
        "asset_prices": [
            (1, "AAA", time_at(), 3.0),
            (2, "AAA", time_at(days=2), 9.0),
            (3, "AAA", time_at(days=2), 5.0),
        ],
        "review_requests": [
            (1, "ann", time_at(days=4)),
            (2, "ann", time_at(days=5)),
            (3, "cy", time_at(days=5)),
        ],
        "wallet_labels": [
            ("ann", False, 800, False),
            ("bob", False, 300, False),
            ("cy", True, 100, True),
        ],
    }
    return write_tables(output_dir, template_dir, **tables | overrides)
