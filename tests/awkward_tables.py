"""Small test tables with frequent edge cases. All addresses and corrupted texts are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow.parquet as pq

from ledgerscore.functions.times import to_epoch_ms
from ledgerscore.vocabulary import ACTIONS, FEATURES
from tests.helpers import make_log_row, write_tables

BOT_WALLET = "0x" + "b0" * 20
WALLETS = [f"0x{number:02x}" + "ab" * 19 for number in range(110)]
EDGE_CASE_WALLETS = [
    "",
    " ",
    "0x",
    BOT_WALLET.upper(),
    BOT_WALLET + " ",
    'a"b\\c',
    "../x/y",
    "{[,]}",
    "line\nbreak",
    "Ärger",
    "￮",
    "😀",
]
TOKENS = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "aaa",
    "AAA ",
    "ÅÅÅ",
    "NODEC",
    "NORATE",
    "",
    None,
]
AMOUNTS = [
    " 12 ",
    "-3.5",
    "+.5e1",
    "0",
    7,
    2.25,
    "12d",
    "NaN",
    "",
    None,
    True,
    {"amount": 1},
]
PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "17",
    "{}",
    '{"amount":"5"',
    '{"amount":"5"} x',
    '{"Amount":1,"x":{"amount":2}}',
]

# Multiples of these steps from midnight on the first of a month land exactly on session, hour, week and month boundaries.
MIDNIGHT = datetime(2024, 5, 1, tzinfo=timezone.utc)
TIME_STEPS = [
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=15),
]
DELAYS = [
    timedelta(0),
    timedelta(microseconds=7),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
]


def write_edge_case_tables(output_dir, source_dir, seed=0):
    rng = random.Random(seed)
    log_rows = _generate_log(rng)
    return write_tables(
        output_dir,
        source_dir,
        wallet_transactions=log_rows,
        transaction_files=_generate_files(rng),
        model_bundles=_generate_bundles(source_dir, np.random.default_rng(seed)),
        assets=[
            ("AAA", 0, 2.0),
            ("BBB", 1, 0.5),
            ("ÅÅÅ", 0, math.nan),
            ("NODEC", None, 1.0),
            ("NORATE", 2, 0.0),
        ],
        asset_prices=_duplicate_and_shuffle(
            rng,
            [
                (
                    row_id,
                    rng.choice(TOKENS[:-1]),
                    _random_time(rng),
                    rng.choice([1.0, 2.0, 4.0, 8.0, 0.0, math.nan, None]),
                )
                for row_id in range(150)
            ],
        ),
        protocol_events=_duplicate_and_shuffle(
            rng, [_generate_protocol_event(rng, event_id) for event_id in range(150)]
        ),
        action_mappings=[
            ("east", "In", "deposit"),
            ("east", "IN ", "borrow"),
            ("west", "In", "repay"),
        ],
        offchain_signals=_duplicate_and_shuffle(
            rng,
            [
                (
                    signal_id,
                    _random_wallet(rng),
                    rng.choice([None, MIDNIGHT, MIDNIGHT + TIME_STEPS[3]]),
                    rng.choice(["12", " 7 ", "old", "inf", None]),
                    rng.choice([0.25, math.nan, -math.inf, None]),
                )
                for signal_id in range(200)
            ],
        ),
        review_requests=[
            (
                request_id,
                rng.choice([row["user_wallet"], _random_wallet(rng)]),
                row["ingested_at"] - rng.choice(DELAYS[:2]),
            )
            for request_id, row in enumerate(rng.choices(log_rows, k=150))
        ],
        wallet_labels=[
            (
                wallet,
                rng.choice([True, False, False, None]),
                rng.choice([None, 0, 400, 1000]),
                rng.random() < 0.25,
            )
            for wallet in [*WALLETS[20:], *EDGE_CASE_WALLETS, "stranger"]
        ],
        transaction_lines=_generate_lines(rng),
    )


def _random_wallet(rng):
    return rng.choice(
        [
            BOT_WALLET,
            BOT_WALLET,
            rng.choice([None, *EDGE_CASE_WALLETS]),
            *rng.choices(WALLETS, k=3),
        ]
    )


def _random_time(rng):
    return (
        MIDNIGHT
        + rng.randint(-3, 3) * rng.choice(TIME_STEPS)
        + timedelta(milliseconds=rng.choice([-1, 0, 0, 0, 1]))
    )


def _random_action(rng):
    return rng.choice(
        [
            *ACTIONS,
            *ACTIONS,
            "redeemunderlying",
            rng.choice(["Deposit", "repay ", "", "a.b`c'", None]),
        ]
    )


def _random_amount(rng):
    return rng.choice(AMOUNTS) if rng.random() < 0.2 else str(rng.randint(1, 999))


def _duplicate_and_shuffle(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_log(rng):
    rows = []
    for _ in range(900):
        event_time = _random_time(rng)
        row = make_log_row(
            _random_wallet(rng),
            event_time,
            _random_action(rng),
            _random_amount(rng),
            rng.choice(TOKENS),
        )
        row["ingested_at"] += rng.choice(
            [*DELAYS, timedelta(days=20), timedelta(seconds=-1)]
        )
        corruptions = [{"timestamp_ms": None}, {"action_data": rng.choice(PAYLOADS)}]
        rows.append(row | (rng.choice(corruptions) if rng.random() < 0.1 else {}))
    rows += [
        row | {"ingested_at": row["ingested_at"] + timedelta(days=33)}
        for row in rows[:20]
    ]
    rows += [
        row
        | {"ingested_at": row["ingested_at"] + timedelta(days=9), "action_data": None}
        for row in rows[10:30]
    ]
    rows += [make_log_row(f"twin{i}", MIDNIGHT) for i in range(12)]
    rows += [
        make_log_row("endless", _random_time(rng), "deposit", amount)
        for amount in ("inf", "-Infinity", "4")
    ]
    rows += [
        make_log_row("timeless", None),
        make_log_row(WALLETS[0], MIDNIGHT, timestamp_ms=to_epoch_ms(MIDNIGHT) // 1000),
    ]
    return _duplicate_and_shuffle(
        rng, [*rows, make_log_row(None, MIDNIGHT + timedelta(days=60))]
    )


def _generate_protocol_event(rng, event_id):
    return (
        event_id,
        rng.choice(["east", "west", "North"]),
        rng.choice([_random_wallet(rng), rng.choice(WALLETS).upper(), " outsider "]),
        "pool",
        rng.choice([None, *[to_epoch_ms(_random_time(rng)) // 1000] * 5]),
        rng.choice(["In", "In", "IN ", "in", "Swap", "", None]),
        rng.choice(TOKENS),
        rng.choice(["5", "1.5E+2", "junk", None]),
    )


def _generate_record_lists(rng):
    def make_record(wallet_keys):
        full_record = {
            key: rng.choice([_random_wallet(rng)] * 9 + [42]) for key in wallet_keys
        } | {
            "timestamp": rng.choice(
                [to_epoch_ms(_random_time(rng))] * 9
                + [None, "1714521600000", 1.5, -1, 4102444800000]
            ),
            "action": rng.choice([_random_action(rng)] * 9 + [["deposit"]]),
            "actionData": rng.choice(
                [{"amount": _random_amount(rng), "assetSymbol": rng.choice(TOKENS)}] * 5
                + ["{}", None]
            ),
        }
        return {key: value for key, value in full_record.items() if rng.random() < 0.9}

    key_sets = [
        ["userWallet"],
        ["from"],
        ["from", "userWallet"],
        ["userWallet", "walletaddress"],
        ["userwallet"],
    ]
    return (
        [make_record(keys) for _ in range(rng.randint(1, 8))]
        for keys in rng.choices(key_sets, k=40)
    )


def _generate_files(rng):
    texts = [
        json.dumps(records, indent=rng.choice([None, 2]))
        for records in _generate_record_lists(rng)
    ]
    texts += [
        None,
        "",
        " ",
        "[]",
        "[{}]",
        "{}",
        "null",
        "[1]",
        "[null]",
        "[[]]",
        texts[0][:-1],
        texts[0] + "]",
    ]
    return [
        (i - 3, f"file{i % 7}.json", MIDNIGHT, text)
        for i, text in enumerate(_duplicate_and_shuffle(rng, texts))
    ]


def _generate_lines(rng):
    """Generate JSON Lines rows with nested, flat or mixed record layouts, interleaved with malformed lines."""
    malformed_lines = [
        None,
        "",
        " \t",
        "[]",
        "null",
        "7",
        '"{}"',
        "{",
        "{}{}",
        "{},",
        "{},{}",
        "{}],[{}",
        "{'a': 1}",
    ]
    files = [["{}", " {} "], ["[]"], ['{"from": "a"}', "{}"]]
    for i, records in enumerate(_generate_record_lists(rng)):
        for record in records if i % 3 else []:
            record |= {
                "actionType": _random_action(rng),
                "value": _random_amount(rng),
                "asset": rng.choice(TOKENS),
            }
            for key in (
                ("action", "actionData")
                if i % 3 == 1
                else [rng.choice(["actionData", "asset"])]
            ):
                record.pop(key, None)
        files.append(
            [
                *(f" {json.dumps(record)}\t" for record in records),
                *rng.sample(malformed_lines, 3),
            ]
        )
    rows = [(file_id, line) for file_id, lines in enumerate(files) for line in lines]
    return [
        (line_id, *row) for line_id, row in enumerate(_duplicate_and_shuffle(rng, rows))
    ]


def _generate_bundles(source_dir, rng):
    """Return the sample bundles, replacing "current" and "previous" with models that separate these small wallets."""

    def make_bundle(model_name, features, n_components, n_clusters):
        return {
            "model_name": model_name,
            "feature_names": features,
            "scaler_means": rng.uniform(0, 3, len(features)).tolist(),
            "scaler_scales": [
                1e12 if "_ratio" in name else 4.0 if "count_" in name else 500.0
                for name in features
            ],
            "pca_means": rng.normal(0, 0.1, len(features)).tolist(),
            "pca_components": np.linalg.qr(
                rng.normal(size=(len(features), n_components))
            )[0].T.tolist(),
            "centroids": rng.normal(0, 0.3, (n_clusters, n_components)).tolist()
            + [[1e4] * n_components],
            "score_bands": [
                {
                    "cluster_id": cluster,
                    "min_score": 201 * cluster,
                    "max_score": 201 * cluster + 101,
                }
                for cluster in range(n_clusters, 0, -1)
            ],
        }

    rows = pq.read_table(f"{source_dir}/model_bundles.parquet").to_pylist()
    return [
        make_bundle("current", list(FEATURES), 5, 4),
        make_bundle(
            "previous",
            [
                *FEATURES[:9:-1],
                "liquidation_flag",
                "walletaddress",
                "Active_Days",
                "it's",
            ],
            2,
            3,
        ),
        *(row for row in rows if row["model_name"] not in ("current", "previous")),
    ]
