"""Tests for payload parsing and log column resolution. The malformed payloads are synthetic."""

import json
import math
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.errors import InputError
from ledgerscore.operators.cleaning import clean_events
from tests.helpers import make_events_df, make_log_df, make_log_row, records

PAYLOADS = [
    ('{"amount":"250000000000000000000000","assetSymbol":"AAA"}', 2.5e23, "AAA"),
    ('{"amount":250000000000000000000000,"assetSymbol":"AAA"}', 2.5e23, "AAA"),
    (' {\n"assetSymbol" : "\\u00c5\\"", "amount" : " -1.5E+2 "} ', -150, 'Å"'),
    ('{"\\u0061mount":"3","assetSymbol":""}', 3, ""),
    ('{"amount":"-INFINITY","assetSymbol":null}', -math.inf, None),
    ('{"amount":1e999,"assetSymbol":7}', math.inf, "7"),
    ('{"inner":{"amount":"9","assetSymbol":"BBB"},"amount":"1"}', 1, "UNKNOWN"),
    ('{"Amount":"9","assetsymbol":"AAA"}', 0, "UNKNOWN"),
    ('{"amount":"5","assetSymbol":"AAA"} trailing', 0, "UNKNOWN"),
    ('{"amount":"5","assetSymbol":"AAA"}]', 0, "UNKNOWN"),
    ('{"amount":"5","assetSymbol":"AAA"},1', 0, "UNKNOWN"),
    ('{"amount":"5","assetSymbol":"AAA",}', 0, "UNKNOWN"),
    ('{"amount":"5","assetSymbol":"AAA","fee":01}', 0, "UNKNOWN"),
    ('{"amount":"5","assetSymbol":"AAA","fee":NaN}', 0, "UNKNOWN"),
    ("{'amount':'5'}", 0, "UNKNOWN"),
    ('[{"amount":"5","assetSymbol":"AAA"}]', 0, "UNKNOWN"),
    (None, 0, "UNKNOWN"),
]
INVALID_AMOUNTS = [
    "NaN",
    "12d",
    "1f",
    "1_000",
    "0x1f4",
    "1,5",
    "--1",
    "1e",
    ".",
    "",
    "\t5",
    "5\n",
    "٣",
    True,
    [5],
    None,
]


def parse_payloads_with_spark(spark, texts):
    rows = records(
        make_events_df(
            spark, [make_log_row("wallet", action_data=text) for text in texts]
        ).orderBy("tx_id")
    )
    return [(row["amount"], row["token"]) for row in rows]


def parse_payload_with_python(text):
    try:
        payload = json.loads(text)
    except ValueError:
        return 0, "UNKNOWN"
    amount = str(payload.get("amount"))
    is_number = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", amount, re.ASCII
    )
    return float(amount) if is_number else 0, payload.get("assetSymbol", "UNKNOWN")


def test_parses_amount_and_token_from_payloads(spark):
    assert parse_payloads_with_spark(spark, [text for text, _, _ in PAYLOADS]) == [
        case[1:] for case in PAYLOADS
    ]


def test_invalid_amounts_default_to_zero(spark):
    assert set(
        parse_payloads_with_spark(
            spark, [json.dumps({"amount": amount}) for amount in INVALID_AMOUNTS]
        )
    ) == {(0, "UNKNOWN")}


def test_parsing_matches_json_parser_on_single_character_mutations(spark):
    base_payload = '{"amount":"120","assetSymbol":"AB","mode":"x","fee":10,"full":true}'
    texts = [
        base_payload[:position] + character + base_payload[position + num_removed :]
        for position in range(len(base_payload) + 1)
        for num_removed in (0, 1)
        for character in ["", *'"\\,:{}[] 0e.-\n\x01é']
    ]

    assert parse_payloads_with_spark(spark, texts) == [
        parse_payload_with_python(text) for text in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 10**40), st.text(), st.booleans()),
        min_size=20,
        max_size=50,
    )
)
def test_arbitrary_amounts_and_symbols_round_trip(spark, cases):
    texts = [
        json.dumps(
            {"amount": str(amount), "assetSymbol": symbol},
            separators=(",", ":"),
            ensure_ascii=escape,
        )
        for amount, symbol, escape in cases
    ]

    assert parse_payloads_with_spark(spark, texts) == [
        (float(amount), symbol) for amount, symbol, _ in cases
    ]


def test_event_dates_use_utc_and_always_treat_timestamps_as_millis(spark):
    millis = [86_399_999, 86_400_000, 1_617_235_200, -1, None]

    events = make_events_df(
        spark, [make_log_row("wallet", timestamp_ms=value) for value in millis]
    ).orderBy("tx_id")

    expected_dates = [
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(1970, 1, 19),
        date(1969, 12, 31),
        None,
    ]
    assert [row["event_date"] for row in records(events)] == expected_dates


@pytest.mark.parametrize(
    ("columns", "wallet"),
    [
        ("'a' AS `from`", "a"),
        ("'a' AS `from`, 'b' AS userWallet", "b"),
        ("'b' AS userWallet, string(NULL) AS walletaddress", None),
    ],
)
def test_resolves_one_wallet_column_per_table(spark, columns, wallet):
    log_df = spark.sql(
        f"SELECT {columns}, 0L AS timestamp, 'repay' AS action, named_struct('amount', 4) AS actionData"
    )

    [event] = records(clean_events(log_df))

    assert (event["walletaddress"], event["action_name"], event["amount"]) == (
        wallet,
        "repay",
        4,
    )


@pytest.mark.parametrize(
    ("dropped", "role"),
    [
        ("user_wallet", "wallet"),
        ("timestamp_ms", "time"),
        ("action_name", "action"),
        ("action_data", "payload"),
    ],
)
def test_missing_column_raises_descriptive_error(spark, dropped, role):
    with pytest.raises(InputError, match=f"no {role} column"):
        clean_events(make_log_df(spark, []).drop(dropped))
