"""Schema and parsing expressions for transaction records in JSON exports."""

from __future__ import annotations

from datetime import datetime

from ledgerscore.functions import payload
from ledgerscore.functions.literals import aliased_exprs
from ledgerscore.functions.times import to_epoch_ms

# Candidate wallet address keys in priority order, and the other fields required in each file.
WALLET_KEYS = ("walletaddress", "userWallet", "from")
REQUIRED_FIELDS = ("action", "actionData", "timestamp")

# Variants distinguish explicit nulls from missing keys, and a type mismatch in one field does not affect the others.
RECORD_SCHEMA = ", ".join(
    f"`{key}` VARIANT" for key in (*WALLET_KEYS, *REQUIRED_FIELDS)
)

# Disable non-standard syntax that Spark's JSON reader accepts by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_EARLIEST_MS = to_epoch_ms(datetime(1970, 1, 1))
_END_MS = to_epoch_ms(datetime(2100, 1, 1))


def parse_event_time(variant: str) -> str:
    """Parse a variant of epoch milliseconds as a timestamp; null unless it is an integer within 1970 to 2099."""
    in_range = (
        f"try_cast({variant} AS BIGINT) BETWEEN {_EARLIEST_MS}L AND {_END_MS - 1}L"
    )
    return f"timestamp_millis(IF({in_range}, {payload.value_if_type(variant, 'BIGINT')}, NULL))"


def event_columns(wallet_expr: str) -> list[str]:
    """Extract the event columns from the ``record`` struct. Wrongly typed or out-of-range values become null."""
    return aliased_exprs(
        {
            "walletaddress": payload.value_if_type(wallet_expr, "STRING"),
            "event_time": parse_event_time("record.timestamp"),
            "action_name": payload.value_if_type("record.action", "STRING"),
            "amount": f"coalesce({payload.extract_amount('record.actionData')}, 0D)",
            "token": payload.extract_token("record.actionData"),
        }
    )
