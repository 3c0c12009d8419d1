"""Expressions for signed amounts, based on whether an action increases or decreases a balance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Sign of each action's contribution to a balance.
SUPPLY_SIGNS = {"deposit": 1, "redeemunderlying": -1}
DEBT_SIGNS = {"borrow": 1, "repay": -1}
NET_VALUE_SIGNS = {"deposit": 1, "repay": 1, "borrow": -1, "redeemunderlying": -1}


def is_action(actions: Iterable[str]) -> str:
    """Check whether ``action_name`` exactly matches one of ``actions``."""
    return f"action_name IN ({', '.join(repr(action) for action in actions)})"


def signed_amount(signs: Mapping[str, int], amount: str) -> str:
    """Multiply the amount by the sign of the row's action, defaulting to 0 for unmapped actions and null amounts."""
    cases = " ".join(f"WHEN '{action}' THEN {sign}D" for action, sign in signs.items())
    return f"coalesce((CASE action_name {cases} END) * {amount}, 0D)"


def amount_if(action: str, amount: str) -> str:
    """Return the amount if the row matches ``action``, otherwise 0."""
    return signed_amount({action: 1}, amount)
