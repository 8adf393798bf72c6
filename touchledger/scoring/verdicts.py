"""Validate a single reply on arrival, so the sender can stop before incurring more cost. See `replies` for logs."""

from __future__ import annotations

import json
from typing import NoReturn

# The lowest HTTP error status, and the statusCode values in a reply body that mean success.
MIN_ERROR_STATUS = 400
SUCCESS_CODES = (200, 206)

_ITEM_TYPES = {"conversion_id": str, "session_id": str, "ihc": float}


def validate_reply(
    status: int, body: str | None
) -> tuple[str | None, list[dict] | None]:
    """Return `(reason, None)` for the first failed check, else `(None, items)`. Missing or mistyped fields are None."""
    if status >= MIN_ERROR_STATUS:
        return "http_error", None
    try:
        reply = json.loads(
            body or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        reply = None
    if not isinstance(reply, dict):
        return "bad_body", None
    if reply.get("statusCode") not in SUCCESS_CODES:
        return "bad_status", None
    if reply.get("partialFailureErrors"):
        return "partial_failure", None
    items = (
        _typed_or_none(item, dict) or {}
        for item in _typed_or_none(reply.get("value"), list) or []
    )
    return None, [
        {
            name: _typed_or_none(item.get(name), field_type)
            for name, field_type in _ITEM_TYPES.items()
        }
        for item in items
    ]


def _typed_or_none(value: object, expected_type: type) -> object:
    return value if isinstance(value, expected_type) else None


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not a JSON value.")
