"""Regex-based secret detection for credential assignments, access key IDs and long hexadecimal strings."""

from __future__ import annotations

import re
from typing import NamedTuple

# Maps each kind of secret to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())


class Span(NamedTuple):
    """A secret's kind and its code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, with_names: bool = False) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum length, grouped by kind.

    By default a span covers only the secret. If `with_names` is set, it covers the whole match, which for an
    assignment starts at the key name.
    """
    return [
        Span(kind, *match.span(0 if with_names else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
