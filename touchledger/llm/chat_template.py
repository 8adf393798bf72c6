"""The chat template, with reversible escaping and tokenization.

A turn consists of `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. In roles and text, backslashes
are doubled and `<|` becomes `<\\|`, so content cannot be mistaken for a special token. Newlines in a role become `\\n`.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from functools import cached_property

import regex
import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Return the unescaped role and text of each turn in a formatted conversation."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(formatted_text)
    ]


class ChatTokenizer:
    """A byte-level BPE tokenizer built from the contents of a `.tiktoken` file, with two special tokens appended."""

    def __init__(self, vocab_bytes: bytes, split_pattern: str = SPLIT_PATTERN):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_bytes.splitlines())
        }
        self.start_id = max(ranks.values()) + 1
        self.end_id = max(ranks.values()) + 2
        special_tokens = {TURN_START: self.start_id, TURN_END: self.end_id}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=split_pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._ranks = ranks
        self._split_pattern = split_pattern

    def encode_turn(self, role: str, text: str) -> tuple[list[int], range]:
        """Return a turn's token ids and the positions that contribute to the loss, which cover only assistant text."""
        header_ids = [
            self.start_id,
            *self._encode(escape(role).replace("\n", "\\n") + "\n"),
        ]
        body_ids = self._encode(escape(text))
        loss_positions = range(
            len(header_ids),
            (
                len(header_ids) + len(body_ids)
                if role == TRAINED_ROLE
                else len(header_ids)
            ),
        )
        return [
            *header_ids,
            *body_ids,
            self.end_id,
            *self._encode("\n"),
        ], loss_positions

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids, errors="strict")

    def _encode(self, text: str) -> list[int]:
        try:
            return self._encoding.encode(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer overflows its stack on very long runs of one character class; `regex` does not.
            matches = regex.finditer(self._split_pattern, text)
            return [
                token
                for match in matches
                for token in self._unsplit.encode_ordinary(match[0])
            ]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """An encoding with the same BPE merges but no pre-tokenization."""
        return tiktoken.Encoding(
            "piece", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )
