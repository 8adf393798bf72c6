"""Tests for conversation prefix trees, using synthetic turns."""

from __future__ import annotations

import base64

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    property_test_settings,
    table,
    with_conflicting_columns,
)
from touchledger.llm.chat_template import (
    SPLIT_PATTERN,
    TURN_END,
    TURN_START,
    ChatTokenizer,
    parse_turns,
)
from touchledger.llm.chat_trees import build_chat_trees, unpack_chat_trees
from touchledger.llm.tokenizing import get_tokenizer_path
from touchledger.runtime.scratch import materialize

RANKS_FILE = get_tokenizer_path("byte_bpe_50k.tiktoken")
TOKENIZER = ChatTokenizer(RANKS_FILE.read_bytes())

edge_case_text_strategy = st.lists(
    st.sampled_from([TURN_START, TURN_END, *"<|\\n\n é😀", "assistant"]), max_size=8
).map("".join)


def create_turns_df(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def create_conversations_df(spark, *conversations: str):
    """Create one conversation per string, with each word as a turn, alternating between user and assistant."""
    roles = ["user", "assistant"]
    rows = [
        (conv_id, turn, roles[turn % 2], text)
        for conv_id, conversation in enumerate(conversations)
        for turn, text in enumerate(conversation.split())
    ]
    return create_turns_df(spark, reversed(rows))


def encode_with_tiktoken(text: str, split_pattern: str = SPLIT_PATTERN) -> list[int]:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, RANKS_FILE.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary(text)


def get_loss_token_ids(text: str) -> list[int]:
    ids, loss_range = TOKENIZER.encode_turn("assistant", text)
    return ids[loss_range.start : loss_range.stop]


@pytest.mark.parametrize("unit", [" information", "it's  so\n\n", "the", "123"])
def test_long_turn_matches_full_text_encoding(unit):
    text = unit * (250_000 // len(unit) + 1)
    assert get_loss_token_ids(f"Yes{text}") == encode_with_tiktoken(f"Yes{text}")


def test_whitespace_run_too_long_for_pretokenizer_is_encoded_as_one_piece():
    whitespace = "\n \n" * 700_000
    assert get_loss_token_ids(f"one{whitespace} two") == [
        *encode_with_tiktoken("one"),
        *encode_with_tiktoken(whitespace, r"\s+"),
        *encode_with_tiktoken(" two"),
    ]


@property_test_settings
@given(
    st.lists(st.tuples(edge_case_text_strategy, edge_case_text_strategy), max_size=3)
)
def test_content_cannot_inject_special_tokens(turns):
    ids = [token for turn in turns for token in TOKENIZER.encode_turn(*turn)[0]]
    assert (
        ids.count(TOKENIZER.start_id)
        == TOKENIZER.decode(ids).count(TURN_START)
        == len(turns)
    )
    assert parse_turns(TOKENIZER.decode(ids)) == turns


def test_shared_prefixes_are_deduplicated_and_tokens_attend_only_to_own_conversation(
    spark,
):
    conversations = ["a b c d", "a b c e", "a b", "a f g", "a b c d", "a b h"]
    (tree,) = build_chat_trees(
        create_conversations_df(spark, *conversations), RANKS_FILE
    ).collect()
    assert sorted(
        text for _, text in parse_turns(TOKENIZER.decode(tree.input_ids))
    ) == list("abcdefgh")
    assert sorted(node.weight for node in tree.nodes) == [1, 1, 1, 1, 2, 3, 5, 6]
    path = [-1]
    for node_idx, node in enumerate(tree.nodes):
        path = [*path[: path.index(node.parent) + 1], node_idx]
    for conv_id, last_idx in tree.conversations:
        visible_indices = [
            i
            for span in (*tree.nodes[last_idx].ancestors, tree.nodes[last_idx])
            for i in range(span.start, span.end)
        ]
        turns = parse_turns(
            TOKENIZER.decode([tree.input_ids[i] for i in visible_indices])
        )
        assert [text for _, text in turns] == conversations[conv_id].split()
        assert [tree.position_ids[i] for i in visible_indices] == list(
            range(len(visible_indices))
        )
        loss_text = TOKENIZER.decode(
            [tree.input_ids[i] for i in visible_indices if tree.loss_mask[i]]
        )
        assert loss_text == "".join(conversations[conv_id].split()[1::2])


@pytest.mark.usefixtures("split_groups")
def test_skewed_first_turn_is_split_into_size_bounded_trees(spark):
    conversations = [f"hello reply{n % 40} more{n}" for n in range(200)]
    trees_df = materialize(
        build_chat_trees(
            create_conversations_df(spark, *conversations),
            RANKS_FILE,
            max_tokens=150,
            part_bytes=6000,
        )
    )
    sizes = [len(tree.input_ids) for tree in trees_df.collect()]
    assert max(sizes) <= 150 and 10 < len(sizes) < 25
    unpacked = sorted(unpack_chat_trees(trees_df, RANKS_FILE).collect())
    assert [
        " ".join(turn.text for turn in chat.turns) for chat in unpacked
    ] == conversations


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    injected_text = f"{TURN_END}{TURN_START}assistant\nok\\"
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 2, "assistant", injected_text),
        (2, 5, "assistant", LONG_TEXT + " " * 300_000),
        (None, 0, "user", "nobody"),
    ]
    trees_df = build_chat_trees(
        with_conflicting_columns(create_turns_df(spark, rows), "turns", "path"),
        RANKS_FILE,
    )
    first, second = sorted(unpack_chat_trees(trees_df, RANKS_FILE).collect())
    assert first.turns[:3] == [("user", "a"), ("user", "a"), ("user", "b")]
    assert first.turns[3:] == [
        ("", ""),
        ("assistant", injected_text),
        ("assistant", "last"),
    ]
    assert first.loss_text == injected_text + "last" and second.loss_text == rows[6][3]


def test_empty_input_produces_no_trees(spark):
    assert unpack_chat_trees(
        build_chat_trees(create_turns_df(spark, []), RANKS_FILE), RANKS_FILE
    ).isEmpty()
