"""Pack conversations with common prefixes into prefix trees, so that a trainer computes shared turns only once.

Conversations with the same first turn are sorted by their turns. In that order, each conversation's longest common
prefix with any earlier one is with its predecessor, so appending only its new turns yields a depth-first tree layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, takewhile
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.llm.chat_template import ChatTokenizer, parse_turns, unescape
from touchledger.llm.tables import (
    WorkerSingleton,
    shuffle_partitions,
    stage,
    valid_utf8_text,
)
from touchledger.operators.ordered import EARLIER, OrderedGroups

Batches = Iterator[pa.RecordBatch]

TREE_SCHEMA = (
    "tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start: int, end: int, parent: int, weight: int, "
    "ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, node: int>>"
)
_UNPACKED_SCHEMA = "conv_id long, tree_id long, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
_BATCH_ROWS = 64
_TURN_OVERHEAD_BYTES = 32


def build_chat_trees(
    turns: DataFrame,
    ranks_file: str | Path,
    max_tokens: int = 32_768,
    part_bytes: int = 4_000_000,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into training samples with the schema `TREE_SCHEMA`.

    Each node is one turn. It has the token range `start` to `end`, the index of its `parent` (-1 for the root), and a
    `weight` equal to the number of conversations that include it. A token attends to the `ancestors` intervals and to
    the earlier tokens of its own node. Its position id is its offset within any conversation that contains it.
    `conversations` maps each conversation to its last node, and `tree_id` is the smallest `conv_id` in the tree.

    A tree is emitted before it would exceed `max_tokens`, and the next tree repeats the shared turns. A single
    conversation over the limit is not split. Conversations with the same first turn are also partitioned across tasks
    every `part_bytes`.

    Null roles and texts are treated as empty strings. Duplicate rows are kept as separate turns. Turns are ordered by
    `turn` (nulls last), then by role and text. Rows with a null `conv_id` are dropped, and other columns are ignored.
    """
    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
        "role"
    )
    message = F.struct(role, valid_utf8_text()).alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    )
    chats = (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(sorted_turns["said"].alias("turns"))
    )
    path = F.transform("turns", lambda turn: F.xxhash64(turn))
    size = F.aggregate(
        "turns",
        F.lit(0),
        lambda acc, turn: acc + F.octet_length(turn.text) + _TURN_OVERHEAD_BYTES,
    )
    chats = stage(chats.withColumns({"path": path, "root": path[0], "size": size}))

    # Hashes are used only to sort and group conversations. Turns are merged by comparing their contents.
    with_offsets = (
        OrderedGroups.of(chats, ["root"], ["path", "conv_id"])
        .annotate(before=EARLIER.sum("size"))
        .rows
    )
    parts = with_offsets.withColumn(
        "part", F.xxhash64("root", F.floor(F.col("before") / part_bytes))
    )
    parts = parts.repartition(shuffle_partitions(turns), "part").sortWithinPartitions(
        "part", "path", "conv_id"
    )
    pack = partial(_pack_trees, _tokenizer(turns, ranks_file), max_tokens)
    return _map_rows(parts.select("part", "conv_id", "turns"), pack, TREE_SCHEMA)


def unpack_chat_trees(trees: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns `conv_id`, `tree_id`, the `formatted` text, its unescaped `turns`, and the unescaped `loss_text`.
    """
    return _map_rows(
        trees.drop("position_ids"),
        partial(_unpack_conversations, _tokenizer(trees, ranks_file)),
        _UNPACKED_SCHEMA,
    )


class _TreeBuilder:
    """Builds one training sample incrementally, tracking the node path of the most recently added conversation."""

    def __init__(self):
        self.input_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes = []
        self.conversations = []
        self._path: list[tuple[dict, int]] = []

    def shared_turns(self, turns: Sequence[dict]) -> int:
        matches = (
            turn == path_turn
            for turn, (path_turn, _) in zip(turns, self._path, strict=False)
        )
        return sum(takewhile(bool, matches))

    def add(
        self,
        conv_id: int,
        turns: Sequence[dict],
        encoded: Sequence[tuple[list[int], range]],
    ) -> None:
        """Add a conversation. `encoded` holds the tokens of only the trailing turns that are not yet in the tree."""
        n_shared = len(turns) - len(encoded)
        del self._path[n_shared:]
        for turn, (ids, loss) in zip(turns[n_shared:], encoded, strict=True):
            parent = self._path[-1][1] if self._path else -1
            start = len(self.input_ids)
            ancestors = (
                _get_attention_intervals(self.nodes[parent]) if self._path else []
            )
            prefix_length = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            self._path.append((turn, len(self.nodes)))
            self.nodes.append(
                dict(
                    start=start,
                    end=start + len(ids),
                    parent=parent,
                    weight=0,
                    ancestors=ancestors,
                )
            )
            self.input_ids += ids
            self.position_ids += range(prefix_length, prefix_length + len(ids))
            self.loss_mask += (
                [False] * loss.start
                + [True] * len(loss)
                + [False] * (len(ids) - loss.stop)
            )
        for _, node_index in self._path:
            self.nodes[node_index]["weight"] += 1
        self.conversations.append((conv_id, self._path[-1][1]))

    def row(self) -> dict:
        return {**vars(self), "tree_id": min(self.conversations)[0]}


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    start = node["start"]
    if ancestors and ancestors[-1]["end"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "end": node["end"]}]


def _pack_trees(
    tokenizer: WorkerSingleton, max_tokens: int, batches: Batches
) -> Iterator[dict]:
    def encode(turns: Iterable[dict]) -> list[tuple[list[int], range]]:
        return [tokenizer.get().encode_turn(**turn) for turn in turns]

    for _, chats in groupby(
        (chat for batch in batches for chat in batch.to_pylist()), itemgetter("part")
    ):
        tree = _TreeBuilder()
        for chat in chats:
            n_shared = tree.shared_turns(chat["turns"])
            encoded = encode(chat["turns"][n_shared:])
            if (
                encoded
                and tree.nodes
                and len(tree.input_ids) + sum(len(ids) for ids, _ in encoded)
                > max_tokens
            ):
                yield tree.row()
                tree, encoded = (
                    _TreeBuilder(),
                    encode(chat["turns"][:n_shared]) + encoded,
                )
            tree.add(chat["conv_id"], chat["turns"], encoded)
        yield tree.row()


def _unpack_conversations(
    tokenizer: WorkerSingleton, batches: Batches
) -> Iterator[dict]:
    for tree in (tree for batch in batches for tree in batch.to_struct_array()):
        ids, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("input_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            intervals = _get_attention_intervals(
                tree["nodes"][conversation["node"]].as_py()
            )
            attended = np.concatenate(
                [
                    np.arange(interval["start"], interval["end"])
                    for interval in intervals
                ]
            )
            formatted = tokenizer.get().decode(ids[attended].tolist())
            yield {
                "conv_id": conversation["conv_id"],
                "tree_id": tree["tree_id"].as_py(),
                "formatted": formatted,
                "turns": parse_turns(formatted),
                "loss_text": unescape(
                    tokenizer.get().decode(ids[attended[mask[attended]]].tolist())
                ),
            }


def _tokenizer(df: DataFrame, ranks_file: str | Path) -> WorkerSingleton:
    return WorkerSingleton(
        df.sparkSession, partial(ChatTokenizer, Path(ranks_file).read_bytes())
    )


def _map_rows(
    df: DataFrame, generate_rows: Callable[[Batches], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Batches) -> Batches:
        rows = generate_rows(batches)
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)
