"""SentencePiece tokenization as a cascade of weighted finite-state transducers over the tropical semiring.

A text's token ids are the output of the shortest path through `text ∘ normaliser ∘ lexicon ∘ grammar`:

* The normaliser is a sequential transducer. It applies the model's rewrite rules and replaces spaces with markers.
* The lexicon is the closure of the vocabulary trie. An out-of-vocabulary character gets a byte fallback arc.
* The grammar assigns weights to piece sequences. For a unigram model it has one state, and a piece's cost is its
  negative log probability. BPE scores are merge priorities and cannot be meaningfully summed, so the BPE grammar
  tracks the previous piece and assigns infinite weight to any adjacent pair that BPE could not produce. It therefore
  accepts exactly the BPE tokenization; see Berglund, Martens and van der Merwe, "Constructing a BPE
  Tokenization DFA" (2024).

Composition is lazy: only states reachable from the input are expanded, vectorised across a batch of texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchledger.llm.arrays import (
    find,
    make_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from touchledger.llm.piece_model import SPACE_MARKER, PieceType, SentencePieceModel
from touchledger.llm.text import CHARACTER_START, TextBuffer
from touchledger.llm.tokenizing import WordCache

# Sentinel used both as the label of the lexicon's fallback arcs and as the grammar's start state.
NO_PIECE = -1
_FALLBACK_PENALTY = 10.0
_ARC_CACHE_SIZE = 2_097_143


class Normaliser:
    """Applies the model's rewrite rules, stored as a byte-level double-array trie, using leftmost-longest matching."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        trie_end = 4 + int.from_bytes(model.rewrites[:4], "little")
        self._units = np.frombuffer(model.rewrites[4:trie_end], "<u4").tolist()
        self._outputs = model.rewrites[trie_end:]

    def transduce(self, texts: TextBuffer) -> TextBuffer:
        rewritten = (
            pa.array(map(self._rewrite, texts), pa.large_binary())
            if self._units
            else texts.to_arrow()
        )
        has_content = pa.array(texts.lengths > 0)
        if self._model.squeeze_spaces:
            trimmed = pc.ascii_trim(
                pc.replace_substring_regex(rewritten, " {2,}", " ").cast(
                    pa.large_string()
                ),
                " ",
            )
            rewritten = pc.utf8_rtrim(trimmed, " " + SPACE_MARKER).cast(
                pa.large_binary()
            )
            has_content = pc.greater(pc.binary_length(rewritten), 0)
        if self._model.dummy_prefix:
            rewritten = pc.if_else(
                has_content, pc.binary_replace_slice(rewritten, 0, 0, " "), rewritten
            )
        return TextBuffer.of(pc.replace_substring(rewritten, " ", SPACE_MARKER))

    def _rewrite(self, text: bytes) -> bytes:
        units, output, start = self._units, bytearray(), 0
        while start < len(text):
            end = start + 1
            replacement = text[start : start + 1]
            state = _trie_offset(units[0])
            for pos in range(start, len(text)):
                state ^= text[pos]
                unit = units[state]
                if unit & 0x800000FF != text[pos]:
                    break
                state ^= _trie_offset(unit)
                if unit & 0x100:
                    offset = units[state] & 0x7FFFFFFF
                    end = pos + 1
                    replacement = self._outputs[offset : self._outputs.index(0, offset)]
            output += replacement
            start = end
        return bytes(output)


def _trie_offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


class Lattice(NamedTuple):
    """Arcs between byte offsets in a batch of texts, sorted by end offset."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class Lexicon:
    """Matches UTF-8 bytes against the vocabulary trie and emits a piece id for each match."""

    def __init__(self, model: SentencePieceModel):
        self.unknown_id = [piece.kind for piece in model.pieces].index(
            PieceType.UNKNOWN
        )
        self._byte_ids = np.full(256, self.unknown_id)
        # Whether any arc spans a given pair of adjacent bytes. If none does, all paths return to the trie root there.
        self.bridged = np.zeros((256, 256), bool)
        self.bridged[:, 0x80:0xC0] = True
        transitions, outputs = {}, {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.BYTE:
                self._byte_ids[piece.byte] = piece_id
            elif piece.kind == PieceType.NORMAL:
                state = 0
                for byte in piece.text.encode():
                    state = transitions.setdefault(
                        256 * state + byte, len(transitions) + 1
                    )
                outputs[state] = piece_id
                for pair in pairwise(piece.text.encode()):
                    self.bridged[pair] = True
        self._transitions, self._targets = np.array(
            sorted(transitions.items())
        ).T.copy()
        self._outputs = np.array(
            [outputs.get(state, NO_PIECE) for state in range(len(transitions) + 1)]
        )

    def compose(self, texts: TextBuffer) -> Lattice:
        """Build a lattice with an arc per piece match and a fallback arc per out-of-vocabulary character."""
        char_offsets = np.append(
            np.flatnonzero(texts.flags(CHARACTER_START)), len(texts.data)
        )
        text_ends = texts.offsets[1:][offsets_to_segment_ids(texts.offsets)]
        start = end = char_offsets[:-1]
        state, matches = np.zeros_like(start), []
        while len(start):
            edge_idx = find(self._transitions, 256 * state + texts.bytes[end])
            start = start[edge_idx >= 0]
            end = end[edge_idx >= 0] + 1
            state = self._targets[edge_idx[edge_idx >= 0]]
            matches.append(
                np.stack([start, end, self._outputs[state]])[
                    :, self._outputs[state] != NO_PIECE
                ]
            )
            in_bounds = end < text_ends[start]
            start = start[in_bounds]
            end = end[in_bounds]
            state = state[in_bounds]
        arcs = np.concatenate(matches, axis=1)
        min_ends = np.full(len(texts.data), len(texts.data) + 1)
        np.minimum.at(min_ends, arcs[0], arcs[1])
        fallbacks = np.stack(
            [
                char_offsets[:-1],
                char_offsets[1:],
                np.full(len(char_offsets) - 1, NO_PIECE),
            ]
        )
        arcs = np.concatenate(
            [arcs, fallbacks[:, min_ends[char_offsets[:-1]] != char_offsets[1:]]],
            axis=1,
        )
        return Lattice(*arcs[:, np.argsort(arcs[1], kind="stable")])

    def output(self, texts: TextBuffer, path: Lattice) -> pa.ListArray:
        """Return each text's ids along `path`. Fallback arcs emit one id per byte (unknown if it has no byte piece)."""
        id_counts = np.where(path.piece == NO_PIECE, path.end - path.start, 1)
        positions = concat_ranges(path.start, id_counts)
        pieces = np.repeat(path.piece, id_counts)
        ids = np.where(
            pieces == NO_PIECE, self._byte_ids[texts.bytes[positions]], pieces
        )
        return make_list_array(np.searchsorted(positions, texts.offsets), ids)


class UnigramGrammar:
    def __init__(self, model: SentencePieceModel):
        fallback = (
            max(
                -piece.score for piece in model.pieces if piece.kind == PieceType.NORMAL
            )
            + _FALLBACK_PENALTY
        )
        self._costs = np.array([*(-piece.score for piece in model.pieces), fallback])

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._costs[pieces]


class MergeGrammar:
    """BPE grammar. There is an arc per pair of pieces, so weights are computed lazily into a fixed-size cache."""

    def __init__(self, model: SentencePieceModel):
        self._texts = ["", *(piece.text for piece in model.pieces)]
        self._priorities = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._pairs = np.full(_ARC_CACHE_SIZE, -1)
        self._allowed = np.zeros(_ARC_CACHE_SIZE, bool)

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pairs = (prev_pieces - NO_PIECE) * len(self._texts) + pieces - NO_PIECE
        slots = pairs % _ARC_CACHE_SIZE
        allowed = self._allowed[slots]
        is_cache_miss = self._pairs[slots] != pairs
        new_entries = {
            pair: self._stay_apart(pair) for pair in set(pairs[is_cache_miss].tolist())
        }
        allowed[is_cache_miss] = [
            new_entries[pair] for pair in pairs[is_cache_miss].tolist()
        ]
        for pair, is_allowed in new_entries.items():
            (
                self._pairs[pair % _ARC_CACHE_SIZE],
                self._allowed[pair % _ARC_CACHE_SIZE],
            ) = (pair, is_allowed)
        return np.where(allowed, 1.0, np.inf)

    def _stay_apart(self, pair: int) -> bool:
        tokens = [self._texts[idx] for idx in divmod(pair, len(self._texts)) if idx]
        return _apply_bpe_merges("".join(tokens), self._priorities) == tokens


def _apply_bpe_merges(text: str, priorities: Mapping[str, float]) -> list[str]:
    """Repeatedly merge the highest-priority adjacent pair (leftmost on ties) until no merge applies."""
    tokens = list(text)
    while True:
        pair_priorities = [
            priorities.get(left + right, -math.inf) for left, right in pairwise(tokens)
        ]
        max_priority = max(pair_priorities, default=-math.inf)
        if max_priority == -math.inf:
            return tokens
        merge_idx = pair_priorities.index(max_priority)
        tokens[merge_idx] += tokens.pop(merge_idx + 1)


def shortest_paths(
    lattice: Lattice, grammar: UnigramGrammar | MergeGrammar, offsets: np.ndarray
) -> Lattice:
    """Return the minimum-cost path through `lattice ∘ grammar` for each non-empty text delimited by `offsets`.

    The grammar state depends on at most the previous piece, so each state of the composition is a lattice arc.
    """
    start, end, piece = lattice
    incoming_offsets = np.searchsorted(end, np.arange(offsets[-1] + 2))
    cost = np.full(len(start), np.inf)
    backpointers = np.full(len(start), -1)

    def get_reachable_incoming_arcs(
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = incoming_offsets[positions + 1] - incoming_offsets[positions]
        groups = offsets_to_segment_ids(lengths_to_offsets(counts))
        arcs = concat_ranges(incoming_offsets[positions], counts)
        return groups[cost[arcs] < np.inf], arcs[cost[arcs] < np.inf]

    depth = start - offsets[offsets_to_segment_ids(offsets)[start]]
    depth_order = np.argsort(depth, kind="stable")
    initial_arcs, *remaining_levels = np.split(
        depth_order, find_run_offsets(depth[depth_order])[1:-1]
    )
    cost[initial_arcs] = grammar.weights(
        np.full(len(initial_arcs), NO_PIECE), piece[initial_arcs]
    )
    for arcs in remaining_levels:
        groups, prev_arcs = get_reachable_incoming_arcs(start[arcs])
        path_costs = cost[prev_arcs] + grammar.weights(
            piece[prev_arcs], piece[arcs[groups]]
        )
        best = _argmin_per_group(groups, path_costs)
        cost[arcs[groups[best]]], backpointers[arcs[groups[best]]] = (
            path_costs[best],
            prev_arcs[best],
        )

    groups, final_arcs = get_reachable_incoming_arcs(offsets[1:])
    on_path, arcs = (
        np.zeros(len(start), bool),
        final_arcs[_argmin_per_group(groups, cost[final_arcs])],
    )
    while len(arcs):
        on_path[arcs] = True
        arcs = backpointers[arcs][backpointers[arcs] >= 0]
    return Lattice(start[on_path], end[on_path], piece[on_path])


def _argmin_per_group(sorted_groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    offsets = find_run_offsets(sorted_groups)
    min_indices = np.flatnonzero(
        costs
        == np.minimum.reduceat(costs, offsets[:-1])[offsets_to_segment_ids(offsets)]
    )
    return min_indices[np.searchsorted(min_indices, offsets[:-1])]


class PieceEncoder:
    """Encodes text with the compiled transducer cascade, using a bounded cache of results for short inputs."""

    def __init__(self, model_bytes: bytes):
        model = SentencePieceModel.parse(model_bytes)
        self._normaliser = Normaliser(model)
        self._lexicon = Lexicon(model)
        self._grammar = MergeGrammar(model) if model.merges else UnigramGrammar(model)
        self._paths = WordCache()

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        normalised = self._normaliser.transduce(texts)
        data = normalised.bytes
        # Split wherever no arc spans two adjacent bytes. The chunks, mostly words, can be encoded independently.
        chunks = normalised.split(
            np.ones(len(data), bool), self._lexicon.bridged[data[:-1], data[1:]]
        )
        return _collapse_unknown_runs(
            self._lexicon.unknown_id, self._paths.encode(chunks, self._transduce)
        )

    def _transduce(self, chunks: Sequence[bytes]) -> Iterator[list[int]]:
        if chunks:
            texts = TextBuffer.of(pa.array(chunks, pa.large_binary()))
            paths = shortest_paths(
                self._lexicon.compose(texts), self._grammar, texts.offsets
            )
            ids = self._lexicon.output(texts, paths)
            values = ids.values.to_numpy().tolist()
            yield from (
                values[start:end]
                for start, end in pairwise(ids.offsets.to_numpy().tolist())
            )


def _collapse_unknown_runs(unknown_id: int, ids: pa.ListArray) -> pa.ListArray:
    """Collapse consecutive unknown ids into one. These only occur with models that have no byte fallback."""
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    repeats = np.setdiff1d(
        np.flatnonzero((values[1:] == unknown_id) & (values[:-1] == unknown_id)) + 1,
        offsets,
    )
    return make_list_array(
        offsets - np.searchsorted(repeats, offsets), np.delete(values, repeats)
    )


class PieceDecoder:
    """Decodes ids by inverting the lexicon and the normaliser's space handling. Rewrite rules are not reversed.

    Control ids are skipped, even between the byte pieces of a single character.
    """

    def __init__(self, model_bytes: bytes):
        model = SentencePieceModel.parse(model_bytes)
        decoders_by_type = {
            PieceType.NORMAL: lambda piece: piece.text.replace(
                SPACE_MARKER, " "
            ).encode(),
            PieceType.BYTE: lambda piece: bytes([piece.byte]),
            PieceType.UNKNOWN: lambda piece: model.unknown_surface.encode(),
            PieceType.CONTROL: lambda piece: b"",
        }
        surfaces = [decoders_by_type[piece.kind](piece) for piece in model.pieces]
        strip_leading_space = model.dummy_prefix or model.squeeze_spaces
        leading_surfaces = [
            (
                text[1:]
                if strip_leading_space and piece.text.startswith(SPACE_MARKER)
                else text
            )
            for piece, text in zip(model.pieces, surfaces, strict=True)
        ]
        self._size = len(surfaces)
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.large_binary())
        self._opens_text = np.array(
            [
                bool(text)
                for text in (leading_surfaces if model.squeeze_spaces else surfaces)
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        values = ids.flatten().fill_null(-1).to_numpy().astype(np.int64)
        if ((values < 0) | (values >= self._size)).any():
            raise ValueError(f"Piece ids must be from 0 to {self._size - 1}.")
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        non_empty_idx = np.append(np.flatnonzero(self._opens_text[values]), len(values))
        prefix_ends = np.minimum(
            non_empty_idx[np.searchsorted(non_empty_idx, offsets[:-1])] + 1, offsets[1:]
        )
        values[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += self._size
        joined = TextBuffer.of(self._surfaces.take(values))
        return pa.array(
            map(_decode_utf8, TextBuffer(joined.data, joined.offsets[offsets])),
            pa.string(),
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
