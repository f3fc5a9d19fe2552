"""An array-backed SentencePiece vocabulary and a segmentation lattice for batches of texts."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from homeledger.execution import register_module_by_value

register_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"


def _offsets(values: pa.Array) -> np.ndarray:
    return np.r_[0, pc.binary_length(values).to_numpy().cumsum()]


def _flatten_bytes(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a newly built (unsliced) binary array."""
    return np.frombuffer(values.buffers()[2], np.uint8, values.total_values_length)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and log weights, indexed by piece id. ``prefix`` is prepended to every non-empty text."""

    surfaces: pa.Array
    log_weights: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

        Unigram scores are log probabilities. BPE scores are only integer frequency ranks, so each BPE piece is
        weighted by 1 / rank, following Zipf's law.
        """
        model = SentencePieceProcessor(
            model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = list(range(model.get_piece_size()))
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                "The model has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        is_special = np.any([check(ids) for check in special_checks], axis=0)
        surfaces = [
            b"" if is_special[i] else model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        log_weights = np.array(model.get_score(ids))
        if (log_weights == log_weights.round()).all():
            log_weights = -np.log(np.maximum(np.cumsum(~is_special), 1))
            log_weights -= np.logaddexp.reduce(log_weights[~is_special])
        log_weights[is_special] = log_weights[~is_special].min()
        prefix = b" " if model.normalize("a").startswith("▁") else b""
        return cls(
            pa.array(surfaces), log_weights, np.array(byte_ids, np.int32), prefix
        )

    @cached_property
    def spelled(self) -> dict[bytes, int]:
        """Mapping from surface bytes to piece id, excluding special and byte-fallback pieces."""
        fallback_ids = set(self.byte_ids.tolist())
        return {
            surface: i
            for i, surface in enumerate(self.surfaces.to_pylist())
            if surface and i not in fallback_ids
        }

    @cached_property
    def is_character(self) -> np.ndarray:
        return np.array(
            [
                len(surface.decode(errors="ignore")) == 1
                for surface in self.surfaces.to_pylist()
            ]
        )

    @cached_property
    def joined(self) -> np.ndarray:
        """Boolean lookup table of the byte bigrams that occur in any piece, indexed by ``256 * first + second``."""
        table = np.zeros(256 * 256, bool)
        table[
            [
                256 * first + second
                for surface in self.spelled
                for first, second in pairwise(surface)
            ]
        ] = True
        return table

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table indexed by state and byte (0 if none), and each state's piece id (-1 if none)."""
        prefixes = dict.fromkeys(
            surface[:end] for surface in self.spelled for end in range(len(surface) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix, state in states.items():
            if prefix:
                transitions[states[prefix[:-1]], prefix[-1]] = state
        return transitions, np.array(
            [self.spelled.get(prefix, -1) for prefix in states], np.int32
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes and strip the prefix."""
        surfaces = self.surfaces.take(pc.list_flatten(token_ids))
        list_offsets = np.r_[0, pc.list_value_length(token_ids).to_numpy().cumsum()]
        texts = _to_binary_array(
            _flatten_bytes(surfaces), _offsets(surfaces)[list_offsets]
        )
        stripped = pc.binary_replace_slice(texts, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(texts, self.prefix), stripped, texts)


class Lattice:
    """All segmentations of a batch of texts, each weighted by the product of its piece weights raised to ``alpha``.

    Texts are split into chunks at byte boundaries that no piece can span. Chunks are independent, so identical chunks
    share nodes. A node is a byte position in a chunk, with ``degree`` outgoing edges starting at index ``first``. Each
    edge has a ``piece``, a ``length``, a ``source``, a ``target`` (-1 at the end of the chunk) and an exact
    ``log_probability`` conditional on its source.
    """

    def __init__(self, texts: list[bytes], vocabulary: Vocabulary, alpha: float):
        self.vocabulary = vocabulary
        prefixed = pa.array(
            [text and vocabulary.prefix + text for text in texts], pa.binary()
        )
        self.text_bounds = _offsets(prefixed)
        data = _flatten_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = _to_binary_array(data, bounds).dictionary_encode()

        offsets = _offsets(chunks.dictionary)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
        # Number nodes by distance from the end of their chunk, the order in which the backward pass sums weights.
        order = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_ids = np.empty(len(order), np.int32)
        node_ids[order] = np.arange(len(order), dtype=np.int32)
        remaining = remaining.take(order)
        self._connect(
            list(
                self._matches(
                    _flatten_bytes(chunks.dictionary), order, remaining, node_ids
                )
            )
        )
        self._weigh(np.bincount(remaining).cumsum(), alpha)
        self._starts, self._entries = bounds[:-1], self.first.take(
            node_ids.take(offsets[:-1])
        ).take(chunks.indices)

    def _matches(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        remaining: np.ndarray,
        node_ids: np.ndarray,
    ) -> Iterator:
        """Yield ``(length, nodes, pieces, targets)`` by length, then byte fallbacks for characters with no piece."""

        def build_edges(length: int, nodes: np.ndarray, pieces: np.ndarray) -> tuple:
            targets = node_ids.take(offsets.take(nodes) + length, mode="clip")
            targets[: nodes.searchsorted(remaining.searchsorted(length, "right"))] = -1
            return length, nodes, pieces, targets

        transitions, piece_by_state = self.vocabulary.trie
        nodes, states, covered = (
            np.arange(len(data)),
            np.zeros(len(data), np.intp),
            np.zeros(len(data), bool),
        )
        for length in count(1):
            states = transitions.take(
                states << 8 | data.take(offsets.take(nodes) + (length - 1))
            ).astype(np.intp)
            pieces = piece_by_state.take(states)
            match_indices = np.flatnonzero(pieces >= 0)
            matched_nodes, pieces = nodes.take(match_indices), pieces.take(
                match_indices
            )
            covered[
                matched_nodes.compress(self.vocabulary.is_character.take(pieces))
            ] = True
            yield build_edges(length, matched_nodes, pieces)
            n_finished = nodes.searchsorted(remaining.searchsorted(length, "right"))
            if not len(active := np.flatnonzero(states[n_finished:] > 0) + n_finished):
                break
            nodes, states = nodes.take(active), states.take(active)
        nodes = np.flatnonzero(~covered)
        yield build_edges(
            1, nodes, self.vocabulary.byte_ids.take(data.take(offsets.take(nodes)))
        )

    def _connect(self, matches: list[tuple]) -> None:
        """Group edges by source node, longest first because longer pieces are more likely."""
        self.degree = np.bincount(np.concatenate([nodes for _, nodes, _, _ in matches]))
        self.first = np.r_[0, self.degree.cumsum()].astype(np.int32)
        self.source = np.repeat(
            np.arange(len(self.degree), dtype=np.int32), self.degree
        )
        self.piece, self.length, self.target = np.empty((3, len(self.source)), np.int32)
        slots = self.first.astype(np.intp)
        for length, nodes, pieces, targets in reversed(matches):
            edges = slots.take(nodes)
            self.piece[edges], self.length[edges], self.target[edges], slots[nodes] = (
                pieces,
                length,
                targets,
                edges + 1,
            )

    def _weigh(self, level_offsets: np.ndarray, alpha: float) -> None:
        """Run the backward pass. ``log_beta`` is the log of the total weight of all paths from a node to the end."""
        self.log_probability = (alpha * self.vocabulary.log_weights).take(self.piece)
        log_beta = np.zeros(len(self.first))
        for start, stop in pairwise(level_offsets):
            edges = slice(self.first[start], self.first[stop])
            edge_scores = self.log_probability[edges] + log_beta.take(
                self.target[edges]
            )
            log_beta[start:stop] = np.logaddexp.reduceat(
                edge_scores, self.first[start:stop] - edges.start
            )
            self.log_probability[edges] = edge_scores - log_beta.take(
                self.source[edges]
            )
        # Store each edge's sampling fields contiguously so that a step costs only one cache miss.
        self._steps = np.empty(
            len(self.piece),
            [("share", np.float64), ("length", np.int32), ("next", np.int32)],
        )
        self._steps["share"], self._steps["length"] = (
            np.exp(self.log_probability),
            self.length,
        )
        self._steps["next"] = np.append(self.first[:-1], -1).take(self.target)
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._steps["share"][self.first[1:] - 1] = np.inf

    def descend(
        self, selected_edges: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample paths for all texts at once, and return the path edges and each text's offsets into them.

        For each byte position, ``selected_edges`` holds the edge to follow, or -1 to sample one using ``uniforms``.
        """
        positions = self._starts
        edges = self._entries.astype(np.intp)
        while len(positions):
            residual = uniforms.take(positions)
            preset_edges = selected_edges.take(positions)
            fixed = np.flatnonzero(preset_edges >= 0)
            edges[fixed], residual[fixed] = preset_edges.take(fixed), -1
            steps = self._steps.take(edges)
            residual -= steps["share"]
            pending_draws = residual_indices = np.flatnonzero(residual >= 0)
            while len(pending_draws):
                edges[pending_draws] = next_edges = edges.take(pending_draws) + 1
                steps.put(
                    pending_draws, candidate_steps := self._steps.take(next_edges)
                )
                residual = residual.take(residual_indices) - candidate_steps["share"]
                pending_draws = pending_draws.take(
                    residual_indices := np.flatnonzero(residual >= 0)
                )
            selected_edges[positions] = edges
            active = np.flatnonzero(steps["next"] >= 0)
            positions = (positions + steps["length"]).take(active)
            edges = steps["next"].astype(np.intp).take(active)
        token_starts = np.flatnonzero(selected_edges >= 0)
        return selected_edges.take(token_starts), token_starts.searchsorted(
            self.text_bounds
        )
