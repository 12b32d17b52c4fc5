"""Forward-backward algorithm over the lattice of all subword segmentations of a word."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise
from math import exp, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ridgecast.llm.batches import flatten_to_bytes

# Too few sublattices are longer than this for vectorisation to pay off, so edges past it are processed sequentially.
_STEPPED_BYTES = 512


class PieceVocabulary:
    """A byte trie of subword pieces. Every byte is a piece, so any word can be segmented. A space starts a word."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces = sorted({*pieces, *(bytes([code]) for code in range(256))})
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        # Breadth-first order keeps the (parent, last byte) keys sorted, and the key at index i leads to node i + 1.
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._keys = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load a SentencePiece vocabulary, skipping control, unknown and byte pieces. Its scores are not used."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = (
            piece_id
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_checks)
        )
        return cls(
            model.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in normal_ids
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of each piece found in the words delimited by ``offsets``, shortest first."""
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while not matches or len(starts):
            length = len(matches) + 1
            keys = nodes * 256 + data[starts + length - 1]
            key_indices = np.searchsorted(self._keys, keys)
            in_trie = self._keys.take(key_indices, mode="clip") == keys
            starts = starts[in_trie]
            nodes = key_indices[in_trie] + 1
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            matches.append(
                (
                    starts[is_terminal],
                    np.full(is_terminal.sum(), length, np.int32),
                    piece_ids[is_terminal],
                )
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """All segmentations of a batch of words, as a graph whose edges are pieces.

    Positions that no piece spans split a word into independent *sublattices*, whose likelihoods multiply. Sublattices
    are processed together, one vectorised step per position and piece length, so a long run of text without spaces is
    no slower than short words.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array) -> None:
        data, offsets = flatten_to_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        starts, lengths, piece_ids = vocabulary.occurrences(data, offsets)
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, starts + lengths)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        sublattice_ids = (np.cumsum(is_boundary) - 1)[starts]

        depth = starts - boundaries[sublattice_ids]
        step_keys = depth * (int(lengths.max(initial=0)) + 1) + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max(initial=0))),
            kind="stable",
        )
        num_vectorized = np.count_nonzero(depth < _STEPPED_BYTES)
        step_offsets = [
            0,
            *(np.flatnonzero(np.diff(step_keys[order[:num_vectorized]])) + 1).tolist(),
            num_vectorized,
        ]
        self._steps = [slice(start, stop) for start, stop in pairwise(step_offsets)]
        self._rest = slice(num_vectorized, None)
        # Each sublattice has its own end node, even though the next sublattice starts at the same byte position.
        self._sources = (starts + sublattice_ids)[order]
        self._pieces = piece_ids[order]
        self._targets = self._sources + lengths[order]
        self._ends = boundaries[1:] + np.arange(len(boundaries) - 1)
        self._word_of_end = np.searchsorted(offsets, boundaries[1:]) - 1
        self._nodes = len(data) + len(self._ends)
        self._words = len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all its segmentations into independent pieces."""
        return np.bincount(
            self._word_of_end, self._forward(log_probabilities)[self._ends], self._words
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior distribution over segmentations."""
        forward = self._forward(log_probabilities)
        weights = log_probabilities[self._pieces]
        backward = np.full(self._nodes, -np.inf)
        backward[self._ends] = (
            np.log(word_counts[self._word_of_end]) - forward[self._ends]
        )
        _accumulate_edges_sequential(
            backward,
            *(
                array[self._rest][::-1]
                for array in (self._targets, self._sources, weights)
            ),
        )
        for step in reversed(self._steps):
            _accumulate_edges_vectorized(
                backward, self._targets[step], self._sources[step], weights[step]
            )
        edge_counts = np.exp(forward[self._sources] + weights + backward[self._targets])
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        weights = log_probabilities[self._pieces]
        forward = np.full(self._nodes + 1, -np.inf)
        forward[0] = forward[self._ends + 1] = 0
        for step in self._steps:
            _accumulate_edges_vectorized(
                forward, self._sources[step], self._targets[step], weights[step]
            )
        _accumulate_edges_sequential(
            forward,
            self._sources[self._rest],
            self._targets[self._rest],
            weights[self._rest],
        )
        return forward


def _accumulate_edges_vectorized(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Add each edge's contribution to its target node in log space. Targets must be unique."""
    log_sums[targets] = np.logaddexp(log_sums[targets], log_sums[sources] + weights)


def _accumulate_edges_sequential(
    log_sums: np.ndarray, *edge_arrays: np.ndarray
) -> None:
    """Sequential version of ``_accumulate_edges_vectorized``, for edges that depend on earlier ones."""
    view = memoryview(log_sums)
    for source, target, weight in zip(
        *(memoryview(np.ascontiguousarray(array)) for array in edge_arrays), strict=True
    ):
        current = view[target]
        contribution = view[source] + weight
        view[target] = max(current, contribution) + log1p(
            exp(-abs(current - contribution))
        )
