"""Batched subword segmentation lattice with forward-backward inference."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from sluicebox.llm.words import buffers


class PieceTrie:
    """Double-array trie over ``pieces``: ``child = base[node] + byte`` is valid if ``parent[child] == node``."""

    def __init__(self, pieces: Sequence[bytes]):
        self.size = len(pieces)
        next_bytes = defaultdict(set)
        for piece in pieces:
            for length, byte in enumerate(piece):
                next_bytes[piece[:length]].add(byte)
        nodes, bases, next_free = {b"": 0}, {}, 256
        for prefix in sorted(next_bytes, key=len):
            child_bytes = next_bytes[prefix]
            base = bases[nodes[prefix]] = next_free - min(child_bytes)
            nodes.update((prefix + bytes([byte]), base + byte) for byte in child_bytes)
            next_free = base + max(child_bytes) + 1

        self.base = np.zeros(next_free + 256, np.int32)
        self.base[list(bases)] = list(bases.values())
        self.parent = np.full_like(self.base, -1)
        self.parent[list(nodes.values())] = [
            nodes[prefix[:-1]] if prefix else -1 for prefix in nodes
        ]
        self.piece = np.full_like(self.base, -1)
        self.piece[[nodes[piece] for piece in pieces]] = range(self.size)


class Lattice:
    """Lattice of all vocabulary piece matches in ``words``. Every word must be non-empty.

    Words are sorted by descending length, so each step is vectorized over all words that reach a given position.
    ``probabilities`` arguments have shape (n_pieces, n_models).
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = buffers(words)
        self._order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[self._order]
        lengths = np.diff(offsets)[self._order]
        # Entry i is the number of words at least i bytes long; the last entry is a 0 sentinel.
        self._reaching = [*np.cumsum(np.bincount(lengths)[::-1])[::-1].tolist(), 0]
        byte_values = np.frombuffer(data, np.uint8)
        columns = [
            byte_values[starts[:count] + position]
            for position, count in enumerate(self._reaching[1:-1])
        ]

        self._edges = []
        for begin, column in enumerate(columns):
            rows = np.arange(len(column))
            nodes = np.zeros(len(column), np.int32)
            for position in range(begin, len(columns)):
                n_active = np.searchsorted(rows, len(columns[position]))
                children = trie.base.take(nodes[:n_active]) + columns[position].take(
                    rows[:n_active]
                )
                matched = np.flatnonzero(trie.parent.take(children) == nodes[:n_active])
                if not len(matched):
                    break
                rows = rows.take(matched)
                nodes = children.take(matched)
                pieces = trie.piece.take(nodes)
                terminal = np.flatnonzero(pieces >= 0)
                self._edges.append(
                    (begin, position + 1, rows.take(terminal), pieces.take(terminal))
                )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalized over all segmentations."""
        result = np.empty((len(self._order), probabilities.shape[1]))
        result[self._order] = np.log(self._at_word_ends(self._forward(probabilities)))
        return result

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by ``word_counts``."""
        forward = self._forward(probabilities)
        scale = word_counts[self._order, None] / self._at_word_ends(forward)
        backward = [np.zeros_like(sums) for sums in forward]
        for sums, n_longer in zip(backward, self._reaching[1:]):
            sums[n_longer:] = scale[n_longer : len(sums)]
        counts = np.zeros(len(probabilities))
        for begin, end, rows, pieces in reversed(self._edges):
            contribution = probabilities[pieces] * backward[end][rows]
            backward[begin][rows] += contribution
            np.add.at(counts, pieces, (forward[begin][rows] * contribution).ravel())
        return counts

    def _forward(self, probabilities: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass, returning each word's prefix probability at every byte position."""
        sums = [
            np.zeros((count, probabilities.shape[1])) for count in self._reaching[:-1]
        ]
        sums[0][:] = 1
        for begin, end, rows, pieces in self._edges:
            if len(rows) == len(sums[end]):
                sums[end] += sums[begin][: len(rows)] * probabilities.take(
                    pieces, axis=0
                )
            else:
                contribution = sums[begin].take(rows, axis=0) * probabilities.take(
                    pieces, axis=0
                )
                sums[end][rows] = sums[end].take(rows, axis=0) + contribution
        return sums

    def _at_word_ends(self, sums: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [values[n_longer:] for values, n_longer in zip(sums, self._reaching[1:])][
                ::-1
            ]
        )
