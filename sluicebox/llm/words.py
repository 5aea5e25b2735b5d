"""Vectorized word splitting and n-gram hashing for batches of text, without creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

_GAP, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = bytes(
    _WORD if byte >= 0x80 or chr(byte).isalnum() else _SYMBOL if byte > 0x20 else _GAP
    for byte in range(256)
)
_LOWER_CASE = bytes(range(256)).lower()
_LOWER_CASE_WORDS = bytes(
    byte if byte_class == _WORD else 0x20
    for byte, byte_class in zip(_LOWER_CASE, _BYTE_CLASSES)
)


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values so that any subset of bits can be used as a bucket index."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, with the total length as the last offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


class RollingHash:
    """A polynomial rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.full(len(values) + 1, _BASE, np.uint64)
        self._powers[0] = 1
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros_like(self._powers)
        np.cumsum(self._powers[:-1] * values, out=self._sums[1:])
        self._to_origin = np.uint64(pow(_INVERSE_BASE, len(values), 1 << 64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each ``[start, end)`` slice."""
        return mix(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._to_origin
        )

    def whole(self) -> np.ndarray:
        """Return the hash of the full sequence as a single-element array."""
        return mix(self._sums[-1:])

    def without_each(self) -> np.ndarray:
        """Return the leave-one-out hashes: for each position, the hash of the sequence with that element removed."""
        return mix(
            self._sums[:-1]
            + (self._sums[-1] - self._sums[1:]) * np.uint64(_INVERSE_BASE)
        )


class Words:
    """Split ``texts`` into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    If ``symbols`` is set, runs of ASCII punctuation also count as words. For each word, ``starts`` and ``ends``
    hold its byte offsets in ``data`` and ``rows`` holds the index of its text. For each text, ``counts`` holds
    its word count and ``firsts`` holds the index of its first word.
    """

    def __init__(self, texts: pa.Array, symbols: bool = False):
        data, self._text_starts = buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self.data = data.translate(_LOWER_CASE if symbols else _LOWER_CASE_WORDS)
        byte_classes = np.frombuffer(
            b"\0" + self.data.translate(_BYTE_CLASSES), np.uint8
        )
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
        word_runs = np.flatnonzero(byte_classes[boundaries + 1])
        self.starts = boundaries[word_runs]
        self.ends = boundaries[word_runs + 1]
        word_offsets = np.searchsorted(self.starts, self._text_starts)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self._sequence = RollingHash(
            RollingHash(np.frombuffer(self.data, np.uint8)).between(
                self.starts, self.ends
            )
        )

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash the spans of ``lengths`` words that begin at the word positions ``start_indices``."""
        return self._sequence.between(start_indices, start_indices + lengths)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram. N-grams never cross text boundaries."""
        end_rows = self.rows[n - 1 :]
        start_indices = np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
        return start_indices, self.hashes(start_indices, n)

    def positions(self, byte_offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert ``byte_offsets`` in ``data`` to code point offsets within the texts indexed by ``rows``."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_starts = self._text_starts[rows]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, text_starts)
            )
        )


class HashSet:
    """A set of sorted ``hashes``, with a prefilter on their leading bits that rejects most misses in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        prefix_bits = min(max(len(hashes).bit_length() + 4, 18), 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``values`` found in the set, and the index of each first match in ``hashes``."""
        candidate_indices = np.flatnonzero(
            self._occupied[(values >> self._shift).view(np.int64)]
        )
        hash_indices = np.searchsorted(self.hashes, values[candidate_indices]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[hash_indices] == values[candidate_indices]
        return candidate_indices[is_match], hash_indices[is_match]
