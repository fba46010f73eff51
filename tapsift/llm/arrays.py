"""NumPy views of the texts that one task holds: word boundaries and hashes, without a word loop."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translations that turn every word separator into a space.
CASE_PRESERVING_TABLE = bytes.maketrans(whitespace.encode(), b" " * len(whitespace))
CASE_FOLDING_TABLE = CASE_PRESERVING_TABLE.translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)

# 2**64 over the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class Words:
    """The words of some texts, as byte ranges of one buffer in which spaces surround each word.

    Text ``i`` begins at byte ``text_starts[i]``, and has the words ``bounds[i]:bounds[i + 1]``.
    """

    buffer: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = CASE_PRESERVING_TABLE) -> "Words":
        """Split texts wherever ``translation`` gives a space. A null text has no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        buffer = b" ".join([b"", *encoded, b" " * 8]).translate(translation)
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        inside = np.frombuffer(buffer, np.uint8) != ord(" ")
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(buffer, text_starts, starts, ends, starts.searchsorted(text_starts))

    def by_text(self) -> Iterator[tuple[int, int]]:
        """The range of word numbers of each text."""
        return pairwise(self.bounds.tolist())

    def read(self, places: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each place in the buffer, as one integer."""
        octets = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        return octets[places] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word: the sum of those of its eight-byte pieces."""

        def piece_hashes(places: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                self.read(places, remaining)
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = self.ends - self.starts
        hashes = piece_hashes(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        owner, piece = ragged_range((lengths[long] - 1) // 8)
        word, skipped = long[owner], 8 * piece + 8
        np.add.at(
            hashes,
            word,
            piece_hashes(self.starts[word] + skipped, lengths[word] - skipped),
        )
        return hashes


def iter_chunk_slices(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, which bounds working memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    firsts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(texts)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += hashes[shift : shift + count]
    return combined


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. On hashes this is far quicker than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs ``(i, k)`` with ``0 <= k < counts[i]``, as two arrays."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.Array:
    """One Arrow list per row. Unsigned hashes keep their bits in a signed ``dtype``."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), values
    )
