"""Vectorised tokenisation and hashing with NumPy, for operators that hash every word of a corpus."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in chunks small enough for the CPU cache. Nulls become empty texts."""
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()).fill_null(b""):
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(text.as_py())
        chunk_bytes += len(chunk[-1])
    yield chunk


def count_distinct_by_group(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct hashes in ascending order, their counts, and the new group offsets."""
    hashes = hashes.copy()
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


class TokenizedTexts:
    """A batch of texts, ASCII-lowercased and split into words on the `separators` bytes.

    Words are indexed across all texts. Word i is `data[starts[i]:ends[i]]`, and text t starts at byte
    `text_starts[t]` and has the words from `bounds[t]` up to `bounds[t + 1]`. `separators` must include a space.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> None:
        # The padding lets the last word be read eight bytes at a time.
        self.data = b" ".join([b"", *texts, b" " * 8]).lower()
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @property
    def starts(self) -> np.ndarray:
        return self._edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1::2]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words."""
        offsets = self._edges if len(self._edges) else np.zeros(1, np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            2 * word_indices
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, computed as the sum of the hashes of its eight-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = (ends - starts).astype(np.uint64)
            return mix64(
                mix64(blocks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_RATIO_64
            )

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_block_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        block_starts = self.starts[word_indices] + 8 * concat_ranges(
            np.ones_like(long_words), extra_block_counts
        )
        np.add.at(
            hashes, word_indices, hash_blocks(block_starts, self.ends[word_indices])
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each `width`-word shingle, and the shingle offsets per text.

        A non-empty text with fewer than `width` words forms a single shingle.
        """
        shingle_counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return concat_ranges(self.bounds[:-1], shingle_counts), sizes_to_offsets(
            shingle_counts
        )

    def shingle_hashes(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the `shingles`, and the shingle offsets per text."""
        shingle_starts, offsets = self.shingles(width)
        hashes = window_hashes(word_hashes, width)[shingle_starts]
        for text_index in np.flatnonzero((self.counts > 0) & (self.counts < width)):
            text_word_hashes = word_hashes[
                self.bounds[text_index] : self.bounds[text_index + 1]
            ]
            hashes[offsets[text_index]] = window_hashes(
                text_word_hashes, len(text_word_hashes)
            )[0]
        return hashes, offsets


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` words that starts at each word. Windows may cross text boundaries."""
    hashes = word_hashes.copy()
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += word_hashes[step:]
    return mix64(hashes)
