"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from hiremill.llm.words import TokenizedTexts, iter_text_chunks, count_distinct_by_group

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": _PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "non_ascii": bytes(range(128, 256)),
    "line_breaks": b"\n",
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])

STATISTIC_NAMES = (
    "words",
    "word_length",
    "word_length_spread",
    *_BYTE_CLASSES,
    "short_words",
    "words_starting_without_letter",
    "words_ending_without_letter",
    "stuttered_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTIC_NAMES` per text: three log-scaled sizes, then square-root-scaled ratios.

    Both transforms keep outliers from dominating distances. Null or blank text has 0 `words`.
    """
    return np.concatenate(
        [_compute_chunk_statistics(chunk) for chunk in iter_text_chunks(texts)]
    )


def _compute_chunk_statistics(texts: list[bytes]) -> np.ndarray:
    words = TokenizedTexts(texts)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    safe_word_counts = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _reduce_by_group(np.add, values, words.bounds) / safe_word_counts

    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    histograms = histograms.reshape(-1, 256)
    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    _, frequencies, vocab_offsets = count_distinct_by_group(hashes, words.bounds)
    trigrams, trigram_offsets = words.shingle_hashes(hashes, 3)
    n_trigrams = np.diff(trigram_offsets)
    n_distinct_trigrams = np.diff(count_distinct_by_group(trigrams, trigram_offsets)[2])

    mean_length = mean_per_text(lengths)
    sizes = [
        words.counts,
        mean_length,
        np.sqrt(np.maximum(mean_per_text(lengths**2) - mean_length**2, 0)),
    ]
    ratios = [
        histograms
        @ _BYTE_CLASS_MASKS
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1),
        mean_per_text(lengths <= 3),
        mean_per_text(~_IS_LETTER[data[words.starts]]),
        mean_per_text(~_IS_LETTER[data[words.ends - 1]]),
        mean_per_text(repeats_previous),
        _reduce_by_group(np.maximum, frequencies, vocab_offsets) / safe_word_counts,
        (words.counts - np.diff(vocab_offsets)) / safe_word_counts,
        (n_trigrams - n_distinct_trigrams) / np.maximum(n_trigrams, 1),
    ]
    return np.hstack(
        [np.log1p(np.column_stack(sizes)), np.sqrt(np.column_stack(ratios))]
    )


def _reduce_by_group(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each group of values with `ufunc`, returning 0 for empty groups."""
    non_empty = np.diff(offsets) > 0
    results = np.zeros(len(non_empty))
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return results
