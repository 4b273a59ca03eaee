"""Detect and remove benchmark contamination in training text.

The hashes of the benchmark's word windows (n-grams) are broadcast, every window of every document is looked
up during the scan, and each hash match is verified word by word. The corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter
than the window size forms a single window, and an item with no words has no windows.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_union,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hiremill.llm.broadcasts import broadcast
from hiremill.llm.columns import let, pack_rows, total, unpack_rows
from hiremill.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    iter_text_chunks,
    concat_ranges,
    window_hashes,
)
from hiremill.sources.workspace import materialise

WINDOW_WORDS = 10

# An index uses about eight times the size of its text in memory, in every Python worker.
MAX_INDEX_TEXT_BYTES = 16 * 1024 * 1024

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# A span is a half-open range [first, end), given in both words and UTF-8 bytes.
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"


class WindowIndex:
    """Inverted index from distinct word windows, sorted by hash, to the benchmark items that contain them."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window: int
    ) -> None:
        self.item_ids = pa.array(item_ids, pa.string())
        self._words = words = TokenizedTexts(texts, _SEPARATORS)
        hashes, _ = words.shingle_hashes(words.hashes(), window)
        order = hashes.argsort()
        hashes = hashes[order]
        starts = words.shingles(window)[0][order]
        self._items = words.text_of(starts).astype(np.int32)
        widths = np.minimum(words.counts[self._items], window).astype(np.int32)

        dup_idx = np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1])
        )
        dup_idx = dup_idx[
            _windows_equal(
                words, starts[dup_idx], words, starts[dup_idx + 1], widths[dup_idx]
            )
        ]
        distinct = np.delete(np.arange(len(hashes)), dup_idx + 1)
        self._hashes = hashes[distinct]
        self._firsts = starts[distinct]
        self._widths = widths[distinct]
        self._item_bounds = np.append(distinct, len(hashes)).astype(np.int32)
        self._all_widths = np.unique(widths).tolist()

        # A lookup table of hash prefixes filters out most corpus windows before the binary search.
        self._shift = 64 - (len(distinct).bit_length() + 3)
        self._prefixes = np.zeros(1 << (64 - self._shift), bool)
        self._prefixes[self._hashes >> self._shift] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each window width, yield the verified matches in `words` as (start positions, width, window indices)."""
        word_hashes = words.hashes()
        for width in self._all_widths:
            hashes = window_hashes(word_hashes, width)
            starts = np.flatnonzero(self._prefixes[hashes >> self._shift])
            low = np.searchsorted(self._hashes, hashes[starts])
            in_index = self._hashes.take(low, mode="clip") == hashes[starts]
            starts, low = starts[in_index], low[in_index]
            match_counts = np.searchsorted(self._hashes, hashes[starts], "right") - low
            starts = np.repeat(starts, match_counts)
            windows = concat_ranges(low, match_counts)
            is_valid = (self._widths[windows] == width) & (
                starts + width <= words.bounds[words.text_of(starts) + 1]
            )
            starts = starts[is_valid]
            windows = windows[is_valid]
            is_match = _windows_equal(
                words, starts, self._words, self._firsts[windows], self._widths[windows]
            )
            yield starts[is_match], width, windows[is_match]

    def items_of(self, text_idx: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Map (text, window) index pairs to (text, item) index pairs, one pair per array column."""
        text_idx, windows = np.unique([text_idx, windows], axis=1)
        counts = self._item_bounds[windows + 1] - self._item_bounds[windows]
        return np.array(
            [
                np.repeat(text_idx, counts),
                self._items[concat_ranges(self._item_bounds[windows], counts)],
            ]
        )


def _windows_equal(
    left: TokenizedTexts,
    left_starts: np.ndarray,
    right: TokenizedTexts,
    right_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for step in range(widths.max(initial=0)):
        offset = np.minimum(step, widths - 1)
        is_equal &= pc.equal(
            left.spelling(left_starts + offset), right.spelling(right_starts + offset)
        ).to_numpy(zero_copy_only=False)
    return is_equal


def _scan_texts(
    index: WindowIndex, texts: list[bytes], previous_spans: pa.ListArray
) -> pa.StructArray:
    """Return each text's word count, matched item IDs, and matched spans merged with `previous_spans`."""
    words = TokenizedTexts(texts, _SEPARATORS)
    is_hit = np.zeros(words.bounds[-1], bool)
    first, end = (
        previous_spans.flatten().field(name).to_numpy() for name in _SPAN_FIELDS[:2]
    )
    text_start = np.repeat(words.bounds[:-1], previous_spans.value_lengths().to_numpy())
    is_hit[concat_ranges(text_start + first, end - first)] = True

    matches = [np.empty((2, 0), np.int64)]
    for starts, width, windows in index.occurrences(words):
        for step in range(width):
            is_hit[starts + step] = True
        matches.append(index.items_of(words.text_of(starts), windows))
    match_texts, match_items = np.unique(np.hstack(matches), axis=1)

    hits = np.flatnonzero(is_hit)
    # Adding the text index leaves a gap between consecutive texts, so a span never crosses a text boundary.
    is_span_start = np.diff(hits + words.text_of(hits), prepend=-2) > 1
    first = hits[is_span_start]
    last = hits[np.roll(is_span_start, -1)]
    span_texts = words.text_of(first)
    word_base = words.bounds[span_texts]
    byte_base = words.text_starts[span_texts]
    spans = [
        first - word_base,
        last + 1 - word_base,
        words.starts[first] - byte_base,
        words.ends[last] - byte_base,
    ]

    def group_by_text(text_idx: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))), values
        )

    spans = group_by_text(span_texts, pa.StructArray.from_arrays(spans, _SPAN_FIELDS))
    item_ids = group_by_text(match_texts, index.item_ids.take(match_items))
    return pa.StructArray.from_arrays(
        [words.counts, item_ids, spans], ["n_words", "item_ids", "spans"]
    )


def _benchmark_hits_column(index: WindowIndex, rows: DataFrame) -> Column:
    broadcast_index = broadcast(rows.sparkSession, index)

    @arrow_udf(
        f"struct<n_words: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"
    )
    def benchmark_hits(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in iter_text_chunks(texts):
            results.append(
                _scan_texts(
                    broadcast_index.value,
                    chunk,
                    previous_spans.slice(offset, len(chunk)),
                )
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    return benchmark_hits("row.text", "spans")


def _build_indexes(
    benchmark: DataFrame, window: int, index_text_bytes: int
) -> Iterator[WindowIndex]:
    """Hash-partition the benchmark into shards of about `index_text_bytes` at most, and yield an index for each."""
    items = benchmark.filter(col("text").isNotNull()).select(
        col("item_id").cast("string"), "text"
    )
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / index_text_bytes
        ),
    )
    for shard_id in range(num_shards):
        shard = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id)
            .distinct()
            .collect()
        )
        yield WindowIndex(
            [item.item_id for item in shard],
            [item.text.encode() for item in shard],
            window,
        )


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, index_text_bytes: int
) -> DataFrame:
    rows = pack_rows(
        docs, item_ids=array().cast("array<string>"), spans=array().cast(_SPANS_SCHEMA)
    )
    for shard_id, index in enumerate(
        _build_indexes(benchmark, window, index_text_bytes)
    ):
        # Materialise the rows between passes so that each worker holds only one index at a time.
        rows = materialise(rows) if shard_id else rows
        rows = rows.withColumn("found", _benchmark_hits_column(index, rows)).select(
            "row",
            "found.n_words",
            "found.spans",
            array_union("item_ids", "found.item_ids").alias("item_ids"),
        )
    return rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_text_bytes: int = MAX_INDEX_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark` (item_id, text).

    Adds `n_words`, `n_hit` (the number of words inside a matched window), `spans` (contiguous runs of those
    words) and `item_ids` (distinct, sorted strings). A null text has no words, duplicate rows get identical
    results, and an item with a null ID still matches but is omitted from `item_ids`. An empty benchmark matches
    nothing. A benchmark larger than `index_text_bytes` takes one pass over the corpus per shard of that size.

    Texts are scanned in full regardless of length, and empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless they share a name with one of the four output columns.
    """
    return unpack_rows(
        _with_benchmark_hits(docs, benchmark, window, index_text_bytes),
        n_words=col("n_words"),
        n_hit=total(
            transform("spans", lambda span: span["end_word"] - span["first_word"])
        ),
        spans=col("spans"),
        item_ids=sort_array(array_compact("item_ids")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_text_bytes: int = MAX_INDEX_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, and return the rest unchanged."""
    return unpack_rows(
        _with_benchmark_hits(docs, benchmark, window, index_text_bytes).filter(
            size("spans") == 0
        )
    )


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    index_text_bytes: int = MAX_INDEX_TEXT_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, keeping all rows and the surrounding text."""
    starts = array_prepend("spans.end_byte", 0)
    ends = array_append("spans.first_byte", octet_length("row.text"))

    def slice_between_spans(utf8: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(utf8, start + 1, end - start).cast("string"),
        )

    clean_text = array_join(
        let(col("row.text").cast("binary"), slice_between_spans), ""
    )
    text = when(size("spans") > 0, clean_text).otherwise(col("row.text"))
    return unpack_rows(
        _with_benchmark_hits(docs, benchmark, window, index_text_bytes), text=text
    )
