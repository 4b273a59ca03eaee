import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hiremill.llm.words import (
    TokenizedTexts,
    iter_text_chunks,
    concat_ranges,
    count_distinct_by_group,
)

TEXTS_STRATEGY = st.lists(
    st.text("aAbé\x00 \n", max_size=40).map(str.encode), max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokens_match_whitespace_split_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.lower().split()]
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        tokenized.spelling(
            concat_ranges(tokenized.bounds[:-1], tokenized.counts)
        ).to_pylist()
        == expected
    )
    assert (
        len(set(zip(tokenized.hashes(), expected, strict=True)))
        == len(set(tokenized.hashes()))
        == len(set(expected))
    )


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_counts_distinct_shingles_per_text(texts, shingle_size):
    tokenized = TokenizedTexts(texts)
    _, _, bounds = count_distinct_by_group(
        *tokenized.shingle_hashes(tokenized.hashes(), shingle_size)
    )
    for i, text in enumerate(texts):
        tokens = text.lower().split()
        expected = {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        assert bounds[i + 1] - bounds[i] == len(expected)


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["a" * 400_000, None, "b" * 900_000, "é", ""]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) == 2
    assert [text.decode() for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
