import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hiremill.llm import queries, star_links
from hiremill.llm.minhash import MinHash
from hiremill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, records, collect_sorted_values


def compute_expected_clusters(rows):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for other_id, overlap in Counter(
            other_id
            for shingle in shingle_sets[doc_id]
            for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    component_ids = {
        doc_id: min(component)
        for component in brute_force.components(edges)
        for doc_id in component
    }
    return [
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    ]


def assign_doc_ids(rng, word_lists):
    ids = rng.sample(range(10_000), len(word_lists))
    return [
        (doc_id, " ".join(tokens))
        for doc_id, tokens in zip(ids, word_lists, strict=True)
    ]


def replace_random_words(rng, tokens, num_edits):
    positions = rng.sample(range(len(tokens)), num_edits)
    return [
        words(rng, 1)[0] if position in positions else word
        for position, word in enumerate(tokens)
    ]


@pytest.mark.parametrize("slice_weight", [3000, star_links.SLICE_WEIGHT])
def test_chains_borderline_pairs_and_non_hub_edges_match_brute_force(
    spark, monkeypatch, slice_weight
):
    monkeypatch.setattr(star_links, "SLICE_WEIGHT", slice_weight)
    rng = random.Random(1)
    chain_tokens = words(rng, 400)
    base_tokens = words(rng, 120)
    short_tokens = words(rng, 9)
    chain = [chain_tokens[start : start + 104] for start in range(0, 290, 10)]
    variants = [
        replace_random_words(rng, base_tokens, rng.randint(1, 3)) for _ in range(40)
    ]
    at_threshold = [
        short_tokens[:7],
        short_tokens[:8],
        short_tokens[:4],
        short_tokens[:3],
        [word.replace("a", "A") for word in short_tokens[:3]],
    ]
    below_threshold = [
        tokens[:size] for tokens in [words(rng, 105)] for size in (79, 105)
    ]
    rows = assign_doc_ids(
        rng, [*chain, *variants, *at_threshold, *below_threshold, [], []]
    )
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows)),
        compute_expected_clusters(rows),
    )


def test_avoids_all_pairs_comparison_for_large_clusters_and_shared_passage(
    spark, tiny_limits, monkeypatch, caplog
):
    monkeypatch.setattr(star_links, "SLICE_WEIGHT", 3000)
    rng = random.Random(2)
    base_tokens = words(rng, 200)
    passage = words(rng, 100)
    with_passage = [passage + words(rng, rng.randint(18, 40)) for _ in range(300)]
    rows = assign_doc_ids(
        rng,
        [
            *[words(rng, 50)] * 300,
            *(replace_random_words(rng, base_tokens, 1) for _ in range(300)),
            *with_passage,
        ],
    )
    with caplog.at_level("INFO", star_links.__name__):
        result = near_duplicate_groups(create_documents_df(spark, rows))
    assert [
        record.args[0] < 30
        for record in caplog.records
        if record.name == star_links.__name__
    ] == [True]
    assert (
        sorted(Counter(collect_sorted_values(result, "component_id")).values())
        == [1] * 300 + [300] * 2
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicates = [
        (9007, rows[4][1] + " more", "web"),
        (None, rows[5][1], "web"),
        (9008, None, "web"),
        rows[0],
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows + duplicates))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [*rows[:6], *rows[7:], *duplicates[2:]],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_densified_minhash_estimates_jaccard_similarity(union):
    rng = np.random.default_rng(union)
    match_rates = []
    for _ in range(300):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        all_hashes = np.concatenate(
            [np.sort(hashes), np.sort(hashes[: union * 3 // 4])]
        )
        full_signature, subset_signature, empty_signature = MinHash().signatures(
            all_hashes, np.array([0, union, len(all_hashes), len(all_hashes)])
        )
        assert set(full_signature) <= set(hashes) and not empty_signature.any()
        assert (full_signature == subset_signature).reshape(32, 4).all(axis=1).any()
        match_rates.append(np.mean(full_signature == subset_signature))
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.01)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = compute_expected_clusters(
        (row["doc_id"], row["text"]) for row in records(sample_dir, "documents")
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
