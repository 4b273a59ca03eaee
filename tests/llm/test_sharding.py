import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from hiremill.llm import queries
from hiremill.llm.sharding import fisher_yates, save_shards, shuffle_into_shards
from hiremill.session import SHUFFLE_PARTITIONS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    with_first_attempt_failure,
    records,
    settings,
    collect_sorted_values,
)


def assert_balanced_contiguous_shards(assignments, num_shards):
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_generates_uniform_permutations():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(12_000))
    assert len(counts) == 6 and all(1850 < count < 2150 for count in counts.values())


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(i, "copy" if i % 3 else f"text {i}") for i in range(5003)]
    )

    def collect_assignments(df, seed):
        return collect_sorted_values(
            shuffle_into_shards(df, 7, seed), "shard", "slot", "doc_id"
        )

    baseline = collect_assignments(docs_df, seed=1)
    assert_balanced_contiguous_shards([row[:2] for row in baseline], 7)
    ids = [doc_id for *_, doc_id in baseline]
    assert (
        sorted(ids) == list(range(5003))
        and abs(np.corrcoef(ids, range(5003))[0, 1]) < 0.05
    )
    with settings(
        spark,
        {SHUFFLE_PARTITIONS: "3", "spark.sql.execution.arrow.maxRecordsPerBatch": "17"},
    ):
        assert collect_assignments(docs_df.repartition(5), seed=1) == baseline
    assert collect_assignments(docs_df, seed=2) != baseline
    assert get_executed_plan(shuffle_into_shards(docs_df)).count("Exchange") == 1


def test_task_retries_in_either_pass_preserve_slot_assignments(spark):
    docs_df = create_documents_df(spark, [(i, f"text {i}") for i in range(300)])
    assert_same_rows(
        with_first_attempt_failure(
            shuffle_into_shards(with_first_attempt_failure(docs_df))
        ),
        shuffle_into_shards(docs_df).collect(),
    )


def test_preserves_all_rows_with_tiny_buckets_and_many_duplicates(spark):
    rows = [(i, "x" * 50) for i in range(900)] + [(7, "again")] * 450
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = collect_sorted_values(
            shuffle_into_shards(create_documents_df(spark, rows), 4, bucket_bytes=1),
            "shard",
            "slot",
            "doc_id",
        )
    assert_balanced_contiguous_shards([row[:2] for row in result], 4)
    assert Counter(doc_id for *_, doc_id in result) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_writes_edge_case_rows_unchanged_in_slot_order(spark, tmp_path):
    rows = make_edge_case_rows() + [(i, f"text {i}", "web") for i in range(100)]
    shuffled_df = shuffle_into_shards(
        with_conflicting_columns(create_documents_df(spark, rows)), shards=3
    )
    written_df = save_shards(shuffled_df, str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "text", "source"), rows)
    assert_conflicting_columns_preserved(written_df)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(37))


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_contiguous_shards(
        collect_sorted_values(
            shuffle_into_shards(create_documents_df(spark, make_edge_case_rows())),
            "shard",
            "slot",
        ),
        16,
    )
    assert (
        save_shards(
            shuffle_into_shards(create_documents_df(spark, [])), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_sample_corpus_round_trip(spark, sample_dir):
    result = queries.training_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in records(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(result.select("doc_id", "size", "text_crc32"), expected)
    assert_balanced_contiguous_shards(
        collect_sorted_values(result, "shard", "slot"), 16
    )
