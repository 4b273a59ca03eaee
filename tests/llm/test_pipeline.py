import random

import pytest

import corpus_pipeline
from hiremill.sources.tables import load, create_literal_table
from hiremill.sources.workspace import materialise
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_values


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Return each stage's output for the sample corpus plus edge-case rows and injected test documents (IDs from 5000)."""
    texts = {row["doc_id"]: row["text"] for row in records(sample_dir, "documents")}
    clean_texts = [
        texts[row["doc_id"]] for row in records(sample_dir, "labels") if row["quality"]
    ]
    rng = random.Random(1)
    long_texts = [text for text in clean_texts if len(text) > 4000]
    first, second = (
        " ".join(rng.sample(text.split(" "), 300)) for text in long_texts[:2]
    )
    benchmark_text = records(sample_dir, "benchmark")[0]["text"]
    # An original, an exact duplicate, a near-duplicate, a benchmark-contaminated text, and a deliberately corrupted text.
    injected_texts = [
        first,
        first,
        first + " more",
        f"{second} {benchmark_text}",
        second.replace(" ", "### "),
    ]
    extra_df = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *((5000 + i, text, "planted") for i, text in enumerate(injected_texts)),
        ],
    )
    docs_df = with_conflicting_columns(
        load(spark, sample_dir, "documents").unionByName(
            extra_df, allowMissingColumns=True
        )
    )
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialise(stage(spark, docs_df, sample_dir))
    return results


def test_each_stage_removes_its_injected_documents(stages):
    remaining_ids = {
        name: collect_sorted_values(df.filter("source = 'planted'"), "doc_id")
        for name, df in stages.items()
    }
    assert remaining_ids["quality"] == [5000, 5001, 5002, 5003]
    assert remaining_ids["near_dedup"] == [5000, 5003]
    assert (
        remaining_ids["decontamination"]
        == remaining_ids["mixing"]
        == remaining_ids["sharding"]
        == [5000]
    )


def test_clean_documents_pass_quality_stage(stages, sample_dir):
    retained_ids = set(collect_sorted_values(stages["quality"], "doc_id"))
    clean_ids = {
        row["doc_id"] for row in records(sample_dir, "labels") if row["quality"]
    }
    assert len(clean_ids - retained_ids) <= 0.01 * len(clean_ids)


def test_preserves_schema_and_values_and_shards_all_mixed_rows(stages):
    *upstream_dfs, sharded_df = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in upstream_dfs)
    assert sharded_df.columns == [*stages["input"].columns, "shard", "slot"]
    assert collect_sorted_values(sharded_df, "doc_id", "text") == collect_sorted_values(
        stages["mixing"], "doc_id", "text"
    )
    assert set(collect_sorted_values(sharded_df, "doc_id", "text")) < set(
        collect_sorted_values(stages["input"], "doc_id", "text")
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_empty_tables_produce_empty_result(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_literal_table(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_literal_table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "text", "source", "shard", "slot"]
        and result.collect() == []
    )


def test_cli_writes_one_partition_directory_per_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    create_documents_df(spark, [(i, f"text {i}") for i in range(32)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")], spark)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 16
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id"
    ) == list(range(32))
