"""Compare the generic operators with pure-Python references, exercising their large-input code paths."""

import random
from collections import Counter
from datetime import datetime
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    repeat,
    sequence,
    sort_array,
)

from hiremill.operators.components import connected_components
from hiremill.operators.cooccurrence import count_cooccurrences
from hiremill.operators.dedupe import (
    resolve_dedupe_key,
    cascade_stats,
    dedupe_cascade,
    explain_dropped_rows,
)
from hiremill.operators.joins import (
    fits_broadcast,
    lookup_join,
    measured,
    salted_join,
    union_by_name,
)
from hiremill.operators.quantiles import exact_quantiles
from hiremill.operators.ranking import with_global_row_number
from hiremill.session import BROADCAST_MAX_BYTES, ROWS_PER_TASK
from hiremill.sources.tables import create_literal_table
from tests import brute_force
from tests.support import assert_same_rows, scraped, settings, collect_sorted_values


@pytest.fixture
def overlapping(spark):
    return scraped(
        spark,
        {"job_url": "a", "title": "one"},
        {"job_url": "a", "title": "two"},
        {"job_url": "b", "title": "two"},
        {"job_url": None, "title": "one"},
        {"job_url": None, "title": "three"},
    )


def test_url_duplicates_are_excluded_from_content_dedupe(overlapping):
    deduped_df = dedupe_cascade(overlapping)
    assert collect_sorted_values(deduped_df, "row_id") == [1, 3]
    assert collect_sorted_values(dedupe_cascade(deduped_df), "row_id") == [1, 3]
    assert cascade_stats(overlapping, ["scraped_at"]).first()[1:] == (5, 2, 1, 2)


def test_dropped_rows_map_to_final_surviving_row(overlapping):
    expected = [
        (2, "url", 1, 1, False),
        (4, "content", 1, 1, True),
        (5, "url", 4, 1, True),
    ]
    assert_same_rows(explain_dropped_rows(overlapping, scope=[]), expected)


def test_dedupe_key_depends_on_available_columns():
    assert resolve_dedupe_key(["job_url", "id"]) == ("id", "job_url")
    assert resolve_dedupe_key(["id", "title"]) == ("id",)
    assert resolve_dedupe_key(["job_url"]) == ()


def test_union_matches_columns_by_name(spark):
    union_df = union_by_name(
        [
            create_literal_table(spark, [(1, 2)], "a int, b int"),
            create_literal_table(spark, [(3, 4)], "c int, a int"),
        ]
    )
    assert union_df.columns == ["a", "b", "c"]
    assert_same_rows(union_df, [(1, 2, None), (4, None, 3)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, how):
    keys = [None] * 40 + ["hot"] * 70 + ["unmatched"] * 30 + ["cold", "stray"]
    skewed_df = create_literal_table(
        spark, list(enumerate(keys)), "row_id int, key string"
    )
    lookup_df = create_literal_table(
        spark,
        [(None, 0), ("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4)],
        "key string, value int",
    )
    expected = lookup_join(skewed_df, lookup_df, ["key"], ["row_id"], how).collect()
    assert (
        len(expected)
        == {"left": 212, "inner": 181, "left_semi": 111, "left_anti": 31}[how]
    )
    with settings(spark, {ROWS_PER_TASK: "8"}):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, ["key"], ["row_id"], how), expected
        )


def test_broadcast_threshold_applies_to_hash_table_size(spark):
    with settings(spark, {BROADCAST_MAX_BYTES: "1000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).select(repeat(lit("x"), 1000).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(1).select(sequence(lit(1), lit(1000)).alias("list"))
        )


def test_row_count_and_size_are_collected_during_materialization(spark):
    table = measured(
        spark.range(10).select(
            "id", lit("four").alias("text"), array("id", "id").alias("pair")
        )
    )
    assert (table.count, table.size) == (10, 10 * (80 + 8 + 20 + 32))
    with settings(spark, {BROADCAST_MAX_BYTES: "0"}):
        assert collect_sorted_values(
            table.look_up(spark.range(9, 11), ["id"], ["id"]), "id", "text"
        ) == [(9, "four"), (10, None)]
    assert (
        measured(table.rows.filter("id < 0")).count
        == measured(table.rows.limit(0)).size
        == 0
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = random.Random(1)
    timestamps = [
        None,
        datetime(2026, 3, 29, 2, 30, 0, 1),
        datetime(2026, 3, 29, 2, 30, 0, 2),
    ]
    rows = [
        (rng.choice(['a"\\', "Z", "é", ""]), rng.choice(timestamps), 2**62 + i)
        for i in range(500)
    ]
    df = create_literal_table(spark, rows, "text string, moment timestamp_ntz, no long")
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or datetime.min, row[2]))
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_same_rows(
        with_global_row_number(df, ["text", "moment", "no"], "place"), expected
    )
    assert with_global_row_number(df.limit(0), ["no"], "place").count() == 0


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(501)],
        "dense": [30_000 + rng.random() for _ in range(400)],
        "ties": [0.0] * 7 + [5.0] * 3,
        None: [42.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    quantiles = {
        "lowest": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "odd": 0.7,
        "highest": 1.0,
    }
    result_df = exact_quantiles(
        create_literal_table(spark, rows, "name string, value double"),
        ["name"],
        col("value"),
        quantiles,
    )
    expected = [
        (name, len(v) + 1, len(v), *np.quantile(v, list(quantiles.values())))
        for name, v in groups.items()
    ]
    assert_same_rows(result_df, [*expected, ("nulls", 1, 0, *[None] * 5)])


@pytest.mark.parametrize("edges_per_batch", [60, 10_000])
def test_connected_components_on_long_chain_star_and_pairs(spark, edges_per_batch):
    chain_nodes = list(range(600))
    random.Random(3).shuffle(chain_nodes)
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *((node, node + 1) for node in range(2000, 2100, 2)),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        labels = connected_components(
            create_literal_table(
                spark, [*edges, *edges[:9], (5000, 5000)], "a long, b long"
            )
        )
    components_df = labels.rows.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_values(components_df, "nodes") == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_cooccurrence_counts_when_items_exceed_matrix_capacity(spark):
    rng = random.Random(4)
    itemsets = [
        [f"item{i}" for i in rng.sample(range(900), rng.randrange(6))]
        for _ in range(700)
    ]
    df = create_literal_table(
        spark, [(items,) for items in [None, *itemsets]], "items array<string>"
    ).coalesce(1)
    expected = Counter(
        pair
        for items in itemsets
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    assert_same_rows(
        count_cooccurrences(df, "items"),
        [(*pair, count) for pair, count in expected.items()],
    )
