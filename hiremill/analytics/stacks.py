"""Co-occurrence analysis of technologies. Input postings must have a `technologies` column."""

import math
from fractions import Fraction

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from hiremill.operators.cooccurrence import count_cooccurrences, with_item_counts
from hiremill.session import task_count
from hiremill.sources.tables import create_literal_table
from hiremill.sources.workspace import materialise

# Sentinel appended to every stack to count the stacks. Tokens never contain spaces, so it cannot collide with a term.
_ALL_STACKS_KEY = " "


def _non_empty_stacks(postings: DataFrame) -> DataFrame:
    return postings.select("technologies").filter(size("technologies") > 0)


def term_cooccurrence(postings: DataFrame) -> DataFrame:
    """Return the co-occurrence count and lift for each pair of terms mentioned together."""
    with_sentinel = _non_empty_stacks(postings).select(
        array_append("technologies", _ALL_STACKS_KEY).alias("items")
    )
    counts = materialise(count_cooccurrences(with_sentinel, "items"))
    stack_count = counts.agg(F.max("together").cast("double")).scalar()
    pairs = with_item_counts(
        counts.filter(
            (col("item_a") != _ALL_STACKS_KEY) & (col("item_b") != _ALL_STACKS_KEY)
        )
    )
    return pairs.select(
        col("item_a").alias("term_a"),
        col("item_b").alias("term_b"),
        "together",
        col("count_a").alias("postings_a"),
        col("count_b").alias("postings_b"),
        (
            col("together")
            * stack_count
            / (col("count_a").cast("double") * col("count_b"))
        ).alias("lift"),
    )


def frequent_stacks(
    postings: DataFrame, min_support: float = 0.005, min_postings: int = 3
) -> DataFrame:
    """Mine frequent itemsets of two or more terms using parallel FP-growth.

    `min_support` is a fraction of the postings that mention at least one term.
    """
    stacks = materialise(_non_empty_stacks(postings))
    stack_count = stacks.count()
    min_count = max(
        min_postings, math.ceil(Fraction(str(min_support)) * stack_count), 1
    )
    if stack_count < min_count:
        return create_literal_table(
            postings.sparkSession,
            [],
            "stack string, term_count int, postings long, support double",
        )
    # FP-growth uses ceil(minSupport * rows), so subtracting 0.5 keeps the threshold exact despite floating-point error.
    fp_growth = FPGrowth(
        itemsCol="technologies",
        minSupport=(min_count - 0.5) / stack_count,
        numPartitions=task_count(postings.sparkSession),
    )
    return (
        fp_growth.fit(stacks)
        .freqItemsets.filter(size("items") >= 2)
        .select(
            array_join(sort_array("items"), ",").alias("stack"),
            size("items").alias("term_count"),
            col("freq").alias("postings"),
            (col("freq") / stack_count).alias("support"),
        )
    )


def term_pagerank(postings: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each term's PageRank on a graph whose edges are weighted by co-occurrence count.

    Only the edge weight computation scales with the postings. The graph has one node per dictionary
    term, so PageRank is solved as a linear system on the driver instead of by many small Spark jobs.
    """
    edges = (
        count_cooccurrences(postings, "technologies")
        .filter(col("item_a") != col("item_b"))
        .toArrow()
    )
    terms, node_ids = np.unique(
        [edges["item_a"].to_pylist(), edges["item_b"].to_pylist()], return_inverse=True
    )
    src, dst = node_ids.reshape(2, -1)
    weights = np.zeros((len(terms), len(terms)))
    weights[src, dst] = weights[dst, src] = edges["together"].to_numpy()
    scores = np.linalg.solve(
        np.eye(len(terms)) - damping * weights / weights.sum(axis=0),
        np.ones(len(terms)),
    )
    rows = zip(
        terms.tolist(),
        (weights > 0).sum(axis=0).tolist(),
        (scores / scores.sum()).tolist(),
        strict=True,
    )
    return create_literal_table(
        postings.sparkSession, list(rows), "term string, neighbours long, score double"
    )


def stack_coverage(postings: DataFrame) -> DataFrame:
    """Count the postings partly and fully covered by the top N terms by demand, for every N.

    Postings without terms are excluded. Coverage of a posting starts at the rank of its most common term
    and is complete at the rank of its rarest, so two cumulative sums over the ranks handle every N at once.
    """
    stacks = materialise(
        postings.dropna(subset=["technologies"]).groupBy("technologies").count()
    )
    term_counts = (
        stacks.select(explode("technologies").alias("term"), "count")
        .groupBy("term")
        .sum("count")
        .collect()
    )
    ranked_terms = [
        term for term, _ in sorted(term_counts, key=lambda row: (-row[1], row[0]))
    ]
    rankings = transform(
        "technologies",
        lambda term: array_position(lit(ranked_terms).cast("array<string>"), term),
    )
    mentions = stacks.withColumn("rankings", rankings).withColumn(
        "ranking", explode("rankings")
    )

    def cumulative_count(target_rank: Column) -> Column:
        count_at_rank = when(col("ranking") == target_rank, col("count")).otherwise(0)
        return F.sum(F.sum(count_at_rank)).over(Window.orderBy("ranking"))

    counts_by_rank = mentions.groupBy("ranking").agg(
        F.sum("count").alias("postings"),
        cumulative_count(array_min("rankings")).alias("begun"),
        cumulative_count(array_max("rankings")).alias("fully_met"),
    )
    return counts_by_rank.select(
        get(
            lit(ranked_terms).cast("array<string>"), col("ranking").cast("int") - 1
        ).alias("term"),
        col("ranking").cast("int"),
        "postings",
        (col("begun") - col("fully_met")).alias("partly_met"),
        "fully_met",
        (col("fully_met") / F.max("fully_met").over(Window.partitionBy())).alias(
            "coverage"
        ),
    )
