"""Feature vectors for postings, and helpers for model training and holdout evaluation."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    transform,
)

from hiremill.functions.tokens import distinct_words
from hiremill.operators.joins import salted_join

# Weight of a title word or a category, relative to a description word.
_HEADLINE_WEIGHT = 3

_EXAMPLES_PER_TASK = 50_000


def with_features(df: DataFrame, words: Column, vocabulary: Sequence[str]) -> DataFrame:
    """Add `features`, the multi-hot encoding of an array of distinct words over a fixed vocabulary."""
    # A vector needs at least one dimension. No token is a space, so the placeholder feature is always 0.
    encoder = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [" "], inputCol="_words", outputCol="features"
    )
    return encoder.transform(df.withColumn("_words", coalesce(words, array()))).drop(
        "_words"
    )


def with_text_features(
    postings: DataFrame, num_features: int, categories: Sequence[str] = ()
) -> DataFrame:
    """Add the vector `features` by feature hashing the title words, description words and categories."""
    word_cols = {
        f"_{name}": coalesce(distinct_words(col(name)), array())
        for name in ("title", "description")
    }
    category_tokens = array_compact(
        array(*(concat(lit(f"{name} "), name) for name in categories))
    )
    headline_tokens = concat(
        transform("_title", lambda word: concat(lit("title "), word)), category_tokens
    )
    weighted_tokens = flatten(array_repeat(headline_tokens, _HEADLINE_WEIGHT))
    tokenized_df = postings.withColumns(word_cols).withColumn(
        "_words", concat("_description", weighted_tokens)
    )
    encoder = HashingTF(
        numFeatures=num_features, inputCol="_words", outputCol="features"
    )
    return encoder.transform(tokenized_df).drop("_title", "_description", "_words")


def repartition_deterministically(
    examples: DataFrame, row_count: int, *sort_cols: Column | str
) -> DataFrame:
    """Partition and sort the examples by value, so that an iterative fit is reproducible on any cluster."""
    return examples.repartition(
        math.ceil(row_count / _EXAMPLES_PER_TASK), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def with_unseen_flag(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Replace `job_url` with `unseen`, which flags ads absent from the training set and so usable for evaluation."""
    training_urls = (
        training_df.select("job_url")
        .dropna()
        .distinct()
        .withColumn("_known", lit(True))
    )
    joined_df = salted_join(df, training_urls, ["job_url"], ["row_id"])
    return joined_df.withColumn("unseen", col("_known").isNull()).drop(
        "_known", "job_url"
    )
