"""Queries backed by models trained on the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from hiremill.analytics.demand import term_counts
from hiremill.functions.values import is_junior
from hiremill.models.hidden_terms import find_missed_technologies
from hiremill.models.job_level import LevelModel, predict_levels
from hiremill.models.pay import estimate_pay
from hiremill.models.profiles import cluster_postings
from hiremill.queries.inputs import load_dictionary
from hiremill.sources.tables import load


def predict_job_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a job level for each scraped row with a model trained on master titles and descriptions."""
    return predict_levels(
        load(spark, data_dir, "master_postings"),
        load(spark, data_dir, "scraped_postings"),
    )


def junior_demand_with_predicted_levels(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count technologies in junior postings, imputing missing job levels with model predictions."""
    master_df = load(spark, data_dir, "master_postings")
    junior_df = LevelModel.fit(master_df).complete(master_df).filter(is_junior())
    return term_counts(load_dictionary(spark, data_dir).extract(junior_df)).drop(
        "junior_postings"
    )


def estimate_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay for each scraped row with a model trained on master postings that disclose pay."""
    return estimate_pay(
        load(spark, data_dir, "master_postings"),
        load(spark, data_dir, "scraped_postings"),
    )


def cluster_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into ten job profiles by the technologies they mention."""
    dictionary = load_dictionary(spark, data_dir)
    clustered_df = cluster_postings(
        dictionary.extract(load(spark, data_dir, "master_postings")), dictionary
    )
    return clustered_df.withColumn("technologies", array_join("technologies", ","))


def infer_hidden_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer technologies that a description implies or mentions in a form the dictionary does not match."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("master_postings", "tech_tags", "skip_words")
    )
    return find_missed_technologies(*input_dfs, load_dictionary(spark, data_dir))
