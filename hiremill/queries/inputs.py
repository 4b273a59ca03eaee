"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from hiremill.operators.dictionary import TechDictionary
from hiremill.sources.tables import load


def load_dictionary(spark: SparkSession, data_dir: str) -> TechDictionary:
    """Build the default technology dictionary from the tags and skip words in `data_dir`."""
    return TechDictionary.build(
        load(spark, data_dir, "tech_tags"), load(spark, data_dir, "skip_words")
    )


def load_master_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master table, replacing `description` with the extracted `technologies`."""
    return load_dictionary(spark, data_dir).extract(
        load(spark, data_dir, "master_postings")
    )
