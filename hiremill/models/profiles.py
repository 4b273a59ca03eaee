"""Job profiles: clusters of postings that ask for similar technologies."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, size

from hiremill.models.features import repartition_deterministically, with_features
from hiremill.operators.dictionary import TechDictionary
from hiremill.sources.workspace import materialise


def cluster_postings(
    postings: DataFrame,
    dictionary: TechDictionary,
    num_clusters: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return (row_id, technologies, cluster_no) for postings that mention a term, using k-means on multi-hot vectors.

    Each distinct stack is one weighted point, which gives the same optimum as a point per posting at a
    fraction of the cost per iteration.
    """
    tech_postings = materialise(
        postings.select("row_id", "technologies").filter(size("technologies") > 0)
    )
    stacks = materialise(
        tech_postings.groupBy("technologies").agg(count("*").alias("postings"))
    )
    stack_count = stacks.count()
    if stack_count == 0:
        return tech_postings.withColumn("cluster_no", lit(0))
    vocabulary = sorted(dictionary.terms)
    model = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="postings",
        predictionCol="cluster_no",
        tol=0.01,
    ).fit(
        with_features(
            repartition_deterministically(stacks, stack_count, "technologies"),
            col("technologies"),
            vocabulary,
        )
    )
    return model.transform(
        with_features(tech_postings, col("technologies"), vocabulary)
    ).drop("features")
