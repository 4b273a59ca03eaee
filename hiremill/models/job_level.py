"""Predict job levels from title and description. Many boards omit the level, so junior reports miss those postings."""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, get, lit, when

from hiremill.models import features
from hiremill.schema import JOB_LEVELS
from hiremill.sources.workspace import materialise

log = logging.getLogger(__name__)

_NUM_FEATURES = 1 << 18

# Additive smoothing accumulates over all features, most of which never occur, so it must be small.
_SMOOTHING = 0.01


def known_job_level() -> Column:
    """Return `job_level` if it is in `JOB_LEVELS`, otherwise null."""
    return when(col("job_level").isin(*JOB_LEVELS), col("job_level"))


@dataclass(frozen=True)
class LevelModel:
    """Naive Bayes classifier over title and description words. Training is count-based and so deterministic."""

    levels: list[str]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, postings: DataFrame) -> "LevelModel":
        """Train on the postings with a known level, in one pass over their text."""
        labelled_df = postings.filter(known_job_level().isNotNull())
        levels = sorted(
            level for (level,) in labelled_df.select("job_level").distinct().collect()
        )
        if not levels:
            return cls([], None)
        examples = features.with_text_features(labelled_df, _NUM_FEATURES).select(
            "features",
            (array_position(lit(levels), col("job_level")) - 1).alias("label"),
        )
        return cls(levels, NaiveBayes(smoothing=_SMOOTHING).fit(examples))

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add `predicted_level`, which is null only if there was no training data."""
        if self.classifier is None:
            return postings.withColumn("predicted_level", lit(None).cast("string"))
        scored_df = self.classifier.transform(
            features.with_text_features(postings, _NUM_FEATURES)
        )
        predicted_df = scored_df.withColumn(
            "predicted_level", get(lit(self.levels), col("prediction").cast("int"))
        )
        return predicted_df.drop(
            "features", "rawPrediction", "probability", "prediction"
        )

    def complete(self, postings: DataFrame) -> DataFrame:
        """Impute missing or unrecognised `job_level` values with the predicted level."""
        predicted_df = self.predict(postings.filter(known_job_level().isNull())).drop(
            "job_level"
        )
        labelled_df = postings.filter(known_job_level().isNotNull())
        return labelled_df.unionByName(
            predicted_df.withColumnRenamed("predicted_level", "job_level")
        )


def evaluate_predictions(predictions: DataFrame) -> Row:
    """Return the row count, `accuracy` and majority-class `baseline` for the labelled holdout rows."""
    holdout_df = predictions.filter("unseen").dropna(subset=["actual_level"])
    level_counts = holdout_df.groupBy("actual_level").agg(
        count("*").alias("rows"),
        count_if(col("predicted_level") == col("actual_level")).alias("hits"),
    )
    total = F.sum("rows")
    return level_counts.agg(
        total.alias("rows"),
        (F.sum("hits") / total).alias("accuracy"),
        (F.max("rows") / total).alias("baseline"),
    ).first()


def predict_levels(master: DataFrame, scraped: DataFrame) -> DataFrame:
    """Train on the master table, predict a level for every scraped row, and log the holdout metrics."""
    predicted_df = LevelModel.fit(master).predict(scraped)
    projected_df = predicted_df.select(
        "row_id", known_job_level().alias("actual_level"), "predicted_level", "job_url"
    )
    predictions = materialise(features.with_unseen_flag(projected_df, master))
    log.info(
        "Job levels of %s unseen postings: accuracy %s, commonest level %s",
        *evaluate_predictions(predictions)
    )
    return predictions
