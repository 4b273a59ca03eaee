"""Estimate pay for postings that don't disclose it."""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit

from hiremill.functions.values import valid_pay
from hiremill.models import features
from hiremill.operators.quantiles import exact_quantiles
from hiremill.sources.workspace import materialise

log = logging.getLogger(__name__)

CATEGORIES = ("job_level", "job_type", "search_query", "search_location")

_NUM_FEATURES = 1 << 16

# The ridge penalty applies to the summed loss, so regularisation weakens as the training set grows.
_L2_PENALTY = 18

# Huber loss is quadratic up to this residual in log pay and linear beyond it.
# It is minimised by iteratively reweighted least squares (IRLS).
_HUBER_DELTA = 0.2
_IRLS_ITERATIONS = 3
_MAX_ITER_PER_FIT = 20


@dataclass(frozen=True)
class PayModel:
    """A regression on log pay in which every word and category scales the median by a factor.

    Some amounts are monthly or hourly rather than yearly. Huber loss limits the influence of these outliers.
    """

    median: float | None
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, postings: DataFrame) -> "PayModel":
        """Train on every posting with valid pay."""
        labelled_df = postings.filter(valid_pay().isNotNull())
        stats = exact_quantiles(labelled_df, [], valid_pay(), {"median": 0.5}).first()
        if stats is None:
            return cls(None, None)
        label = (F.log("min_amount") - F.log(lit(stats.median))).alias("label")
        examples = materialise(
            features.with_text_features(labelled_df, _NUM_FEATURES, CATEGORIES).select(
                "features", label
            )
        )
        examples = features.repartition_deterministically(
            examples, stats.value_count, F.hash("features"), "label"
        )
        ridge = LinearRegression(
            regParam=_L2_PENALTY / stats.value_count,
            standardization=False,
            weightCol="weight",
            maxIter=_MAX_ITER_PER_FIT,
        )
        weight = _HUBER_DELTA / greatest(
            F.abs(col("label") - col("prediction")), lit(_HUBER_DELTA)
        )
        predicted_df = examples.withColumn("prediction", lit(0.0))
        for _ in range(_IRLS_ITERATIONS):
            regression = ridge.fit(
                predicted_df.select("features", "label", weight.alias("weight"))
            )
            predicted_df = regression.transform(examples)
        return cls(stats.median, regression)

    def predict(self, postings: DataFrame) -> DataFrame:
        """Add `estimated_pay`, which is null only if there was no training data."""
        if self.regression is None:
            return postings.withColumn("estimated_pay", lit(None).cast("double"))
        scored_df = self.regression.transform(
            features.with_text_features(postings, _NUM_FEATURES, CATEGORIES)
        )
        return scored_df.withColumn(
            "estimated_pay", exp("prediction") * self.median
        ).drop("features", "prediction")


def evaluate_estimates(estimates: DataFrame, median: float | None) -> Row:
    """Return the row count, mean absolute `error` and `baseline` error for the holdout rows with pay.

    The baseline always predicts `median`.
    """
    actual = col("actual_pay")
    holdout_df = estimates.filter(col("unseen") & actual.isNotNull())
    return holdout_df.agg(
        count("*").alias("rows"),
        avg(F.abs(actual - col("estimated_pay"))).alias("error"),
        avg(F.abs(actual - lit(median))).alias("baseline"),
    ).first()


def estimate_pay(master: DataFrame, scraped: DataFrame) -> DataFrame:
    """Train on the master table, estimate pay for every scraped row, and log the holdout metrics."""
    model = PayModel.fit(master)
    projected_df = model.predict(scraped).select(
        "row_id", valid_pay().alias("actual_pay"), "estimated_pay", "job_url"
    )
    estimates = materialise(features.with_unseen_flag(projected_df, master))
    log.info(
        "Pay of %s unseen postings: mean error %s, guessing the median %s",
        *evaluate_estimates(estimates, model.median)
    )
    return estimates
