"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` using cloudpickle, since Spark's own broadcast pickles classes only by reference.

    The caller is responsible for limiting the size of `value`.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
