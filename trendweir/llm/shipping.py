"""Utilities for broadcasting a model to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size object together with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Serialize with cloudpickle, as broadcasts use plain pickle, which stores classes by name."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
