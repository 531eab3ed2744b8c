"""Broadcast objects whose classes may not be installed on the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that pickles a value together with its class definition and unpickles as the value itself."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class, which a plain broadcast would need executors to import."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
