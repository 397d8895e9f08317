"""Cache expensive objects for the lifetime of a Python worker."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Loaded = TypeVar("Loaded")


def once_per_worker(
    spark: SparkSession, loader: Callable[[], Loaded]
) -> Callable[[], Loaded]:
    """Return a function for use in tasks that calls ``loader`` once per Python worker.

    Spark reuses workers and retains their broadcast values between tasks, so the result is cached
    in the broadcast value alongside the loader.
    """
    broadcast = spark.sparkContext.broadcast({"loader": cloudpickle.dumps(loader)})

    def get_or_load() -> Loaded:
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache["loader"])()
        return cache["loaded"]

    return get_or_load
