"""Job metrics, reported through the ``floodpulse`` logger."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("floodpulse")


class ObservedMetrics:
    """Metrics observed while a DataFrame is written, avoiding a second pass over the data."""

    def __init__(self) -> None:
        self._watched: list[tuple[Observation, tuple[str, ...]]] = []

    def watch(self, df: DataFrame, /, **metrics: Column) -> DataFrame:
        """Return ``df`` with an observation that computes ``metrics`` during its next action."""
        observation = Observation()
        self._watched.append((observation, tuple(metrics)))
        return df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )

    def values(self) -> dict:
        """Return the metric values. Call this after the action, since it blocks until one runs."""
        metrics = {}
        for observation, names in self._watched:
            # Spark prunes subplans that turn out to be empty, along with their observed metrics.
            was_pruned = observation._jo.getRow().size() == 0
            metrics |= dict.fromkeys(names, 0) if was_pruned else observation.get
        return metrics

    def report(self, title: str, **more) -> dict:
        """Log the observed metrics and any in ``more`` on one line, and return them."""
        metrics = self.values() | more
        report(title, **metrics)
        return metrics


def report(title: str, **metrics) -> None:
    """Log metrics on one line."""
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
