"""Collect aggregate metrics during an existing action to avoid a separate Spark job."""

from __future__ import annotations

from contextlib import suppress
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class ObservedDataFrame:
    """Wraps a DataFrame as ``rows``, which computes the named ``metrics`` on its first action."""

    def __init__(self, rows: DataFrame, *metrics: Column) -> None:
        self._observation = Observation()
        self._on_their_own = rows.agg(*metrics)
        self.rows = rows.observe(self._observation, *metrics)

    def totals(self) -> dict[str, Any]:
        """Return the metrics by name. Call this only after an action has run on ``rows``.

        Spark prunes scans that cannot affect the result, such as the relations scan when there are
        no accounts. Nothing is observed in that case, so this falls back to a separate aggregation.
        """
        with suppress(Py4JJavaError):
            if observed := self._observation.get:
                return observed
        return self._on_their_own.first().asDict()
