"""Counts and bounds that are taken while rows are written, instead of by a job of their own."""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation

# Observations reach the application as listener events, which an overloaded one may drop.
_PATIENCE_SECONDS = 30
_POLL_SECONDS = 0.002


def write_observed(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame], /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """The table that ``write`` makes of ``rows``, and the value of each aggregate over them.

    Only the writing stage is observed, so a retried task counts once. If the observation is lost,
    the values are computed from the table.
    """
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observation = Observation()
    table = write(rows.observe(observation, *named))
    return table, (
        observation.get
        if _wait_for_observation(observation)
        else table.agg(*named).first().asDict()
    )


def _wait_for_observation(observation: Observation) -> bool:
    delivery = observation._jo.future()
    deadline = time.monotonic() + _PATIENCE_SECONDS
    while time.monotonic() < deadline:
        if delivery.isCompleted():
            return observation._jo.getRow().size() > 0
        time.sleep(_POLL_SECONDS)
    return False
