"""Resumable fetching of point values, with retries."""

from __future__ import annotations

import logging
import math
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from ridgecast.operators.forecast.replies import is_successful
from ridgecast.operators.forecast.requests import (
    REQUEST_COLUMNS,
    find_remaining_requests,
)
from ridgecast.schemas import REQUEST_KEY
from ridgecast.sources.http import OUTCOME_COLUMNS
from ridgecast.sources.map_service import MapService
from ridgecast.sources.stored_table import StoredTable
from ridgecast.sources.workspace import materialise, short_lived_copies

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per request and the delay between retry rounds.

    Responses are persisted in batches (waves), so an interruption loses only the in-flight batch. A batch has about
    ``wave_size`` requests, or more if the round would otherwise exceed ``max_waves`` batches.
    """

    attempts: int = 3
    pause_seconds: float = 5.0
    wave_size: int = 5_000
    max_waves: int = 4


# Replaying recorded responses needs no retry delay.
REPLAY_POLICY = RetryPolicy(pause_seconds=0.0)


def get_pending_requests(
    requests: DataFrame, responses: StoredTable, policy: RetryPolicy
) -> DataFrame:
    """Return the requests still pending given the stored responses, each with its ``attempts_left``."""
    if not responses.version:
        return requests.withColumn("attempts_left", lit(policy.attempts))
    return find_remaining_requests(requests, responses.read(), policy.attempts)


def fetch(
    requests: DataFrame,
    service: MapService,
    responses: StoredTable,
    policy: RetryPolicy = RetryPolicy(),
) -> None:
    """Send requests until each succeeds or exhausts its attempts, persisting every attempt.

    Each round tries all pending requests once. Regardless of request count, the job sleeps only between rounds and
    writes at most ``max_waves`` batches per round. Failed requests are recorded as rows and never abort the fetch.
    """
    attempt = greatest(policy.attempts - col("attempts_left"), lit(0)) + 1
    with short_lived_copies(requests.sparkSession):
        pending = materialise(
            requests.select(*REQUEST_COLUMNS, attempt.alias("attempt")), "work-list"
        )
        for round_index in range(policy.attempts):
            num_pending = pending.count()
            if round_index and not num_pending:
                return
            if round_index:
                log.info(
                    "%d requests failed; trying them again in %g s",
                    num_pending,
                    policy.pause_seconds,
                )
                time.sleep(policy.pause_seconds)
            outcomes = [
                _send_requests(pending, wave_filter, service, responses)
                for wave_filter in _build_wave_filters(num_pending, round_index, policy)
            ]
            failed = reduce(DataFrame.unionByName, outcomes).filter(
                ~is_successful() & (col("attempt") < policy.attempts)
            )
            pending = failed.select(
                *REQUEST_COLUMNS, (col("attempt") + 1).alias("attempt")
            )


def _build_wave_filters(
    num_requests: int, round_index: int, policy: RetryPolicy
) -> list[Column]:
    """Build predicates that hash-partition a round's requests into waves. ``round_index`` is zero-based."""
    num_waves = max(
        min(math.ceil(num_requests / policy.wave_size), policy.max_waves), 1
    )
    wave_id = pmod(xxhash64(*REQUEST_KEY), num_waves)
    return [
        (wave_id == index) & (col("attempt") > round_index)
        for index in range(num_waves)
    ]


def _send_requests(
    pending: DataFrame, wave_filter: Column, service: MapService, responses: StoredTable
) -> DataFrame:
    """Send the pending requests matching ``wave_filter`` once and return the persisted outcomes."""
    outcomes = service.send(pending.filter(wave_filter), wave_filter)
    return responses.append(
        outcomes.select(*REQUEST_COLUMNS, "attempt", *OUTCOME_COLUMNS)
    ).rows
