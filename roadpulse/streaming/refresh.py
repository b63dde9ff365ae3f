"""Stream enrichment against a dimension snapshot that is reloaded once it grows stale."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadpulse.operators.enrich import enrich
from roadpulse.streaming.sinks import write_batch

# Longest a cached dimension may be used before it is read again, in seconds.
DEFAULT_TTL_SECONDS = 600


class RefreshingSnapshot:
    """A dimension loaded by ``load`` and cached until it is ``ttl_seconds`` old.

    Enrichment never uses a copy older than the TTL: the first micro-batch
    after it expires reloads. ``clock`` returns seconds and can be replaced
    to test expiry.
    """

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float = DEFAULT_TTL_SECONDS,
                 clock: Callable[[], float] = time.monotonic):
        self.load, self.ttl, self.clock = load, ttl_seconds, clock
        self._df: DataFrame | None = None
        self._loaded_at = 0.0
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        if self._df is None or now - self._loaded_at >= self.ttl:
            if self._df is not None:
                self._df.unpersist()
            self._df = self.load().persist()
            self._loaded_at = now
            self.loads += 1
        return self._df


def enrich_batches(snapshot: RefreshingSnapshot, output_root: str,
                   join: Callable[[DataFrame, DataFrame], DataFrame] = enrich) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that enriches each micro-batch of alerts with
    the current snapshot and writes it to its own batch folder. ``join``
    combines alerts and snapshot and may read the alerts more than once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(join(batch, snapshot.get()), output_root, batch_id)
        finally:
            batch.unpersist()

    return write
