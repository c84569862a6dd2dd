"""Registry of built-in queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loipe.identity import queries as identity
from loipe.learning import queries as learning
from loipe.models import previews
from loipe.models import queries as models
from loipe.plans import queries as plans
from loipe.quality import queries as quality
from loipe.ratings import queries as ratings
from loipe.reporting import queries as reporting
from loipe.sources import queries as sources
from loipe.streaming import monitors, results
from loipe.streaming import queries as streaming

_MODULES = (
    sources,
    plans,
    models,
    previews,
    quality,
    identity,
    reporting,
    ratings,
    learning,
    streaming,
)

# Public functions defined in `_MODULES` whose first two parameters are `spark` and `data_dir`.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Streaming jobs keyed by target table name.
STREAMS = {
    results.LIVE_RESULTS: results.upsert_results,
    results.LIVE_STANDINGS: results.live_standings,
    monitors.RACE_STATUS: monitors.race_status,
    monitors.FEED_HEALTH: monitors.feed_health,
    monitors.RESULT_LATENCY: monitors.result_latency,
    monitors.SPLIT_LOADS: monitors.split_loads,
}
