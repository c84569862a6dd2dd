"""Jobs that refresh the stored feed tables from landed responses.

Every job processes keys in batches: one pass over the responses and one write per table, whether
it loads one race or the full history. A key without a valid response keeps its stored rows, and
its invalid responses are recorded in the `rejected_responses` table. All jobs are idempotent and
can be rerun after an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loipe.functions.seasons import all_seasons, current_season, season_of_instant
from loipe.operators.joins import one_of, union_by_name, semi_join, anti_join
from loipe.plans import worklists
from loipe.scratch import materialise
from loipe.session import run_concurrently
from loipe.sources import feed, ingest, schemas
from loipe.sources.keyed import Layout
from loipe.sources.warehouse import Dataset, Warehouse

log = logging.getLogger(__name__)

REJECTED_TABLE = "rejected_responses"
_BY_FETCH_TIME = Layout("fetched_at", season_of_instant)
# Up to this many keys are pushed down as a scan filter; larger work lists use a join.
_MOST_LISTED_KEYS = 500

# Keys to refresh: a DataFrame with the key column, a collection of ids, or None for all landed keys.
Keys = DataFrame | Collection[str] | None
# Maps each stored table to the key and `fetched_at` of every response used to replace its rows.
Loads = dict[str, DataFrame]


def record_rejected(
    warehouse: Warehouse, rejected: DataFrame, name: str = REJECTED_TABLE
) -> None:
    """Append rejected responses that are not yet recorded, and log a warning if there are any."""
    table = warehouse.table(name, _BY_FETCH_TIME)
    appended_count = table.append_new(rejected, ["source", "payload_id"])
    if appended_count:
        log.warning(
            "Skipped %d newly found unusable responses; see %s.",
            appended_count,
            table.path,
        )


@dataclass(frozen=True)
class Refresh:
    """Jobs that load the responses in `landing` into the feed tables in `warehouse`.

    With `discard`, each step overwrites the whole table instead of replacing rows by key. With
    `extra_fields`, every row keeps the undeclared fields of its record in a column of that name.
    """

    landing: Dataset
    warehouse: Warehouse
    discard: bool = False
    extra_fields: bool = False

    def events(self, seasons: Keys = None) -> Loads:
        """Replace each season's events with the top-tier events in its latest non-empty listing."""
        selection = self._choose(feed.EVENTS, seasons)
        if selection is None:
            return {}
        matched, mismatched = self._listed_events(selection)
        loads = self._store(selection, {feed.EVENTS: matched})
        # An event's `season_id` may differ from the requested season. It is stored under its own
        # season, so refreshing the requested one won't replace it. Append only new rows.
        if not mismatched.isEmpty():
            mismatched = mismatched.drop("requested_season")
            self.warehouse.table("raw_events").append_new(
                mismatched, ["event_id", "updated_at"]
            )
        return loads

    def competitions(self, events: Keys = None) -> Loads:
        """Replace each event's races from its latest response; an empty list deletes them."""
        selection = self._choose(feed.COMPETITIONS, events)
        if selection is None:
            return {}
        competitions_df = ingest.competition_rows(selection.chosen, self.extra_fields)
        return self._store(selection, {feed.COMPETITIONS: competitions_df})

    def results(self, races: Keys = None) -> Loads:
        """Replace each race's results from its latest response; an empty list deletes them."""
        selection = self._choose(feed.RESULTS, races)
        if selection is None:
            return {}
        results_df = ingest.result_rows(
            selection.chosen, extra_fields=self.extra_fields
        )
        return self._store(selection, {feed.RESULTS: results_df})

    def splits(
        self, races: Keys = None, record: StructType = schemas.SPLIT_RECORD
    ) -> Loads:
        """Replace each race's splits with the types expected from its latest result header.

        `record` is the schema of a split record; new fields become new columns.
        """
        result_selection = self._choose(feed.RESULTS, races, with_bodies=False)
        if result_selection is None:
            return {}
        split_selection = self._choose_splits(result_selection)
        batches = {
            feed.SPLITS: ingest.split_rows(
                split_selection.chosen, record, self.extra_fields
            )
        }
        return self._store(result_selection, batches, split_selection.rejected)

    def races(self, races: Keys = None) -> Loads:
        """Refresh splits and results from the same selection of responses.

        Splits are written first: a race counts as loaded once it has results, so a run that is
        interrupted between the two writes leaves the race to be retried.
        """
        result_selection = self._choose(feed.RESULTS, races)
        if result_selection is None:
            return {}
        split_selection = self._choose_splits(result_selection)
        batches = {
            feed.SPLITS: ingest.split_rows(
                split_selection.chosen, extra_fields=self.extra_fields
            ),
            feed.RESULTS: ingest.result_rows(
                result_selection.chosen, extra_fields=self.extra_fields
            ),
        }
        return self._store(result_selection, batches, split_selection.rejected)

    def seasons(self, seasons: Collection[str]) -> Loads:
        """Refresh all feed tables for the given seasons; each step reads the previous output."""
        read_table = self.warehouse.read
        loads = self.events(seasons)
        loads |= self.competitions(
            worklists.season_events(read_table("raw_events"), seasons)
        )
        loads |= self.races(
            worklists.season_finished_races(read_table("raw_competitions"), seasons)
        )
        return loads

    def season(self, as_of: datetime, season_id: str | None = None) -> Loads:
        """Monthly: refresh one season, by default the current one."""
        return self.seasons([season_id or current_season(as_of)])

    def calendar(self, as_of: datetime) -> Loads:
        """Daily: reload the current season's events, then the races of active events."""
        loads = self.events([current_season(as_of)])
        active_events = worklists.active_events(
            self.warehouse.read("raw_events"), as_of
        )
        return loads | self.competitions(active_events)

    def live_status(self, as_of: datetime) -> Loads:
        """Hourly: reload the races of events with a race that has started but not finished."""
        read_table = self.warehouse.read
        live_races = worklists.started_unfinished_races(
            read_table("raw_competitions"), read_table("raw_events"), as_of
        )
        return self.competitions(live_races.select("event_id").distinct())

    def missing_results(self, k: int | None = 1) -> Loads:
        """Hourly: load the `k` latest finished races that have no results; None loads them all."""
        read_table = self.warehouse.read
        backlog = worklists.races_without_results(
            read_table("raw_competitions"), read_table("raw_results")
        )
        return self.races(worklists.newest_races(backlog, k))

    def stalest_season(self) -> Loads:
        """Daily: pick up late corrections by reloading the least recently refreshed season.

        Reloading its races makes a season look fresh before its results are loaded, so the
        selected season is checkpointed and a restart resumes it.
        """
        checkpoint = self.warehouse.note("stalest_season")
        state = checkpoint.read()
        if state is None:
            stalest = worklists.stalest_seasons(
                self.warehouse.read("raw_competitions")
            ).first()
            if stalest is None:
                return {}
            state = {"season_id": stalest.season_id}
            checkpoint.write(**state)
        loads = self.seasons([state["season_id"]])
        checkpoint.clear()
        return loads

    def backfill(self, as_of: datetime) -> Loads:
        """Rebuild the four feed tables from scratch for all seasons; the archive is unchanged.

        This single pass is equivalent to refreshing each season, newest first. In that order, an
        event whose `season_id` is older than the requested season is replaced by the older
        season's listing or, if there is none, has its races loaded too late to get results. Any
        other event with a mismatched season is stored without loading its races.
        """
        jobs = replace(self, discard=True)
        seasons = all_seasons(as_of)
        selection = jobs._choose(feed.EVENTS, seasons)
        matched, mismatched = self._listed_events(selection)
        season_order = F.lit(seasons)
        event_season_pos = F.array_position(season_order, F.col("season_id"))
        requested_pos = F.array_position(season_order, F.col("requested_season"))
        listed_seasons = selection.chosen.select("season_id").distinct()
        older_events = anti_join(
            mismatched.filter(event_season_pos > requested_pos), listed_seasons
        )
        events = union_by_name(
            [matched, older_events, mismatched.filter(event_season_pos < requested_pos)]
        )
        loads = jobs._store(selection, {feed.EVENTS: events.drop("requested_season")})
        loads |= jobs.competitions(
            union_by_name([matched, older_events]).select("event_id").distinct()
        )
        eligible_races = semi_join(
            self.warehouse.read("raw_competitions"), matched.select("event_id")
        )
        return loads | jobs.races(
            worklists.season_finished_races(eligible_races, seasons)
        )

    def _listed_events(
        self, selection: feed.ResponseSelection
    ) -> tuple[DataFrame, DataFrame]:
        """Split the top-tier events into those that match the requested season and the rest."""
        events_df = materialise(
            ingest.filter_top_tier(
                ingest.event_rows(selection.chosen, self.extra_fields)
            )
        )
        is_mismatched = F.col("season_id") != F.col("requested_season")
        return events_df.filter(~is_mismatched).drop(
            "requested_season"
        ), events_df.filter(is_mismatched)

    def _choose(
        self, endpoint: feed.Endpoint, keys: Keys, with_bodies: bool = True
    ) -> feed.ResponseSelection | None:
        """Select the latest responses for `keys`, or return None if there is nothing to refresh."""
        key = endpoint.keys[0]
        if isinstance(keys, DataFrame):
            keys = materialise(keys.select(key))
        key_values = _collect_keys_if_small(keys, key)
        if key_values == [] and not self.discard:
            log.info("Nothing to refresh in %s.", endpoint.stored_table)
            # The work list may be empty because an interrupted run already staged its change.
            self.warehouse.table(endpoint.stored_table).finish_pending()
            return None
        responses = self.landing.read(endpoint.landed_table)
        if key_values is not None:
            responses = responses.filter(one_of(key, key_values))
        elif keys is not None:
            responses = responses.join(keys, key, "left_semi")
        return feed.select_latest_responses(responses, endpoint, with_bodies)

    def _choose_splits(self, results: feed.ResponseSelection) -> feed.ResponseSelection:
        responses = self.landing.read(feed.SPLITS.landed_table)
        race_ids = _collect_keys_if_small(results.chosen, "race_id")
        if race_ids is not None:
            responses = responses.filter(one_of("race_id", race_ids))
        return ingest.select_latest_splits(responses, results.chosen)

    def _store(
        self,
        selection: feed.ResponseSelection,
        batches: dict[feed.Endpoint, DataFrame],
        *rejected: DataFrame,
    ) -> Loads:
        """Write the batches in order for the selected keys, recording rejects concurrently."""

        def write_batches() -> Loads:
            loads = {}
            for endpoint, batch_df in batches.items():
                table = self.warehouse.table(endpoint.stored_table)
                if self.discard:
                    table.overwrite(batch_df)
                else:
                    table.replace(selection.chosen, batch_df)
                loads[table.name] = selection.chosen.select(
                    table.layout.key, "fetched_at"
                )
            return loads

        write_rejected = partial(
            record_rejected,
            self.warehouse,
            union_by_name([selection.rejected, *rejected]),
        )
        loads, _ = run_concurrently(self.warehouse.spark, write_batches, write_rejected)
        return loads


def _collect_keys_if_small(keys: Keys, key: str) -> list[str] | None:
    """Return the keys as a list, or None if `keys` is None or a DataFrame too large to collect."""
    if not isinstance(keys, DataFrame):
        return None if keys is None else list(keys)
    key_rows = keys.select(key).take(_MOST_LISTED_KEYS + 1)
    return (
        [row[key] for row in key_rows] if len(key_rows) <= _MOST_LISTED_KEYS else None
    )
