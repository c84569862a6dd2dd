"""Catalog of a dataset's models by published name, with a SQL interface."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loipe.functions import labels
from loipe.functions.points import NATIONS_CUP, WORLD_CUP, Cup, without_negatives
from loipe.models import bronze, marts, starts
from loipe.operators.joins import union_by_name, semi_join
from loipe.scratch import materialise
from loipe.session import clone_session
from loipe.sources.warehouse import Dataset

MAIN_MART = "results_with_points"
PUBLISHED_MODELS = (
    "bronze_events",
    "bronze_competitions",
    "bronze_results",
    "mart_seasons",
    "mart_stages",
    "mart_races",
    MAIN_MART,
)
STARTS_MODEL = "athlete_starts"
MODEL_NAMES = (*PUBLISHED_MODELS, STARTS_MODEL)
# Legacy model names used in older dashboard queries.
MODEL_ALIASES = {
    "events": "bronze_events",
    "competitions": "bronze_competitions",
    "result": "bronze_results",
    "seasons": "mart_seasons",
    "stages": "mart_stages",
    "races": "mart_races",
}


@dataclass(frozen=True)
class MartOptions:
    """Opt-in fixes for known bugs that the marts preserve to keep published figures stable.

    Attributes:
        match_location: join a race only to the stage at the same location.
        read_hours: parse finish times and gaps of an hour or more instead of returning null.
        missing_gap_as_null: return null for a missing gap instead of 0 or NaN.
        no_negative_points: clamp negative cup points to 0.
        championship_word: the event title keyword that marks a championship season.
        world_cup, nations_cup: the points scales.
    """

    match_location: bool = False
    read_hours: bool = False
    missing_gap_as_null: bool = False
    no_negative_points: bool = False
    championship_word: str = labels.SEASON_CHAMPIONSHIP_KEYWORD
    world_cup: Cup = WORLD_CUP
    nations_cup: Cup = NATIONS_CUP


AS_PUBLISHED = MartOptions()
CORRECTED = MartOptions(
    match_location=True,
    read_hours=True,
    missing_gap_as_null=True,
    no_negative_points=True,
    championship_word="championship",
)


def _materialise_race_mart(name: str, rows: DataFrame) -> DataFrame:
    """Materialise only the race mart, so Spark knows its size when joining it to the results."""
    return materialise(rows) if name == "mart_races" else rows


class Models:
    """Lazily defined models derived from a dataset's source tables.

    The `keep(name, rows)` hook is called for each model and returns the DataFrame that downstream
    models use; publishing passes a hook that writes the rows and reads them back. `only_races`
    filters results to the given race IDs, and races to the seasons containing those IDs, because
    stages are numbered per season.
    """

    def __init__(
        self,
        tables: Dataset,
        options: MartOptions = AS_PUBLISHED,
        keep: Callable[[str, DataFrame], DataFrame] = _materialise_race_mart,
        only_races: DataFrame | None = None,
    ) -> None:
        self.tables = tables
        self.options = options
        self._keep = keep
        self._only_races = (
            None if only_races is None else materialise(only_races.select("race_id"))
        )

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, options: MartOptions = AS_PUBLISHED
    ) -> Models:
        """Create a catalog for the dataset at `path`."""
        return cls(Dataset(spark, path), options)

    @cached_property
    def stored_events(self) -> DataFrame:
        """The union of feed and archive events, as raw strings."""
        return self._both_origins(bronze.EVENTS)

    @cached_property
    def stored_competitions(self) -> DataFrame:
        """The union of feed and archive races, as raw strings."""
        return self._both_origins(bronze.COMPETITIONS)

    @cached_property
    def stored_results(self) -> DataFrame:
        """The union of feed and archive results, as raw strings."""
        return self._both_origins(bronze.RESULTS)

    @cached_property
    def bronze_events(self) -> DataFrame:
        """The union of feed and archive events, with typed columns."""
        return self._keep(
            "bronze_events", self._both_origins(bronze.EVENTS, bronze.typed_events)
        )

    @cached_property
    def bronze_competitions(self) -> DataFrame:
        """The union of feed and archive races, with typed columns."""
        df = self._both_origins(bronze.COMPETITIONS, bronze.typed_competitions)
        if self._only_races is not None:
            season_ids = semi_join(df, self._only_races).select("season_id").distinct()
            df = semi_join(df, materialise(season_ids))
        return self._keep("bronze_competitions", df)

    @cached_property
    def bronze_results(self) -> DataFrame:
        """The union of feed and archive results, with typed columns."""
        cast_results = partial(
            bronze.typed_results,
            hours=self.options.read_hours,
            missing_gap_as_null=self.options.missing_gap_as_null,
        )
        return self._keep(
            "bronze_results", self._both_origins(bronze.RESULTS, cast_results)
        )

    @cached_property
    def mart_seasons(self) -> DataFrame:
        """One row per season."""
        df = marts.seasons(self.bronze_events, self.options.championship_word)
        return self._keep("mart_seasons", df)

    @cached_property
    def mart_stages(self) -> DataFrame:
        """One row per season, event and location."""
        return self._keep(
            "mart_stages", marts.stages(self.bronze_competitions, self.bronze_events)
        )

    @cached_property
    def mart_races(self) -> DataFrame:
        """One row per race and stage."""
        df = marts.races(
            self.bronze_competitions, self.mart_stages, self.options.match_location
        )
        return self._keep("mart_races", df)

    @cached_property
    def scored_results(self) -> DataFrame:
        """The main mart without `athlete_team_num`, the only column that needs results sorted."""
        return self._with_points(marts.join_races(self.bronze_results, self.mart_races))

    @cached_property
    def results_with_points(self) -> DataFrame:
        """The main mart: results with race details, rank within nationality and cup points."""
        ranked = marts.with_team_numbers(self.bronze_results, self.mart_races)
        return self._keep(MAIN_MART, self._with_points(ranked))

    @cached_property
    def athlete_starts(self) -> DataFrame:
        """One row per athlete and individual race, read from the published table if it exists."""
        published = self.tables.find(STARTS_MODEL)
        if published is not None:
            return published
        return starts.athlete_starts(self.stored_results, self.stored_competitions)

    def build(self, name: str) -> DataFrame:
        """Return the model called `name`, which must be in `MODEL_NAMES`."""
        if name not in MODEL_NAMES:
            raise ValueError(f"There is no model {name!r}.")
        return getattr(self, name)

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a Spark SQL query against the tables and models, binding `:name` parameters.

        With default options, models already published to the dataset are read without rebuilding.
        Values are never interpolated into the query, and an unbound parameter raises an error.

        The query runs in a cloned session, where table and model names shadow the caller's views.
        Each table is loaded on demand, when Spark reports it as unresolved.
        """
        session = clone_session(self.tables.spark)
        models = Models(self.tables.in_session(session), self.options)
        unregistered = {
            name.lower(): name for name in (*self.tables.names(), *MODEL_NAMES)
        }
        unregistered |= MODEL_ALIASES
        for view in session.sql("SHOW VIEWS").filter("isTemporary").collect():
            if view.viewName in unregistered:
                session.catalog.dropTempView(view.viewName)
        while True:
            try:
                return session.sql(query, args=dict(parameters or {}))
            except AnalysisException as error:
                if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                    raise
                name = error.getMessageParameters()["relationName"].strip("`").lower()
                if name not in unregistered:
                    raise
            models._by_name(unregistered.pop(name)).createOrReplaceTempView(f"`{name}`")

    def _by_name(self, name: str) -> DataFrame:
        if name not in MODEL_NAMES:
            return self.tables.read(name)
        published = self.tables.find(name) if self.options == AS_PUBLISHED else None
        if published is not None:
            return published
        if name == MAIN_MART:
            ranked = marts.with_team_numbers(
                self.bronze_results, self.mart_races, lazy=True
            )
            return self._with_points(ranked)
        return self.build(name)

    def _both_origins(
        self,
        spec: bronze.CastSpec,
        transform: Callable[
            [DataFrame, bronze.DataSource], DataFrame
        ] = lambda rows, origin: rows,
    ) -> DataFrame:
        filter_keys = self._only_races if spec is bronze.RESULTS else None
        return union_by_name(
            transform(self.tables.read(spec.table(origin), filter_keys), origin)
            for origin in bronze.DATA_SOURCES
        )

    def _with_points(self, results: DataFrame) -> DataFrame:
        cups = (self.options.world_cup, self.options.nations_cup)
        if self.options.no_negative_points:
            cups = map(without_negatives, cups)
        return marts.with_points(results, *cups)
