"""Entity resolution of race entrants into persons.

An id is authoritative: it identifies one person regardless of name and nation, and two ids are
never merged. Entrants without an id are grouped by nation and normalised spelling, then resolved
by the following match rules, from strongest to weakest:

- `name`: there is a unique closest identified athlete of the same nation, within typo distance;
- `name_abroad`: exactly one identified athlete of another nation has an identical spelling;
- `chain`: fuzzy matches link it transitively to matched entrants that all resolve to one athlete;
- `unidentified`: no rule applies; each cluster of fuzzy matches gets a surrogate id.

Two entrants are never matched directly if they appear in the same race, if one raced in men's and
the other in women's races, or if the gap between their careers is too long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loipe.functions.instants import parse_timestamp
from loipe.functions.names import transliterate_name
from loipe.functions.seasons import season_year
from loipe.functions.text import null_if_missing
from loipe.models.starts import is_athlete
from loipe.operators.components import with_connected_component
from loipe.operators.joins import null_safe_join, union_by_name, semi_join, anti_join
from loipe.operators.spelling import find_fuzzy_matches
from loipe.scratch import materialise

_SINGLE_SEX_CATEGORIES = ("SM", "SW")
# Ranks a cross-nation name match below any same-nation match, whose edit distance is at most 2.
_NATION_MISMATCH_DISTANCE = 3


def resolve_persons(
    results: DataFrame, competitions: DataFrame, max_gap_years: int = 12
) -> DataFrame:
    """Resolve each distinct `ibu_id`, `name` and `nat` in the stored athlete results to a person.

    The other columns are `person_id`, the person's most frequent name, `matched_by`, the number of
    result rows, and the first and last season year. Missing values are null; rows with neither an
    id nor a name cannot be identified and are dropped.
    """
    entries = materialise(_build_entries(results, competitions))
    spellings = materialise(
        entries.dropna(subset="spelling")
        .groupBy("entrant", "ibu_id", "nation", "spelling")
        .agg(*_career_span_aggs(), _unique_value_or_null("sex").alias("sex"))
    )
    candidates = materialise(
        _drop_same_race_matches(
            _find_candidate_matches(spellings, max_gap_years), entries
        )
    )
    unidentified = spellings.filter(F.col("ibu_id").isNull()).select("entrant")

    aliases = entries.groupBy("entrant", "ibu_id", "name", "nat").agg(
        F.count("*").alias("result_rows"), *_career_span_aggs()
    )
    aliases = materialise(
        null_safe_join(
            aliases, _assign_person_ids(unidentified, candidates), ["entrant"], "left"
        )
        .withColumn("person_id", F.coalesce("ibu_id", "person_id"))
        .fillna("id", "matched_by")
    )
    name_priority = F.when(
        F.col("name").isNotNull(), F.struct("result_rows", "last_year", "name")
    )
    canonical_names = aliases.groupBy("person_id").agg(
        F.max_by("name", name_priority).alias("person_name")
    )
    return null_safe_join(aliases, canonical_names, ["person_id"]).select(
        "ibu_id",
        "name",
        "nat",
        "person_id",
        "person_name",
        "matched_by",
        "result_rows",
        "first_year",
        "last_year",
    )


def _build_entries(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Key athlete results by `entrant`: the id if present, else a hash of nation and spelling."""
    category = F.when(F.col("cat_id").isin(*_SINGLE_SEX_CATEGORIES), F.col("cat_id"))
    races = competitions.groupBy("race_id").agg(
        F.min(season_year(parse_timestamp("start_time"))).alias("year"),
        _unique_value_or_null(category).alias("sex"),
    )
    digest = F.md5(F.concat("nation", F.lit("/"), "spelling"))
    entries = (
        results.filter(is_athlete())
        .select(
            *(
                null_if_missing(name).alias(name)
                for name in ("race_id", "ibu_id", "name", "nat")
            )
        )
        .withColumn("spelling", F.nullif(transliterate_name("name"), F.lit("")))
        .withColumn("nation", F.ifnull("nat", F.lit("")))
        .withColumn(
            "entrant", F.coalesce("ibu_id", F.concat(F.lit("unidentified-"), digest))
        )
        .dropna(subset="entrant")
    )
    return null_safe_join(entries, races.dropna(subset="race_id"), ["race_id"], "left")


def _find_candidate_matches(spellings: DataFrame, max_gap_years: int) -> DataFrame:
    """Return the candidate pairs, with their match `distance`, for each entrant without an id."""
    unidentified = spellings.filter(F.col("ibu_id").isNull())
    other_spellings = spellings.toDF(*(f"other_{name}" for name in spellings.columns))
    same_nation_matches = (
        find_fuzzy_matches(unidentified, spellings, "spelling", within=["nation"])
        .withColumnRenamed("edits", "distance")
        .join(unidentified, ["nation", "spelling"])
        .withColumn("other_nation", F.col("nation"))
        .join(other_spellings, ["other_nation", "other_spelling"])
    )
    # One row per spelling; a spelling shared by several athletes gets a null id and never matches.
    athletes_by_spelling = (
        spellings.dropna(subset="ibu_id")
        .groupBy("spelling")
        .agg(
            _unique_value_or_null("ibu_id").alias("other_entrant"),
            _unique_value_or_null("sex").alias("other_sex"),
            F.min("first_year").alias("other_first_year"),
            F.max("last_year").alias("other_last_year"),
        )
        .withColumns(
            {
                "other_ibu_id": F.col("other_entrant"),
                "distance": F.lit(_NATION_MISMATCH_DISTANCE),
            }
        )
    )
    gap_years = F.greatest(
        F.col("first_year") - F.col("other_last_year"),
        F.col("other_first_year") - F.col("last_year"),
    )
    is_incompatible = (F.col("sex") != F.col("other_sex")) | (gap_years > max_gap_years)
    return (
        union_by_name(
            [same_nation_matches, unidentified.join(athletes_by_spelling, "spelling")]
        )
        .filter(
            (F.col("entrant") != F.col("other_entrant"))
            & ~is_incompatible.eqNullSafe(True)
        )
        .groupBy("entrant", "other_entrant", "other_ibu_id")
        .agg(F.min("distance").alias("distance"))
    )


def _drop_same_race_matches(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop candidate pairs whose entrants both have a result in the same race.

    Each pair is joined only to the races of the entrant with fewer starts, which avoids join
    fan-out when a skewed name or id has a very large number of starts.
    """
    candidates = materialise(candidates)
    pair_keys = ["entrant", "other_entrant"]
    pair_members = candidates.select(
        *pair_keys, F.explode(F.array(*pair_keys)).alias("racer")
    )
    starts = entries.select(F.col("entrant").alias("racer"), "race_id").dropna()
    starts = materialise(
        semi_join(starts, pair_members.select("racer").distinct()).distinct()
    )
    by_start_count = F.struct("count", "racer")
    ordered_pairs = (
        null_safe_join(pair_members, starts.groupBy("racer").count(), ["racer"])
        .groupBy(pair_keys)
        .agg(
            F.min_by("racer", by_start_count).alias("racer"),
            F.max_by("racer", by_start_count).alias("busier"),
        )
        .filter(F.col("racer") != F.col("busier"))
    )
    same_race_pairs = semi_join(
        null_safe_join(ordered_pairs, starts, ["racer"]),
        starts.withColumnRenamed("racer", "busier"),
    )
    return anti_join(candidates, same_race_pairs.select(pair_keys).distinct())


def _assign_person_ids(unidentified: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return `person_id` and `matched_by` for each entrant without an id."""
    identified_candidates = candidates.dropna(subset="other_ibu_id")
    min_distances = identified_candidates.groupBy("entrant").agg(
        F.min("distance").alias("distance")
    )
    match_rule = F.when(
        F.min("distance") == _NATION_MISMATCH_DISTANCE, "name_abroad"
    ).otherwise("name")
    matched = materialise(
        semi_join(identified_candidates, min_distances)
        .groupBy("entrant")
        .agg(
            _unique_value_or_null("other_ibu_id").alias("person_id"),
            match_rule.alias("matched_by"),
        )
        .dropna(subset="person_id")
    )
    matched_targets = matched.select(
        F.col("entrant").alias("other_entrant"), "person_id"
    )
    edges_from_unmatched = anti_join(
        candidates.filter(F.col("other_ibu_id").isNull()), matched.select("entrant")
    )
    edges_between_unmatched = anti_join(
        edges_from_unmatched, matched_targets.select("other_entrant")
    )
    clusters = materialise(
        with_connected_component(
            anti_join(unidentified, matched.select("entrant")),
            "entrant",
            edges_between_unmatched.select("entrant", "other_entrant"),
            "cluster",
        )
    )
    cluster_matches = (
        edges_from_unmatched.join(matched_targets, "other_entrant")
        .join(clusters, "entrant")
        .groupBy("cluster")
        .agg(_unique_value_or_null("person_id").alias("athlete"))
    )
    resolved_by_cluster = null_safe_join(
        clusters, cluster_matches, ["cluster"], "left"
    ).select(
        "entrant",
        F.coalesce("athlete", "cluster").alias("person_id"),
        F.when(F.col("athlete").isNull(), "unidentified")
        .otherwise("chain")
        .alias("matched_by"),
    )
    return matched.unionByName(resolved_by_cluster)


def _career_span_aggs() -> list[Column]:
    return [F.min("year").alias("first_year"), F.max("year").alias("last_year")]


def _unique_value_or_null(column: Column | str) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))
