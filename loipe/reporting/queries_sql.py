"""DuckDB SQL equivalents of the reporting queries, over the same tables."""

from __future__ import annotations

from loipe.functions import duckdb_sql as sql
from loipe.functions.duckdb_sql import (
    INDIVIDUAL_DISCIPLINES_SQL,
    parse_duration_seconds,
    null_if_missing,
    season_year,
)
from loipe.identity.queries_sql import NORMALIZED_NAME
from loipe.models.queries_sql import (
    BRONZE_EVENTS,
    EXACT_STARTS,
    RESULTS_WITH_POINTS,
    stored,
)

_STARTS = f"""starts AS MATERIALIZED (
    SELECT *, {sql.WORLD_CUP_POINTS} AS earned, false AS is_team FROM ({EXACT_STARTS}))"""
_CAREER_WINDOW = "PARTITION BY ibu_id ORDER BY race_start, race_id"

WORLD_CUP_STANDINGS = f"""
WITH {_STARTS}
SELECT season_id, cat_id, cup, ibu_id, count(*) AS starts, count(*) FILTER (rank = 1) AS wins,
       sum(earned)::BIGINT AS points,
       rank() OVER (PARTITION BY season_id, cat_id, cup ORDER BY points DESC) AS position
FROM (SELECT *, unnest(['ALL', discipline_id]) AS cup FROM starts)
GROUP BY season_id, cat_id, cup, ibu_id"""

NATIONS_CUP_STANDINGS = f"""
WITH {_STARTS},
scores AS (
    SELECT season_id, cat_id, nationality, {sql.NATIONS_CUP_POINTS} AS alone, 0 AS together
    FROM starts WHERE discipline_id IN ('IN', 'SP') AND rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, nationality ORDER BY rank) <= 3
    UNION ALL
    SELECT season_id, cat_id, nationality, 0, max(new_nc) FROM ({RESULTS_WITH_POINTS})
    WHERE is_team AND discipline_id IN ('RL', 'TM', 'SR')
    GROUP BY race_id, season_id, cat_id, nationality)
SELECT season_id, cat_id, nationality, sum(alone)::BIGINT AS individual_points,
       sum(together)::BIGINT AS team_points, sum(alone + together)::BIGINT AS points,
       rank() OVER (PARTITION BY season_id, cat_id ORDER BY points DESC) AS position
FROM scores WHERE {null_if_missing("nationality")} IS NOT NULL
GROUP BY season_id, cat_id, nationality"""

WEEKLY_STANDINGS = f"""
WITH {_STARTS},
dated AS (SELECT *, [season_id, cat_id] AS cup, date_trunc('week', race_start)::DATE AS raced
    FROM starts),
totals AS (
    SELECT season_id, cat_id, week_start, ibu_id, sum(earned)::BIGINT AS points
    FROM dated JOIN (SELECT DISTINCT cup, raced AS week_start FROM dated) AS weeks
        ON dated.cup IS NOT DISTINCT FROM weeks.cup AND raced <= week_start
    GROUP BY season_id, cat_id, week_start, ibu_id HAVING max(earned) > 0),
placed AS (
    SELECT *, rank() OVER w AS position, first(points) OVER w - points AS behind_leader
    FROM totals WINDOW w AS (PARTITION BY season_id, cat_id, week_start ORDER BY points DESC))
SELECT *, lag(position) OVER (PARTITION BY season_id, cat_id, ibu_id ORDER BY week_start)
          - position AS places_gained
FROM placed"""

MEDAL_TABLE = f"""
WITH medals AS (
    SELECT DISTINCT race_id, nationality, ibu_id, rank,
           CASE WHEN is_olympic_games THEN 'olympic'
                WHEN is_world_championship THEN 'championship' END AS games
    FROM ({RESULTS_WITH_POINTS})
    WHERE rank BETWEEN 1 AND 3 AND {null_if_missing("nationality")} IS NOT NULL
      AND (is_team OR coalesce(discipline_id, '') NOT IN ('RL', 'SR', 'TM')))
SELECT games, nationality, count(*) FILTER (rank = 1) AS gold, count(*) FILTER (rank = 2) AS silver,
       count(*) FILTER (rank = 3) AS bronze,
       rank() OVER (PARTITION BY games ORDER BY gold DESC, silver DESC, bronze DESC) AS position
FROM medals WHERE games IS NOT NULL GROUP BY games, nationality"""

RESCORING_IMPACT = f"""
WITH {_STARTS},
totals AS (
    SELECT season_id, cat_id, ibu_id, coalesce(sum(awarded_points), 0)::BIGINT AS awarded,
           sum(earned)::BIGINT AS rescored
    FROM (FROM starts QUALIFY count(awarded_points) OVER (PARTITION BY season_id, cat_id) > 0)
    GROUP BY ALL)
SELECT *, awarded_position - rescored_position AS places_gained
FROM (
    SELECT *, rank() OVER (PARTITION BY season_id, cat_id ORDER BY awarded DESC)
           AS awarded_position,
           rank() OVER (PARTITION BY season_id, cat_id ORDER BY rescored DESC) AS rescored_position
    FROM totals)"""

SEASON_DIGEST_EXPORT = f"""
SELECT cup.season_id, cup.cat_id, ibu_id, name, nationality, position, points
FROM ({WORLD_CUP_STANDINGS}) AS cup JOIN ({EXACT_STARTS}) AS raced USING (season_id, ibu_id)
WHERE cup.cup = 'ALL' AND points > 0 AND position <= 10
  AND cup.cat_id IS NOT DISTINCT FROM raced.cat_id
QUALIFY row_number() OVER (
    PARTITION BY cup.season_id, cup.cat_id, ibu_id ORDER BY race_start DESC, race_id DESC) = 1"""

DASHBOARD_CUBE = f"""
SELECT grouping(season_id, discipline_id, nationality)::INTEGER AS rolled_up,
       season_id, discipline_id, nationality, count(*) AS starts,
       count(DISTINCT ibu_id) AS athletes,
       count(*) FILTER (rank <= 3) AS podiums, count(*) - count(rank) AS unranked,
       avg(misses) AS mean_misses
FROM ({EXACT_STARTS}) GROUP BY CUBE (season_id, discipline_id, nationality) HAVING count(*) > 0"""

_SHOOTING_CTES = rf"""cards AS (
    SELECT DISTINCT race_id, ibu_id, string_split(shootings, '+') AS digits FROM raw_results
    WHERE is_team = 'False' AND {null_if_missing("ibu_id")} IS NOT NULL
      AND shootings SIMILAR TO '[0-5](\+[0-5])*'),
courses AS (
    SELECT DISTINCT race_id, season_id, shooting_positions AS letters FROM raw_competitions
    WHERE discipline_id IN {INDIVIDUAL_DISCIPLINES_SQL} AND shooting_positions SIMILAR TO '[PS]+')"""

SHOOTING_BOUTS = f"""
WITH {_SHOOTING_CTES},
chosen AS (
    SELECT race_id, ibu_id, letters, digits::INTEGER[] AS missed
    FROM cards JOIN courses USING (race_id) WHERE len(digits) <= length(letters)
    QUALIFY row_number() OVER (
        PARTITION BY race_id, ibu_id ORDER BY len(digits) DESC, digits, letters) = 1),
times AS MATERIALIZED (
    SELECT race_id AS race, ibu_id AS athlete, type_id,
           min({parse_duration_seconds("total_time")})::DOUBLE AS seconds
    FROM raw_splits GROUP BY ALL)
SELECT race_id, ibu_id, bout, letters[bout] AS position, missed[bout] AS misses,
       (list_sum(missed[1:bout]) - missed[bout])::INTEGER AS misses_before,
       a.seconds AS approach_seconds, r.seconds AS range_seconds, s.seconds AS shooting_seconds,
       avg(missed[bout]) OVER (PARTITION BY race_id, bout ROWS BETWEEN UNBOUNDED PRECEDING
           AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS field_misses,
       if(s.seconds IS NULL, NULL, rank() OVER (PARTITION BY race_id, bout ORDER BY s.seconds))
           AS speed_rank
FROM (SELECT *, generate_subscripts(missed, 1)::INTEGER AS bout FROM chosen)
LEFT JOIN times a ON (a.race, a.athlete, a.type_id) = (race_id, ibu_id, 'CRS' || bout)
LEFT JOIN times r ON (r.race, r.athlete, r.type_id) = (race_id, ibu_id, 'RNG' || bout)
LEFT JOIN times s ON (s.race, s.athlete, s.type_id) = (race_id, ibu_id, 'S' || bout || 'TM')"""

SHOOTING_ACCURACY = f"""
WITH {_SHOOTING_CTES},
shot AS (
    SELECT season_id, ibu_id, letters, unnest(digits)::INTEGER AS missed,
           generate_subscripts(digits, 1) AS n
    FROM cards JOIN courses USING (race_id) WHERE len(digits) <= length(letters))
SELECT season_id, ibu_id, letters[n] AS position, count(*) AS bouts,
       count(*) FILTER (missed = 0) AS clean_bouts, sum(missed)::BIGINT AS misses,
       sum(5 - missed) / (5 * count(*)) AS hit_rate
FROM shot GROUP BY ALL"""

TEAM_SHOOTING = rf"""
WITH cards AS (
    SELECT DISTINCT race_id, nat, ibu_id, leg, string_split(shootings, ' ') AS pairs
    FROM raw_results
    WHERE is_team = 'False' AND {null_if_missing("nat")} IS NOT NULL
      AND (shootings || ' ') SIMILAR TO '([0-5]\+[0-3] )+'),
courses AS (
    SELECT DISTINCT race_id, season_id, shooting_positions AS letters FROM raw_competitions
    WHERE discipline_id IN ('TM', 'RL', 'SR') AND shooting_positions SIMILAR TO '[PS]+')
SELECT season_id, nat, letters[n] AS position, count(*) AS bouts,
       count(*) FILTER (pair = '0+0') AS clean_bouts, sum(pair[3]::INTEGER)::BIGINT AS spares,
       sum(pair[1]::INTEGER)::BIGINT AS penalty_loops
FROM (SELECT season_id, nat, letters, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS n
      FROM cards JOIN courses USING (race_id) WHERE len(pairs) <= length(letters))
GROUP BY ALL"""

ATHLETE_CAREERS = f"""
WITH {_STARTS}
SELECT ibu_id,
       last(name ORDER BY race_start, race_id) FILTER (name IS NOT NULL) AS name,
       last(nationality ORDER BY race_start, race_id) FILTER (nationality IS NOT NULL)
           AS nationality,
       min(race_start) AS first_start, max(race_start) AS last_start,
       count(DISTINCT season_id) AS seasons, count(*) AS starts, count(*) FILTER (rank = 1) AS wins,
       count(*) FILTER (rank <= 3) AS podiums, min(rank) AS best_rank,
       sum(earned)::BIGINT AS points,
       rank() OVER (ORDER BY points DESC) AS all_time_position
FROM starts GROUP BY ibu_id"""

TOP_TEN_STREAKS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({_CAREER_WINDOW}) AS n, count(*) OVER (PARTITION BY ibu_id) AS career
    FROM ({EXACT_STARTS}))
SELECT ibu_id, arg_min(race_id, n) AS first_race_id, arg_max(race_id, n) AS last_race_id,
       min(race_start) AS started_at, max(race_start) AS ended_at, count(*) AS races,
       count(*) FILTER (rank = 1) AS wins, max(n) = max(career) AS is_open
FROM (SELECT *, n - row_number() OVER ({_CAREER_WINDOW}) AS island FROM numbered WHERE rank <= 10)
GROUP BY ibu_id, island HAVING count(*) >= 3"""

ATHLETE_FORM = f"""
WITH {_STARTS},
history AS (
    SELECT own.race_id, own.ibu_id, own.race_start, past.race_start AS earlier, past.rank,
           past.misses,
           past.rank IS NOT NULL AND 5 >= count(past.rank) OVER (
               PARTITION BY own.race_id, own.ibu_id
               ORDER BY past.race_start DESC, past.race_id DESC) AS is_recent
    FROM starts AS own
    LEFT JOIN starts AS past ON past.ibu_id = own.ibu_id AND past.race_start < own.race_start)
SELECT race_id, ibu_id, count(earlier) AS prior_starts,
       count(*) FILTER (earlier >= race_start - INTERVAL 720 HOURS) AS starts_30_days,
       min(race_start::DATE - earlier::DATE)::INTEGER AS rest_days,
       avg(rank) FILTER (is_recent) AS form_rank, avg(misses) FILTER (is_recent) AS form_misses
FROM history GROUP BY race_id, ibu_id"""

ATHLETE_IDENTITY_HISTORY = f"""
WITH named AS (
    SELECT *, [{NORMALIZED_NAME}, nationality] AS state, row_number() OVER ({_CAREER_WINDOW}) AS n,
           count(*) OVER (PARTITION BY ibu_id) AS career
    FROM ({EXACT_STARTS}) WHERE name IS NOT NULL AND nationality IS NOT NULL)
SELECT ibu_id, (row_number() OVER w)::INTEGER AS version, name, nationality,
       race_start AS valid_from,
       lead(race_start) OVER w AS valid_to, coalesce(lead(n) OVER w, career + 1) - n AS starts
FROM (FROM named QUALIFY state IS DISTINCT FROM lag(state) OVER ({_CAREER_WINDOW}))
WINDOW w AS ({_CAREER_WINDOW})"""

DEBUT_COHORTS = f"""
WITH {_STARTS},
dated AS (
    SELECT *, min(y) OVER (PARTITION BY ibu_id) AS debut_year
    FROM (SELECT *, {season_year("race_start")} AS y FROM starts)),
cohorts AS (SELECT debut_year, count(DISTINCT ibu_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT debut_year, y - debut_year AS years_since, count(DISTINCT ibu_id) AS athletes,
       count(DISTINCT ibu_id) FILTER (earned > 0) AS scorers, cohort_size,
       athletes / cohort_size AS retention
FROM dated JOIN cohorts USING (debut_year) GROUP BY debut_year, y, cohort_size"""

HOME_ADVANTAGE = f"""
WITH placed AS (
    SELECT *, rank / max(rank) OVER (PARTITION BY race_id) AS share
    FROM ({EXACT_STARTS}) WHERE rank IS NOT NULL),
hosts AS (SELECT event_id, min({null_if_missing("nat")}) AS host FROM ({stored("events")}) GROUP BY ALL),
means AS (
    SELECT ibu_id, nationality, nationality = host AS is_home, count(*) AS n, avg(share) AS share
    FROM placed JOIN hosts USING (event_id) GROUP BY ALL)
SELECT nationality, count(*) AS athletes, sum(home.n)::BIGINT AS home_starts,
       sum(away.n)::BIGINT AS away_starts, avg(home.share) AS home_placing,
       avg(away.share) AS away_placing
FROM means AS home JOIN means AS away USING (ibu_id, nationality)
WHERE home.is_home AND NOT away.is_home GROUP BY nationality"""

HEAD_TO_HEAD = f"""
WITH regulars AS MATERIALIZED (
    FROM ({EXACT_STARTS}) WHERE rank IS NOT NULL QUALIFY count(*) OVER (PARTITION BY ibu_id) >= 3)
SELECT a.ibu_id AS ibu_id_a, b.ibu_id AS ibu_id_b, count(*) AS meetings,
       count(*) FILTER (a.rank < b.rank) AS a_ahead, count(*) FILTER (b.rank < a.rank) AS b_ahead,
       count(*) FILTER (a.rank = b.rank) AS tied, max(a.race_start) AS last_meeting
FROM regulars AS a JOIN regulars AS b ON a.race_id = b.race_id AND a.ibu_id < b.ibu_id
GROUP BY a.ibu_id, b.ibu_id HAVING count(*) >= 3"""

RACE_MARGINS = f"""
SELECT race_id, starters, len(times) AS finishers, times[1]::DOUBLE AS best_seconds,
       (times[2] - times[1])::DOUBLE AS margin_seconds,
       list_median(times)::DOUBLE AS median_seconds,
       len([t FOR t IN times IF t - times[1] <= 60]) AS within_minute
FROM (
    SELECT race_id, count(*) AS starters,
           list(seconds ORDER BY seconds) FILTER (rank IS NOT NULL AND seconds IS NOT NULL) AS times
    FROM ({EXACT_STARTS}) GROUP BY race_id)
WHERE len(times) > 0"""

PURSUIT_GAINS = f"""
WITH ranked AS MATERIALIZED (FROM ({EXACT_STARTS}) WHERE rank IS NOT NULL),
linked AS (
    SELECT pursuit.race_id, ibu_id, sprint.race_id AS sprint_race_id, sprint.rank AS sprint_rank,
           pursuit.rank AS pursuit_rank, sprint.rank - pursuit.rank AS places_gained
    FROM ranked AS pursuit JOIN ranked AS sprint USING (ibu_id, event_id, cat_id)
    WHERE pursuit.discipline_id = 'PU' AND sprint.discipline_id = 'SP'
      AND sprint.race_start < pursuit.race_start
    QUALIFY row_number() OVER (
        PARTITION BY pursuit.race_id, ibu_id ORDER BY sprint.race_start DESC,
        sprint.race_id DESC) = 1)
SELECT *, rank() OVER (PARTITION BY race_id ORDER BY places_gained DESC) AS gain_position
FROM linked"""

RELAY_LEGS = f"""
WITH members AS (
    SELECT race_id, nat, TRY_CAST(leg AS INTEGER) AS leg, ibu_id,
           {parse_duration_seconds("total_time")} AS clock
    FROM ({stored("results")}) AS entered
    WHERE is_team IN ('False', '0') AND entered.leg SIMILAR TO '[1-9]'
      AND {null_if_missing("race_id")} IS NOT NULL AND {null_if_missing("nat")} IS NOT NULL),
legs AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY race_id, leg ORDER BY clock) AS position
    FROM (FROM members WHERE clock IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY race_id, nat, leg ORDER BY clock, ibu_id) = 1))
SELECT own.race_id, own.nat, own.leg, own.ibu_id, own.clock::DOUBLE AS clock_seconds,
       (own.clock - if(own.leg = 1, 0, earlier.clock))::DOUBLE AS leg_seconds,
       own.position, earlier.position - own.position AS places_gained
FROM legs AS own LEFT JOIN legs AS earlier
    ON earlier.race_id = own.race_id AND earlier.nat = own.nat AND earlier.leg = own.leg - 1"""

VENUE_PROFILE = f"""
WITH meetings AS (FROM ({BRONZE_EVENTS}) WHERE {null_if_missing("organizer_id")} IS NOT NULL)
SELECT organizer_id, cat_id, discipline_id, altitude, count(DISTINCT race_id) AS races,
       count(*) AS finishes, min(seconds)::DOUBLE AS record_seconds, avg(seconds) AS mean_seconds,
       avg(misses) AS mean_misses, avg((misses = 0)::INTEGER) AS clean_share
FROM ({EXACT_STARTS})
JOIN (SELECT event_id, min(organizer_id) AS organizer_id FROM meetings GROUP BY ALL)
    USING (event_id)
JOIN (SELECT organizer_id, max(altitude) AS altitude FROM meetings GROUP BY ALL)
    USING (organizer_id)
WHERE rank IS NOT NULL AND seconds IS NOT NULL AND misses IS NOT NULL
GROUP BY ALL"""

_SPLIT_TIMES = f"""
FROM (SELECT race_id, type_id, ibu_id, leg, {parse_duration_seconds("total_time")} AS t FROM raw_splits)
WHERE t IS NOT NULL AND {null_if_missing("ibu_id")} IS NOT NULL"""

_TIMED_STARTS = f"""
FROM ({EXACT_STARTS}) JOIN (
    SELECT race_id, ibu_id, min(t) FILTER (type_id = 'CRST') AS skiing,
           min(t) FILTER (type_id = 'RNGT') AS on_range,
           min(t) FILTER (type_id = 'STTM') AS shooting
    FROM ({_SPLIT_TIMES}) WHERE type_id IN ('CRST', 'RNGT', 'STTM') GROUP BY ALL
) USING (race_id, ibu_id)"""

SPLIT_PROFILE = f"""
SELECT race_id, ibu_id, rank, seconds::DOUBLE AS seconds, skiing::DOUBLE AS course_seconds,
       on_range::DOUBLE AS range_seconds, shooting::DOUBLE AS shooting_seconds,
       round(timed.seconds - skiing - on_range, 3)::DOUBLE AS other_seconds
FROM ({_TIMED_STARTS}) AS timed"""

ATHLETE_SKILL_PROFILES = f"""
WITH fields AS (
    SELECT *, median(skiing) OVER race AS usual_skiing, median(shooting) OVER race AS usual_shooting
    FROM ({_TIMED_STARTS}) WINDOW race AS (PARTITION BY race_id)),
kept AS (
    SELECT *, median(misses) OVER (PARTITION BY race_id) AS usual_misses FROM fields
    WHERE 2 * skiing >= usual_skiing AND skiing <= 2 * usual_skiing AND misses IS NOT NULL
      AND 2 * shooting >= usual_shooting AND shooting <= 2 * usual_shooting)
SELECT ibu_id, count(*) AS races, avg(skiing / usual_skiing) AS ski_ratio,
       avg(shooting / usual_shooting) AS shooting_ratio, avg(misses - usual_misses) AS extra_misses
FROM kept GROUP BY ibu_id"""

LAP_POSITIONS = f"""
WITH laps AS (
    SELECT race_id, ibu_id, TRY_CAST(type_id[4:] AS INTEGER) AS lap, min(t) AS t FROM ({_SPLIT_TIMES})
    WHERE type_id SIMILAR TO 'CRS[1-9][0-9]?' AND {null_if_missing("leg")} IS NULL GROUP BY ALL),
unbroken AS (
    SELECT *, sum(t) OVER w AS elapsed FROM laps
    WINDOW w AS (PARTITION BY race_id, ibu_id ORDER BY lap)
    QUALIFY row_number() OVER w = lap)
SELECT race_id, ibu_id, lap, t::DOUBLE AS lap_seconds, elapsed::DOUBLE AS elapsed_seconds,
       rank() OVER w AS position, (elapsed - min(elapsed) OVER w)::DOUBLE AS gap_seconds
FROM unbroken WINDOW w AS (PARTITION BY race_id, lap ORDER BY elapsed)"""

SPLIT_OUTLIERS = f"""
WITH centred AS (
    SELECT *, median(t) OVER (PARTITION BY race_id, type_id) AS middle
    FROM (SELECT DISTINCT race_id, type_id, ibu_id, t FROM ({_SPLIT_TIMES}))),
measured AS (
    SELECT *, median(abs(t - middle)) OVER field AS spread, count(*) OVER field AS readings
    FROM centred WINDOW field AS (PARTITION BY race_id, type_id))
SELECT race_id, type_id, ibu_id, t::DOUBLE AS seconds, middle::DOUBLE AS median_seconds,
       spread::DOUBLE AS spread_seconds
FROM measured WHERE readings >= 10 AND spread > 0 AND abs(t - middle) > 8 * spread"""
