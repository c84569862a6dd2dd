"""Reference DuckDB SQL for the id proposals, comparing all pairs of names within a nation."""

from __future__ import annotations

import string

from loipe.functions.duckdb_sql import null_if_missing
from loipe.models.queries_sql import stored

NORMALIZED_NAME = (
    f"translate(name, '{string.ascii_lowercase} ', '{string.ascii_uppercase}')"
)

# DuckDB's edit distance counts bytes, so it is only a prefilter. Two names are one code point edit
# apart if they share the prefix before some position and the suffix after it.
MATCH_ARCHIVE_ATHLETES = f"""
WITH athletes AS (
    SELECT source, name, nat, {null_if_missing("ibu_id")} AS ibu_id, {NORMALIZED_NAME} AS plain
    FROM ({stored("results")})
    WHERE is_team IN ('False', '0') AND {null_if_missing("name")} IS NOT NULL
      AND {null_if_missing("nat")} IS NOT NULL),
sought AS (
    SELECT DISTINCT name, nat, plain AS a FROM athletes WHERE source = 'archive'
           AND ibu_id IS NULL),
close AS MATERIALIZED (
    SELECT *, greatest(length(a), length(b)) AS longest
    FROM sought JOIN (SELECT DISTINCT nat, plain AS b, ibu_id FROM athletes) USING (nat)
    WHERE ibu_id IS NOT NULL AND abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4),
matches AS (
    SELECT name, nat, ibu_id, (a <> b)::INTEGER AS edits FROM close
    WHERE a = b OR list_bool_or([left(a, i) = left(b, i)
        AND right(a, longest - 1 - i) = right(b, longest - 1 - i) FOR i IN range(longest)]))
SELECT name, nat, first(ibu_id ORDER BY edits, ibu_id) AS ibu_id, min(edits) AS edits,
       count(DISTINCT ibu_id) AS candidates
FROM sought LEFT JOIN matches USING (name, nat)
GROUP BY name, nat"""
