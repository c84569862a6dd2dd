"""Reference DuckDB SQL for the miss cost regression, the only model with a closed-form solution."""

from __future__ import annotations

from loipe.models.queries_sql import EXACT_STARTS

MISS_COST_REGRESSION = f"""
WITH centred AS (
    SELECT *, (misses * count(*) OVER race - sum(misses) OVER race) / count(*) OVER race AS x,
           (seconds * count(*) OVER race - sum(seconds) OVER race) / count(*) OVER race AS y
    FROM ({EXACT_STARTS}) WHERE rank IS NOT NULL AND seconds IS NOT NULL AND misses IS NOT NULL
    WINDOW race AS (PARTITION BY race_id))
SELECT cat_id, discipline_id, count(*) AS finishes, count(DISTINCT race_id) AS races,
       sum(x * y) / nullif(sum(x * x), 0) AS seconds_per_miss,
       sum(x * y) ^ 2 / nullif(sum(x * x) * sum(y * y), 0) AS r_squared
FROM centred GROUP BY cat_id, discipline_id"""
