"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

VERY_LONG_TEXT = " ".join(f"w{number * number % 99991}" for number in range(200_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "İstanbul ſ K 𝒳 Ж ж \x00 é"),
    (9005, "the very same row twice"),
    (9005, "the very same row twice"),
    (None, "a row without an id"),
    (-9006, "x" * 5000),
    (9007, VERY_LONG_TEXT),
]
# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """score predicted row digest node size key count level draw n_words items passages
    secrets redacted scan epoch position rank weight slice lang_pred component_id""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) plus any columns declared in `extra_ddl`."""
    return make_df(
        spark, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}", rows
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CLASHING_NAMES`."""
    return df.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ren sut ver el an"
) -> str:
    """Generate sentences of random synthetic words."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice([""] * 9 + [",", "."]) for word in words
    ).capitalize()


def row_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_components(
    n_rows: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component containing each row index."""
    components = [{node} for node in range(n_rows)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(values: Iterable[Hashable]) -> Hashable:
    """Return the smallest non-null value, or None if there is none."""
    return min((value for value in values if value is not None), default=None)
