"""Test source mixing against a sequential earliest-deadline-first reference scheduler."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from loipe.llm import mixing
from tests.builders import make_df
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    with_clashing_columns,
)

SIZES = {None: 9, "a": 400, "b": 30, "c": 1, "d": 70, "unwanted": 5}
# Listed in tie-break order, highest priority first.
WEIGHTS = {"a": 13, "b": 3, "d": 3, None: 1, "c": 1}


def corpus(spark):
    sources = Counter(SIZES).elements()
    return documents(
        spark,
        ((n, "text", source) for n, source in enumerate(sources)),
        "source string",
    )


def weights(spark, weight_by_source):
    return make_df(spark, "source string, weight long", weight_by_source.items())


def earliest_deadline_first(n_slots):
    shares = {
        source: Fraction(weight, sum(WEIGHTS.values()))
        for source, weight in WEIGHTS.items()
    }
    block_counts = Counter()
    for slot in range(n_slots):
        windows = {
            source: (
                math.floor(block_counts[source] / share),
                math.ceil((block_counts[source] + 1) / share),
            )
            for source, share in shares.items()
        }
        source = min(
            (s for s in shares if windows[s][0] <= slot), key=lambda s: windows[s][1]
        )
        yield source, block_counts[source], *windows[source], slot
        block_counts[source] += 1


def test_schedule_meets_deadlines_and_stays_within_one_block_of_weights(cramped_spark):
    weights_df = weights(
        cramped_spark, WEIGHTS | {"unwanted": 0, "absent": 9, "unsaid": None}
    )
    mixture_df = mixing.mix_sources(corpus(cramped_spark), weights_df, block_rows=4)
    assert not any(
        node in get_physical_plan(mixture_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    rows = mixture_df.orderBy("position").collect()
    assert [row.position for row in rows] == list(range(sum(SIZES.values())))
    schedule = list(earliest_deadline_first(len(rows)))
    row_counts = Counter()
    for row in rows:
        expected = schedule[row.position // 4]
        assert (row.source, row.block, row.release, row.deadline, row.slot) == expected
        assert row.release <= row.slot < row.deadline
        assert row.epoch == row_counts[row.source] // SIZES[row.source]
        row_counts[row.source] += 1
        for source, weight in WEIGHTS.items():
            assert (
                abs(
                    row_counts[source]
                    - row_counts.total() * weight / sum(WEIGHTS.values())
                )
                < 4
            )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def test_order_is_independent_of_source_partitioning(spark, cramped_spark):
    expected, actual = (
        row_multiset(
            mixing.mix_sources(corpus(session), weights(session, WEIGHTS), length=777)
        )
        for session in (spark, cramped_spark)
    )
    assert expected == actual and expected.total() == 777


def test_hot_source_keeps_target_share_among_many_small_sources(spark):
    df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id < 30000, id, -1) AS source"
    )
    mixture_df = mixing.mix_sources(df, mixing.tempered_weights(df), block_rows=1)
    pdf = mixture_df.toPandas().sort_values("position", ignore_index=True)
    assert (pdf["position"] == pdf.index).all() and len(pdf) == 60_000
    lag = (pdf["source"] == -1).cumsum() - (pdf.index + 1) * 100 / 30_100
    assert lag.abs().max() < 1
    assert ((pdf["release"] <= pdf["slot"]) & (pdf["slot"] < pdf["deadline"])).all()


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [(*row, "only") for row in EDGE_CASE_ROWS]
    df = with_clashing_columns(documents(spark, rows, "source string"))
    mixture_df = mixing.mix_sources(df, mixing.tempered_weights(df))
    assert row_multiset(mixture_df.drop(*mixing.MIXTURE_COLUMNS)) == row_multiset(
        df.drop(*mixing.MIXTURE_COLUMNS)
    )


def test_empty_input_returns_empty_result(spark):
    df = documents(spark, [], "source string")
    assert mixing.mix_sources(df, mixing.tempered_weights(df)).isEmpty()


def test_tempering_downweights_large_sources(spark):
    df = corpus(spark).where("source IN ('a', 'c') OR source IS NULL")
    assert dict(mixing.tempered_weights(df, 0.5, 20).collect()) == {
        "a": 20,
        None: 3,
        "c": 1,
    }


def test_rejects_weights_exceeding_max_total(spark):
    with pytest.raises(ValueError, match="total at most"):
        mixing.mix_sources(
            corpus(spark), weights(spark, {"a": mixing.MAX_DISTINCT_WEIGHT, "b": 1})
        )
