"""End-to-end pipeline tests on a synthetic corpus with test cases for every stage."""

from __future__ import annotations

import random

import corpus_pipeline
from loipe.llm.mixing import MIXTURE_COLUMNS
from loipe.scratch import materialise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    random_text,
    with_clashing_columns,
)

MORE_COLUMNS = "lang string, source string, n_chars long"
JUNK = range(100, 130)
COPIES = (201, 202)
LEAK = 203
SECRET = 204


def write_tables(spark, data_dir, rows, labels, items):
    documents(spark, rows, MORE_COLUMNS).write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    items = spark.createDataFrame(items, "item_id long, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_affects_only_expected_rows(spark, tmp_path):
    rng = random.Random(13)
    benchmark_text = random_text(rng, 20)
    texts = {n: random_text(rng, 90) for n in range(80)}
    texts |= {n: random_text(rng, 50).upper().replace(" ", "!! ") for n in JUNK}
    texts |= dict(zip(COPIES, (texts[1], f"{texts[2]} Kalo.")))
    # The password is fake test data.
    texts |= {
        LEAK: f"{random_text(rng, 90)} {benchmark_text}",
        SECRET: f"{random_text(rng, 90)} passwd=madeup12",
    }
    rows = [
        (n, text, "xx", "big" if n % 5 else None, len(text))
        for n, text in texts.items()
    ]
    rows += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    labels = [(n, int(n not in JUNK)) for n in texts] + [(9001, None)]
    data_dir = write_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    docs_df = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (JUNK, COPIES, [LEAK], [])
    ):
        input_df, docs_df = docs_df, materialise(stage(spark, docs_df, data_dir))
        expected_ids -= set(dropped_ids)
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.select("doc_id").collect()} & set(
            texts
        ) == expected_ids
        assert {row[0] for row in row_multiset(docs_df) - row_multiset(input_df)} <= {
            SECRET
        }
    assert docs_df.filter(docs_df.doc_id == SECRET).first().text.endswith(" [REDACTED]")

    mixture_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).drop("text").collect()
    )
    assert [row.position for row in mixture_rows] == list(range(docs_df.count()))
    assert (
        sum(row.source == "big" for row in mixture_rows)
        < docs_df.filter("source = 'big'").count()
    )


def test_handles_empty_inputs(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result_df.isEmpty() and tuple(result_df.columns[5:]) == MIXTURE_COLUMNS
