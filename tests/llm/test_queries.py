"""Test the built-in corpus queries on sample tables, against reference SQL or held-out labels."""

from __future__ import annotations

import zlib

import duckdb
import pandas as pd
import pytest

from loipe.llm import queries
from loipe.llm.corpus import QUALITY_FOLD, Corpus
from tests.comparing import assert_same_rows, collect_sorted_rows, get_reference_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.shingle_components,
        queries.vector_components,
        queries.contamination_report,
    ],
)
def test_exact_query_matches_reference_sql(spark, samples, query):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    actual = query(spark, str(data_dir)).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@pytest.mark.parametrize(
    ("query", "prediction", "truth", "modulus", "remainder", "least_accuracy"),
    [
        (queries.quality_scores, "predicted", "quality", 3, 1, 0.97),
        (queries.toxicity_scores, "predicted", "toxic", 4, 2, 0.93),
        (queries.document_languages, "lang_pred", "lang", 4, 2, 0.98),
    ],
)
def test_held_out_accuracy(
    spark, samples, query, prediction, truth, modulus, remainder, least_accuracy
):
    data_dir = samples / "sf0.01"
    ground_truth_pdf = pd.read_parquet(data_dir / "documents.parquet")
    ground_truth_pdf = ground_truth_pdf.merge(
        pd.read_parquet(data_dir / "labels.parquet"), how="left"
    )
    scored_pdf = (
        query(spark, str(data_dir))
        .toPandas()
        .merge(ground_truth_pdf, on="doc_id", validate="1:1")
    )
    is_held_out = scored_pdf["doc_id"].map(
        lambda n: zlib.crc32(str(n).encode()) % modulus == remainder
    )
    assert (
        len(scored_pdf) == len(ground_truth_pdf)
        and (scored_pdf["held_out"] == is_held_out).all()
    )
    assert scored_pdf["score"].between(0, 1).all()
    eval_pdf = scored_pdf[is_held_out].dropna(subset=truth)
    assert (eval_pdf[prediction] == eval_pdf[truth]).mean() >= least_accuracy


def test_training_examples_exclude_held_out_fold(spark, samples):
    corpus = Corpus(spark, str(samples / "sf0.001"))
    id_text_df = corpus.read("documents").selectExpr("doc_id", "string(doc_id) AS text")
    train_rows = corpus.examples(id_text_df, "quality", QUALITY_FOLD).collect()
    assert {zlib.crc32(row.text.encode()) % 3 for row in train_rows} == {0, 2}


def test_labels_are_downsampled_only_above_limit(spark, samples):
    corpus = Corpus(spark, str(samples / "sf0.01"))
    total_count, under_limit_count, sampled_count = (
        corpus.examples(
            corpus.read("documents"), "quality", QUALITY_FOLD, approx_limit
        ).count()
        for approx_limit in (None, 1000, 100)
    )
    assert under_limit_count == total_count > 200 and 70 < sampled_count < 130
