"""End-to-end tests for the CLI commands and for model save/load round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from loipe.llm import cli
from loipe.llm.language_id import LanguageModel
from loipe.llm.model_files import load_model, save_model
from loipe.llm.quality_classifier import BUCKET_BITS, QualityClassifier
from loipe.llm.queries import TOKENIZER_FILE
from loipe.llm.suffix_automaton import build_transitions
from loipe.llm.toxicity import ExtremeValueLaw, Lexicon, ToxicityModel
from tests.llm.corpora import row_multiset, documents, random_text

TEXTS = [random_text(random.Random(seed), 30) for seed in range(2)]
# The password is fake test data.
ROWS = [
    (1, TEXTS[0], "a"),
    (2, TEXTS[0], "a"),
    (3, TEXTS[1], "a"),
    (4, "passwd=madeup12", "b"),
]
MODELS = {
    "classify": QualityClassifier(
        np.float32(np.arange(1 << BUCKET_BITS) % 7)[:, None], np.float32([[0.5, -0.25]])
    ),
    "identify": LanguageModel(
        ["aa", "жж"], [build_transitions(b"kalo mi"), build_transitions(b"pas")], [7, 3]
    ),
    "score": ToxicityModel(
        Lexicon(np.array([7]), np.array([[1.0, np.nan, 2.0]]), -0.01),
        ExtremeValueLaw(-3, 1),
        -2,
        1,
    ),
}


@pytest.fixture
def command(spark, tmp_path):
    """Provide a function that runs a CLI command (on `ROWS` by default) and returns its output path."""
    documents(spark, ROWS, "source string").write.parquet(f"{tmp_path}/documents")

    def run_command(*args, table="documents"):
        io_args = "--input", f"{tmp_path}/{table}", "--output", f"{tmp_path}/{args[0]}"
        cli.run(spark, cli.parse([*args, *io_args]))
        return io_args[-1]

    return run_command


@pytest.mark.parametrize("method", MODELS)
def test_saved_model_scores_match_original(spark, tmp_path, command, method):
    model, path = MODELS[method], f"{tmp_path}/model"
    save_model(spark, model, path)
    expected_df = getattr(model, method)(documents(spark, ROWS, "source string"))
    scored_df = spark.read.parquet(command("score", "--model", path))
    assert sorted(scored_df.collect()) == sorted(expected_df.collect())
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


def test_save_and_load_preserves_lexicon(spark, tmp_path):
    save_model(spark, MODELS["score"], f"{tmp_path}/model")
    loaded = load_model(spark, f"{tmp_path}/model")
    assert loaded.law == MODELS["score"].law and loaded.lexicon.features.tolist() == [7]
    np.testing.assert_array_equal(
        loaded.lexicon.log_odds, MODELS["score"].lexicon.log_odds
    )


def test_load_model_rejects_non_model_archive(spark, tmp_path):
    np.savez(tmp_path / "other.npz", values=[1])
    with pytest.raises(ValueError, match="no model"):
        load_model(spark, f"{tmp_path}/other.npz")


def test_fit_saves_model(spark, tmp_path, command):
    documents(spark, ROWS, "lang string").write.parquet(f"{tmp_path}/examples")
    assert load_model(
        spark, command("fit", "language", table="examples")
    ).languages == ["a", "b"]


def test_cleaning_commands_can_be_chained(spark, tmp_path, command):
    benchmark_df = documents(spark, [(1, TEXTS[1])]).toDF("item_id", "text")
    benchmark_df.write.parquet(f"{tmp_path}/items")
    command("drop-near-duplicates")
    command(
        "drop-contaminated",
        "--benchmark",
        f"{tmp_path}/items",
        table="drop-near-duplicates",
    )
    command("redact-secrets", table="drop-contaminated")
    mixture_df = spark.read.parquet(
        command("mix", "--length", "16", table="redact-secrets")
    )
    assert row_multiset(mixture_df.select("doc_id", "text")) == {
        (1, TEXTS[0]): 8,
        (4, "[REDACTED]"): 8,
    }


def test_count_tokens_populates_cache_and_does_not_overwrite_output(
    spark, tmp_path, command
):
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    args = "count-tokens", "--tokenizer", tokenizer_path, "--cache", f"{tmp_path}/cache"
    assert spark.read.parquet(command(*args)).filter("n_tokens > 0").count() == 4
    assert spark.read.parquet(f"{tmp_path}/cache").count() == 3
    with pytest.raises(FileExistsError):
        command(*args)
