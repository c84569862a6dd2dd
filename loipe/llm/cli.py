"""CLI for the corpus operators. Every command reads Parquet and writes to a new path."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loipe import files, scratch
from loipe.llm import (
    cross_entropy,
    decontamination,
    embedding_dedup,
    jaccard,
    mixing,
    secret_scan,
)
from loipe.llm.language_id import LanguageModel
from loipe.llm.model_files import Model, load_model, save_model
from loipe.llm.quality_classifier import QualityClassifier
from loipe.llm.token_counts import TokenCache
from loipe.llm.toxicity import ToxicityModel
from loipe.session import build_session

Command = Callable[[DataFrame, Namespace], DataFrame | Model]

_MODEL_CLASSES = {
    "quality": QualityClassifier,
    "toxicity": ToxicityModel,
    "language": LanguageModel,
}

_ARGUMENTS = {
    "--input": {"required": True, "help": "Parquet table to read"},
    "--output": {
        "required": True,
        "help": "path for the result, which must not exist yet",
    },
    "--benchmark": {"required": True, "help": "Parquet table of (item_id, text)"},
    "--target": {"required": True, "help": "Parquet table of the texts to resemble"},
    "--model": {"required": True, "help": "file that the fit command wrote"},
    "--tokenizer": {"required": True, "help": "tokenizer file, .json or .model"},
    "--cache": {
        "required": True,
        "help": "folder of the counts of this and earlier runs",
    },
    "--weights": {
        "help": "Parquet table of (source, weight) (default: roots of the sizes)"
    },
    "--length": {
        "type": int,
        "help": "rows of the mixture (default: as many as the input has)",
    },
    "kind": {"choices": list(_MODEL_CLASSES)},
}


def _drop_near_duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return jaccard.drop_near_duplicates(documents)


def _group_vectors(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Assign each (vec_id, embedding, label) row to a near-duplicate group."""
    return embedding_dedup.find_near_duplicate_vectors(embeddings)


def _drop_contaminated(documents: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(documents, benchmark)


def _redact_secrets(documents: DataFrame, args: Namespace) -> DataFrame:
    """Mask the credentials in each document."""
    return secret_scan.redact_secrets(documents)


def _fit(examples: DataFrame, args: Namespace) -> Model:
    """Fit a model on (text, label) rows, or (text, lang) for language ID, and save it."""
    return _MODEL_CLASSES[args.kind].fit(examples)


def _score(documents: DataFrame, args: Namespace) -> DataFrame:
    """Add a saved model's predictions to each document."""
    model = load_model(documents.sparkSession, args.model)
    if isinstance(model, QualityClassifier):
        return model.classify(documents)
    return (
        model.identify(documents)
        if isinstance(model, LanguageModel)
        else model.score(documents)
    )


def _score_domain(documents: DataFrame, args: Namespace) -> DataFrame:
    """Score each document's similarity to the target domain relative to the whole corpus."""
    target = documents.sparkSession.read.parquet(args.target)
    return cross_entropy.cross_entropy_difference(documents, target)


def _count_tokens(documents: DataFrame, args: Namespace) -> DataFrame:
    """Count each document's tokens, encoding only uncached texts."""
    return TokenCache(documents.sparkSession, args.cache, args.tokenizer).count_tokens(
        documents
    )


def _mix(documents: DataFrame, args: Namespace) -> DataFrame:
    """Interleave document sources to match target weights, sorted in reading order."""
    read_parquet = documents.sparkSession.read.parquet
    weights = (
        read_parquet(args.weights)
        if args.weights
        else mixing.tempered_weights(documents)
    )
    return mixing.mix_sources(documents, weights, length=args.length).orderBy(
        "position"
    )


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "drop-near-duplicates": (_drop_near_duplicates, ()),
    "group-vectors": (_group_vectors, ()),
    "drop-contaminated": (_drop_contaminated, ("--benchmark",)),
    "redact-secrets": (_redact_secrets, ()),
    "fit": (_fit, ("kind",)),
    "score": (_score, ("--model",)),
    "score-domain": (_score_domain, ("--target",)),
    "count-tokens": (_count_tokens, ("--tokenizer", "--cache")),
    "mix": (_mix, ("--weights", "--length")),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its options."""
    parser = ArgumentParser("python -m loipe.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, "--input", "--output"):
            subparser.add_argument(option, **_ARGUMENTS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and clean up its intermediate tables."""
    if files.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists and stays as it is.")
    with scratch.released():
        result = args.command(spark.read.parquet(args.input), args)
        if isinstance(result, DataFrame):
            result.write.parquet(args.output)
        else:
            save_model(spark, result, args.output)


def main() -> None:
    """Parse the command line and run the command in a dedicated Spark session."""
    args = parse()
    with build_session("loipe-llm", args.master) as spark:
        run(spark, args)
