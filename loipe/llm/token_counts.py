"""Cached token counting, to avoid re-encoding a text with the same tokenizer.

The cache is an append-only Parquet table of (digest, n_tokens), partitioned by tokenizer version.
Concurrent runs may append duplicate entries for a text, which is harmless because the counts are
identical.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loipe import files
from loipe.llm.batches import Columns, flat_map_batches, sanitized_text
from loipe.llm.steps import freeing_shuffles, is_broadcastable, stored
from loipe.llm.tokenizer_files import load_tokenizer
from loipe.operators.joins import null_safe_join
from loipe.scratch import released
from loipe.sources.tables import empty_table

_CACHE_SCHEMA = "digest binary, n_tokens long"
_ENCODE_BATCH_BYTES = 4 << 20


class TokenCache:
    """A token count cache in `cache_dir` for the tokenizer at `tokenizer_path`."""

    def __init__(
        self, spark: SparkSession, cache_dir: str, tokenizer_path: str
    ) -> None:
        self._spark = spark
        self._tokenizer = load_tokenizer(spark, tokenizer_path)
        self.path = f"{cache_dir}/tokenizer={self._tokenizer.digest}"

    def entries(self) -> DataFrame:
        """Return all cached (digest, n_tokens) entries."""
        schema = StructType.fromDDL(_CACHE_SCHEMA)
        if not files.exists(self._spark, self.path):
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self.path)

    def count_tokens(
        self, documents: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return (doc_id, n_bytes, n_tokens) for each row, adding missing counts to the cache.

        Text is normalised before hashing and counting: null becomes empty, invalid UTF-8 is
        repaired, and then `normalise` is applied if given (e.g. to unify line endings). There is no
        other normalisation by default, as it would change the counts. Ids may be null or
        duplicated, and other columns are ignored.
        """
        text = normalise(sanitized_text()) if normalise else sanitized_text()
        contents = documents.select("doc_id", text.alias("text"))
        contents = contents.withColumn("digest", F.unhex(F.sha2("text", 256)))
        digests = stored(
            contents.withColumn("n_bytes", F.octet_length("text")).drop("text")
        )
        with released(), freeing_shuffles(self._spark):
            cache_keys = digests.select("digest").distinct()
            self._add(
                contents, stored(cache_keys.join(self.entries(), "digest", "left_anti"))
            )
        counts = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        return null_safe_join(digests, counts, ["digest"]).select(
            "doc_id", F.col("n_bytes").cast("long"), "n_tokens"
        )

    def _add(self, contents: DataFrame, misses: DataFrame) -> None:
        """Cache the token count of each missing digest. Deduplicated texts are shuffled once."""
        if misses.isEmpty():
            return
        tokenizer = self._spark.sparkContext.broadcast(self._tokenizer)

        def count_batch(texts: pa.Array, digests: pa.Array) -> Columns:
            return {"digest": digests, "n_tokens": tokenizer.value.count(texts)}

        texts = contents.select("digest", "text")
        if is_broadcastable(misses):
            texts = texts.join(F.broadcast(misses), "digest", "left_semi")
            texts = texts.dropDuplicates(["digest"])
        else:
            texts = texts.dropDuplicates(["digest"]).join(misses, "digest", "left_semi")
        entries = flat_map_batches(
            texts, count_batch, _CACHE_SCHEMA, "digest", slice_bytes=_ENCODE_BATCH_BYTES
        )
        entries.hint("rebalance").write.mode("append").parquet(self.path)
