"""Benchmark contamination detection, using Wu-Manber search for word n-grams of benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The search
index is broadcast, so documents are never shuffled. A benchmark too large for one broadcast is
split into partitions, each of which takes one pass over the documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loipe.llm.batches import Columns, add_batch_columns, sanitized_text
from loipe.llm.steps import stored
from loipe.llm.words import ALPHANUMERIC, TokenizedTexts, run_starts, spread
from loipe.llm.wu_manber import WuManber

_PASSAGES_TYPE = (
    "array<struct<first_word: long, n_words: long, start: long, end: long>>"
)
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, passages {_PASSAGES_TYPE}, items array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_partition_bytes: int = 4 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `passages` and `items`, given a `benchmark` of (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Items
    with null text or no words have no windows. `passages` holds the maximal runs of words covered
    by matching windows, with their code point ranges, and `n_hit` counts those words. `items` holds
    the distinct ids of the matched items as sorted strings; an item with a null id contributes
    passages but is not listed. A null text has no words, and an empty benchmark matches nothing.

    Each benchmark partition holds at most `max_partition_bytes` of text, or one oversized item.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    prev_matches = [F.array().cast(_PASSAGES_TYPE), F.array().cast("array<string>")]
    for i, partition in enumerate(_partition_benchmark(benchmark, max_partition_bytes)):
        if i:
            documents = stored(documents)
            prev_matches = [F.col("passages"), F.col("items")]
        index = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(partition.toArrow(), window)
        )
        documents = add_batch_columns(
            documents, partial(_search_partition, index), _RESULT_SCHEMA, *prev_matches
        )
    return documents


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. Null and empty texts are kept."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(wrapped, benchmark, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


class _BenchmarkIndex:
    """Search index over the word windows of a set of benchmark items.

    Each window length has its own matcher, so a very short item does not reduce the shift
    distances of longer patterns.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = pc.dictionary_encode(words.spelled())
        self.item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self._searches = []
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            item_indices, positions = spread(
                np.where(lengths == length, words.counts - length + 1, 0)
            )
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            windows = windows[words.firsts[item_indices] + positions]
            patterns, inverse, counts = np.unique(
                windows, axis=0, return_inverse=True, return_counts=True
            )
            offsets = np.concatenate([[0], np.cumsum(counts)])
            self._searches.append(
                (WuManber(patterns), offsets, item_indices[np.argsort(inverse)])
            )

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return a mask of matched words and the matching (text index, item index) pairs."""
        word_ids = (
            pc.index_in(words.spelled(), self._vocabulary).fill_null(-1).to_numpy()
        )
        is_hit, pairs = np.zeros(len(word_ids), bool), []
        for matcher, offsets, item_indices in self._searches:
            starts, pattern_ids = matcher.search(word_ids)
            in_same_text = (
                words.owners[starts] == words.owners[starts + matcher.length - 1]
            )
            starts = starts[in_same_text]
            pattern_ids = pattern_ids[in_same_text]
            for i in range(matcher.length):
                is_hit[starts + i] = True
            text_indices, pattern_ids = _unique_pairs(words.owners[starts], pattern_ids)
            matches, positions = spread(offsets[pattern_ids + 1] - offsets[pattern_ids])
            pairs += zip(
                *_unique_pairs(
                    text_indices[matches],
                    item_indices[offsets[pattern_ids[matches]] + positions],
                )
            )
        return is_hit, pairs


def _partition_benchmark(
    benchmark: DataFrame, max_partition_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct items so each partition fits the size limit or holds one item."""
    items = stored(
        benchmark.select(F.col("item_id").cast("string"), sanitized_text()).distinct()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_partitions = (
        1 + (items.agg(F.sum(item_bytes)).first()[0] or 0) // max_partition_bytes
    )
    while True:
        partition_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))
        is_too_large = (F.sum(item_bytes) > max_partition_bytes) & (F.count("*") > 1)
        if (
            items.groupBy(partition_key)
            .agg(is_too_large.alias("too_large"))
            .filter("too_large")
            .isEmpty()
        ):
            break
        n_partitions += 1 + n_partitions // 4
    nonempty_ids = sorted(
        partition_id
        for (partition_id,) in items.select(partition_key).distinct().collect()
    )
    return [
        items.filter(partition_key == partition_id)
        for partition_id in nonempty_ids or [0]
    ]


def _search_partition(
    index: Broadcast[_BenchmarkIndex],
    texts: pa.Array,
    passages: pa.ListArray,
    items: pa.ListArray,
) -> Columns:
    """Match `texts` against one benchmark partition and merge in the previous results."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    is_hit, pairs = index.value.search(words)

    prev_passages = passages.flatten()
    starts = (
        words.firsts[passages.value_parent_indices()]
        + prev_passages.field("first_word").to_numpy()
    )
    passage_indices, positions = spread(prev_passages.field("n_words").to_numpy())
    is_hit[starts[passage_indices] + positions] = True

    item_ids_by_text = [set(prev_ids) for prev_ids in items.to_pylist()]
    for text_index, item_index in pairs:
        item_ids_by_text[text_index].add(index.value.item_ids[item_index])
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(words.owners[is_hit], minlength=len(texts)),
        "passages": _merge_hits_into_passages(words, np.flatnonzero(is_hit)),
        "items": [sorted(item_ids - {None}) for item_ids in item_ids_by_text],
    }


def _merge_hits_into_passages(
    words: TokenizedTexts, hits: np.ndarray
) -> list[list[tuple[int, int, int, int]]]:
    run_offsets = run_starts(hits + words.owners[hits] - np.arange(len(hits)))
    starts = hits[run_offsets]
    lengths = np.diff(run_offsets, append=len(hits))
    text_indices = words.owners[starts]
    passages_by_text = [[] for _ in words.counts]
    spans = words.span(starts, starts + lengths - 1)
    for text_index, passage in zip(
        text_indices, zip(starts - words.firsts[text_indices], lengths, *spans)
    ):
        passages_by_text[text_index].append(passage)
    return passages_by_text


def _unique_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
