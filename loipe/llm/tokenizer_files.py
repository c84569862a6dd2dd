"""Token counting with a pretrained tokenizer: a `tokenizers` .json or a `sentencepiece` .model."""

from __future__ import annotations

import hashlib
import sys
from abc import ABC, abstractmethod
from functools import cached_property
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loipe import files
from loipe.llm.words import concat_texts, substrings

# SentencePiece replaces spaces with this marker.
_WORD_BOUNDARY_MARKER = "▁"


class TokenizerFile(ABC):
    """A tokenizer file's content, serialisable for executors that cannot access the file."""

    library: str

    def __init__(self, content: bytes) -> None:
        self.content = content

    @property
    def digest(self) -> str:
        """SHA-256 of the library name, library version and file content."""
        version_header = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(version_header + self.content).hexdigest()

    @abstractmethod
    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text, without truncation or added special tokens."""


class JsonTokenizer(TokenizerFile):
    """A `tokenizers` JSON tokenizer with truncation and padding disabled."""

    library = "tokenizers"

    def count(self, texts: pa.Array) -> np.ndarray:
        encode = self._tokenizer.encode
        return np.array(
            [len(encode(text, add_special_tokens=False)) for text in texts.to_pylist()]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class SentencePieceTokenizer(TokenizerFile):
    """A SentencePiece model. If no piece can span two words, each distinct word is encoded once."""

    library = "sentencepiece"

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self.splits_at_words = _splits_at_words(
            SentencePieceProcessor(model_proto=content)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self.splits_at_words:
            return self._lengths(texts)
        data, offsets = concat_texts(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_blank = (byte_values == ord(" ")) | (
            byte_values == _WORD_BOUNDARY_MARKER.encode()[-1]
        )
        # The model prepends a space to its input, so drop the space at each word boundary.
        is_boundary = (byte_values == ord(" ")) & ~np.roll(is_blank, 1)
        is_boundary[np.maximum(offsets[1:] - 2, 0)] = False
        is_boundary[offsets[1:] - 1] = True
        ends = np.flatnonzero(is_boundary)
        starts = np.concatenate([[0], ends[:-1] + 1])
        words = pc.dictionary_encode(substrings(data, starts, ends))
        token_counts = self._lengths(words.dictionary)[words.indices.to_numpy()]
        return np.add.reduceat(token_counts, np.searchsorted(starts, offsets[:-1]))

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(ids) for ids in self._model.encode(texts.to_pylist(), num_threads=1)]
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)


def load_tokenizer(spark: SparkSession, path: str) -> TokenizerFile:
    """Load a tokenizer from a local path or any URI that Spark can read."""
    tokenizer_cls = {"json": JsonTokenizer, "model": SentencePieceTokenizer}.get(
        path.rpartition(".")[2]
    )
    if tokenizer_cls is None:
        raise ValueError(f"{path} is neither a .json nor a .model file.")
    if ":/" in path:
        return tokenizer_cls(files.read_bytes(spark, path))
    with open(path, "rb") as file:
        return tokenizer_cls(file.read())


def _splits_at_words(model: SentencePieceProcessor) -> bool:
    """Return whether words can be encoded independently.

    The normaliser must only mark spaces and the start of the text, and no piece may contain an
    interior word boundary marker.
    """
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    if _WORD_BOUNDARY_MARKER not in pieces or any(
        _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        return False
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    probe = f" {''.join(characters)}  é "
    return model.normalize(probe) == f" {probe}".replace(" ", _WORD_BOUNDARY_MARKER)
