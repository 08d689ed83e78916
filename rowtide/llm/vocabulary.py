"""Token counting with a byte-level BPE vocabulary in tiktoken's file format."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import arrays

DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern applied before BPE merges: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 2**24

# Very long whitespace runs cause a stack overflow in the tokenizer's regex, so they are encoded in chunks.
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{1024})(?=\s\s)")


class Vocabulary:
    """A BPE vocabulary of about 1 MB, broadcast so that executors don't need a local copy of the file.

    ``path`` is local to the driver. It defaults to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a vocabulary file, or set TOKENIZER_DIR to the folder that holds "
                + DEFAULT_FILE
            )
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
        ) as file:
            self._content = spark.sparkContext.broadcast(file.read())

    def encoding(self) -> tiktoken.Encoding:
        """Build the encoder. Call once per task."""
        entries = (line.split() for line in self._content.value.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def token_count(self, text: Column) -> Column:
        """Count the tokens in each full text, returning 0 for nulls."""

        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            token_sizes = np.zeros(encoding.n_vocab, np.int64)
            for token in encoding.token_byte_values():
                token_sizes[encoding.encode_single_token(token)] = len(token)
            for texts in batches:
                texts = texts.fill_null("")
                chunks = arrays.chunk_slices(arrays.byte_lengths(texts), _CHUNK_BYTES)
                counts = [
                    _count(texts[chunk], encoding, token_sizes) for chunk in chunks
                ]
                yield pa.chunked_array(counts, pa.int64()).combine_chunks()

        return F.arrow_udf(count, "bigint")(text)


def _count(
    texts: pa.Array, encoding: tiktoken.Encoding, token_sizes: np.ndarray
) -> np.ndarray:
    """Count tokens per text, encoding each distinct word once. A space before non-whitespace always starts a token."""
    data, offsets = arrays.flatten_strings(texts)
    is_boundary = np.append(
        (data[:-1] == ord(" ")) & ~arrays.whitespace_mask(data)[1:], [False, False]
    )
    is_boundary[offsets - 1] = False
    boundaries = np.flatnonzero(is_boundary)
    insert_idx = np.searchsorted(boundaries, offsets)
    segments = arrays.as_strings(
        data, np.insert(boundaries, insert_idx, offsets)
    ).dictionary_encode()

    # Words are concatenated and encoded in one call, except each text's first segment, which has no delimiting space.
    segment_ids = segments.indices.to_numpy()
    first_idx = insert_idx[:-1] + np.arange(len(texts))
    counts = np.zeros(len(segments.dictionary), np.int32)
    is_word = np.ones(len(segments.dictionary), bool)
    is_word[segment_ids[first_idx]] = False
    counts[~is_word] = [
        len(_encode(segment, encoding))
        for segment in segments.dictionary.filter(~is_word).to_pylist()
    ]
    words, word_offsets = arrays.flatten_strings(segments.dictionary.filter(is_word))
    counts[is_word] = np.diff(
        np.searchsorted(
            arrays.sizes_to_offsets(token_sizes[_encode(words.tobytes(), encoding)]),
            word_offsets,
        )
    )
    return np.add.reduceat(counts[segment_ids], first_idx, dtype=np.int64)


def _encode(text: bytes, encoding: tiktoken.Encoding) -> np.ndarray:
    return np.concatenate(
        [
            encoding.encode_to_numpy(chunk)
            for chunk in _LONG_WHITESPACE_PATTERN.split(text.decode())
        ]
    )
