"""Token counting with a fast path for single-token words.

Most pre-tokens in ordinary text encode to a single token. Vocabulary membership does not guarantee this, since the
BPE merges may never produce that entry, so each entry is verified once up front. Verified pre-tokens are counted with
a set lookup, and only the rest go through BPE merging.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer, models

from basketwatch.llm.batches import BATCH_BYTES, to_utf8_bytes, with_arrow_columns
from basketwatch.llm.chunks import BatchCache, split_chunks
from basketwatch.llm.ragged import sizes_to_bounds

# Covers the cases where common tokenizers could extend a pre-token into the whitespace that follows it.
_PROBE_TEXT = "One two,  three.\n\n4 5\t(six's) \r\n seven "


def with_token_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens in ``text`` according to a BPE tokenizer JSON file.

    The file is only needed on the driver. No special tokens are added, and one that appears literally in a text
    counts as 1. Texts are never truncated or padded, however long, and null counts as 0. All rows are preserved,
    including duplicates, and empty input returns an empty DataFrame. No shuffle is required.
    """
    count_cache = BatchCache(_load_token_counter(tokenizer_file).count_chunks)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        chunks = split_chunks(texts)
        counts = np.array(count_cache(chunks.distinct), np.int64)[chunks.indices]
        return [np.diff(sizes_to_bounds(counts)[chunks.bounds])]

    return with_arrow_columns(
        documents, to_utf8_bytes("text"), count_tokens, "n_tokens long", 2 * BATCH_BYTES
    )


def find_single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that match a vocabulary entry and encode to exactly one token."""
    model = tokenizer.model
    suffix = model.end_of_word_suffix or ""
    candidates = (
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(False)
        if entry.endswith(suffix)
    )
    return frozenset(word for word in candidates if len(model.tokenize(word)) == 1)


class TokenCounter:
    """Counts tokens per chunk. Rejects tokenizers for which the total would differ from tokenizing the full text."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        if (
            not isinstance(tokenizer.model, models.BPE)
            or tokenizer.model.dropout
            or not self._splits_at_white_space()
        ):
            raise ValueError(
                "Only BPE tokenizers without dropout whose pre-tokens end at white space are supported."
            )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(self._depends_on_neighbours(token) for token in added_tokens):
            raise ValueError(
                "Only added tokens that are matched literally and hold no white space are supported."
            )
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._whole = find_single_token_words(tokenizer)

    def count_chunks(self, chunks: list[bytes]) -> list[int]:
        single_token_words = self._whole
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._pre_tokenizer()
        counts = []
        for chunk in chunks:
            plain_parts = self._added.split(chunk.decode(errors="replace"))
            count = len(plain_parts) - 1
            for part in plain_parts:
                for word, _ in pre_tokenize(part):
                    count += 1 if word in single_token_words else len(tokenize(word))
            counts.append(count)
        return counts

    def _pre_tokenizer(self) -> Callable[[str], list[tuple]]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalizer = self._tokenizer.normalizer
        return (
            pre_tokenize
            if normalizer is None
            else lambda text: pre_tokenize(normalizer.normalize_str(text))
        )

    def _splits_at_white_space(self) -> bool:
        if self._tokenizer.pre_tokenizer is None:
            return False
        pre_tokenize = self._pre_tokenizer()
        chunked_words = [
            word
            for chunk in re.findall(r"\s*\S*", _PROBE_TEXT)
            for word, _ in pre_tokenize(chunk)
        ]
        return chunked_words == [word for word, _ in pre_tokenize(_PROBE_TEXT)]

    def _depends_on_neighbours(self, token: AddedToken) -> bool:
        is_normalized = token.normalized and self._tokenizer.normalizer is not None
        has_whitespace = token.content.split() != [token.content]
        return (
            is_normalized
            or has_whitespace
            or token.lstrip
            or token.rstrip
            or token.single_word
        )


@lru_cache(maxsize=2)
def _load_token_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(Tokenizer.from_file(tokenizer_file))
