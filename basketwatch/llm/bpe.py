"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens already in the vocabulary are resolved with a minimal perfect hash. The rest are merged from their
bytes using a linked list and a heap, which takes O(n log n) time even for very long pre-tokens.

Token ids are stored in the format training data loaders read: packed little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.batches import BATCH_BYTES, to_utf8_bytes, with_arrow_columns
from basketwatch.llm.chunks import BatchCache, split_chunks
from basketwatch.llm.merging import BpeMerger
from basketwatch.llm.perfect_hash import PerfectHash
from basketwatch.llm.ragged import byte_view, from_byte_view

# Pre-tokenization regex used by the vocabularies in the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODED = "token_ids binary, n_tokens long"
_DECODED = "decoded binary"


def with_token_ids(df: DataFrame, ranks_file: str) -> DataFrame:
    """Encode ``text`` and add or replace ``token_ids`` and ``n_tokens``. Only the driver needs ``ranks_file``.

    There are no special tokens. Null or empty text yields no ids, and long text is never truncated. All rows are
    preserved, including duplicates, and empty input gives empty output. Does not shuffle.
    """
    return with_arrow_columns(
        df,
        to_utf8_bytes("text"),
        _make_encode_fn(ranks_file),
        _ENCODED,
        2 * BATCH_BYTES,
    )


def with_decoded(df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` and add or replace ``decoded``. The bytes may end in the middle of a character.

    Null ids decode to empty bytes. An out-of-vocabulary or truncated id fails the job.
    """
    return with_arrow_columns(
        df, F.coalesce("token_ids", F.lit(b"")), _make_decode_fn(ranks_file), _DECODED
    )


def with_round_trip(df: DataFrame, ranks_file: str) -> DataFrame:
    """Apply :func:`with_token_ids` then :func:`with_decoded`, using one Python worker per task instead of two."""
    encode = _make_encode_fn(ranks_file)
    decode = _make_decode_fn(ranks_file)

    def round_trip(texts: pa.Array) -> list:
        ids, counts = encode(texts)
        return [ids, counts, *decode(ids)]

    return with_arrow_columns(
        df,
        to_utf8_bytes("text"),
        round_trip,
        f"{_ENCODED}, {_DECODED}",
        2 * BATCH_BYTES,
    )


def _make_encode_fn(ranks_file: str) -> Callable[[pa.Array], list]:
    cached_encode = BatchCache(_load_encoder(ranks_file).encode_chunks)

    def encode(texts: pa.Array) -> list:
        chunks = split_chunks(texts)
        ids = _join_groups(
            pa.array(cached_encode(chunks.distinct), pa.large_binary()),
            chunks.indices,
            chunks.bounds,
        )
        return [ids, np.diff(byte_view(ids)[1]) // TOKEN_ID_DTYPE.itemsize]

    return encode


def _make_decode_fn(ranks_file: str) -> Callable[[pa.Array], list]:
    tokens_by_rank = {rank: token for token, rank in read_ranks(ranks_file).items()}
    vocab = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )

    def decode(packed_ids: pa.Array) -> list:
        data, offsets = byte_view(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("Token ids take four bytes each.")
        return [
            _join_groups(
                vocab, data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            )
        ]

    return decode


def _join_groups(
    values: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Gather ``values`` at ``indices`` and concatenate them within each group delimited by ``offsets``."""
    gathered = values.take(indices)
    if gathered.null_count:
        raise ValueError("A token id is not in the vocabulary.")
    data, value_offsets = byte_view(gathered)
    return from_byte_view(data, value_offsets[offsets])


@lru_cache(maxsize=2)
def read_ranks(ranks_file: str) -> Mapping[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def _load_encoder(ranks_file: str) -> Encoder:
    return Encoder(read_ranks(ranks_file))


class Encoder:
    """BPE encoder that looks up whole pre-tokens in a perfect hash and falls back to merging bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = list(ranks)
        self._merger = BpeMerger(ranks)
        self._hash = PerfectHash(tokens)
        slot_order = np.argsort(self._hash.slots(tokens))
        self._slot_tokens = pa.array(tokens, pa.large_binary()).take(slot_order)
        self._slot_ids = np.array(list(ranks.values()), TOKEN_ID_DTYPE)[slot_order]

    def encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each chunk of text."""
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        pre_tokens_by_chunk = [
            tuple(pre_tokenize(chunk.decode(errors="replace"))) for chunk in chunks
        ]
        list_array = pa.array(pre_tokens_by_chunk, pa.large_list(pa.large_binary()))
        pre_tokens = list_array.flatten().dictionary_encode()
        ids = _join_groups(
            self._encode_pre_tokens(pre_tokens.dictionary),
            pre_tokens.indices,
            list_array.offsets.to_numpy(),
        )
        return ids.to_numpy(zero_copy_only=False).tolist()

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        slots = self._hash.slots(pre_tokens.to_numpy(zero_copy_only=False))
        is_miss = pc.not_equal(self._slot_tokens.take(slots), pre_tokens)
        lookup_ids = _pack_token_ids(
            self._slot_ids[slots], np.arange(len(pre_tokens) + 1)
        )
        return pc.replace_with_mask(
            lookup_ids,
            is_miss,
            _pack_token_ids(*self._merger.merge(pre_tokens.filter(is_miss))),
        )


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return from_byte_view(
        ids.astype(TOKEN_ID_DTYPE).tobytes(), offsets * TOKEN_ID_DTYPE.itemsize
    )
