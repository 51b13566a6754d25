"""Order MinHash signatures, which estimate how far two texts share the same k-mers in the same order.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance", 2019. The k-mers are word n-grams, and
repeats are numbered so that each occurrence is a distinct element. Each signature slot takes the smallest few
elements under its own permutation, restores their text order and hashes the resulting tuple.

The permutations are rotations of a single hash ring. Each is as random as an independent permutation, and one sort
serves all slots, whereas independent permutations would each need a pass over the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import null_to_empty
from basketwatch.llm.arrays import count_below, let

# Thai, Lao and the CJK blocks are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# With longer k-mers, a short text would have too few to share any tuple with an edited copy.
KMER_WORDS = 2

# Each element is packed into a long: hash in the high bits, word position in the low bits (up to 2**30 words per text).
_POSITION_MASK = (1 << 30) - 1


def with_fingerprints(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    kmer_words: int = KMER_WORDS,
    tuple_size: int = 2,
    slots: int = 64,
) -> DataFrame:
    """Add or replace the column ``name`` with the signature of ``text``, an array of ``slots`` integers.

    A text with fewer than ``kmer_words`` words forms a single k-mer, and null is treated as empty text. Identical
    texts have identical signatures, and long texts are not truncated. All rows are preserved, including duplicates,
    and empty input produces empty output. No shuffle is required.
    """
    if min(kmer_words, tuple_size, slots) < 1:
        raise ValueError("kmer_words, tuple_size and slots must be at least 1.")
    word_hashes = F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    kmers = let(word_hashes, lambda word_hashes: _kmer_hashes(word_hashes, kmer_words))
    return documents.withColumn(
        name,
        let(kmers, lambda kmers: _order_minhash_signature(kmers, tuple_size, slots)),
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two signatures match."""
    matching_slots = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_equal: is_equal
    )
    return F.size(matching_slots) / F.size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string, with eight digits per slot."""
    hex_slots = F.transform(
        signature,
        lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return F.lower(F.array_join(hex_slots, ""))


def _kmer_hashes(word_hashes: Column, k: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(word_hashes) - k, F.lit(0)))
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(word_hashes, start + offset) for offset in range(k))
        ),
    )


def _pack_hash_and_position(value: Column, place: Column) -> Column:
    return value.bitwiseAND(~_POSITION_MASK).bitwiseOR(place)


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Hash each k-mer with its count of earlier occurrences, and return the packed elements sorted by that hash."""

    def hash_occurrences(sorted_kmers: Column) -> Column:
        def hash_occurrence(element: Column, index: Column) -> Column:
            kmer = element.bitwiseAND(~_POSITION_MASK)
            position = element.bitwiseAND(_POSITION_MASK)
            prior_count = F.when(
                F.get(sorted_kmers, index - 1) >= kmer,
                index - count_below(sorted_kmers, kmer),
            ).otherwise(0)
            return _pack_hash_and_position(F.xxhash64(kmer, prior_count), position)

        return F.sort_array(F.transform(sorted_kmers, hash_occurrence))

    return let(
        F.sort_array(F.transform(kmers, _pack_hash_and_position)), hash_occurrences
    )


def _order_minhash_signature(kmers: Column, tuple_size: int, slots: int) -> Column:
    slot_origins = F.array(
        *(
            F.lit((slot << 64) // slots - (1 << 63)).cast("long")
            for slot in range(slots)
        )
    )

    def hash_slots(ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            selected = (
                F.get(ring, (start + offset) % F.size(ring))
                for offset in range(tuple_size)
            )
            sorted_positions = F.sort_array(
                F.array(
                    *(
                        element.bitwiseAND(_POSITION_MASK).cast("int")
                        for element in selected
                    )
                )
            )
            return F.hash(
                F.transform(sorted_positions, lambda place: F.get(kmers, place))
            )

        return F.transform(
            F.transform(slot_origins, lambda origin: count_below(ring, origin)),
            hash_tuple,
        )

    return let(_hash_kmer_occurrences(kmers), hash_slots)
