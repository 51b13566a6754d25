import random
import struct
from collections import Counter
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from basketwatch.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    with_fingerprints,
)
from tests.llm import corpora
from tests.llm.corpora import replace_words, generate_text


def compute_similarities(spark, pairs, **options):
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at long, one string, other string",
    )
    df = with_fingerprints(
        with_fingerprints(df, "one", "first", **options), "other", "second", **options
    )
    return [
        row[0]
        for row in df.orderBy("at")
        .select(signature_similarity("first", "second"))
        .collect()
    ]


def spark_hash(*values):
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def compute_expected_kmer_tuples(text, kmer_size=2, num_slots=64):
    """Yield each slot's two lowest-ranked occurrence-indexed k-mers in text order, using a full pass per permutation."""
    word_hashes = [
        struct.pack("<Q", spark_hash(word)) for word in (text or "").encode().split()
    ]
    kmers = [
        spark_hash(*word_hashes[i : i + kmer_size])
        for i in range(max(len(word_hashes) - kmer_size + 1, 1))
    ]
    occurrence_counts = Counter()
    occurrence_hashes = []
    for kmer in kmers:
        occurrence_hashes.append(
            spark_hash(
                struct.pack("<Q", kmer >> 30 << 30),
                struct.pack("<i", occurrence_counts[kmer]),
            )
        )
        occurrence_counts[kmer] += 1
    for slot in range(num_slots):
        slot_offset = (slot << 64) // num_slots - (1 << 63)
        ranked_positions = (
            sorted(
                range(len(kmers)),
                key=lambda i: (occurrence_hashes[i] - slot_offset) % 2**64,
            )
            * 2
        )
        yield [(kmers[i] + 2**63) % 2**64 - 2**63 for i in sorted(ranked_positions[:2])]


def test_signatures_match_brute_force(spark):
    texts = [
        None,
        "",
        "one",
        "a b c d e f",
        "la " * 90,
        generate_text(1, 20) + " " + generate_text(1, 20),
        generate_text(2, 700, "cc"),
    ]
    cases = [(text, list(compute_expected_kmer_tuples(text))) for text in texts]
    df = spark.createDataFrame(cases, "text string, chosen array<array<long>>")
    comparison_df = with_fingerprints(df).select(
        "fingerprint", F.transform("chosen", lambda kmers: F.hash(kmers))
    )
    assert all(signature == expected for signature, expected in comparison_df.collect())


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(4)
    texts = [generate_text(i, 400) for i in range(20)]
    pairs = [
        (text, replace_words(text, rng.sample(range(400), num_edits)))
        for num_edits in (0, 2, 10, 40, 400)
        for text in texts
    ]
    similarities = compute_similarities(spark, pairs)
    means = [mean(similarities[i : i + 20]) for i in range(0, 100, 20)]
    assert (
        means[0] == 1
        and means[-1] == 0
        and all(previous > current for previous, current in zip(means, means[1:]))
    )


def test_short_text_with_half_its_words_replaced_scores_higher_than_unrelated_text(
    spark,
):
    texts = {size: generate_text(size, size) for size in range(8, 30)}
    pairs = [
        (text, replace_words(text, range(size // 2, size)))
        for size, text in texts.items()
    ]
    similarities = compute_similarities(
        spark,
        pairs + [(text, generate_text(-size, size)) for size, text in texts.items()],
    )
    assert (
        mean(
            edited_score > unrelated_score
            for edited_score, unrelated_score in zip(
                similarities, similarities[len(pairs) :]
            )
        )
        > 0.7
    )


def test_order_and_repetition_affect_similarity_of_identical_word_sets(spark):
    words = [f"w{number}" for number in range(3000)]
    halves_swapped = words[1500:] + words[:1500]
    reversed_words = words[::-1]
    pairs = [
        (" ".join(words), " ".join(variant))
        for variant in (halves_swapped, reversed_words, words * 2)
    ]
    assert compute_similarities(spark, pairs, kmer_words=1, slots=256) == pytest.approx(
        [0.5, 0, 0.25], abs=0.1
    )


def test_scripts_without_spaces_are_compared_by_character(spark):
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(500))
    assert 0.8 < compute_similarities(spark, [(text, text[:250] + text[260:])])[0] < 1


def test_long_repetitive_text_is_not_truncated(spark):
    prefix = "la " * 100_000
    signatures_df = with_fingerprints(
        corpora.make_documents_df(spark, [prefix, prefix + generate_text(1, 100_000)])
    ).select(signature_to_hex("fingerprint"))
    first, second = (row[0] for row in signatures_df.collect())
    assert first != second and len(bytes.fromhex(first)) == 256


@pytest.mark.parametrize("size", ["kmer_words", "tuple_size", "slots"])
def test_rejects_invalid_sizes(spark, size):
    with pytest.raises(ValueError, match=size):
        with_fingerprints(corpora.make_documents_df(spark, ["a b"]), **{size: 0})
