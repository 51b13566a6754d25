"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Each language's examples are
clustered to cover multiple scripts or styles, and a text is assigned the language of the centroid with the highest
cosine similarity. A text is rejected if that similarity is far below what is typical for the language. Short texts
have low similarity to every centroid, so the comparison uses training texts of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import null_to_empty
from basketwatch.llm.batches import limit_arrow_batch_size, with_arrow_columns
from basketwatch.llm.ragged import sizes_to_bounds, byte_view, iter_slices
from basketwatch.llm.scratch import Materializer, broadcast_if_small, temporary_tables
from basketwatch.operators.skew import top_n_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"

NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# At four centroids per language, this limit gives a 128 MB model.
MAX_LANGUAGES = 500

# Clusters below this fraction of a language's examples are noise and would keep junk text from being rejected.
MIN_CLUSTER_SHARE = 0.05
CLUSTERING_PASSES = 8

# Texts are compared within power-of-two length bands.
LENGTH_BANDS = 33
MIN_RELATIVE_SIMILARITY = 0.5

# Per-band tolerance for random drops in cosine similarity, inversely proportional to the square root of text length.
BASELINE_COSINE_BY_BAND = 0.5 / np.sqrt(2.0 ** (np.arange(LENGTH_BANDS) - 1))

# Each text gets a MinHash signature of its character shingles. A signature value shared by more than
# NEAR_DUPLICATE_SHARE of the texts in a language and length band indicates near-duplicates.
SIGNATURE_SLOTS, PASSAGE_LETTERS = 16, 16
NEAR_DUPLICATE_SHARE = 0.01

# Each slice is vectorized as one dense matrix, which should fit in the CPU cache.
SLICE_BYTES, SLICE_ROWS = 128 << 10, 32

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_SLOTS = np.arange(SIGNATURE_SLOTS)
_PERMUTATIONS = np.array(
    [[pow(0x9E3779B1, slot + 1, 1 << 32)] for slot in range(SIGNATURE_SLOTS)], np.uint32
)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray  # shape: (features,)
    centroids: np.ndarray  # shape: (centroids, features)
    languages: list[str]  # language label of each centroid
    usual_cosines: (
        np.ndarray
    )  # mean similarity of the language's training texts; shape: (centroids, length bands)


def fit(
    examples: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 500,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies and mean cosine similarities are computed from all such rows. Only clustering uses a sample,
    of at most ``sample_per_language`` distinct texts selected by hash. If no rows qualify, the model has no
    languages. The model is sent to every task and takes 64 KB per centroid, so more than ``max_languages`` labels
    raises a ``ValueError``. That usually indicates the wrong column; otherwise, increase the limit.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    examples = examples.select("lang", F.make_valid_utf8("text").alias("text"))
    sample = _sample_per_language(examples, sample_per_language, max_languages)
    idf = _inverse_document_frequencies(examples)

    def fit_centroids(texts: pa.Table) -> pa.Table:
        sorted_texts = texts.sort_by("rank")["text"].combine_chunks()
        vectors = [
            _l2_normalize(_tf_idf(chunk, idf)[0])
            for chunk in iter_slices(sorted_texts, SLICE_BYTES, SLICE_ROWS)
        ]
        centroids = spherical_k_means(np.concatenate(vectors), centroids_per_language)
        return pa.table({"lang": texts["lang"][:1], "centroids": [centroids.tobytes()]})

    centroid_rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroids for row in centroid_rows), np.float32
    ).reshape(-1, FEATURES)
    languages = [
        row.lang
        for row in centroid_rows
        for _ in range(len(row.centroids) // idf.nbytes)
    ]
    model = LanguageModel(
        idf, centroids, languages, np.zeros((len(languages), LENGTH_BANDS))
    )
    return replace(model, usual_cosines=_mean_cosines_by_band(examples, model))


def with_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (cosine similarity from 0 to 1) and the ``rejected`` flag.

    Only ``text`` is read, and it is not truncated. A text is rejected if its score is below
    ``min_relative_similarity`` times the mean for its language and length band by more than the noise tolerance, so
    texts of one or two words are never rejected. Rejected texts still get their nearest language, with ties broken
    by name. A null text or one without letters is labeled ``und``, scores 0 and is rejected. A model with no
    languages labels all other texts ``und`` too, but does not reject them. All rows are preserved, including
    duplicates, and no shuffle is needed.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    thresholds = np.vstack(
        [
            min_relative_similarity * model.usual_cosines - BASELINE_COSINE_BY_BAND,
            np.zeros(LENGTH_BANDS),
        ]
    )

    def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
        nearest, cosines, bands = _find_nearest_centroids(texts, model)
        is_blank = np.diff(byte_view(texts)[1]) == 0
        return (
            labels[np.where(is_blank, -1, nearest)],
            cosines,
            is_blank | (cosines < thresholds[nearest, bands]),
        )

    text = F.make_valid_utf8(
        null_to_empty(F.when(F.col("text").rlike(LETTER), F.col("text")))
    )
    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(documents, text, predict, schema, SLICE_BYTES, SLICE_ROWS)


def drop_rejected(
    documents: DataFrame,
    model: LanguageModel,
    min_relative_similarity: float = MIN_RELATIVE_SIMILARITY,
) -> DataFrame:
    """Drop the rows that :func:`with_languages` rejects, leaving the input columns unchanged."""
    predictions = with_languages(
        documents.select("text", F.struct("*").alias("row")),
        model,
        min_relative_similarity,
    )
    return predictions.filter(~F.col("rejected")).select("row.*")


def _sample_per_language(
    examples: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the ``sample_size`` lowest-hash texts per language with their ``rank``, prefiltering to limit shuffle."""
    hashed = examples.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    cutoff = F.greatest(
        2 * sample_size / F.approx_count_distinct("draw"), F.min("draw")
    )
    cutoff_rows = hashed.groupBy("lang").agg(cutoff).limit(max_languages + 1).collect()
    if len(cutoff_rows) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values. If it is the right column, raise max_languages."
        )
    cutoff_by_lang = F.create_map(
        *(F.lit(value) for row in cutoff_rows for value in row)
    ).cast("map<string, double>")
    candidates = hashed.filter(
        F.col("draw") <= F.try_element_at(cutoff_by_lang, "lang")
    ).distinct()
    return top_n_per_group(candidates, ["lang"], ["draw"], sample_size)


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for texts in iter_slices(batch["text"], SLICE_BYTES, SLICE_ROWS):
                doc_freqs[:-1] += (ngram_counts(texts)[0] > 0).sum(
                    axis=0, dtype=np.uint8
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partition_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partition_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _mean_cosines_by_band(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean cosine similarity of correctly classified examples per language and length band.

    Empty bands are forward-filled from the next shorter band. A large near-duplicate group pulls a centroid toward
    itself and scores close to 1, so it is downweighted to about one text to avoid inflating the mean.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def score_batch(texts: pa.Array) -> tuple:
        nearest, cosines, bands = _find_nearest_centroids(texts, model)
        data, sizes = _normalize_texts(texts)
        signatures = [
            _minhash_signature(text_bytes.tobytes())
            for text_bytes in np.split(data, sizes_to_bounds(sizes)[1:-1])
        ]
        return labels[nearest], cosines, bands, signatures

    schema = "nearest string, cosine double, band int, signature array<bigint>"
    scored = with_arrow_columns(
        examples, F.col("text"), score_batch, schema, SLICE_BYTES, SLICE_ROWS
    )
    with temporary_tables(examples.sparkSession) as materializer:
        scored = materializer(scored.filter("nearest = lang").drop("text", "nearest"))
        weighted_mean = F.sum(F.col("cosine") / F.col("copies")) / F.sum(
            1 / F.col("copies")
        )
        mean_rows = (
            _with_duplicate_counts(scored, materializer)
            .groupBy("lang", "band")
            .agg(F.round(weighted_mean, 6))
            .collect()
        )
    mean_cosines = np.zeros_like(model.usual_cosines)
    for lang, band, mean in sorted(mean_rows):
        mean_cosines[labels[:-1] == lang, band:] = mean
    return mean_cosines


def _with_duplicate_counts(
    signatures: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``copies``: the size of the largest near-duplicate group sharing a ``signature`` value, or 1 if none."""
    group_keys = ["lang", "band"]
    thresholds = signatures.groupBy(group_keys).agg(
        (NEAR_DUPLICATE_SHARE * F.count("*")).alias("limit")
    )
    hash_counts = (
        signatures.select(*group_keys, F.explode("signature").alias("passage"))
        .groupBy(*group_keys, "passage")
        .count()
    )
    frequent_hashes = (
        hash_counts.filter("count > 1")
        .join(F.broadcast(thresholds), group_keys)
        .filter(F.col("count") > F.col("limit"))
    )
    size_lookup = frequent_hashes.groupBy(group_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("passage", "count"))).alias("sizes")
    )
    size_lookup = broadcast_if_small(materializer(size_lookup), 16 * F.size("sizes"))
    group_sizes = F.transform(
        "signature", lambda min_hash: F.try_element_at("sizes", min_hash)
    )
    return signatures.join(size_lookup, group_keys, "left").withColumn(
        "copies", F.coalesce(F.array_max(group_sizes), F.lit(1))
    )


def _minhash_signature(text_bytes: bytes) -> np.ndarray:
    """Compute the MinHash of a text's shingles. Short texts use shorter shingles so an edit leaves most unchanged."""
    # Strip UTF-8 lead bytes so that Greek and Cyrillic letters take one byte each, like Latin letters.
    letters = text_bytes.translate(None, _LEAD_BYTES).ljust(4)
    shingle_width = min(max(4 * (len(letters).bit_length() - 4), 4), PASSAGE_LETTERS)
    shingle_hashes = np.zeros(len(letters) - shingle_width + 1, np.uint32)
    for offset in range(0, shingle_width, 4):
        shingle_hashes += np.ndarray(
            len(shingle_hashes), "<u4", letters, offset, strides=1
        )
        shingle_hashes *= np.uint32(0x85EBCA6B)
        shingle_hashes ^= shingle_hashes >> np.uint32(15)
    chunks = (
        shingle_hashes[start : start + SLICE_BYTES]
        for start in range(0, len(shingle_hashes), SLICE_BYTES)
    )
    min_hashes = reduce(
        np.minimum, ((_PERMUTATIONS * chunk).min(axis=1) for chunk in chunks)
    )
    return min_hashes.astype(np.int64) * SIGNATURE_SLOTS + _SLOTS


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Reduce texts to lowercase words surrounded by single spaces. Return the concatenated bytes and their lengths."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, bounds = byte_view(
        pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    )
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep_mask[bounds[:-1]] = True
    return data[keep_mask], np.diff(
        bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    )


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram counts and its byte length after normalization."""
    data, sizes = _normalize_texts(texts)
    # View the four-byte sliding window at each position as a uint32.
    windows = np.ndarray(sizes.sum(), "<u4", data.tobytes() + bytes(3), strides=1)
    # Count long texts in chunks, because each position needs about 40 bytes of temporary memory.
    starts = range(0, len(windows), 2 * SLICE_BYTES)
    bounds = sizes_to_bounds(sizes)
    chunk_counts = (
        _count_features(windows[start : start + 2 * SLICE_BYTES].copy(), bounds - start)
        for start in starts
    )
    return reduce(np.add, chunk_counts), sizes


def _count_features(windows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the n-grams that start within a chunk of ``windows``. The texts' ``bounds`` may lie outside the chunk."""
    num_bins = (len(bounds) - 1) * FEATURES
    row_offsets = np.repeat(
        np.arange(0, num_bins, FEATURES, dtype=np.uint32),
        np.diff(bounds.clip(0, len(windows))),
    )
    features = np.empty((len(NGRAM_BYTES), len(windows)), np.int64)
    for bin_indices, ngram_size in zip(features, NGRAM_BYTES):
        ngrams = windows & np.uint32((1 << 8 * ngram_size) - 1)
        bin_indices[:] = (
            ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
        ) + row_offsets
        cross_boundary = (bounds[1:, None] - np.arange(1, ngram_size)).ravel()
        bin_indices[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(windows))]
        ] = num_bins
    return np.bincount(features.ravel(), minlength=num_bins + 1)[:-1].reshape(
        -1, FEATURES
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return TF-IDF vectors and text lengths. Square-root term frequency keeps a repeated word from dominating."""
    counts, sizes = ngram_counts(texts)
    vectors = np.sqrt(counts.astype(np.float32))
    vectors *= idf
    return vectors, sizes


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[
        :, None
    ]
    return vectors


def _find_nearest_centroids(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, ...]:
    """Return each text's nearest centroid index, cosine similarity to that centroid, and length band."""
    vectors, sizes = _tf_idf(texts, model.idf)
    cosines = (
        _l2_normalize(vectors) @ model.centroids.T
        if model.languages
        else np.zeros((len(texts), 1))
    )
    return (
        cosines.argmax(axis=1),
        cosines.max(axis=1).astype(float).round(4).clip(0, 1),
        np.frexp(sizes)[1],
    )


def spherical_k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster unit ``vectors`` into at most ``num_clusters`` unit centroids, using round-robin initialization."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(CLUSTERING_PASSES):
        membership = assignments == np.arange(num_clusters)[:, None]
        sizes = membership.sum(axis=1)
        is_large = sizes >= min(MIN_CLUSTER_SHARE * len(vectors), sizes.max())
        centroids = _l2_normalize(membership[is_large].astype(np.float32) @ vectors)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids
