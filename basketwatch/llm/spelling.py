"""Group spelling variants in a corpus by mapping each rare word to a much more frequent one at edit distance 1.

Two such words share the prefix before the edit and the suffix after it. Each word is therefore replicated to a few
buckets, one per segment that could contain the edit, keyed by the characters outside that segment. Oversized buckets
are split by bisecting the segment until all are small. Each pair of neighbours belongs to exactly one bucket, the one
covering their first mismatch, where a bit-sliced position index finds it. Tasks emit only counts and best neighbours,
never the pairs themselves.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import null_to_zero
from basketwatch.llm.position_index import find_near_words
from basketwatch.llm.ragged import sizes_to_bounds
from basketwatch.llm.scratch import Materializer, materialize, temporary_tables
from basketwatch.operators.skew import join_lookup

# Regex character class for word characters: ASCII letters and the upper part of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Maximum number of words in a bucket whose segment can still be bisected.
MAX_BUCKET_WORDS = 8192

# Approximate number of characters a task holds at once. Buckets are never split across groups.
LETTERS_PER_GROUP = 1 << 20

_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(
    documents: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and long texts are not truncated.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    # translate() is slow, so skip it for words that are already lowercase.
    word = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(lowercased)
    return documents.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", word
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    max_bucket_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return one row per ``word`` that has at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` is the number of other qualifying words that differ by one inserted,
    deleted or substituted code point. The most frequent neighbour (lowest in code-point order on ties) is the word's
    ``form`` if its frequency ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is
    the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are excluded, and long words are compared in full. Other columns are ignored, and empty input
    returns an empty DataFrame. ``max_bucket_words`` limits the work per task and does not affect the result.
    """
    if min_length < 1 or min_ratio <= 1:
        raise ValueError(
            "A word needs a letter, and a form must be commoner than its variant."
        )
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Referencing the count stops Spark from pushing the length filter below the expressions that extract the words.
    is_eligible = F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    with temporary_tables(occurrences.sparkSession) as store:
        vocabulary = store(word_counts.filter(is_eligible))
        has_form = F.col("best_n") >= min_ratio * F.col("n")
        words = vocabulary.join(
            _find_neighbours(vocabulary, min_length, max_bucket_words, store),
            "word",
            "left",
        ).select(
            "word",
            F.when(has_form, F.col("best")).alias("form"),
            "n",
            null_to_zero("n_near").alias("n_near"),
            F.when(has_form, F.col("best_n")).alias("form_n"),
        )
        words_with_roots = _with_roots(store(words), store)
        return materialize(
            words_with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _find_neighbours(
    vocabulary: DataFrame, min_length: int, max_bucket_words: int, store: Materializer
) -> DataFrame:
    """For each word with neighbours, return their count ``n_near``, the ``best`` one and its frequency ``best_n``."""
    # Each word starts out in four buckets.
    total_letters = 4 * (vocabulary.select(F.sum(F.length("word"))).first()[0] or 0)
    num_groups = max(
        math.ceil(total_letters / LETTERS_PER_GROUP),
        vocabulary.sparkSession.sparkContext.defaultParallelism,
    )
    members = _assign_buckets(vocabulary, min_length, max_bucket_words, store).select(
        F.pmod(F.xxhash64("bucket"), F.lit(num_groups)).alias("group"),
        "bucket",
        "word",
        "n",
        F.substr(
            "word",
            F.col("start") + 1,
            F.length("word") - F.col("start") - _suffix_length(),
        ).alias("stretch"),
        (F.col("size") + 1 - F.col("start") - _suffix_length()).alias("width"),
        (F.col("end") - F.col("start")).alias("edit_places"),
    )
    bucket_results = members.groupBy("group").applyInArrow(
        lambda group: _search_buckets(group), _NEIGHBOURS_SCHEMA
    )
    best_neighbour = F.min(F.struct(-F.col("best_n"), "best"))["best"]
    return bucket_results.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        best_neighbour.alias("best"),
        F.max("best_n").alias("best_n"),
    )


def _assign_buckets(
    vocabulary: DataFrame, min_length: int, max_bucket_words: int, store: Materializer
) -> DataFrame:
    """Replicate each word to every ``bucket`` that could contain one of its neighbours.

    A bucket covers pairs whose shorter word has length ``size`` and whose first mismatch is in ``[start, end)``.
    A single-position bucket is bounded by the alphabet size, since its words differ in at most two characters.
    """
    length = F.length("word")
    words_by_size = vocabulary.withColumn(
        "size", F.explode(F.array(length, length - 1))
    ).filter(F.col("size") >= min_length)
    members = _bisect_buckets(
        words_by_size.withColumns({"start": F.lit(0), "end": F.col("size") + 1})
    )
    finalized = []
    while True:
        bucket_sizes = (
            members.filter(F.col("end") - F.col("start") > 1).groupBy("bucket").count()
        )
        oversized_buckets = store(
            bucket_sizes.filter(F.col("count") > max_bucket_words)
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(members.join(oversized_buckets, "bucket", "anti"))
        members = store(
            _bisect_buckets(members.join(oversized_buckets, "bucket", "semi"))
        )


def _bisect_buckets(members: DataFrame) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    midpoint = F.shiftright(start + end, 1)
    halves = F.array(
        F.struct(start, midpoint.alias("end")), F.struct(midpoint.alias("start"), end)
    )
    prefix_and_suffix = F.concat(
        F.left("word", start), F.right("word", _suffix_length())
    )
    bisected = members.select("word", "n", "size", F.inline(halves))
    return bisected.withColumn(
        "bucket", F.concat_ws(" ", "size", start, end, prefix_and_suffix)
    )


def _suffix_length() -> Column:
    return F.greatest(F.col("size") - F.col("end"), F.lit(0))


def _search_buckets(members: pa.Table) -> pa.Table:
    """Search complete buckets for neighbours, batching those with the same ``width`` and ``edit_places``."""
    shapes = members.group_by(["width", "edit_places"]).aggregate([]).to_pylist()
    return pa.concat_tables(_search_same_shape(members, **shape) for shape in shapes)


def _search_same_shape(members: pa.Table, width: int, edit_places: int) -> pa.Table:
    members = members.filter(
        (pc.field("width") == width) & (pc.field("edit_places") == edit_places)
    )
    bucket_ids = members["bucket"].combine_chunks().dictionary_encode().indices
    sizes = np.bincount(bucket_ids.to_numpy())
    members = (
        members.drop_columns("bucket")
        .append_column("bucket", bucket_ids)
        .filter(sizes[bucket_ids.to_numpy()] > 1)
    )
    # Sort so that the first neighbour found in a bucket is also the best.
    members = members.sort_by(
        [("bucket", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    counts, first_indices = find_near_words(
        _encode_letters(members["stretch"], width),
        sizes_to_bounds(sizes[sizes > 1]),
        edit_places,
    )
    has_neighbours = counts > 0
    best_neighbours = members.select(["word", "n"]).take(first_indices[has_neighbours])
    columns = [
        members["word"].filter(has_neighbours),
        counts[has_neighbours],
        *best_neighbours.columns,
    ]
    return pa.table(columns, names=["word", "n_near", "best", "best_n"])


def _encode_letters(segments: pa.ChunkedArray, width: int) -> np.ndarray:
    """Encode each segment as a zero-padded row, mapping the observed code points to consecutive IDs from 1."""
    code_points = np.frombuffer(
        "".join(segments.to_numpy()).encode("utf-32-le"), np.uint32
    )
    letter_ids = np.cumsum(np.bincount(code_points) > 0)
    encoded = np.zeros((len(segments), width), np.int32)
    encoded[np.arange(width) < pc.utf8_length(segments).to_numpy()[:, None]] = (
        letter_ids[code_points]
    )
    return encoded


def _with_roots(words: DataFrame, store: Materializer) -> DataFrame:
    """Add ``root`` by pointer jumping. Only forms that have a form themselves take part in the iteration."""
    forms = words.select(F.col("form").alias("word")).dropna().distinct()
    chains = (
        words.dropna(subset="form")
        .join(forms, "word", "semi")
        .select("word", F.col("form").alias("root"))
    )
    chains = store(chains.withColumn("moved", F.lit(True)))
    while not chains.filter("moved").isEmpty():
        next_hops = join_lookup(
            chains,
            chains.select("word", "root").toDF("root", "further"),
            ["root"],
            "left",
        )
        root = F.coalesce("further", "root").alias("root")
        moved = F.isnotnull("further").alias("moved")
        chains = store(next_hops.select("word", root, moved))
    first_hops = words.withColumn("step", F.coalesce("form", "word"))
    resolved = join_lookup(
        first_hops, chains.select(F.col("word").alias("step"), "root"), ["step"], "left"
    )
    return resolved.withColumn("root", F.coalesce("root", "step"))
