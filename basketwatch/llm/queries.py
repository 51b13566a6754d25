"""Jobs that run the corpus operators on the stored tables and summarize their results.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.llm import (
    bpe,
    conversations,
    decontamination,
    fingerprints,
    jaccard,
    language,
    pii,
    repeats,
    sharding,
    spelling,
    vector_search,
    warc,
)
from basketwatch.llm.batches import to_utf8_bytes
from basketwatch.llm.inputs import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    read_documents,
    read_table,
    vocabulary_path,
)
from basketwatch.llm.token_counts import with_token_counts
from basketwatch.llm.transcripts import repair_report, repaired_turns
from basketwatch.session import new_scratch_path


def personal_data(
    spark: SparkSession, folder: str, min_score: int = pii.MIN_SCORE
) -> DataFrame:
    """Count and locate e-mail addresses, IP addresses, card numbers and other PII in each document.

    ``spans`` lists every match as ``kind:start:end``. ``base_sha256`` is the digest of that list restricted to e-mail
    and IP addresses, card numbers and international phone numbers.
    """
    spans = F.col("personal_data")
    base_kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return pii.with_personal_data(
        read_documents(spark, folder), min_score=min_score
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str = WORD_TOKENIZER, limit: int = 2048
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    return with_token_counts(
        read_documents(spark, folder), vocabulary_path(tokenizer)
    ).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def shard_assignments(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard by id and a slot within it, and report its shard if one more shard were added."""
    document_sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (_text_byte_length() + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = sharding.with_shards(
        document_sizes, "doc_id", [1] * shards, ties=["size", "text_crc32"]
    )
    return assignments.withColumn(
        "grown_shard", sharding.assign_shard("doc_id", [1] * (shards + 1))
    )


def language_predictions(
    spark: SparkSession, folder: str, max_languages: int = language.MAX_LANGUAGES
) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict the language of every document."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_documents(spark, folder).withColumn("held_out", held_out)
    model = language.fit(
        documents.filter(~F.col("held_out")), max_languages=max_languages
    )
    return language.with_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, folder: str, length: int = 100) -> DataFrame:
    """Deduplicate substrings of ``length`` bytes across the corpus and report what is removed from each document."""
    return repeats.without_repeats(read_documents(spark, folder), length).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a new folder as compressed WARC files and return the records read back from them."""
    output = output or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), output)
    records = warc.read_archives(spark, output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_fingerprints(
    spark: SparkSession,
    folder: str,
    kmer_words: int = fingerprints.KMER_WORDS,
    slots: int = 64,
) -> DataFrame:
    """Compute each document's Order MinHash signature, a locality-sensitive hash for edit distance."""
    fingerprinted = fingerprints.with_fingerprints(
        read_documents(spark, folder), kmer_words=kmer_words, slots=slots
    )
    return fingerprinted.select(
        "doc_id", fingerprints.signature_to_hex("fingerprint").alias("fingerprint")
    )


def near_duplicates(
    spark: SparkSession,
    folder: str,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate documents by word-shingle Jaccard similarity, optionally counting each document's links."""
    documents = read_documents(spark, folder)
    return jaccard.near_duplicate_groups(
        documents, shingle_words, min_percent, count_links=count_links
    )


def token_round_trips(
    spark: SparkSession, folder: str, ranks: str = BYTE_RANKS
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    return bpe.with_round_trip(
        read_documents(spark, folder), vocabulary_path(ranks)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, folder: str, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and the number of items matched."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.with_contamination(
        read_documents(spark, folder), benchmark, window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for each one whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_step == 0),
        k,
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count each conversation's defects and find the minimum-cost edits that make its roles alternate."""
    return repair_report(
        conversations.repair_conversations(read_table(spark, folder, "conversations"))
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repaired conversation turns, renumbered and ready for a chat template."""
    return repaired_turns(
        conversations.repair_conversations(read_table(spark, folder, "conversations"))
    )


def spelling_variants(
    spark: SparkSession,
    folder: str,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
) -> DataFrame:
    """Map each rare word in the documents to a much more frequent word at edit distance one."""
    occurrences = spelling.extract_words(
        read_documents(spark, folder), min_length=min_length
    )
    return spelling.group_variants(occurrences, min_length, min_count, min_ratio)


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
