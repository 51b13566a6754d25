"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

With documents as rows and shingles as columns, multiplying the incidence matrix by its transpose gives every
intersection size. Bounds derived from the set sizes prune most of that product. For a threshold t, a linked set
shares at least a fraction t of its shingles, which allows three filters:

- Unique shingle filter: a row cannot have a link if more than 1 - t of its shingles are unique to it. One column
  block is enough to rule out most rows, so only that block of the full matrix is shuffled.
- Prefix filter: two linked rows share a column in their prefixes, the rarest 1 - t of their columns
  (Chaudhuri et al., 2006).
- Positional filter: two linked rows overlap in at least t / (1 + t) of their summed sizes, so each needs that many
  columns from their first shared column onward (Xiao et al., 2008). This prunes texts that share a template but
  fall below the threshold.

Identical sets are deduplicated into one row. The remaining rows are partitioned into blocks of bounded size, and a
tile of the product is computed only for blocks whose prefixes intersect. Each tile returns link counts and a
spanning forest instead of individual pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.batches import (
    unique_column_name,
    to_utf8_bytes,
    with_arrow_columns,
)
from basketwatch.llm.ragged import to_list_array, sizes_to_bounds
from basketwatch.llm.scratch import (
    Materializer,
    broadcast_if_small,
    materialize,
    temporary_tables,
)
from basketwatch.llm.shingles import shingle_sets
from basketwatch.llm.tiles import BLOCK_ROWS, all_links, spanning_links
from basketwatch.operators.graphs import connected_components
from basketwatch.operators.skew import join_lookup


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row, plus ``n_links`` if ``count_links`` is set.

    A document's shingle set is the distinct sequences of ``shingle_words`` words in its ``text``, split on ASCII
    whitespace with A to Z lowercased. A text with fewer words has a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the smallest id in the row's connected
    component, or its own id if it has no links. ``n_links`` is the number of other rows it is linked to. Counting
    links is quadratic in the size of a near-duplicate group, whereas finding only the components is linear.

    A null text or one without words has an empty set and no links. Ids need not be unique: repeated rows count as
    duplicates, and a null id is ignored when choosing a component's id. Long texts are not truncated.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    groups = _compute_groups(
        documents,
        shingle_words,
        min_percent,
        block_rows,
        all_links if count_links else spanning_links,
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    If several rows share that id, or a group has only null ids, exactly one row is kept. Rows without links,
    including those without words, are always kept. Links are not counted, so even a very large near-duplicate group
    takes linear time.
    """
    linked = _compute_groups(
        documents, shingle_words, min_percent, block_rows, spanning_links
    ).filter("n_links > 0")
    key_col = unique_column_name(documents, "source")
    keep_counts = linked.groupBy(F.col("source").alias(key_col)).agg(
        F.count_if("is_keeper").alias("kept")
    )
    keep_counts = materialize(keep_counts.filter(F.col("kept") != 1))
    keyed = documents.withColumn(key_col, _source_row_key())
    deduplicated = keyed.join(broadcast_if_small(keep_counts), key_col, "anti")
    duplicate_keys = keep_counts.filter(F.col("kept") > 1)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(duplicate_keys, key_col, "semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _source_row_key() -> Column:
    """Build the key for joining back to the source rows: hashes of the id and text, which are never null."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _compute_groups(
    documents: DataFrame,
    shingle_words: int,
    min_percent: int,
    block_rows: int,
    find_links: Callable,
) -> DataFrame:
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and a shingle needs a word."
        )
    texts = documents.select("doc_id", "text", _source_row_key().alias("source"))
    with temporary_tables(documents.sparkSession) as materializer:
        # Sample 10 percentage points above the allowed unique fraction so unrelated sets rarely pass by chance.
        first_block = _with_shingles(
            texts, shingle_words, share=(110 - min_percent) / 100
        ).drop("text")
        profiles = materializer(
            first_block.withColumn("row", F.monotonically_increasing_id())
        )
        distinct_sets = materializer(_deduplicate_sets(profiles, min_percent))
        candidates = _build_candidate_rows(
            _compute_full_shingle_sets(
                texts, distinct_sets, shingle_words, materializer
            ),
            min_percent,
            materializer,
        )
        forest = find_links(candidates, min_percent, block_rows, materializer)
        labeled = profiles.join(
            _assign_components(distinct_sets, forest, materializer), "digest", "left"
        )
        return materialize(
            labeled.select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("keeper.doc_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                (F.col("keeper.source") == F.col("source")).alias("is_keeper"),
                "source",
            )
        )


def _with_shingles(texts: DataFrame, shingle_words: int, share: float) -> DataFrame:
    """Add the full set's ``size`` and ``digest``, and its ``shingles`` in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def compute_shingles(batch: pa.Array) -> tuple:
        full_sets = list(shingle_sets(batch, shingle_words))
        samples = [
            shingles[: shingles.searchsorted(max_hash, "right")]
            for shingles in full_sets
        ]
        sample_lists = to_list_array(
            np.concatenate(samples),
            sizes_to_bounds([len(sample) for sample in samples]),
        )
        return (
            [len(shingles) for shingles in full_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in full_sets],
            sample_lists,
        )

    return with_arrow_columns(
        texts,
        to_utf8_bytes("text"),
        compute_shingles,
        "size long, digest binary, shingles array<long>",
    )


def _deduplicate_sets(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return one ``row`` per distinct non-empty set, with its ``copies``, ``first`` document and ``may_link`` flag."""
    by_shingle = profiles.select("row", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_shingles = by_shingle.agg(
        F.min("row").alias("row"), F.count("*").alias("holders")
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("row").agg(F.count("*").alias("own"))
    non_empty = profiles.filter("size > 0").join(unique_counts, "row", "left")
    return non_empty.groupBy("digest", "size").agg(
        F.min("row").alias("row"),
        F.min(
            F.struct(F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "source")
        ).alias("first"),
        F.count("*").alias("copies"),
        (
            100 * F.coalesce(F.max("own"), F.lit(0))
            <= (100 - min_percent) * F.col("size")
        ).alias("may_link"),
    )


def _compute_full_shingle_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    shingle_words: int,
    materializer: Materializer,
) -> DataFrame:
    """Recompute all shingles for the ``may_link`` sets, which is cheaper than materializing every full set."""
    candidates = distinct_sets.filter("may_link").select(
        "first.source", "row", "copies"
    )
    full_sets = _with_shingles(
        texts.join(candidates, "source").dropDuplicates(["row"]), shingle_words, share=1
    )
    return materializer(full_sets.select("row", "size", "copies", "shingles"))


def _build_candidate_rows(
    full_sets: DataFrame, min_percent: int, materializer: Materializer
) -> DataFrame:
    """Return rows that share enough shingles to have a link, with only their shared ``shingles`` and their ``prefix``.

    ``home`` is the smallest row id that contains any of the row's prefix shingles.
    """
    exploded = full_sets.select("row", F.explode("shingles").alias("shingle"))
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("row").alias("first_row")
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "first_row"))
    )
    shared_shingles = exploded.join(
        materializer(shingle_stats.filter("holders > 1")), "shingle"
    )
    shared_shingles = shared_shingles.groupBy("row").agg(
        sorted_by_frequency.alias("shared")
    )
    overlap_slack = F.size("shared") - F.ceil(min_percent * F.col("size") / 100)
    prefix = F.slice("shared", 1, (overlap_slack + 1).cast("int"))
    candidates = shared_shingles.join(
        full_sets.select("row", "size", "copies"), "row"
    ).filter(overlap_slack >= 0)
    derived_columns = {
        "shingles": F.col("shared.shingle"),
        "prefix": prefix.shingle,
        "home": F.array_min(prefix.first_row),
    }
    return materializer(candidates.withColumns(derived_columns).drop("shared"))


def _assign_components(
    distinct_sets: DataFrame, forest: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``n_links`` and the component's representative document for each ``digest`` with duplicates or links."""
    components = connected_components(forest.select("row", "root")).toDF(
        "row", "component"
    )
    link_counts = forest.groupBy("row").agg(F.sum("links").alias("links"))
    members = distinct_sets.join(
        link_counts.join(components, "row"), "row", "left"
    ).select(
        "digest",
        "first",
        F.coalesce("component", "row").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    members = materializer(members.filter("n_links > 0"))
    representatives = members.groupBy("component").agg(F.min("first").alias("keeper"))
    return join_lookup(members, representatives, ["component"]).select(
        "digest", "n_links", "keeper"
    )
