"""Suggest mappings from unknown column headers to standard fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import null_to_zero, round_half_even
from basketwatch.functions.text import collection_literal, strip
from basketwatch.operators.layouts import Aliases, header_texts, with_fields
from basketwatch.operators.skew import join_many_to_many, join_lookup, top_n_per_group
from basketwatch.schemas import HOLDING_COLUMNS
from basketwatch.session import materialize

# Applied in order, these reduce a cell to its shape (format pattern): "$1,200.50" to "$9,9.9" and "Alfa Corp" to "a a".
_SHAPE_RULES = ((r"\p{Lu}?\p{Ll}+", "a"), (r"[\p{L}&&[^a]]+", "A"), (r"\d+", "9"))


def suggest_aliases(
    parsed_df: DataFrame, aliases: Aliases, min_confidence: float = 0.4
) -> DataFrame:
    """Return the best-matching standard field for each unknown header that has non-empty cells.

    Three signals, each between 0 and 1, are combined:

    - ``content_score``: similarity to a known header in cell shapes and distinct-value ratio;
    - ``text_score``: spelling similarity to the field's closest alias;
    - ``lacking_rate``: the fraction of files with this header that are missing the field.

    A content match is required, so ``confidence`` is ``content_score`` times the mean of the other two.
    ``suggested_field`` is null below ``min_confidence``, e.g. for a sector or price column.
    """
    column_profiles = materialize(_build_column_profiles(parsed_df, aliases))
    missing_rates = [
        F.avg((F.array_position("fields", field) == 0).cast("double"))
        for field in HOLDING_COLUMNS
    ]
    header_stats = materialize(
        column_profiles.groupBy("header", "field").agg(
            F.count("*").alias("file_count"),
            F.avg("variety").alias("variety"),
            F.min("example").alias("example"),
            F.sum("cell_count").alias("cell_count"),
            F.map_from_arrays(
                F.lit(list(HOLDING_COLUMNS)), F.array(missing_rates)
            ).alias("lacking_rates"),
        )
    )
    signals = {
        "content_score": null_to_zero("content_score"),
        "text_score": null_to_zero("text_score"),
        "lacking_rate": null_to_zero(F.try_element_at("lacking_rates", F.col("field"))),
    }
    confidence = (
        signals["content_score"] * (signals["text_score"] + signals["lacking_rate"]) / 2
    )
    content_scores = materialize(
        _compute_content_similarity(column_profiles, header_stats)
    )
    scored = (
        header_stats.filter(F.col("field").isNull())
        .drop("field")
        .join(
            content_scores.join(
                _compute_spelling_similarity(content_scores, aliases),
                ["header", "field"],
            ),
            "header",
            "left",
        )
        .withColumns(
            {
                name: round_half_even(value, 4)
                for name, value in {**signals, "confidence": confidence}.items()
            }
        )
    )
    return top_n_per_group(
        scored, ["header"], [F.desc("confidence"), "known_header"], 1
    ).select(
        "header",
        F.when(F.col("confidence") >= min_confidence, F.col("field")).alias(
            "suggested_field"
        ),
        "confidence",
        *signals,
        "file_count",
        "example",
    )


def _build_column_profiles(parsed_df: DataFrame, aliases: Aliases) -> DataFrame:
    """Profile each non-empty column of each file: its distinct-value ratio and its cell count per shape."""

    def to_shape(cell: Column) -> Column:
        for pattern, symbol in _SHAPE_RULES:
            cell = F.regexp_replace(cell, pattern, symbol)
        return cell

    def count_shape(shape: Column) -> Column:
        cell_count = F.size("all_shapes") - F.size(F.array_remove("all_shapes", shape))
        return F.struct(shape.alias("shape"), cell_count.alias("cells"))

    def extract_column(header: Column, index: Column) -> Column:
        cells = F.transform(
            F.slice("table", 2, F.size("table")),
            lambda record: strip(F.get(record, index)),
        )
        values = F.filter(cells, lambda cell: cell != "")
        return F.struct(
            header.alias("header"),
            F.get("fields", index).alias("field"),
            values.alias("values"),
        )

    columns = F.transform("headers", extract_column)
    return (
        with_fields(parsed_df, aliases)
        .withColumn("headers", header_texts())
        .select("fields", F.inline(columns))
        .filter(F.size("values") > 0)
        .withColumn("all_shapes", F.transform("values", to_shape))
        .select(
            "header",
            "field",
            "fields",
            F.size("values").alias("cell_count"),
            (F.size(F.array_distinct("values")) / F.size("values")).alias("variety"),
            F.get("values", 0).alias("example"),
            F.transform(F.array_distinct("all_shapes"), count_shape).alias("shapes"),
        )
    )


def _compute_content_similarity(
    column_profiles: DataFrame, header_stats: DataFrame
) -> DataFrame:
    """Score each pair of unknown and known headers by the overlap of their shape distributions.

    The overlap is the Bhattacharyya coefficient, discounted by the difference in distinct-value ratio.
    """
    counts = (
        column_profiles.select("header", F.inline("shapes"))
        .groupBy("header", "shape")
        .agg(F.sum("cells").alias("cells"))
    )
    shape_freqs = join_lookup(counts, header_stats, ["header"]).withColumn(
        "part", F.col("cells") / F.col("cell_count")
    )
    known_freqs = shape_freqs.filter(F.col("field").isNotNull()).select(
        "shape",
        "field",
        *(F.col(name).alias(f"known_{name}") for name in ("header", "part", "variety")),
    )
    overlap = F.sum(F.sqrt(F.col("part") * F.col("known_part")))
    # Join fan-out per unknown header and shape is bounded by the size of the alias table.
    return (
        shape_freqs.filter(F.col("field").isNull())
        .drop("field")
        .join(known_freqs, "shape")
        .groupBy("header", "known_header", "field")
        .agg(
            (
                overlap * F.max(1 - F.abs(F.col("variety") - F.col("known_variety")))
            ).alias("content_score")
        )
    )


def _compute_spelling_similarity(pairs: DataFrame, aliases: Aliases) -> DataFrame:
    """Score each ``header`` as 1 - normalized Levenshtein distance to its ``field``'s closest alias, ignoring case."""
    if isinstance(aliases, Mapping):
        aliases = pairs.sparkSession.tvf.explode(
            collection_literal(dict(aliases), "map<string, string>")
        )
    max_length = F.greatest(F.length("header"), F.length("alias"), F.lit(1))
    similarity = 1 - F.levenshtein(F.lower("header"), F.lower("alias")) / max_length
    distinct_pairs = pairs.select("header", "field").distinct()
    joined = join_many_to_many(
        distinct_pairs, aliases.toDF("alias", "field"), ["field"], "header"
    )
    return joined.groupBy("header", "field").agg(F.max(similarity).alias("text_score"))
