"""Repair the turn structure of conversations so that they can be used for training with a chat template.

Spark orders the turns and detects their defects. Python receives only a conversation's shape, encoded as two
characters per turn, and searches each distinct shape once per batch. Long conversations are split into parts, which
separate tasks search for every possible entry and exit state. Merging those results gives exactly the same edits as
searching the whole conversation, and no task holds more than one part's texts at a time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketwatch.functions.numbers import null_to_zero
from basketwatch.functions.text import null_to_empty
from basketwatch.llm import edit_search
from basketwatch.llm.edit_search import (
    EditCosts,
    Move,
    audit,
    find_min_cost_paths,
    build_layers,
    sources,
)
from basketwatch.llm.scratch import materialize
from basketwatch.operators.skew import join_lookup, rank_within_groups

TURNS_PER_PART = 32

# Bounds the recursion depth: the search recurses once per turn in a part.
MAX_TURNS_PER_PART = 500

DEFECT_TYPES = ("blank", "duplicate", "truncated")

# Per-part metrics, which can be summed over a conversation's parts.
METRIC_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (b".", b"!", b"?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_MOVE_SCHEMA = "entry int, edits string, cost long, exit int"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Edit each conversation, at minimum cost, into an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, an integer ``turn``, ``role`` and ``text``. The result has one row per ``conv_id`` and
    zero-based ``part`` of ``part_turns`` turns, with these columns:

    ``is_split``: whether the conversation spans multiple parts.
    ``messages``: the ``role`` and ``text`` of the repaired turns. May be empty.
    ``audit`` and ``cost``: the edit codes in order, and their total cost. A turn is kept (K), reassigned to the user
    or assistant role (R) or deleted (D), and an empty turn may be inserted (I). Ties go to the first audit string in
    ASCII order.
    ``blank``, ``duplicate`` and ``truncated``: turn counts by first matching defect: only ASCII whitespace, the same
    role and text as an earlier turn, or no trailing ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.
    ``gaps`` and ``illegal``: the counts of skipped turn numbers and invalid role transitions.

    Roles are identified by their first letter. Turns are ordered by number, then role and text, nulls first, so a
    repeated row counts as a duplicate. A null text is blank, a null role is invalid in any position, and rows with a
    null ``conv_id`` form one conversation. Texts may be any length as long as one part fits in a task. Other columns
    are ignored, and empty input produces empty output.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(
            "An edit must cost at least 1, and a truncated turn at least 0."
        )
    if not 2 <= part_turns <= MAX_TURNS_PER_PART:
        raise ValueError(f"part_turns must be from 2 to {MAX_TURNS_PER_PART}.")
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.select(
        F.struct("conv_id").alias("key"), F.col("turn").cast("long"), "role", "text"
    )
    long_convs = materialize(
        keyed_turns.groupBy("key").count().where(F.col("count") > part_turns)
    )
    max_turns = long_convs.select(F.max("count")).first()[0]
    short_parts = _search_parts(
        _with_turn_order(keyed_turns.join(long_convs, "key", "anti")), costs, part_turns
    )
    repaired = _apply_edits(short_parts, F.lit(0), is_split=False)
    if not max_turns:
        return repaired
    parts = materialize(
        _search_parts(
            _with_turn_order_distributed(keyed_turns.join(long_convs, "key", "semi")),
            costs,
            part_turns,
        )
    )
    choices = _select_optimal_paths(parts, (max_turns - 1) // part_turns, part_turns)
    return repaired.union(
        _apply_edits(
            parts.join(choices, ["key", "part"]), F.col("choice"), is_split=True
        )
    )


def _with_turn_order(turns: DataFrame) -> DataFrame:
    """Add each turn's ``rank``, the ``previous`` turn, an ``is_repeat`` flag and the conversation's ``group_size``."""
    turn_window = Window.partitionBy("key").orderBy("turn", "role", "text")
    order_columns = {
        "rank": F.row_number().over(turn_window),
        "previous": F.lag(F.struct("turn", "role")).over(turn_window),
        "group_size": F.count("*").over(
            turn_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    duplicate_window = Window.partitionBy("key", "role", "text").orderBy("rank")
    return turns.withColumns(order_columns).withColumn(
        "is_repeat", F.row_number().over(duplicate_window) > 1
    )


def _with_turn_order_distributed(turns: DataFrame) -> DataFrame:
    """Like :func:`_with_turn_order`, but without shuffling a whole conversation into one partition."""
    ranked = rank_within_groups(turns, ["key"], ["turn", "role", "text"])
    ranked = ranked.withColumn("content", F.struct("role", F.sha2("text", 256)))
    first_ranks = ranked.groupBy("key", "content").agg(
        F.min("rank").alias("first_rank")
    )
    previous_turns = ranked.select(
        "key",
        (F.col("rank") + 1).alias("rank"),
        F.struct("turn", "role").alias("previous"),
    )
    flagged = join_lookup(ranked, first_ranks, ["key", "content"]).withColumn(
        "is_repeat", F.col("rank") > F.col("first_rank")
    )
    return flagged.join(previous_turns, ["key", "rank"], "left")


def _role_code(role_col: str) -> Column:
    initial = F.substring(role_col, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("?")


def _search_parts(
    ordered_turns: DataFrame, costs: EditCosts, part_turns: int
) -> DataFrame:
    """Return each part's ``turns``, defect counts and minimum-cost edit paths (``ways``)."""
    last_byte = F.substring(
        F.rtrim(null_to_empty("text"), F.lit(_WHITE_SPACE)).cast("binary"), -1, 1
    )
    defect = (
        F.when(last_byte == b"", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~last_byte.isin(*_SENTENCE_ENDS), "truncated")
    )
    status_code = (
        F.when(F.isnull("fault"), edit_search.SOUND)
        .when(F.col("fault") == "truncated", edit_search.TRUNCATED)
        .otherwise(edit_search.WORTHLESS)
    )
    rank = F.col("rank")
    start_marker = F.when(rank == 1, edit_search.OPENING)
    end_marker = F.when(rank == F.col("group_size"), edit_search.CLOSING)
    shape = F.concat_ws("", start_marker, _role_code("role"), status_code, end_marker)
    is_illegal = (rank > 1) & ~F.concat(
        _role_code("previous.role"), _role_code("role")
    ).isin(*_VALID_ROLE_TRANSITIONS)
    parts = (
        ordered_turns.withColumn("fault", defect)
        .groupBy("key", F.floor((rank - 1) / part_turns).alias("part"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "role", "text", shape.alias("shape")))
            ).alias("turns"),
            null_to_zero(
                F.try_sum(
                    F.greatest(F.try_subtract("turn", "previous.turn") - 1, F.lit(0))
                )
            ).alias("gaps"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in DEFECT_TYPES),
            F.count_if(is_illegal).alias("illegal"),
        )
    )
    return parts.withColumn(
        "ways", _find_part_paths(F.array_join("turns.shape", ""), costs)
    )


def _find_part_paths(shape: Column, costs: EditCosts) -> Column:
    return_type = DataType.fromDDL(
        f"array<struct<{_MOVE_SCHEMA}, sources array<struct<place int, role string>>>>"
    )
    arrow_type = to_arrow_type(return_type)

    def path_to_dict(path: Move) -> dict:
        return {**path._asdict(), "edits": audit(path), "sources": list(sources(path))}

    def search(shapes: pa.Array) -> pa.Array:
        encoded = shapes.dictionary_encode()
        paths_by_shape = (
            find_min_cost_paths(build_layers(shape_str, costs))
            for shape_str in encoded.dictionary.to_pylist()
        )
        return pa.array(
            [list(map(path_to_dict, paths)) for paths in paths_by_shape], arrow_type
        ).take(encoded.indices)

    return F.arrow_udf(search, return_type)(shape)


def _select_optimal_paths(parts: DataFrame, last_part: int, fan_in: int) -> DataFrame:
    """Return each part's ``choice``: the index of its path that lies on the conversation's minimum-cost path.

    Each path is labeled with one letter, in audit order. A tree reduction merges ``fan_in`` consecutive parts at a
    time until each conversation has a single path, whose edit string holds the chosen letter for every part.
    """
    return_type = DataType.fromDDL(f"array<struct<{_MOVE_SCHEMA}>>")
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def merge_paths(groups: pa.Array) -> pa.Array:
        layers_by_group = (
            [[Move(**path) for path in paths] for paths in group.as_py()]
            for group in groups
        )
        return pa.array(
            [
                [path._asdict() for path in find_min_cost_paths(layers)]
                for layers in layers_by_group
            ],
            arrow_type,
        )

    def label_path(path: Column, index: Column) -> Column:
        return path.dropFields("sources").withField("edits", F.char(index + ord("A")))

    segments = parts.select(
        "key", "part", F.transform("ways", label_path).alias("ways")
    )
    while last_part:
        ordered_layers = F.sort_array(F.collect_list(F.struct("part", "ways"))).ways
        segments = segments.groupBy(
            "key", F.floor(F.col("part") / fan_in).alias("run")
        ).agg(ordered_layers.alias("layers"))
        segments = segments.select(
            "key", F.col("run").alias("part"), merge_paths("layers").alias("ways")
        )
        last_part //= fan_in
    labels = segments.select(
        "key", F.posexplode(F.split(F.get("ways", 0).edits, "")).alias("part", "letter")
    )
    return labels.select("key", "part", (F.ascii("letter") - ord("A")).alias("choice"))


def _apply_edits(parts: DataFrame, path_index: Column, is_split: bool) -> DataFrame:
    def build_message(source: Column) -> Column:
        turn = F.get("turns", source.place)
        return F.struct(
            F.coalesce(source.role, turn.role).alias("role"),
            null_to_empty(turn.text).alias("text"),
        )

    path = F.get("ways", path_index)
    return parts.withColumn("cost", path.cost).select(
        "key.conv_id",
        "part",
        F.lit(is_split).alias("is_split"),
        F.transform(path.sources, build_message).alias("messages"),
        path.edits.alias("audit"),
        *METRIC_COLUMNS,
    )
