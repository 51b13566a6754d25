"""Evaluate the impact of proposed cleaning rules against the current ones."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import collection_literal
from basketwatch.operators.cleaning import FILE_COLUMNS, classify_records, is_holding
from basketwatch.operators.freshness import freshness_status
from basketwatch.operators.layouts import Aliases, header_texts
from basketwatch.operators.parsing import parse_files
from basketwatch.rules import CleaningRules
from basketwatch.session import materialize_columnar

# Per-file columns that a trial reports under both the current and the proposed rules.
_COMPARED_COLUMNS = ("header_row", "status", "row_count")

# Rule sets are identified by their index in a parsed file's ``header_rows``: the current rules, then each trial's.
_CURRENT_RULES_INDEX = 0


def evaluate_rule_trials(
    files: DataFrame,
    aliases: Aliases,
    current_rules: CleaningRules,
    trials: Mapping[str, CleaningRules],
) -> DataFrame:
    """Return one row per named ``trial`` and inventory file whose outcome differs from that under ``current_rules``.

    A file is reported if its header row, status or valid record count changes, or if its valid records gain or lose
    a ticker. Files are read once, and parsed once for each distinct header row that the rule sets detect. Each
    trial re-evaluates only the files that its changes can affect.
    """
    if not trials:
        raise ValueError("Name at least one trial.")
    parsed = _with_same_path_header_rows(
        materialize_columnar(parse_files(files, current_rules, list(trials.values())))
    )
    baseline = _summarize_outcomes(
        _select_for_rule_set(parsed, _CURRENT_RULES_INDEX), aliases, current_rules
    )
    trial_outcomes = (
        _summarize_outcomes(
            _get_affected_files(parsed, rules_index, current_rules, proposed_rules),
            aliases,
            proposed_rules,
        ).withColumn("trial", F.lit(name))
        for rules_index, (name, proposed_rules) in enumerate(
            trials.items(), _CURRENT_RULES_INDEX + 1
        )
    )
    return _diff_outcomes(baseline, reduce(DataFrame.union, trial_outcomes))


def _with_same_path_header_rows(parsed: DataFrame) -> DataFrame:
    """Add ``namesakes``: the ``header_rows`` of all files with the same path, since they are evaluated together."""
    files = parsed.filter(
        F.col("header_row") == F.get("header_rows", _CURRENT_RULES_INDEX)
    )
    paths = files.groupBy("path").agg(F.collect_list("header_rows").alias("namesakes"))
    # Duplicate paths are rare, so joining only those avoids shuffling the parsed tables.
    duplicate_paths = materialize_columnar(paths.filter(F.size("namesakes") > 1))
    same_path_header_rows = F.coalesce("namesakes", F.array("header_rows"))
    return parsed.join(duplicate_paths, "path", "left").withColumn(
        "namesakes", same_path_header_rows
    )


def _header_rows_for_rule_set(rules_index: Column | int) -> Column:
    """Return the header rows that the rule set at ``rules_index`` detects in the files sharing a path."""
    return F.transform("namesakes", lambda header_rows: F.get(header_rows, rules_index))


def _select_for_rule_set(parsed: DataFrame, rules_index: Column | int) -> DataFrame:
    """Select the files as parsed by the rule set at ``rules_index``, adding their path's header rows as ``found``."""
    return parsed.filter(
        F.col("header_row") == F.get("header_rows", rules_index)
    ).withColumn("found", _header_rows_for_rule_set(rules_index))


def _get_affected_files(
    parsed: DataFrame,
    rules_index: int,
    current_rules: CleaningRules,
    proposed_rules: CleaningRules,
) -> DataFrame:
    """Return the files that ``proposed_rules`` (at ``rules_index``) may affect, as parsed under those rules."""
    changed_headers = [
        header
        for header, _ in current_rules.aliases.items() ^ proposed_rules.aliases.items()
    ]
    has_changed_header = F.arrays_overlap(
        header_texts(), collection_literal(changed_headers, "array<string>")
    )
    is_header_moved = (
        F.size(
            F.array_except(
                _header_rows_for_rule_set(rules_index),
                _header_rows_for_rule_set(_CURRENT_RULES_INDEX),
            )
        )
        > 0
    )
    affected = parsed.filter(
        is_header_moved
        | has_changed_header
        | F.lit(set(proposed_rules.junk) != set(current_rules.junk))
    )
    return _select_for_rule_set(
        affected, F.when(is_header_moved, rules_index).otherwise(_CURRENT_RULES_INDEX)
    )


def _summarize_outcomes(
    parsed: DataFrame, aliases: Aliases, cleaning_rules: CleaningRules
) -> DataFrame:
    """Reduce each file to the compared columns and its valid records' ``tickers``, which are smaller than the file."""
    files = (
        classify_records(parsed, aliases, cleaning_rules, keep=["found"])
        .groupBy(*FILE_COLUMNS, "found")
        .agg(
            F.count_if(is_holding()).alias("row_count"),
            F.collect_set(F.when(is_holding(), F.col("holding_ticker"))).alias(
                "tickers"
            ),
        )
    )
    with_status = files.withColumn("status", F.coalesce("problem", freshness_status()))
    return with_status.withColumn("header_row", F.explode_outer("found"))


def _diff_outcomes(old: DataFrame, new: DataFrame) -> DataFrame:
    def prefix_columns(side: str) -> list[Column]:
        return [
            F.col(name).alias(f"{side}_{name}")
            for name in (*_COMPARED_COLUMNS, "tickers")
        ]

    def count_tickers_only_in(side: str, other_side: str) -> Column:
        return F.size(F.array_except(f"{side}_tickers", f"{other_side}_tickers")).cast(
            "bigint"
        )

    before, after = (
        F.struct(*(f"{side}_{name}" for name in _COMPARED_COLUMNS))
        for side in ("old", "new")
    )
    return (
        old.select("path", "run_date", "etf_ticker", *prefix_columns("old"))
        .join(new.select("trial", "path", *prefix_columns("new")), "path")
        .select(
            "trial",
            "path",
            "run_date",
            "etf_ticker",
            *(
                f"{side}_{name}"
                for name in _COMPARED_COLUMNS
                for side in ("old", "new")
            ),
            count_tickers_only_in("new", "old").alias("tickers_gained"),
            count_tickers_only_in("old", "new").alias("tickers_lost"),
        )
        .filter(
            (before != after)
            | (F.col("tickers_gained") > 0)
            | (F.col("tickers_lost") > 0)
        )
    )
