"""Ablation analysis of the link scoring rules: re-rank the captured links with each rule disabled in turn."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.numbers import null_to_zero
from basketwatch.functions.text import collection_literal
from basketwatch.operators.links import (
    capture_score,
    captured_link,
    rank_candidates,
    score_captures,
)
from basketwatch.operators.skew import join_lookup
from basketwatch.session import materialize_columnar

# Rule name for the baseline row, in which no rule is disabled.
BASELINE = "none"

_COUNT_COLUMNS = ("ranked_links", "proven_ranked", "proven_first")


def audit_rules(
    captures: DataFrame,
    successful_responses: DataFrame,
    rule_weights: Mapping[str, int] = rules.LINK_POINTS,
    max_links: int = rules.MAX_BROWSER_LINKS,
    portal_host: str = rules.PORTAL_HOST,
) -> DataFrame:
    """Return one row per ``rule`` in ``rule_weights`` plus the baseline, with its ``weight`` and ``match_count``.

    The other columns describe the ranking with only that rule disabled: the number of ``ranked_links``, the
    ``changed_jobs`` whose top link differs from the baseline's, and the jobs whose known-good link is ranked at all
    (``proven_ranked``) or first (``proven_first``). A job's known-good link is its ``url`` in ``successful_responses``.

    A job is only re-ranked for rules that match one of its captures, since no other rule can affect its ranking.
    """
    if BASELINE in rule_weights:
        raise ValueError(
            f"No rule may be named {BASELINE!r}, which stands for the baseline."
        )
    scored = score_captures(captures, portal_host, rule_weights).withColumn(
        "link_url", captured_link()
    )
    scored = scored.select(
        "job_id", "seq", "origin", "after_click", "link_url", "matched", "base_score"
    )
    scored = materialize_columnar(scored)
    matches = scored.select("job_id", F.explode(F.map_keys("matched")).alias("rule"))
    matches = matches.groupBy("job_id", "rule").agg(F.count("*").alias("match_count"))
    known_good_links = successful_responses.select(
        "job_id", captured_link().alias("proven_url")
    )
    rankings = materialize_columnar(
        _summarize_ablated_rankings(scored, matches, known_good_links, max_links)
    )

    baseline = rankings.filter(F.col("rule") == BASELINE).select(
        "job_id", F.col("ranking").alias("base")
    )
    rule_deltas = (
        matches.join(rankings, ["job_id", "rule"], "left")
        .join(baseline, "job_id", "left")
        .groupBy("rule")
        .agg(
            F.sum("match_count").alias("match_count"),
            F.count_if(
                ~F.col("ranking.first_url").eqNullSafe(F.col("base.first_url"))
            ).alias("changed_jobs"),
            *(
                F.sum(
                    null_to_zero(f"ranking.{name}") - null_to_zero(f"base.{name}")
                ).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
    )
    baseline_totals = baseline.select(
        *(null_to_zero(F.sum(f"base.{name}")).alias(name) for name in _COUNT_COLUMNS)
    ).first()
    weights_df = captures.sparkSession.tvf.explode(
        collection_literal({BASELINE: 0, **rule_weights}, "map<string, int>")
    )
    audit_df = (
        weights_df.toDF("rule", "weight").join(rule_deltas, "rule", "left").fillna(0)
    )
    return audit_df.withColumns(
        {name: F.col(name) + baseline_totals[name] for name in _COUNT_COLUMNS}
    ).select(
        "rule",
        "weight",
        "match_count",
        "ranked_links",
        "changed_jobs",
        "proven_ranked",
        "proven_first",
    )


def _summarize_ablated_rankings(
    scored: DataFrame, matches: DataFrame, known_good_links: DataFrame, max_links: int
) -> DataFrame:
    """Summarize each job's ``ranking`` with each matching ``rule`` disabled. Rankings with no links are omitted."""
    rules_by_job = matches.groupBy("job_id").agg(
        F.array_append(F.collect_list("rule"), BASELINE).alias("rules")
    )
    score = capture_score(
        F.col("base_score") - null_to_zero(F.try_element_at("matched", "rule"))
    )
    candidates = (
        join_lookup(scored, rules_by_job, ["job_id"])
        .withColumn("rule", F.explode("rules"))
        .withColumn("score", score)
    )
    ranked = rank_candidates(
        candidates.dropna(subset="score"),
        max_links,
        ["seq"],
        "origin",
        ["job_id", "rule"],
    )
    is_first = F.col("rank") == 1
    is_known_good = F.col("link_url") == F.col("proven_url")
    summary = F.struct(
        F.max(F.when(is_first, F.col("link_url"))).alias("first_url"),
        F.count("*").alias("ranked_links"),
        F.count_if(is_known_good).alias("proven_ranked"),
        F.count_if(is_known_good & is_first).alias("proven_first"),
    )
    return (
        ranked.join(known_good_links, "job_id", "left")
        .groupBy("job_id", "rule")
        .agg(summary.alias("ranking"))
    )
