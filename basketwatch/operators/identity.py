"""Entity resolution: match the tickers, local codes and identifiers that refer to the same security."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import positive_or_null
from basketwatch.functions.text import (
    build_phrase_pattern,
    normal_ticker,
    empty_to_null,
)
from basketwatch.operators.graphs import connected_components
from basketwatch.operators.skew import join_lookup
from basketwatch.session import materialize

# Company name suffixes, which issuers abbreviate or omit inconsistently.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "group",
    "holdings",
    "inc",
    "limited",
    "ltd",
    "plc",
)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip punctuation and legal suffixes. Return null if the result is empty."""
    cleaned = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))
    return empty_to_null(
        F.regexp_replace(
            cleaned, rf"(?: {build_phrase_pattern(LEGAL_FORMS)}){{1,3}}\z", ""
        )
    )


def resolve_identities(
    holdings: DataFrame, tolerance: float = 0.05, ambiguous_tolerance: float = 0.001
) -> DataFrame:
    """Return one row per identifier, with the ``security_id`` shared by all equivalent identifiers.

    Two identifiers are linked if they have the same name and a similar implied price in the same run
    (``name_and_price``). ``tolerance`` allows for files that are a few days old. If any fund lists two
    identifiers under one name, that name covers several share classes, and prices must agree within
    ``ambiguous_tolerance``. An identifier that never has an implied price is matched by name (``name_only``) if
    the match is unambiguous. The canonical ``security_id`` is the identifier used by the most funds.
    """
    observations = materialize(
        holdings.select(
            normal_ticker("holding_ticker").alias("identifier"),
            normalize_name("holding_name").alias("name"),
            positive_or_null(F.try_divide("market_value", "shares")).alias("price"),
            "run_date",
            "etf_ticker",
        )
    )
    price_components = _components_by_price(
        observations, tolerance, ambiguous_tolerance
    )
    identifiers = materialize(
        observations.groupBy("identifier")
        .agg(F.count_distinct("etf_ticker").alias("fund_count"))
        .join(price_components, "identifier", "left")
        .join(_components_by_name(observations, price_components), "identifier", "left")
        .withColumn(
            "security", F.coalesce("price_component", "name_component", "identifier")
        )
    )
    securities = identifiers.groupBy("security").agg(
        F.min(F.struct(-F.col("fund_count"), "identifier"))["identifier"].alias(
            "security_id"
        ),
        F.count("*").alias("identifier_count"),
    )
    evidence = (
        F.when(F.col("identifier_count") == 1, "unlinked")
        .when(F.isnotnull("price_component"), "name_and_price")
        .otherwise("name_only")
    )
    return join_lookup(identifiers, securities, ["security"]).select(
        "identifier",
        "security_id",
        evidence.alias("evidence"),
        "fund_count",
        "identifier_count",
    )


def _components_by_price(
    observations: DataFrame, tolerance: float, ambiguous_tolerance: float
) -> DataFrame:
    """Block by name, run and price band, linking each identifier to its block's minimum to avoid pairwise joins."""
    named_observations = observations.dropna(subset="name")
    ambiguous_names = (
        named_observations.groupBy("name", "run_date", "etf_ticker")
        .agg(F.count_distinct("identifier").alias("identifiers"))
        .filter(F.col("identifiers") > 1)
        .select("name", F.lit(ambiguous_tolerance).alias("tolerance"))
        .distinct()
    )
    # Assign each price to two overlapping bands, so prices within the tolerance share at least one.
    band = F.floor(F.log("price") / F.coalesce("tolerance", F.lit(tolerance)))
    blocking_key = ["name", "run_date", "band"]
    banded = (
        join_lookup(
            named_observations.dropna(subset="price"), ambiguous_names, ["name"], "left"
        )
        .select(
            "identifier",
            "name",
            "run_date",
            F.explode(F.array(band, band + 1)).alias("band"),
        )
        .distinct()
    )
    min_identifiers = banded.groupBy(*blocking_key).agg(
        F.min("identifier").alias("least")
    )
    edges = join_lookup(banded, min_identifiers, blocking_key).select(
        "identifier", "least"
    )
    return connected_components(edges).toDF("identifier", "price_component")


def _components_by_name(
    observations: DataFrame, price_components: DataFrame
) -> DataFrame:
    """Link identifiers that never have an implied price to the priced security with the same name, if it is unique."""
    identifier_names = (
        observations.dropna(subset="name")
        .groupBy("identifier", "name")
        .agg((F.count("price") > 0).alias("is_priced"))
    )

    def unique_or_null(col_name: str) -> Column:
        return F.when(F.min(col_name) == F.max(col_name), F.min(col_name)).alias(
            "name_component"
        )

    securities_by_name = (
        identifier_names.filter("is_priced")
        .join(price_components, "identifier", "left")
        .withColumn("security", F.coalesce("price_component", "identifier"))
        .groupBy("name")
        .agg(unique_or_null("security"))
    )
    return (
        join_lookup(identifier_names, securities_by_name, ["name"])
        .groupBy("identifier")
        .agg(unique_or_null("name_component"), F.max("is_priced").alias("is_priced"))
        .filter(~F.col("is_priced"))
        .drop("is_priced")
    )
