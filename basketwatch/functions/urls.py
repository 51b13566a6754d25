"""URL expressions. Unlike ``parse_url``, they tolerate the spaces and invalid characters in real-world links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions.text import base_name, to_column, first_match

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"


def extract_origin(url: Column | str) -> Column:
    """The scheme and host as written, such as ``https://funds.example``."""
    return F.regexp_extract(url, f"^{_ORIGIN}", 0)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased authority (between ``://`` and the path); empty if missing."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def path(url: Column | str) -> Column:
    """Extract the raw path, excluding the query string and fragment."""
    return F.regexp_extract(url, f"^{_ORIGIN}([^?#]*)", 1)


def strip_fragment(url: Column | str) -> Column:
    """Remove the first ``#`` and everything after it."""
    return F.substring_index(url, "#", 1)


def extract_query_param(url: Column | str, name: str) -> Column:
    """Extract and decode the first non-empty value of a query parameter; empty if missing."""
    return percent_decode(
        F.regexp_extract(url, rf"^[^?#]*+\?(?:[^#]*?&)??{name}=([^&#]+)", 1)
    )


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, leaving plus signs and any other ``%`` unchanged."""
    escaped = F.replace(
        F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(escaped)


def suffix(name: Column | str) -> Column:
    """Return the lowercased extension of the last path segment, including the dot; null if it has none."""
    return F.lower(first_match(base_name(name), r"(?s).(\.[^.]+)\z"))


def resolve_url(base: Column | str, link: Column | str) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL without a fragment (RFC 3986)."""
    base = strip_fragment(base)
    link = strip_fragment(link)
    base_dir = F.coalesce(first_match(path(base), r"(?s)^(.*/)"), F.lit("/"))
    prefix = (
        F.when(link.startswith("//"), F.regexp_extract(base, f"^{_SCHEME}", 0))
        .when(link.startswith("/"), extract_origin(base))
        .when(link.rlike(f"^{_SCHEME}"), "")
        .when(link.startswith("?"), F.substring_index(base, "?", 1))
        .when(link == "", base)
        .otherwise(F.concat(extract_origin(base), base_dir))
    )
    joined = F.concat(prefix, link)
    has_dot_segment = link.rlike(rf"^(?!{_SCHEME}(?!//))(?:[^?]*/)?\.\.?(?![^/?])")
    return F.when(has_dot_segment, _remove_dot_segments(joined)).otherwise(joined)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A trailing "." or ".." refers to a directory, so the result must end in a slash.
    input_path = F.regexp_replace(path(url), r"(/\.\.?)\z", "$1/")
    normalized_path = F.aggregate(
        F.split(F.substr(input_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.concat(
        extract_origin(url),
        normalized_path,
        F.regexp_extract(to_column(url), r"(?s)\?.*", 0),
    )
