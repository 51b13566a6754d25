"""Column expressions for extracting anchors from HTML. Only entity decoding runs outside the JVM."""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions.text import SPACE, strip

# Marks the position of a tag. NUL is not valid in HTML text, and no entity decodes to it.
_TAG_SENTINEL = "\x00"

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<(script|style){_NAME_END}{_ATTRIBUTES}>.*?(?:</\1{_NAME_END}[^>]*+>|\z)"
    rf"|(</?a{_NAME_END}{_ATTRIBUTES}>)"
    rf"|</?[a-z]{_ATTRIBUTES}>|<[!?][^>]*+>"
)
_OPENING_TAG = rf"\x00<a{_NAME_END}{_ATTRIBUTES}>"
_ANCHOR = rf"(?i){_OPENING_TAG}(?:[^\x00]++|\x00(?!</?a{_NAME_END}))*+"
_OTHER_ATTRIBUTE = (
    r"""(?!href[\s/=>])[^\s/=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_HREF = rf"""(?i)^\x00<a(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""


def anchors(page: Column | str) -> Column:
    """Extract a page's ``<a>`` elements in document order, ignoring comments, scripts and styles.

    An unclosed anchor ends at the next anchor or at the end of the page.
    """
    marked = F.regexp_replace(
        F.replace(page, F.lit(_TAG_SENTINEL), F.lit("\ufffd")),
        _MARKUP,
        f"{_TAG_SENTINEL}$2",
    )
    return F.regexp_extract_all(marked, F.lit(_ANCHOR), 0)


def anchor_hrefs(elements: Column | str) -> Column:
    """Return the decoded, stripped ``href`` of each element from :func:`anchors`; empty if missing."""

    def extract_href(anchor: Column) -> Column:
        # Only semicolon-terminated named entities count in URLs: "&region=us" must not be decoded as "&reg".
        return F.regexp_replace(
            F.regexp_extract(anchor, _HREF, 1), r"&(?!#|\w+;)", "&amp;"
        )

    return F.transform(
        _decode_entities(F.transform(elements, extract_href)), lambda href: strip(href)
    )


def anchor_texts(elements: Column | str) -> Column:
    """Return the text of each element from :func:`anchors`, with text nodes stripped and joined by a space."""
    contents = F.transform(
        elements, lambda anchor: F.regexp_replace(anchor, f"(?i)^{_OPENING_TAG}", "")
    )
    separator_pattern = rf"(?<!{SPACE}){SPACE}*+\x00[\x00{SPACE}]*+"
    return F.transform(
        _decode_entities(contents),
        lambda content: strip(F.regexp_replace(content, separator_pattern, " ")),
    )


def _decode_entities(texts: Column) -> Column:
    @F.arrow_udf("array<string>")
    def decode_entities(batch: pa.Array) -> pa.Array:
        # Pages from the same site repeat their menus, so decode each distinct string once per batch.
        distinct = batch.values.dictionary_encode()
        decoded = pa.array(
            [html.unescape(text) for text in distinct.dictionary.to_pylist()],
            pa.string(),
        )
        return pa.ListArray.from_arrays(batch.offsets, decoded.take(distinct.indices))

    return decode_entities(texts)
