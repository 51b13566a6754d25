"""PII detection and redaction: regexes find candidate spans, validators check them and context words adjust scores.

All logic uses built-in row-level Spark expressions, so a scan needs no shuffle and no Python worker.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import WORD_END, WORD_START, null_to_empty
from basketwatch.llm.arrays import gaps_between, let, merge_spans, prefix_scan

# Scores are out of 100. The context window extends CONTEXT_CHARS characters on each side of a span.
MIN_SCORE = 50
CUE_POINTS, DOUBT_POINTS = 35, 20
CONTEXT_CHARS = 40

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "model",
    "order",
    "part",
    "serial",
    "sku",
    "version",
)

_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII."""

    kind: str
    pattern: str  # regex whose leftmost non-overlapping matches are the candidates
    score: int  # base score of a validated candidate, before context adjustments
    cues: Sequence[str]  # context words that raise the score
    confirm: Callable[[Column], Column] = F.isnotnull
    needs_digit: bool = True  # skip the search for texts that contain no digits


def _extract_digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            F.when(index % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(code: Column) -> Column:
    """Check that a string of digits and uppercase letters (A = 10 to Z = 35) equals 1 modulo 97 (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(code, ""), F.lit(0), update_remainder) == 1


def _is_ip_address(found: Column) -> Column:
    return F.forall(
        F.split(found, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6_address(found: Column) -> Column:
    """Check for eight groups with no ``::``, or fewer groups with exactly one."""
    group_count = F.regexp_count(found, F.lit("[^:]+"))
    double_colon_count = F.regexp_count(found, F.lit("::"))
    return double_colon_count == F.when(group_count == 8, 0).otherwise(1)


def _is_card_number(found: Column) -> Column:
    return let(
        _extract_digits(found),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone_number(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(10, 15)


def _is_iban(found: Column) -> Column:
    rearranged = F.regexp_replace(F.replace(found, F.lit(" ")), "^(....)(.*)", "$2$1")
    return let(
        rearranged, lambda code: F.length(code).between(15, 34) & passes_mod_97(code)
    )


def _is_social_security_number(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|-0000$")


_IP_CONTEXT_WORDS = ("address", "client", "host", "ip", "server")
_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")

# Payment card numbers in their printed digit groupings: 4-4-4-4 or 4-6-5.
_FORMATTED_CARD_PATTERN = (
    r"[2-6][0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})"
)

# These base scores are high enough that negative context never drops them below MIN_SCORE. The lookbehinds and
# possessive quantifiers don't change the matches; they keep the search linear and prevent stack overflows on very
# long runs of letters or digits.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        90,
        ("contact", "e-mail", "email", "mail", "write"),
        needs_digit=False,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        70,
        _IP_CONTEXT_WORDS,
        _is_ip_address,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9])++", 80, _CARD_CONTEXT_WORDS, _is_card_number
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        70,
        ("call", "fax", "mobile", "phone", "tel"),
        _is_phone_number,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        WORD_START
        + r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        + WORD_END,
        70,
        ("account", "bank", "iban", "transfer"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        30,
        ("social security", "ssn", "taxpayer"),
        _is_social_security_number,
    ),
    Recognizer(
        "landline",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        30,
        ("call", "fax", "phone", "tel", "telephone"),
    ),
    # A primary account number (PAN) next to other digits, such as an expiry date, that make "card" validation fail.
    Recognizer(
        "pan",
        rf"(?=[2-6])(?<![0-9])(?:{_FORMATTED_CARD_PATTERN}(?=[ -][0-9])|(?<=[0-9][ -]){_FORMATTED_CARD_PATTERN}(?![0-9]))",
        30,
        _CARD_CONTEXT_WORDS,
        _is_card_number,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![:.]?\w)",
        70,
        _IP_CONTEXT_WORDS,
        _is_ipv6_address,
    ),
)


def with_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add or replace ``personal_data``: the ``start``, ``end``, ``kind`` and ``score`` of each PII span in ``text``.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then by recognizer
    order, and spans of different kinds may overlap. A candidate that fails validation is dropped, and its substrings
    are not retried. Null or empty texts have no spans, and long texts are not truncated. All rows are preserved,
    including duplicates, and empty input returns an empty DataFrame.
    """
    return documents.withColumn(
        "personal_data", _find_pii_spans(null_to_empty("text"), recognizers, min_score)
    )


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping or adjacent spans are merged and use the first span's placeholder. Null texts, texts without PII and
    all other columns are unchanged. Long texts are redacted in full, and empty input returns an empty DataFrame.
    """
    text = F.col("text")

    def redact_spans(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, text).otherwise(
            let(merge_spans(spans), lambda merged_spans: _replace(text, merged_spans))
        )

    return documents.withColumn(
        "text",
        let(_find_pii_spans(null_to_empty(text), recognizers, min_score), redact_spans),
    )


def _find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: int
) -> Column:
    def run_recognizers(has_digit: Column) -> Column:
        spans_by_kind = [
            F.when(
                has_digit | F.lit(not recognizer.needs_digit),
                _find_candidate_spans(text, recognizer, order),
            )
            for order, recognizer in enumerate(recognizers)
        ]
        return F.flatten(
            F.filter(F.array(*spans_by_kind), lambda spans: spans.isNotNull())
        )

    accepted = F.filter(
        let(text.rlike("[0-9]"), run_recognizers), lambda span: span.score >= min_score
    )
    return F.transform(F.sort_array(accepted), lambda span: span.dropFields("order"))


def _find_candidate_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return the recognizer's candidate spans, with a null score for invalid ones, or null if none is valid.

    Spark returns regex matches without their offsets, so the offsets are computed by splitting on the pattern and
    taking a running sum of the gap and match lengths. Context comes from the full text and can include other matches.
    """

    def locate_matches(matches: Column, gaps: Column, utf32_text: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda found, index: F.length(F.get(gaps, index)) + F.length(found)
        )

        def build_span(end: Column, index: Column) -> Column:
            found = F.get(matches, index)
            start = end - F.length(found)
            left_context = _utf32_substring(
                utf32_text, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
            )
            right_context = _utf32_substring(utf32_text, end, end + CONTEXT_CHARS)
            score = F.when(
                recognizer.confirm(found),
                _score_with_context(recognizer, left_context, right_context),
            )
            return F.struct(
                start.alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                score.alias("score"),
            )

        return F.transform(prefix_scan(offset_deltas, operator.add), build_span)

    def build_spans_if_any_valid(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        utf32_text = F.encode(text, "UTF-32")
        spans = let(
            gaps,
            lambda gaps: let(
                utf32_text, lambda utf32_text: locate_matches(matches, gaps, utf32_text)
            ),
        )
        return F.when(F.exists(matches, lambda found: recognizer.confirm(found)), spans)

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        build_spans_if_any_valid,
    )


def _score_with_context(
    recognizer: Recognizer, left_context: Column, right_context: Column
) -> Column:
    context = F.concat_ws(" ", left_context, right_context)

    def score_keywords(words: Sequence[str], points: int) -> Column:
        pattern = (
            "(?iu)"
            + WORD_START
            + "(?:"
            + "|".join(rf"\Q{word}\E" for word in words)
            + ")"
            + WORD_END
        )
        return (
            F.when(context.rlike(pattern), points).otherwise(0) if words else F.lit(0)
        )

    return F.least(
        recognizer.score
        + score_keywords(recognizer.cues, CUE_POINTS)
        - score_keywords(NEGATIVE_CONTEXT_WORDS, DOUBT_POINTS),
        F.lit(100),
    )


def _utf32_substring(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes. The fixed-width encoding avoids scanning from the start of the text."""
    return F.decode(
        F.concat(
            F.lit(_UTF32_BOM), F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def _replace(text: Column, spans: Column) -> Column:
    def build_segments(utf32_text: Column) -> Column:
        def build_segment(gap: Column, span: Column) -> Column:
            gap_text = _utf32_substring(utf32_text, gap.start, gap.end)
            return F.concat_ws(
                "", gap_text, F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            )

        return F.zip_with(gaps_between(spans, F.length(text)), spans, build_segment)

    return F.array_join(let(F.encode(text, "UTF-32"), build_segments), "")
