"""Detect and mask personally identifiable information (PII) using only built-in Spark expressions.

A regex finds candidate spans, a checksum or range check validates them, and context words raise
or lower the score. All processing is row-local, so there is no shuffle.

The patterns use possessive quantifiers and are anchored to the start of a character run. They match the
same text as their backtracking equivalents, but in linear time and without recursion on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from kerbwatch.llm.expressions import (
    map_span_gaps,
    let,
    merge_spans,
    text_or_empty,
    total,
    with_prefix_sums,
)

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 16
CONTEXT_WEIGHT = 0.35
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string, score: double>>"


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: after doubling every second digit from the right, the digit sum must end in 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 checksum: rotated left by four characters, with A-Z as 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return (
        aggregate(
            split(replace(rotated, lit(" "), lit("")), ""), lit(0), update_remainder
        )
        == 1
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(extract_digits(value)).between(min_digits, max_digits)


def _luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: when(
        _digit_count_validator(min_digits, max_digits)(value),
        passes_luhn(extract_digits(value)),
    ).otherwise(False)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost, non-overlapping matches of ``pattern`` are kept only if they pass the ``confirms`` validator.
    ``context`` words raise the base ``score`` and negative context words lower it. A ``certain``
    recognizer bypasses the score threshold. ``clue`` is a prefilter regex: non-matching texts are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    confirms: Callable[[Column], Column] = isnotnull
    certain: bool = False
    clue: str = "[0-9]"


# Context words for card and phone numbers in English, French, German and Spanish.
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail"),
        certain=True,
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context=("address", "client", "host", "ip", "server"),
        confirms=_is_ip_address,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _CARD_WORDS,
        _luhn_validator(16, 19),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        _digit_count_validator(8, 15),
        certain=True,
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,3})?)"
        r"(?![A-Za-z0-9])",
        score=0.9,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
        confirms=passes_mod_97,
    ),
    # Card numbers with 13 to 15 digits, and 16-digit ones followed by more digits, such as an expiry date.
    Recognizer(
        "other_card",
        r"(?<![\w+.-])(?<![0-9] )(?:3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}(?!\w)|4[0-9]{12}(?!\w)"
        r"|[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}(?=[ -][0-9]))",
        score=0.4,
        context=_CARD_WORDS,
        confirms=_luhn_validator(13, 16),
    ),
    Recognizer(
        "imei",
        r"(?<![\w-])[0-9]{2}-?[0-9]{6}-?[0-9]{6}-?[0-9](?![\w-])",
        0.3,
        ("imei",),
        _luhn_validator(15, 15),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        score=0.4,
        context=("social security", "ssn"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+().-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}(?!\w)",
        score=0.3,
        context=_PHONE_WORDS,
        confirms=_digit_count_validator(9, 12),
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (start, end, kind, score) structs, in ``recognizers`` order and then by start.

    Offsets are zero-based code point positions with exclusive ends. Spans of different kinds may overlap.
    """
    prefilter_pattern = "|".join(
        sorted({recognizer.clue for recognizer in recognizers})
    )
    spans = concat(
        *(_match_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    return when(text.rlike(prefilter_pattern), spans).otherwise(
        array().cast(_SPANS_SCHEMA)
    )


def find_personal_data(
    docs: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Add or replace the ``spans`` column by running ``detect_pii_spans`` with ``options`` on each full text.

    Null or empty text has no spans. Rows are processed independently, and empty input produces an empty result.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(text_or_empty(text_column), **options)
    )


def mask_personal_data(
    docs: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. ``options`` are passed to ``detect_pii_spans``.

    Overlapping or adjacent spans merge into one placeholder with the first span's kind. Null text,
    text without PII, all other columns and the row count are unchanged.
    """
    text = col(text_column).cast("string")

    def mask_spans(spans: Column, chars: Column) -> Column:
        def slice_text(position: Column, length: Column) -> Column:
            return array_join(
                F.slice(chars, position.cast("int"), length.cast("int")), ""
            )

        placeholders = transform(
            spans["kind"], lambda kind: concat(lit("["), upper(kind), lit("]"))
        )
        gaps = map_span_gaps(spans, size(chars), slice_text)
        return array_join(
            zip_with(
                gaps,
                placeholders,
                lambda gap, placeholder: concat_ws("", gap, placeholder),
            ),
            "",
        )

    def mask_text(spans: Column) -> Column:
        # Split into characters once: slicing a string by code point would rescan it from the start for every span.
        return when(
            size(spans) > 0,
            let(split(text, ""), lambda chars: mask_spans(spans, chars)),
        ).otherwise(text)

    return docs.withColumn(
        text_column, let(merge_spans(detect_pii_spans(text, **options)), mask_text)
    )


def _match_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Find a recognizer's spans. Spark locates only the first match, so offsets come from match and gap lengths."""

    def build_spans(matches: Column, valid_indices: Column, gaps: Column) -> Column:
        def build_span(index: Column, start: Column) -> Column:
            return struct(
                start.alias("start"),
                (start + F.length(matches[index])).alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )

        def locate_spans(prefix_sum: Callable[[Column], Column]) -> Column:
            return zip_with(
                valid_indices,
                transform(valid_indices, lambda i: prefix_sum(i) + F.length(gaps[i])),
                build_span,
            )

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        spans = with_prefix_sums(segment_lengths, locate_spans)
        return (
            spans
            if recognizer.certain
            else F.filter(spans, lambda span: span["score"] >= min_score)
        )

    def matches_to_spans(matches: Column) -> Column:
        def build_valid_spans(valid_indices: Column) -> Column:
            gaps_expr = split(text, recognizer.pattern)
            return when(
                size(valid_indices) > 0,
                let(gaps_expr, lambda gaps: build_spans(matches, valid_indices, gaps)),
            )

        indices = transform(
            matches, lambda match, index: when(recognizer.confirms(match), index)
        )
        return let(array_compact(indices), build_valid_spans)

    matches = when(
        text.rlike(recognizer.clue),
        regexp_extract_all(text, lit(recognizer.pattern), 0),
    )
    return coalesce(let(matches, matches_to_spans), array().cast(_SPANS_SCHEMA))


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = concat_ws(
        " ",
        right(text_before, lit(CONTEXT_BEFORE)),
        left(text_after, lit(CONTEXT_AFTER)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)
