"""Detecting and masking personal data (PII) using only Spark SQL expressions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their score. Each row is processed independently, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.support.expressions import cumulative_scan, let
from tillroll.llm.support.texts import text_or_empty

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5

_SPANS_TYPE = "array<struct<start int, place int, end int, kind string, score double, base boolean>>"


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one kind of PII.

    Leftmost, non-overlapping matches of ``pattern`` that pass ``confirm`` get ``score`` as their
    initial score. ``hints`` are context words that raise it. A ``base`` recogniser's spans are
    reported regardless of score. Texts that do not match ``trigger`` are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    hints: Sequence[str]
    base: bool = False
    trigger: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Validate a string of digits with the Luhn checksum used by payment cards."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    values = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        values, lambda v, i: F.when(i % 2 == 1, doubled[v]).otherwise(v)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN, which must not contain spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _accept_any(match: Column) -> Column:
    return match.isNotNull()


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _make_card_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_digits, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod97(iban),
    )


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


# Context words for each kind of PII, and negative hints that suggest an unrelated number.
_EMAIL_HINTS = ("email", "e-mail", "mail", "mailto", "contact", "courriel", "correo")
_IP_HINTS = ("ip", "ipv4", "address", "host", "server", "client", "login")
_CARD_HINTS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_HINTS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax", "telefon")
_IBAN_HINTS = ("iban", "bank", "account", "transfer", "konto", "compte", "cuenta")
_SSN_HINTS = ("ssn", "social security", "taxpayer")
_NEGATIVE_HINTS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
)

_OPEN = "(?<![A-Za-z0-9])"
_CLOSE = "(?![A-Za-z0-9])"

# The possessive quantifiers and lookbehinds do not change the matches. They keep matching linear
# and avoid JVM stack overflows on very long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _accept_any,
        0.7,
        _EMAIL_HINTS,
        base=True,
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        _IP_HINTS,
        base=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _make_card_validator(14),
        0.7,
        _CARD_HINTS,
        base=True,
    ),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.6, _PHONE_HINTS, base=True
    ),
    # Match common card and phone formats, even when adjacent to other numbers.
    Recogniser(
        "card",
        _OPEN
        + r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})"
        + _CLOSE,
        _make_card_validator(13),
        0.6,
        _CARD_HINTS,
    ),
    Recogniser(
        "phone",
        _OPEN + r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}" + _CLOSE,
        _accept_any,
        0.6,
        _PHONE_HINTS,
    ),
    Recogniser(
        "phone",
        _OPEN + r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}" + _CLOSE,
        _accept_any,
        0.3,
        _PHONE_HINTS,
    ),
    Recogniser(
        "iban",
        _OPEN
        + r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})"
        + _CLOSE,
        _is_iban,
        0.8,
        _IBAN_HINTS,
    ),
    Recogniser(
        "ssn",
        _OPEN + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _CLOSE,
        _is_issued_ssn,
        0.3,
        _SSN_HINTS,
    ),
)


def detect_pii_spans(
    text: ColumnOrName,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in a text as an array of ``start, place, end, kind, score, base``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by ``start``,
    then by ``place``, the recogniser's index in the list. All base spans are included, even if
    they overlap. Other spans must reach ``min_score`` and must not be nested in another span.
    Null or empty text yields an empty array.
    """

    def collect_spans(text_col: Column) -> Column:
        by_trigger: dict[str, list[Column]] = {}
        for index, recogniser in enumerate(recognisers):
            by_trigger.setdefault(recogniser.trigger, []).append(
                _find_spans(text_col, recogniser, index)
            )
        candidates = [
            F.when(text_col.rlike(trigger), F.concat(*span_arrays)).otherwise(
                _empty_spans()
            )
            for trigger, span_arrays in by_trigger.items()
        ]
        return F.filter(
            F.concat(*candidates),
            lambda span: span["base"] | (span["score"] >= min_score),
        )

    return F.sort_array(_drop_nested_spans(let(text_or_empty(text), collect_spans)))


def mask_spans(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span with a label such as ``[EMAIL]``. Overlapping spans share one label."""
    text_col = as_column(text)

    def replace_spans(
        pii_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(pii_spans, build_segment), ""), suffix)

    def apply_mask(pii_spans: Column) -> Column:
        masked = let(
            _running_max_end(pii_spans),
            lambda max_ends: let(
                F.split(text_col, ""),
                lambda chars: replace_spans(pii_spans, max_ends, chars),
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked).otherwise(text_col)

    return let(spans, apply_mask)


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and :func:`detect_pii_spans` per row, including duplicates and null ids."""
    spans = detect_pii_spans(text_column, recognisers, min_score)
    # The generator (explode) stops the optimizer from inlining the search into every reference.
    return docs.select(
        F.col(id_column).alias("doc_id"), F.explode(F.array(spans)).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Mask PII in ``text_column``, preserving all rows and columns. Null text stays null."""
    spans = detect_pii_spans(text_column, recognisers, min_score)
    return docs.withColumn(text_column, mask_spans(text_column, spans))


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _find_spans(text: Column, recogniser: Recogniser, recogniser_index: int) -> Column:
    """Return the validated, scored spans for one recogniser.

    Spark does not expose match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            fields = F.struct(
                ends[i + 1] - F.length(match),
                F.lit(recogniser_index),
                ends[i + 1],
                F.lit(recogniser.kind),
                _score_match(recogniser, gaps[i], gaps[i + 1]),
                F.lit(recogniser.base),
            )
            return F.when(recogniser.confirm(match), fields)

        return F.filter(
            F.transform(matches, build_span), lambda span: span.isNotNull()
        ).cast(_SPANS_TYPE)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            cumulative_scan(lengths, add), lambda ends: build_spans(matches, gaps, ends)
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recogniser.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(_empty_spans())

    return let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), matches_to_spans
    )


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    width = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, width), F.left(after, width))

    def contains_any(words: Sequence[str]) -> Column:
        if not words:
            return F.lit(0)
        alternatives = "|".join(rf"\Q{word}\E" for word in words)
        return context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")

    evidence = contains_any(recogniser.hints) - contains_any(_NEGATIVE_HINTS)
    return F.least(F.round(recogniser.score + CONTEXT_WEIGHT * evidence, 6), F.lit(1.0))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` preceding each span, followed by the overall maximum."""
    return cumulative_scan(spans["end"], F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], ~span["base"], span.alias("span"))

    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["base"] | (s["end"] > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key))["span"], drop_nested)
