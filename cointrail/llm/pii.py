"""PII detection and redaction using regex patterns, checksum validation and context scoring.

Everything runs as row-level built-in expressions, with no Python UDFs or shuffles. The patterns
use possessive quantifiers and lookbehinds to avoid stack overflows and quadratic backtracking on
long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.llm import checksums
from cointrail.llm.rows import sanitize_text
from cointrail.llm.spans import (
    Match,
    find_spans,
    sort_and_deduplicate,
    let,
    redact_spans,
)

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Every match of `pattern` must contain a digit or an `@`.

    A match that passes `valid` starts at `score`. A nearby `context` keyword adds `CONTEXT_WEIGHT`,
    and a nearby keyword suggesting a non-sensitive number subtracts the same amount.
    """

    kind: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] | None = None
    base: bool = False


def _is_card(value: Column) -> Column:
    return checksums.digit_count(value).between(12, 19) & checksums.passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return checksums.digit_count(value).between(9, 15)


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


# Context keywords in English, German, French and Spanish.
_NEGATIVE_CONTEXT = "version|build|release|isbn|sku|order|invoice|serial|tracking|bestellung|commande|pedido"
_EMAIL_CONTEXT = "e-?mail|mailto|contact|kontakt|courriel|correo"
_IP_CONTEXT = "ip|host|server|client|address|adresse|dirección"
_CARD_CONTEXT = "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
_PHONE_CONTEXT = (
    "phone|tel|telephone|mobile|call|fax|telefon|handy|téléphone|teléfono|móvil"
)
_BANK_CONTEXT = "iban|account|bank|konto|compte|banque|cuenta|banco"

# Country codes for each IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}
_IBAN_PATTERN = "|".join(
    [
        *(
            f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
        ),
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?)",
    ]
)
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IPV4_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_IPV6_PATTERN = "(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
_CARD_PATTERN = "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
_LOCAL_PHONE_PATTERN = r"(?<![0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}"
_SSN_PATTERN = "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
_SIN_PATTERN = "[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}"
_NHS_PATTERN = "[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"

RECOGNIZERS = (
    Recognizer("email", _EMAIL_PATTERN, 0.9, _EMAIL_CONTEXT, base=True),
    Recognizer(
        "ip", _IPV4_PATTERN, 0.6, _IP_CONTEXT, checksums.has_byte_sized_parts, base=True
    ),
    Recognizer(
        "card", "[0-9](?:[ -]?[0-9])++", 0.7, _CARD_CONTEXT, _is_card, base=True
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CONTEXT, _is_phone, base=True
    ),
    # Catch card numbers adjacent to another number, such as an expiry date.
    Recognizer(
        "card", _with_word_boundaries(_CARD_PATTERN), 0.6, _CARD_CONTEXT, _is_card
    ),
    Recognizer(
        "iban",
        _with_word_boundaries(_IBAN_PATTERN),
        0.9,
        _BANK_CONTEXT,
        checksums.passes_mod_97,
    ),
    Recognizer(
        "ipv6",
        _with_word_boundaries(f"(?=[A-Fa-f:]{{0,38}}[0-9]){_IPV6_PATTERN}"),
        0.6,
        _IP_CONTEXT,
    ),
    Recognizer(
        "local_phone",
        _with_word_boundaries(_LOCAL_PHONE_PATTERN),
        0.3,
        _PHONE_CONTEXT,
        _is_phone,
    ),
    Recognizer("ssn", _with_word_boundaries(_SSN_PATTERN), 0.5, "ssn|social security"),
    Recognizer(
        "sin",
        _with_word_boundaries(_SIN_PATTERN),
        0.3,
        "social insurance|assurance sociale",
        checksums.passes_luhn,
    ),
    Recognizer(
        "nhs",
        _with_word_boundaries(_NHS_PATTERN),
        0.3,
        "nhs|patient",
        checksums.passes_mod_11,
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a `pii` column with the PII spans in each full text, sorted by start, then recognizer.

    Valid email addresses, IPv4 addresses, card numbers and international phone numbers are always
    reported; other types must reach `min_score`. Spans of different types may overlap. Null or
    empty texts have no spans. All rows are preserved, including duplicates, and any existing `pii`
    column is overwritten.
    """
    spans = let(
        sanitize_text(text_col),
        lambda text: _find_pii_spans(text, min_score, recognizers),
    )
    return docs.withColumn("pii", spans)


def redact_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace spans detected by `find_personal_data` with tags like `[EMAIL]`, preserving nulls."""

    def redact(text: Column) -> Column:
        return let(
            _find_pii_spans(text, min_score, recognizers),
            lambda spans: redact_spans(text, spans),
        )

    return docs.withColumn(
        text_col,
        F.when(F.col(text_col).isNotNull(), let(sanitize_text(text_col), redact)),
    )


def _find_pii_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    def apply_recognizer(rank: int, recognizer: Recognizer) -> Column:
        score_fn = partial(_score_match, recognizer, min_score)
        return find_spans(
            text,
            recognizer.pattern,
            score_fn,
            recognizer.kind,
            rank,
            recognizer.base,
            CONTEXT_CHARACTERS,
        )

    span_arrays = (
        apply_recognizer(rank, recognizer)
        for rank, recognizer in enumerate(recognizers)
    )
    return F.when(text.rlike("[0-9@]"), sort_and_deduplicate(*span_arrays)).otherwise(
        F.array()
    )


def _score_match(recognizer: Recognizer, min_score: float, match: Match) -> Column:
    context = F.concat_ws(" ", match.before, match.after)

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    adjustment = CONTEXT_WEIGHT * (
        has_keyword(recognizer.context) - has_keyword(_NEGATIVE_CONTEXT)
    )
    score = F.least(F.round(recognizer.score + adjustment, 6), F.lit(1.0))
    if not recognizer.base:
        score = let(score, lambda value: F.when(value >= min_score, value))
    return F.when(recognizer.valid(match.value), score) if recognizer.valid else score
