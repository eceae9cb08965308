"""Secret detection using fixed rules, plus sliding-window entropy for keys of unknown format.

Every run of 16 or more characters of one class is a candidate. Unless it matches the allow-list,
a candidate is reported if the Shannon entropy of any sliding window over it reaches the class's
threshold. The scan uses only built-in row-level expressions, with no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.llm.rows import sanitize_text
from cointrail.llm.spans import Match, find_spans, sort_and_deduplicate, let


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy, in bits per character, that `window` random characters reach.

    A shorter run of at least `min_length` is scored as one window. Since `n` characters have at
    most `log2(n)` bits each, its threshold is `min_entropy * log2(n) / log2(window)`.
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float
    min_length: int = 16

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{min(self.min_length, self.window)},}}"


# Ordered from narrowest to widest: a candidate is scored by the first class that fully matches it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.0),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 3.9),
)

# Strings that look random but are public or harmless.
ALLOW_LIST = (
    # Words, and identifiers or paths made of words and short numbers.
    r"^(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]|[0-9]{1,4}+)(?![A-Za-z0-9])|[/_+-]|v[0-9])++$",
    r"^[0-9_/+-]++$",
    # UUIDs and subresource integrity digests.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i:example|placeholder|changeme|redacted|xxxxxx|abcdefgh|0123456789)",
)

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARACTERS = 12


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    allow_list: Sequence[str] = ALLOW_LIST,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
) -> DataFrame:
    """Add `secrets`, the spans of likely secrets in each full text, sorted by start and then kind.

    Matches of three fixed rules are always reported, with a score of 1: `assign` (a password, token
    or key assigned a value of 12 or more characters), `access` (an access key id) and `hex` (16 or
    more lower-case hex digits). High-entropy candidates are also reported unless they match a
    pattern in `allow_list`; their score is their peak entropy as a fraction of the maximum possible.

    A null or empty text has no spans. All rows are preserved, including duplicates, and an existing
    `secrets` column is replaced.
    """

    def find_secret_spans(text: Column) -> Column:
        span_lists = [
            find_spans(
                text, _ASSIGNMENT_PATTERN, _assignment_score, "assign", 0, base=True
            ),
            find_spans(
                text, "AKIA[A-Z0-9]{14,}", lambda _: F.lit(1), "access", 1, base=True
            ),
            find_spans(text, "[0-9a-f]{16,}", lambda _: F.lit(1), "hex", 2, base=True),
        ]
        for index, char_class in enumerate(classes):
            excluded_patterns = [
                *allow_list,
                *(f"^{narrower.pattern}$" for narrower in classes[:index]),
            ]
            score_fn = partial(_entropy_score, char_class, excluded_patterns)
            span_lists.append(
                find_spans(
                    text,
                    char_class.pattern,
                    score_fn,
                    char_class.kind,
                    len(span_lists),
                    base=False,
                )
            )
        return sort_and_deduplicate(*span_lists)

    return docs.withColumn("secrets", let(sanitize_text(text_col), find_secret_spans))


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters.

    A window's entropy is `log2(w) - sum(c * log2(c)) / w` over its character counts `c`. Each step
    changes two counts, so the sum is updated incrementally rather than recomputed. A candidate
    shorter than `window` is treated as a single window.
    """
    terms = F.lit([0.0, *(count * log2(count) for count in range(1, window + 1))])

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        old_count = state["counts"][symbol]
        counts = F.transform(
            state["counts"], lambda n, i: n + (i == symbol).cast("int") * delta
        )
        return build_state(
            counts,
            state["total"] - terms[old_count] + terms[old_count + delta],
            state["least"],
        )

    def compute_max_entropy(symbols: Column) -> Column:
        width = F.least(F.size(symbols), F.lit(window))

        def slide_window(state: Column, position: Column) -> Column:
            def update_minimum(new_state: Column) -> Column:
                full_window_total = F.when(position >= width - 1, new_state["total"])
                return build_state(
                    new_state["counts"],
                    new_state["total"],
                    F.least(new_state["least"], full_window_total),
                )

            after_evict = F.when(
                position >= window, update_count(state, symbols[position - window], -1)
            )
            after_insert = let(
                after_evict.otherwise(state),
                lambda s: update_count(s, symbols[position], 1),
            )
            return let(after_insert, update_minimum)

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), terms[window]
        )
        final_state = F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )
        return F.log2(width) - final_state["least"] / width

    characters = F.split(candidate, "")
    return let(
        F.transform(characters, lambda char: F.instr(F.lit(alphabet), char) - 1),
        compute_max_entropy,
    )


def _assignment_score(match: Match) -> Column:
    value = F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 1)
    return F.when(F.length(value) >= _MIN_ASSIGNED_CHARACTERS, 1)


def _entropy_score(
    characters: CharacterClass, excused: Sequence[str], match: Match
) -> Column:
    width = F.least(F.length(match.value), F.lit(characters.window))
    threshold = characters.min_entropy * (
        F.log2(width) / F.log2(F.lit(characters.window))
    )
    max_entropy = F.log2(F.least(width, F.lit(len(characters.alphabet))))
    score = let(
        max_window_entropy(match.value, characters.alphabet, characters.window),
        lambda entropy: F.when(entropy >= threshold, F.round(entropy / max_entropy, 6)),
    )
    if not excused:
        return score
    return F.when(
        ~match.value.rlike("|".join(f"(?:{pattern})" for pattern in excused)), score
    )
