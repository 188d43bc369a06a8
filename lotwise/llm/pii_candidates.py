"""Regex-based extraction of candidate PII spans.

The patterns use possessive quantifiers and only match from the start of a character run. This does not change the
matches, but keeps search time linear and stack depth constant on pathological input such as a million digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from lotwise.llm.columns import bind, null_to_empty

KINDS = ("email", "ip", "card", "phone", "national_id", "secret", "name")
CONTEXT_LENGTH = 40
# Words that precede a name but are not part of it.
NAME_PREFIXES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Dear|Hello|Hi|Contact|Signed"
)
# Keywords indicating that a credential follows.
SECRET_CUES = (
    "password|passwd|pwd|passwort|secret|token|api[_ -]?key|access[_ -]?key|bearer"
)

_CAPITALISED_RUN = rf"(?!(?:{NAME_PREFIXES})\b)\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\.)?(?: \p{{Lu}}\p{{Ll}}++)++"


def extract_digits(value: Column) -> Column:
    """Strip all non-digit characters."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, index: when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def is_card(value: Column, min_digits: int = 16) -> Column:
    """Check whether the value has `min_digits` to 19 digits and passes the Luhn check."""
    return bind(
        extract_digits(value),
        lambda digits: length(digits).between(min_digits, 19) & passes_luhn(digits),
    )


def is_address(value: Column) -> Column:
    """Check whether every octet of a candidate IPv4 address is at most 255."""
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def is_phone(value: Column) -> Column:
    """Check whether the value has a valid digit count for a phone number (8 to 15)."""
    return length(extract_digits(value)).between(8, 15)


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of PII. `hint` is a cheaper regex that prefilters texts and must occur in every match.

    A match that satisfies `certain` is treated as PII regardless of the labelers' votes.
    """

    kind: str
    hint: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    Detector(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address
    ),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+", is_card),
    Detector("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_phone),
    Detector(
        "email",
        r"[\[(]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    Detector(
        "ip",
        ":",
        r"(?<![\w:])(?:(?:\p{XDigit}{1,4}:){7}|(?:\p{XDigit}{1,4}:){2,6}:(?:\p{XDigit}{1,4}:){0,4})\p{XDigit}{1,4}\b",
    ),
    Detector(
        "phone",
        "[0-9]",
        r"(?<![\w+])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ /-]\d{2,8}){1,4})\b",
    ),
    Detector("national_id", "[0-9]", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    Detector(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[\w+/-]*?\d)(?=[\w+/-]*?[A-Za-z])[\w+/-]{8,}+",
    ),
    Detector("secret", "A[KS]IA", r"\bA[KS]IA[A-Z]{16}\b"),
    # Match the full value assigned to a credential keyword, including special characters.
    Detector(
        "secret",
        "[:=]",
        rf"""(?<=[:=] ?["']?)(?<=(?i:{SECRET_CUES})["']? ?[:=] ?["']?)[^\s"']{{4,}}+""",
    ),
    Detector("name", r"\p{Lu}", rf"(?=\p{{Lu}})(?<!\p{{L}}){_CAPITALISED_RUN}"),
    # Same as above but skips the first word, which may be capitalized only because it starts a sentence.
    Detector(
        "name",
        r"\p{Lu}",
        rf"(?=\p{{Lu}})(?<=\p{{Ll}} )(?<=\p{{Lu}}\p{{Ll}}{{1,24}} ){_CAPITALISED_RUN}",
    ),
)


def _matches(text: Column, detector_id: int, detector: Detector) -> Column:
    """Extract a detector's matches. Splitting on its pattern gives the gaps that determine offsets and context."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(value: Column, ordinal: Column) -> Column:
            fields = {
                "detector": lit(detector_id),
                "ordinal": ordinal,
                "kind": lit(detector.kind),
                "value": value,
                "certain": detector.certain(value),
                "gap": length(gaps[ordinal]),
                "before": substring(gaps[ordinal], -CONTEXT_LENGTH, CONTEXT_LENGTH),
                "after": substring(gaps[ordinal + 1], 1, CONTEXT_LENGTH),
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        return transform(values, build_candidate)

    def with_gaps(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind(
                split(text, detector.pattern),
                lambda gaps: build_candidates(values, gaps),
            ),
        )

    matches = when(
        text.rlike(detector.hint),
        bind(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps),
    )
    return coalesce(matches, array())


def find_candidates(text: Column) -> Column:
    """Return each detector's leftmost, non-overlapping matches, with the `gap` since that detector's previous match."""
    return concat(
        *(
            _matches(null_to_empty(text), detector_id, detector)
            for detector_id, detector in enumerate(DETECTORS)
        )
    )
