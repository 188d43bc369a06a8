"""Labeling functions that vote on a candidate PII span using its `kind`, `value`, `before` and `after` columns.

A vote is 1 for PII, -1 for not PII, or 0 to abstain. Labeling functions may be noisy, and their accuracies need not
be known: they are estimated from the agreement between functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    substring,
    when,
    xxhash64,
)

from lotwise.llm.pii_candidates import (
    NAME_PREFIXES,
    SECRET_CUES,
    extract_digits,
    is_address,
    is_card,
    is_phone,
)

# Common given names and surnames in English, German, French and Spanish.
_GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Paul|Peter|Mary|Patricia|Jennifer|"
    "Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Emily|Jane|Alice|Hans|Klaus|Wolfgang|Jürgen|Stefan|Andreas|Ursula|"
    "Sabine|Monika|Katrin|Jean|Pierre|Michel|Jacques|François|Marie|Nathalie|Isabelle|Sophie|Camille|José|Juan|"
    "Antonio|Manuel|Carlos|Javier|María|Maria|Carmen|Laura|Lucía"
)
_SURNAMES = (
    "Smith|Johnson|Williams|Brown|Jones|Miller|Davis|Wilson|Taylor|Anderson|Müller|Schmidt|Schneider|Fischer|Weber|"
    "Meyer|Wagner|Becker|Martin|Bernard|Dubois|Durand|Moreau|Laurent|García|Garcia|Rodríguez|González|Fernández|"
    "López|Martínez|Sánchez|Pérez"
)
# Words that indicate a named entity other than a person.
_NON_PERSON_WORDS = "License|Street|Road|Avenue|University|College|School|Hospital|Company|Inc|Ltd|Bank|River|Island|City"
# Common email top-level domains, and file extensions that can be mistaken for one.
_MAIL_DOMAINS = "com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|ca|au"
_FILE_TYPES = "png|jpg|jpeg|gif|svg|webp|js|css"
# The leading digits of the major card networks, and the prefixes of well-known access keys.
_CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[0-8]|6"
_KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|sk_live_|sk-|xox[abp]-"
# Context keywords that precede each kind of PII, and keywords that indicate a false positive.
_CUES = {
    "email": "e-?mail|mail|contact|write to|courriel|correo",
    "ip": "ip|ipv[46]|address|host|client|server",
    "card": "card|visa|mastercard|amex|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security",
}
_NEGATIVE_CUES = "version|release|build|order|invoice|isbn|serial|part|tracking|commit|checksum|sha\\d*|md5|uuid"

type _Opinions = Mapping[str, Column]


def _vote(in_favour: _Opinions, against: _Opinions) -> Column:
    """Build a vote expression from per-kind conditions. Negative conditions take precedence over positive ones."""
    vote = when(lit(False), 0)
    for label, conditions in ((-1, against), (1, in_favour)):
        for kind, condition in conditions.items():
            vote = vote.when((col("kind") == kind) & condition, label)
    return vote.otherwise(0)


def _format_vote(value: Column) -> Column:
    has_mixed_chars = (
        value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike(r"\d[A-Za-z]++\d")
    )
    return _vote(
        in_favour={
            "email": value.rlike(r"[^A-Za-z0-9][A-Za-z]{2,24}$"),
            "ip": value.rlike(r"^[23fF]\p{XDigit}{3}:"),
            "phone": value.rlike(r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$"),
            "national_id": lit(True),
            "secret": (F.length(value) >= 24) & has_mixed_chars,
            "name": value.rlike(r" \p{Lu}\. "),
        },
        against={
            "ip": value.rlike(r"^\d\.\d\.\d\.\d$"),
            "card": ~value.rlike(
                r"^(?:\d{14,19}|\d{4}([ -])\d{4,6}(?:\1\d{3,5}){1,3})$"
            ),
            "phone": value.rlike(r"^\d\d[/-]\d\d[/-]\d{4}"),
            "national_id": value.rlike(r"^(?:000|666|9)|-00-|-0000$"),
            "name": value.rlike(r"^(\S++) \1\b|^(?:\S++ ){4}"),
        },
    )


def _validity_vote(value: Column) -> Column:
    valid_card = is_card(value, min_digits=14)
    valid_ip = is_address(value)
    return _vote(
        {"card": valid_card, "ip": valid_ip},
        {"card": ~valid_card, "ip": ~valid_ip, "phone": ~is_phone(value)},
    )


def _prefix_vote(value: Column) -> Column:
    return _vote(
        {
            "name": value.rlike(f"^(?:{_GIVEN_NAMES}) "),
            "secret": value.rlike(f"^(?:{_KEY_PREFIXES}).{{16}}"),
        },
        {"card": ~value.rlike(f"^(?:{_CARD_ISSUERS})")},
    )


def _suffix_vote(value: Column) -> Column:
    return _vote(
        {
            "name": value.rlike(f" (?:{_SURNAMES})$"),
            "email": value.rlike(rf"(?i)\W(?:{_MAIL_DOMAINS})$"),
        },
        {
            "name": value.rlike(rf"\b(?:{_NON_PERSON_WORDS})\b"),
            "email": value.rlike(rf"(?i)\.(?:{_FILE_TYPES})$"),
        },
    )


def _context_cue_vote(before: Column) -> Column:
    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{keywords})\b[^\n]{{0,16}}\z")

    in_favour = {kind: is_preceded_by(keywords) for kind, keywords in _CUES.items()} | {
        "secret": before.rlike(rf"(?i)(?:{SECRET_CUES})(?: is)?\W{{1,5}}\z"),
        "name": before.rlike(rf"\b(?:{NAME_PREFIXES}|[Nn]ame is|[Nn]ame:)\.? \z"),
    }
    has_negative_cue = before.rlike(
        rf"(?i)\b(?:{_NEGATIVE_CUES})(?: no| number| id)?\W{{1,4}}\z"
    )
    against = dict.fromkeys(
        ("ip", "card", "phone", "national_id", "secret"), has_negative_cue
    )
    return _vote(in_favour, against | {"name": before.rlike(r"(?i)\b(?:the|an?) \z")})


def _boundary_vote(before: Column, after: Column) -> Column:
    """Vote against spans that are substrings of a longer number, word or path."""
    return when(
        before.rlike(r"(?:[\w@/]|\w[.-])\z") | after.rlike(r"^(?:[\w@/]|[.-]\w)"), -1
    ).otherwise(0)


def labeler_votes() -> dict[str, Column]:
    """Return each labeling function's vote: two use patterns, two use gazetteers and two use context."""
    value = col("value")
    before = col("before")
    after = col("after")
    return {
        "shape": _format_vote(value),
        "validity": _validity_vote(value),
        "known_beginning": _prefix_vote(value),
        "known_ending": _suffix_vote(value),
        "announcement": _context_cue_vote(before),
        "boundary": _boundary_vote(before, after),
    }


def context() -> Column:
    """Hash the candidate's kind with the preceding word on the same line, or return null if there is no such word."""
    word = regexp_extract(lower("before"), r"(?<!\p{L})(\p{L}++)[^\p{L}\n]{1,3}\z", 1)
    return when(word != "", xxhash64("kind", word))


def candidate_features() -> list[Column]:
    """Return extra features for the final classifier, each from 0 to 2: length, digits and adjacent characters."""

    def encode_separator(character: Column) -> Column:
        return (
            when(character.rlike(r"^\s?\z"), 0)
            .when(character.rlike("[\"'=:<>]"), 1)
            .otherwise(2)
        )

    length = F.length("value")
    digit_count = F.length(extract_digits(col("value")))
    return [
        (length > 12).cast("int") + (length > 24).cast("int"),
        (digit_count > 0).cast("int") + (2 * digit_count > length).cast("int"),
        encode_separator(substring("before", -1, 1)),
        encode_separator(substring("after", 1, 1)),
    ]
