"""Brute-force reference implementations of the operators, used as test oracles."""

import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import xxhash

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").translate(_LOWER))
    shingles = (
        [
            tokens[start : start + shingle_size]
            for start in range(max(1, len(tokens) - shingle_size + 1))
        ]
        if tokens
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def components(fingerprints: set[int], radius: int) -> dict[int, int]:
    """Map each 64-bit fingerprint to its connected component's minimum, linking pairs within Hamming distance `radius`."""
    labels: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        while stack:
            labels[node := stack.pop()] = root
            stack += [
                other
                for other in fingerprints - labels.keys()
                if ((node ^ other) % 2**64).bit_count() <= radius
            ]
    return labels


def statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


_HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _HIGH_CONFIDENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences needed by standard best-fit-decreasing bin packing."""
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)
