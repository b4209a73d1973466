"""Regex matching and rule-based validation of PII in standard formats."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """An entity of type ``KINDS[kind]`` at code points ``start:end``. Sorts by start, then kind."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Check whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 12 <= len(extract_digits(match)) <= 19 and passes_luhn(extract_digits(match))


def _is_phone(match: str) -> bool:
    return 9 <= len(extract_digits(match)) <= 15


# Maps each kind to (regex prefix, regex suffix, match validator).
_PATTERNS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": (r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+", r"(?:\.[0-9]+){3}", _is_ip),
    "card": (r"[0-9]", r"(?:[ -]?[0-9])+", _is_card),
    "phone": (r"\+", r"[0-9][ ().0-9-]+[0-9]", _is_phone),
}


def match_patterns(texts: pa.Array) -> list[list[Span]]:
    """Return the sorted spans for each text.

    Matches are leftmost and non-overlapping within a kind. Rejected matches are not rescanned.
    """
    spans = [[] for _ in range(len(texts))]
    for kind, name in enumerate(KINDS):
        prefix, suffix, is_valid = _PATTERNS[name]
        # Consume the whole prefix even without a suffix; rescanning inside it would be quadratic.
        regex = re.compile(f"{prefix}({suffix})?")
        has_match = pc.match_substring_regex(texts, prefix + suffix).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match):
            for match in regex.finditer(texts[row].as_py()):
                if match[1] and is_valid(match[0]):
                    spans[row].append(Span(match.start(), kind, match.end()))
    return [sorted(row_spans) for row_spans in spans]
