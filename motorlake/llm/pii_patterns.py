"""Rule-based PII detection using regex patterns and validators."""

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class PatternRule(NamedTuple):
    """A substring prefilter, a regex that captures the candidate in its first group, and a validator for each match."""

    hint: str
    pattern: re.Pattern
    accepts: Callable[[str], bool]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ipv4_address(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card_number(match: str) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


# If the email or IP pattern fails at the start of a run of its leading character class, it fails throughout that run.
# The second alternative in each regex consumes the whole run, which keeps the search linear.
RULES = {
    "email": PatternRule(
        "@",
        re.compile(
            r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": PatternRule(
        ".", re.compile(r"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"), _is_ipv4_address
    ),
    "card": PatternRule("", re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card_number),
    "phone": PatternRule(
        "+",
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation, sorted by start, then rule order."""
    spans = [
        Span(kind, *match.span())
        for kind, rule in RULES.items()
        if rule.hint in text
        for match in rule.pattern.finditer(text)
        if match[1] and rule.accepts(match[1])
    ]
    return sorted(spans, key=lambda span: span.start)
