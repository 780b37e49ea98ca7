"""Detect PII that a regex and a validation check can identify without context."""

import regex

# Dict order breaks ties between spans with the same start. (*SKIP) does not change what matches;
# it avoids retrying the match at every position in a long run of letters or digits.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]++)++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_COMPILED = {kind: regex.compile(pattern) for kind, pattern in PATTERNS.items()}
_NOT_DIGITS = regex.compile("[^0-9]+")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each pattern's valid, leftmost non-overlapping matches."""
    spans = [
        (kind, *match.span())
        for kind, pattern in _COMPILED.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_valid(kind: str, candidate: str) -> bool:
    digits = _NOT_DIGITS.sub("", candidate)
    match kind:
        case "ip":
            octets = (octet.lstrip("0") for octet in candidate.split("."))
            return all((len(octet), octet) <= (3, "255") for octet in octets)
        case "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
    return True
