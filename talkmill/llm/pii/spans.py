"""Find rule-based and candidate PII spans. Every pattern runs in linear time within a line."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


# A (pattern, validator) pair for each *base* kind, which is redacted regardless of context. The
# first two patterns also consume incomplete matches to avoid rescanning from every offset in them.
_BASE_RULES: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}

# Prefixes of common API and access keys.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-", "AIza")
SECRET_CUES = "password passwd pwd secret token key apikey bearer passwort"

_API_KEY = rf"(?:{'|'.join(KEY_PREFIXES)})[\w-]{{16}}"
_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOTTED_PART = r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[\w-]{2,63}+)"
_DOMAIN = rf"[\w-]{{1,63}}+{_DOTTED_PART}{{1,4}}"
# Tuned for recall only. Each pattern is tried at every word start, so candidates can overlap.
_CANDIDATE_PATTERNS = {
    kind: re.compile(rf"(?<![A-Za-z0-9])(?=({pattern})(?![A-Za-z0-9]))", re.ASCII)
    for kind, pattern in {
        "spelled_email": rf"(?i:\w[\w.+-]{{0,63}}+{_DOTTED_PART}{{0,2}}{_AT}{_DOMAIN})",
        "local_phone": r"\(?\d(?:(?:[ ./-]|\) ?| \()?\d){6,12}",
        "grouped_card": r"\d{4}(?:[ ./-]{0,2}\d{4}){3}|\d{4}[ .-]?\d{6}[ .-]?\d{5}",
        "national_id": r"\d{3}[ -]?\d{2}[ -]?\d{4}",
        "bank_account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?",
        "ipv6": r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
        "birth_date": r"\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2}",
        "secret": rf"(?={_API_KEY}|[A-Za-z_+!#$%-]{{0,63}}+\d)[^\W_][\w+!#$%-]{{6,254}}[^\W_]",
    }.items()
}

# Overlapping matches need a length limit to stay linear. These two searches don't overlap, so they
# need none: whole tokens containing a digit or key prefix, and whole values assigned to a cue word.
_TOKEN = re.compile(r"[^\W_][\w+!#$%-]{6,}[^\W_]", re.ASCII)
_KEY_LIKE_PATTERN = re.compile(rf"\d|{_API_KEY}", re.ASCII)
_SECRET_ASSIGNMENT = re.compile(
    rf"""(?<![A-Za-z0-9])(?i:{"|".join(SECRET_CUES.split())})["']?[ \t]*+(?:=>|:=|[=:])[ \t]*+"""
    r"""(?:"((?:\\.|[^"\\])++)"|'((?:\\.|[^'\\])++)'|["']?+(\S*[^\s.,;"')\]}]))""",
    re.ASCII,
)

BASE_KINDS = tuple(_BASE_RULES)
LEARNED_KINDS = tuple(_CANDIDATE_PATTERNS)
KINDS = BASE_KINDS + LEARNED_KINDS

# Every line containing a span matches this pattern, so all other lines can be skipped.
PREFILTER_PATTERN = (
    _API_KEY + r"|[0-9@:=]|(?i:[\[({](?:at|dot)[\])}]| dot | at [a-z-]+\.[a-z])"
)
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN, re.ASCII)


def find_candidate_lines(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of each line that matches the prefilter."""
    lines, end = [], 0
    while match := _PREFILTER_REGEX.search(text, end):
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        lines.append((text.rfind("\n", 0, match.start()) + 1, end))
    return lines


def find_base_spans(text: str, lines: list[tuple[int, int]]) -> list[Span]:
    """Return each base kind's leftmost non-overlapping matches, excluding invalid ones."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_RULES.items()
        for match in _matches(pattern, text, lines)
        if is_valid(match[0])
    ]


def find_candidate_spans(
    text: str, lines: list[tuple[int, int]], base_spans: list[Span]
) -> list[Span]:
    """Return the distinct candidate spans that are not fully covered by `base_spans`."""
    covered = bytearray(len(text))
    for span in base_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    candidates = [
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS.items()
        for match in _matches(pattern, text, lines)
    ]
    distinct = dict.fromkeys([*candidates, *_find_assigned_secrets(text, lines)])
    return [span for span in distinct if covered.find(0, span.start, span.end) >= 0]


def in_order(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by the position of their kind in `KINDS`."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_assigned_secrets(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    for match in _matches(_TOKEN, text, lines):
        if _KEY_LIKE_PATTERN.search(match[0]):
            yield Span("secret", *match.span())
    for match in _matches(_SECRET_ASSIGNMENT, text, lines):
        yield Span("secret", *match.span(match.lastindex))


def _matches(
    pattern: re.Pattern, text: str, lines: list[tuple[int, int]]
) -> Iterator[re.Match]:
    for start, end in lines:
        yield from pattern.finditer(text, start, end)
