"""Extract format and context features from candidate spans for the PII classifier."""

import ipaddress
import re
import string

from talkmill.llm.pii.spans import (
    KEY_PREFIXES,
    LEARNED_KINDS,
    SECRET_CUES,
    Span,
    extract_digits,
    passes_luhn,
)

# Cue words that typically precede each PII kind, and those that precede non-PII numbers or codes.
CUES = {
    "spelled_email": "email mail e-mail contact write reach",
    "local_phone": "phone tel telephone call mobile cell fax telefon teléfono téléphone",
    "grouped_card": "card visa mastercard amex credit debit",
    "national_id": "ssn social security taxpayer tin",
    "bank_account": "iban account bank transfer konto",
    "ipv6": "ip ipv6 host client address",
    "birth_date": "born birth dob birthday birthdate geboren",
    "secret": SECRET_CUES,
}
NON_PII_CUES = (
    "order invoice isbn version release build commit checksum sha md5 part model serial sku "
    "ticket tracking total price population published updated page figure item ref"
)

_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_NON_PII_CUE_SET = frozenset(NON_PII_CUES.split())
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 5
_CHAR_CLASSES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)
_WORD = re.compile(r"[^\W_]+")
_PHONE_LAYOUT = re.compile(r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d( \d\d){4}")


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector. The first element is the index of its kind."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 6]
    features = [
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]
    return [float(feature) for feature in (LEARNED_KINDS.index(span.kind), *features)]


def _format_features(kind: str, value: str) -> list[float]:
    shape = value.translate(_CHAR_CLASSES)
    group_lengths = [len(group) for group in _WORD.findall(value)] or [0]
    return [
        _is_well_formed(kind, value),
        len(value),
        shape.count("9"),
        *(shape.count(char_class) / len(value) for char_class in "9aA"),
        *(value.count(separator) for separator in " .-/("),
        *(len(group_lengths), group_lengths[0], group_lengths[-1]),
        sum(a != b for a, b in zip(shape, shape[1:])) / len(value),
        not value.strip(string.hexdigits),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    nearest_words = _WORD.findall(before.lower())[::-1][:_CONTEXT_WORDS]

    def distance_to_cue(cues: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(nearest_words) if word in cues), _CONTEXT_WORDS
        )

    return [
        distance_to_cue(_CUE_SETS[kind]),
        distance_to_cue(_NON_PII_CUE_SET),
        before.rstrip(" \"'").endswith(("=", ":")),
        # Whether the span is a substring of a longer number or token.
        bool(
            re.search(r"(\w[._+/:!#$%-]|\d\)? |\d\)|\(|::|\bdot\W\W?)\Z", before[-6:])
        ),
        bool(re.match(r"[._+/:-]\w| \d|\W\W?(dot|DOT)\b", after)),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    """Validate `value` against its kind's checksum, or its typical format if there is none."""
    match kind:
        case "spelled_email":
            return bool(re.search(r"[@\[({]| dot ", value, re.IGNORECASE))
        case "local_phone":
            return bool(_PHONE_LAYOUT.fullmatch(value))
        case "grouped_card":
            return passes_luhn(extract_digits(value))
        case "national_id":
            return bool(
                re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value)
            )
        case "bank_account":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ipv6":
            return _is_ipv6(value)
        case "secret":
            return value.startswith(KEY_PREFIXES)
    return False


def iban_remainder(account: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
