"""Generate synthetic PII training examples for unlabelled corpora.

Synthetic PII and hard negatives are injected into text sampled from the corpus.
All values are randomly generated; none come from real people.
"""

import random
import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from talkmill.llm.core import documents
from talkmill.llm.core.sampling import bounded_sample
from talkmill.llm.core.tasks import map_batches
from talkmill.llm.pii.detector import SPANS_SCHEMA, SPANS_TYPE
from talkmill.llm.pii.features import CUES, NON_PII_CUES, iban_remainder
from talkmill.llm.pii.spans import KEY_PREFIXES, Span, extract_digits, passes_luhn

# Each template placeholder expands to a random character from its alphabet; ~ expands to a word.
_ALPHABETS = {
    "#": string.digits,
    "%": "2345678",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_DATES = ["1#/0%/19##", "0%.0%.19##", "19##-0%-2#", "%/1#/200#", "200#-11-1#"]
_PLAIN_NUMBERS = [
    "%#########",
    "%## ### ####",
    "0%# ########",
    "%##-####",
    "0%## ### ####",
]
_CODES = [
    "&" * 12,
    "&" * 18,
    "&" * 32,
    "&" * 40,
    "&" * 64,
    "*" * 9 + "#",
    "#" + "*" * 23,
    "~####",
]
_CODES += ["*" * 300, "&" * 512]

# Formats that identify a kind on their own, followed by formats that are PII only after a cue word.
_UNAMBIGUOUS_FORMATS = {
    "spelled_email": [
        "~ at ~ dot com",
        "~ dot ~ at ~ dot edu",
        "~.~ [at] ~ [dot] org",
        "~##(at)~.net",
        "~ AT ~ DOT co DOT uk",
        "~_~ @ ~.com",
        "~{at}~{dot}de",
    ],
    "local_phone": ["(%##) ###-####", "%##-###-####", "%##.###.####", "0% ## ## ## ##"],
    "grouped_card": [
        gap.join(["%###", *["####"] * 3]) for gap in ("", " ", "  ", ".", "-")
    ],
    "national_id": ["%##-%#-%###"],
    "bank_account": [
        "DE00 #### #### #### #### ##",
        "GB00^^^^##############",
        "NL00^^^^##########",
    ],
    "ipv6": [
        "2001:db8:&&&&:&&&&:&&&:&&&&:&&&&:&&&&",
        "2a0#:&&&&::&&&:&&",
        "fe80::&&&&:&&&&:&&&#",
    ],
    "secret": [
        prefix + suffix for prefix in KEY_PREFIXES for suffix in ("^" * 16, "*" * 32)
    ],
}
_CUE_DEPENDENT_FORMATS = {
    "spelled_email": ["~ at ~.com"],
    "local_phone": _PLAIN_NUMBERS,
    "national_id": ["%########", "%## %# ####"],
    "birth_date": _DATES,
    "secret": [*_CODES, "~!##~"],
}
# Secrets that are detectable only when assigned to a cue word. The last format must be quoted.
_ASSIGNED_VALUE_FORMATS = [
    "~",
    "~~",
    "*" * 12,
    "~@~#",
    "~-~-~!",
    "%###",
    ".".join(["*" * 40] * 3),
    "~ ~ ~",
]
_ASSIGNMENT_OPERATORS = ["=", " = ", ": ", '="', '": "']
_NON_PII_FORMATS = [
    *_DATES,
    *_PLAIN_NUMBERS,
    *_CODES,
    *(
        "%######",
        "%########",
        "% ### ###",
        "%#.###.###",
        "19##-20##",
        "978-#-###-#####-#",
    ),
    *(
        "%#:%#:%#",
        "&&:&&:&&:&&:&&:&&",
        "#.#.####.###",
        "## ## ## ## ## ## ##",
        "%.########",
    ),
    *(
        "~ at ~.com",
        "~-##-~",
        "~_v#",
        "^^##^^^^####",
        "&&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&&",
    ),
    *(
        "1###.####.####.####",
        "1###############",
        "19## 19## 20## 20##",
        "AB## #### #### ####",
    ),
]
_JOINERS = [" ", " ", ": ", "=", " is ", ' = "', " number ", " me on "]
# Digits adjacent to a card number, which break the checksum if a pattern matches the whole run.
_CARD_CONTEXT_FORMATS = ["", "1#/%#", "%##", "%#.%#"]


def planted_examples(
    docs: DataFrame, *, passages: int = 500, per_passage: int = 24
) -> DataFrame:
    """Generate examples (``text``, ``spans``) using words from at most `passages` documents."""
    sample = bounded_sample(documents.select_texts(docs), passages, "doc_id", "text")
    return map_batches(
        sample,
        partial(_inject_examples, per_passage),
        f"text string, spans {SPANS_SCHEMA}",
    )


def _inject_examples(per_passage: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts, spans = [], []
    for passage in batch["text"].to_pylist():
        rng = random.Random(passage)
        # Use only alphabetic words, because any PII already in the corpus is unlabelled.
        words = re.findall(r"(?<!\S)[^\W\d_]{1,30}[.,]?(?!\S)", passage) or ["and"]
        for _ in range(per_passage):
            text, example_spans = _generate_example(rng, words)
            texts.append(text)
            spans.append(example_spans)
    return pa.record_batch({"text": texts, "spans": pa.array(spans, SPANS_TYPE)})


def _generate_example(rng: random.Random, words: list[str]) -> tuple[str, list[Span]]:
    draw = rng.random()
    if draw < 0.5:
        kind, template, cues, has_cue = (
            None,
            rng.choice(_NON_PII_FORMATS),
            NON_PII_CUES,
            draw < 0.2,
        )
    else:
        templates = _UNAMBIGUOUS_FORMATS if draw < 0.8 else _CUE_DEPENDENT_FORMATS
        kind = rng.choice(list(templates))
        template, cues, has_cue = rng.choice(templates[kind]), CUES[kind], draw >= 0.7
    joiners = _JOINERS
    if draw >= 0.96:
        kind, template, cues = (
            "secret",
            rng.choice(_ASSIGNED_VALUE_FORMATS),
            CUES["secret"],
        )
        joiners = [
            op
            for op in _ASSIGNMENT_OPERATORS
            if " " not in template or op.endswith('"')
        ]
    value = _with_checksum(kind, _fill_template(rng, template))
    cue = rng.choice(cues.split()) + rng.choice(joiners) if has_cue else ""
    prefix = " ".join([*rng.choices(words, k=rng.randrange(8)), cue])
    suffix = " ".join(
        ['"' * cue.endswith('"'), *rng.choices(words, k=rng.randrange(4))]
    )
    if kind == "grouped_card":
        left, right = (
            _fill_template(rng, rng.choice(_CARD_CONTEXT_FORMATS)) for _ in range(2)
        )
        prefix = f"{prefix}{left} "
        suffix = f" {right}{suffix}"
    spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return prefix + value + suffix, spans


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_char(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_char, template))


def _with_checksum(kind: str | None, value: str) -> str:
    if kind == "grouped_card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(card for card in candidates if passes_luhn(extract_digits(card)))
    if kind == "bank_account":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
