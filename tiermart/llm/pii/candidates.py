"""Generate candidate PII spans and extract their format and context features.

Candidate generation favours recall: spans overlap, and most are false positives such as order
numbers, dates and hashes. Every generator runs in time linear in the text length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

from tiermart.llm.pii.certain import KINDS, Span, digits_of, is_card

# Cue words that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "email mail contact write correo courriel".split(),
    "ip": "ip ipv6 host client login address".split(),
    "card": "card visa mastercard amex karte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono".split(),
    "national_id": "ssn security passport taxpayer ausweis passeport dni".split(),
    "iban": "iban account konto compte cuenta".split(),
    "birth_date": "born dob birthday birth geboren naissance nacimiento".split(),
    "secret": "password passwd pwd token secret key apikey bearer passwort contraseña".split(),
}
# Cue words that precede non-PII numbers and codes.
NON_PII_CUES = (
    "order invoice isbn sku part serial ticket version build commit sha checksum md5 total price "
    "population published updated status ref tracking bestellung commande pedido"
).split()
# API key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ghp_", "xoxb-", "sk_live_", "AIza")

_KIND_OF_CUE = {word: kind for kind, words in CUES.items() for word in words}
_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_SEPARATORS = " .-/():_@["
_MAX_GROUPS = 7

_AT, _DOT = (rf" ?[\[({{]{word}[\])}}] ?| {word} " for word in ("at", "dot"))
# Regex-based candidate generators. The first capture group is the span.
_PATTERNS = tuple(
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.+-])([\w.+-]++(?:{_AT}| ?@ ?)[\w-]++(?:(?:\.|{_DOT})[\w-]++){{1,8}})",
        ),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
        (
            "birth_date",
            r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        ),
        ("secret", r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.)])"""),
        (
            "secret",
            r"(?<![\w+/-])(?=[A-Za-z]?[a-z]*+[A-Z0-9_-])([A-Za-z0-9_+/-]{16,}+)",
        ),
    )
)
_NUMBER_RUN = re.compile(r"[+(]{0,2}[0-9]++(?:[ ().\-/]{1,2}[0-9]++)*+")
_NUMBER_GROUP = re.compile(r"[+(]{0,2}([0-9]+)")
# Prefilter: every candidate match contains a digit or symbol, a spelled-out email address, or a
# character run long enough to be a key.
_TRIGGERS = tuple(
    map(
        re.compile,
        (r"[0-9@=:_\[({]", r" at [\w-]++(?:\.| dot )[\w-]", r"[A-Za-z+/-]{16}"),
    )
)
_LETTERS = re.compile(r"[^\W\d_]+[0-9]?")
_PART = re.compile(r"[^\W_]+")


def _may_contain_pii(text: str) -> bool:
    return any(trigger.search(text) for trigger in _TRIGGERS)


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each line that may contain PII. Spans never cross a line break."""
    start = 0
    for line in text.split("\n") if _may_contain_pii(text) else ():
        if _may_contain_pii(line):
            yield start, start + len(line)
        start += len(line) + 1


def _number_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield candidates from adjacent digit groups, since one run may contain several numbers."""
    groups = list(_NUMBER_GROUP.finditer(text, start, end))
    for index, first in enumerate(groups):
        num_digits = 0
        for num_groups, last in enumerate(groups[index : index + _MAX_GROUPS], 1):
            num_digits += len(last[1])
            format_checks = {
                "ip": num_groups == 4
                and text.count(".", first.start(), last.end()) == 3,
                "card": 13 <= num_digits <= 19,
                "phone": 7 <= num_digits <= 15,
                "national_id": num_digits == 9 and num_groups <= 3,
            }
            yield from (
                Span(k, first.start(), last.end())
                for k, passed in format_checks.items()
                if passed
            )


def find_candidate_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the candidate spans between `start` and `end`, which must be line boundaries."""
    for run in _NUMBER_RUN.finditer(text, start, end):
        yield from _number_spans(text, *run.span())
    for kind, pattern in _PATTERNS:
        for match in pattern.finditer(text, start, end):
            yield Span(kind, *match.span(1))


def iban_remainder(text: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _passes_validation(kind: str, value: str, parts: list[str]) -> bool:
    match kind:
        case "card":
            return is_card(value)
        case "iban":
            return iban_remainder(value) == 1
        case "ip" if ":" in value:
            return len(parts) == 8 or value.count("::") == 1
        case "ip":
            return all(len(part) <= 3 and int(part) <= 255 for part in parts)
        case "email":
            return parts[-1].isalpha() and parts[-1].islower() and len(parts[-1]) <= 4
        case _:
            return value.startswith(KEY_PREFIXES)


def _character_class(character: str) -> int:
    if character.isalnum():
        return 1 if character.isalpha() else 6
    return next(
        (
            code
            for code, chars in ((0, " \n"), (2, "\"'"), (3, "=:"))
            if character in chars
        ),
        4,
    )


def _distance(words: list[str], predicate) -> int:
    return next((i for i, word in enumerate(words) if predicate(word)), _CONTEXT_WORDS)


def describe(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: kind, format, surrounding characters and cue words."""
    kind, start, end = span
    value = text[start:end]
    parts = _PART.findall(value) or [""]
    digits = digits_of(value)
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + 2]
    context_words = _LETTERS.findall(before.rpartition("\n")[2].lower())[
        : -_CONTEXT_WORDS - 1 : -1
    ]
    char_probs = [count / len(value) for count in Counter(value).values()]
    return [
        *(kind == other for other in KINDS),
        _passes_validation(kind, value, parts),
        len(value),
        len(digits),
        int(digits[:1] or -1),
        value.startswith("+"),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(prob * log2(prob) for prob in char_probs),
        len(parts),
        len(parts[0]),
        len(parts[-1]),
        min(map(len, parts)),
        max(map(len, parts)),
        *map(value.count, _SEPARATORS),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:])),
        len(digits_of(before[-6:])),
        _distance(context_words, lambda word: _KIND_OF_CUE.get(word) == kind),
        _distance(context_words, lambda word: _KIND_OF_CUE.get(word, kind) != kind),
        _distance(context_words, lambda word: word in NON_PII_CUES),
    ]
