"""PII detection primitives: strict regex matches, loose candidate spans and span features."""

import re

from lakestage.llm.boosting import N_FEATURE_BINS
from lakestage.llm.spans import Span

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "national_id", "iban", "birth_date")
# Any text that contains a strict match or a candidate also matches this pattern.
PREFILTER_PATTERN = r"[0-9@]|(?i:[\[(]at[\])]| dot |[\[(]dot[\])])|[a-fA-F]:[a-fA-F:]"

# The email pattern consumes every run of local-part characters, so no run is scanned twice.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"
_LOOSE_EMAIL_PATTERN = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]++(?: ?(?:@|[\[(]at[\])]) ?| at (?=[\w-]++{_OBFUSCATED_DOT_PATTERN}))"
    rf"[\w-]++(?:(?:\.|{_OBFUSCATED_DOT_PATTERN})[\w-]++)++",
    re.IGNORECASE,
)
_EMAIL_MARKER_PATTERN = re.compile(r"@|[\[(](?:at|dot)[\])]| dot ", re.IGNORECASE)
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.ASCII))
    for kind, pattern in (
        ("ip", r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"),
        ("ip", r"[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
        ("card", r"\d(?:[ .-]?\d){12,18}"),
        ("card", r"\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}"),
        ("phone", r"\+?\(?\d(?:[ ()./-]{0,2}\d){6,14}"),
        ("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
        ("national_id", r"\d{3}([ -]?)\d{2}\1\d{4}"),
        ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"),
        ("birth_date", r"\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4}"),
    )
]
# Regions of text where the candidate patterns can match.
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9:][0-9A-Za-f:./()\[\] -]*")
_MAX_PREFIX_CHARS = 4

# Keywords that signal each kind of PII. Those under None signal a non-personal number.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "security", "taxpayer", "passport"),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    None: (
        *(
            "order",
            "invoice",
            "isbn",
            "version",
            "build",
            "serial",
            "tracking",
            "sku",
            "part",
        ),
        *(
            "total",
            "price",
            "timestamp",
            "published",
            "updated",
            "ticket",
            "section",
            "release",
        ),
    ),
}
_KIND_BY_KEYWORD = {
    word: kind for kind, words in CONTEXT_KEYWORDS.items() for word in words
}
_CONTEXT_CHARS = 32
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")
_UNIT_PATTERN = re.compile(
    r" ?(?:[%€$](?![%€$])|(?:usd|eur|kg|km|ms|bytes|units)\b)", re.IGNORECASE
)
_JOINED_NUMBER = re.compile(r"[.:/-][0-9]")
_NEARBY_NUMBER = re.compile(r"[ ()]{1,2}[0-9]")
N_FEATURES = 24


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_well_formed(kind: str, value: str) -> bool:
    digits = _extract_digits(value)
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in _DIGITS.findall(value)]
        return "." in value and all(
            len(octet) < 4 and int(octet or 0) <= 255 for octet in octets
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1
    return kind == "email" and value[-2:].isalpha()


def find_pattern_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers."""
    email_matches = _EMAIL_PATTERN.finditer(text) if "@" in text else ()
    spans = [Span("email", *match.span()) for match in email_matches if match[1]]
    for kind, pattern in (
        ("ip", _IP_PATTERN),
        ("card", _CARD_PATTERN),
        ("phone", _PHONE_PATTERN),
    ):
        matches = pattern.finditer(text)
        spans += [
            Span(kind, *match.span())
            for match in matches
            if _is_well_formed(kind, match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Find all spans that loosely match a PII format. Candidates may overlap."""
    email_matches = (
        _LOOSE_EMAIL_PATTERN.finditer(text)
        if _EMAIL_MARKER_PATTERN.search(text)
        else ()
    )
    candidates = {Span("email", *match.span()) for match in email_matches}
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        start, end = max(run.start() - _MAX_PREFIX_CHARS, 0), run.end() + 1
        for kind, pattern in _CANDIDATE_PATTERNS:
            candidates |= {
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
            }
    return sorted(candidates)


def extract_span_features(text: str, span: Span) -> list[int]:
    """Return `N_FEATURES` small integers describing a candidate's format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    keyword_kinds = [
        _KIND_BY_KEYWORD[word]
        for word in _LETTERS.findall(before.lower())
        if word in _KIND_BY_KEYWORD
    ]
    features = [
        KINDS.index(span.kind),
        _is_well_formed(span.kind, value),
        len(value),
        sum(map(str.isalpha, value)),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        min(group_lengths),
        len(set(_extract_digits(value))),
        *(value.count(char) for char in " .-(+:@"),
        keyword_kinds[-1:] == [span.kind],
        keyword_kinds[-1:] == [None],
        bool(keyword_kinds) and keyword_kinds[-1] not in (span.kind, None),
        bool(_UNIT_PATTERN.match(after)),
        bool(_JOINED_NUMBER.match(after) or _JOINED_NUMBER.match(before[::-1])),
        bool(_NEARBY_NUMBER.match(after) or _NEARBY_NUMBER.match(before[::-1])),
    ]
    return [min(int(feature), N_FEATURE_BINS - 1) for feature in features]
