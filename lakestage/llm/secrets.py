"""Secret detection and redaction using regex patterns and data-flow analysis of literals."""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakestage.llm.assignments import Assignment, parse_assignments
from lakestage.llm.spans import Span, detect_spans, redact_text

PATTERN_KINDS = ("assign", "access", "hex")
_KINDS = (*PATTERN_KINDS, "literal")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")
_MIN_SECRET_LENGTH = 6

# Identifier suffixes, mapped to the confidence that the identifier holds a secret.
_SENSITIVITY_BY_SUFFIX = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "(?:api|access|private|secret|signing|encryption|master|license)_?key": 1.0,
    "credentials?": 0.9,
    "token": 0.9,
    "_pwd": 0.9,
    "_pass": 0.8,
    "_auth(?:orization)?": 0.7,
    "_key": 0.55,
    "_salt": 0.55,
}
_SUFFIX_PATTERNS = [
    (re.compile(rf"{suffix}(?:_(?:\d+|value|str|string|hex|b_64|prod|dev))?$"), weight)
    for suffix, weight in _SENSITIVITY_BY_SUFFIX.items()
]
_PREFILTER_PATTERN = (
    "AKIA|[0-9a-f]{24}|://[^/]*@|(?i:pass|secret|key|credential|token|pwd|auth|salt)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"(.)\1*|<.*>|\[.*\]|[$#]?\{.*\}|%\(\w+\)s|(?-i:\$[A-Z_]+)|your[\w -]*|change_?me"
    r"|none|null|true|false|undefined|example|(?:process\.env|settings|config|self|this)\.[\w.]+",
    re.IGNORECASE,
)
# Signals that a value is not a plain word: digits, internal capitals and internal punctuation.
_COMPLEXITY_PATTERNS = [
    re.compile(pattern) for pattern in (r"[0-9]", r"[a-z][A-Z]", r"[^\w\s'-]\w")
]


def name_sensitivity(name: str) -> float:
    """Score a name from 0 to 1 by its suffix: `dbPassword` is sensitive, `password_file` is not."""
    normalized = "_" + "_".join(_NAME_WORD_PATTERN.findall(name)).lower()
    return max(
        (weight for pattern, weight in _SUFFIX_PATTERNS if pattern.search(normalized)),
        default=0.0,
    )


def _score_values(text: str, assignments: list[Assignment]) -> list[float]:
    """Score each assignment's full value from 0 to 1 by how much it resembles a secret.

    Only a constant's length and signals are propagated, so `a = a + a` cannot exhaust memory.
    """
    lengths, signals, scores = [], [], []
    for assignment in assignments:
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        literal_text = (
            "" if _PLACEHOLDER_PATTERN.fullmatch(literal_text) else literal_text
        )
        literal_signals = {
            regex.pattern
            for regex in _COMPLEXITY_PATTERNS
            if regex.search(literal_text)
        }
        literal_signals |= {"quoted"} if assignment.is_quoted else set()
        signals.append(
            literal_signals.union(
                *(signals[source_idx] for source_idx in assignment.uses)
            )
        )
        lengths.append(
            min(
                len(literal_text)
                + sum(lengths[source_idx] for source_idx in assignment.uses),
                100,
            )
        )
        raw_score = 0.35 + 0.2 * len(signals[-1]) + min(lengths[-1], 24) / 200
        scores.append(min(raw_score, 1.0) if lengths[-1] >= _MIN_SECRET_LENGTH else 0.0)
    return scores


def _find_literal_spans(text: str, min_score: float) -> list[Span]:
    """Find literals that flow into an assignment scoring at least `min_score`.

    Each literal takes the highest score among the assignments it flows into.
    """
    assignments = parse_assignments(text)
    scores = [
        value_score and value_score * name_sensitivity(assignment.name)
        for assignment, value_score in zip(
            assignments, _score_values(text, assignments)
        )
    ]
    for idx in reversed(range(len(assignments))):
        for source_idx in assignments[idx].uses:
            scores[source_idx] = max(scores[source_idx], scores[idx])
    return [
        Span("literal", start, end, score)
        for assignment, score in zip(assignments, scores)
        if score >= min_score
        for start, end in assignment.literals
    ]


def secret_spans(
    text: str, min_score: float = 0.5, values_only: bool = False
) -> list[Span]:
    """Return the secret spans in `text`, ordered by start offset, then kind. See `scan_secrets`.

    With `values_only`, an `assign` span covers only the value and excludes the name.
    """
    assignment_matches = [
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_SECRET_LENGTH
    ]
    spans = [
        Span("assign", *match.span(2 if values_only else 0))
        for match in assignment_matches
    ]
    spans += [
        Span("access", *match.span())
        for match in _AWS_ACCESS_KEY_PATTERN.finditer(text)
    ]
    spans += [Span("hex", *match.span()) for match in _HEX_PATTERN.finditer(text)]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    literals = _find_literal_spans(text, min_score)
    spans += [span for span in literals if not all(covered[span.start : span.end])]
    return sorted(
        spans, key=lambda span: (span.start, _KINDS.index(span.kind), span.end)
    )


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` for each row, without a shuffle.

    Three kinds come from regex patterns and may overlap: `assign` (a name such as `token` with a
    value of six or more characters), `access` (an AWS access key ID) and `hex` (24 or more
    lowercase hex digits). The fourth, `literal`, covers secrets the patterns miss. The text is
    parsed into assignments, constants are propagated through variables, concatenation and
    interpolation, and a literal is reported if it flows into a sensitive name with a score of at
    least `min_score`.

    Null or empty text yields no spans, and long text is never truncated. Rows are processed
    independently, so duplicate rows and null IDs are preserved. Other columns are ignored.
    """
    find_spans = partial(secret_spans, min_score=min_score)
    return docs.select(
        "doc_id",
        detect_spans(col("text"), find_spans, _PREFILTER_PATTERN).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each detected secret value with `mask`. Null text and other columns are unchanged."""
    find_spans = partial(secret_spans, min_score=min_score, values_only=True)
    return docs.withColumn(
        "text", redact_text(col("text"), find_spans, _PREFILTER_PATTERN, mask)
    )
