"""Parse assignments and their literal values from common source code and config syntax."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_STRING_TYPE_PATTERN = r"(?:[A-Z][a-z]++\[)?&?(?:str|[sS]tring|bytes|SecretStr)[\]?]?"
_TARGET_PATTERN = re.compile(
    rf"""
      <(?P<element>{_NAME_PATTERN})>(?=[^<]*+</)                      # <name>value</name>
    | \b(?:key|name)=["'](?P<attribute>{_NAME_PATTERN})["']\s+value=  # key="name" value="value"
    | (?:\#define|\bENV)[ \t]+(?P<directive>{_NAME_PATTERN})[ \t]+    # #define name value
    | \(["'](?P<argument>{_NAME_PATTERN})["'],[ \t]*(?=["'])          # setenv("name", "value")
    | ://[\w.%-]*+(?P<login>:)(?=[^\s/@]++@)                  # scheme://user:password@host
    | (?<![\w.-])--(?P<option>{_NAME_PATTERN})[ ](?![-=:])            # --name value
    | (?<![\w.-])-*+(?P<variable>{_NAME_PATTERN})["']?\]?             # name = value, "name": value
      (?::[ ]?{_STRING_TYPE_PATTERN}(?=[ ]?=))?                         # name: str = value
      [ \t]*+(?:=>|:=|=(?!=)|:(?!:|//))[ \t]*(?:\(\s*)?
    """,
    re.ASCII | re.VERBOSE,
)
_TERM_PATTERN = re.compile(
    r"""
      [bfru@]{0,2}(?P<fence>\"{3}|'{3}|`)(?P<block>(?s:.*?))(?P=fence)
    | [bfru@]{0,2}(?P<quote>["'])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<call>[\w.:]++[(\[])
    | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&<>(){}\[\]])++)
    """,
    re.VERBOSE,
)
# Target types whose values are unquoted and do not end at the usual delimiters.
_TERM_PATTERNS_BY_TARGET = {
    "element": re.compile(r"\s*+(?P<string>[^<]*[^<\s])"),
    "login": re.compile(r"(?P<string>[^@]++)"),
}
_CONCAT_PATTERN = re.compile(
    r"""
      \s*+(?:\+|\|\||\.\.?(?=[ ]?["'$]))\s*
    | (?<=["'])\s++(?=["'])(?!["'][\w.-]++["'][ ]*+[:=])  # strings side by side, but not a next key
    """,
    re.VERBOSE,
)
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{(\w+)\}|\$(\w+)|%\((\w+)\)s")
_SELF_PREFIX_PATTERN = re.compile(r"^(?:self|this|cls)\.")


@dataclass
class Assignment:
    """A parsed assignment.

    `literals` holds the (start, end) spans of the literals in its value, and `uses` holds the
    indices of the earlier assignments it references.
    """

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)
    is_quoted: bool = False


def _iter_terms(text: str, target: re.Match) -> Iterator[re.Match]:
    """Yield the strings and unquoted tokens concatenated to form the value after `target`."""
    term = _TERM_PATTERNS_BY_TARGET.get(target.lastgroup, _TERM_PATTERN).match(
        text, target.end(), target.endpos
    )
    while term and term.lastgroup != "call":
        yield term
        concat_match = _CONCAT_PATTERN.match(text, term.end(), target.endpos)
        term = concat_match and _TERM_PATTERN.match(
            text, concat_match.end(), target.endpos
        )


def _is_next_target(token: re.Match) -> bool:
    """Check whether an unquoted token starts another assignment, like `a` in `Note: a = 1`."""
    target = _TARGET_PATTERN.match(token.string, token.start(), token.endpos)
    if not target or target.end() < token.end():
        return False
    is_padding = token[0].endswith("=") and target.end() > token.end()
    return not is_padding and bool(
        _TERM_PATTERN.match(token.string, target.end(), token.endpos)
    )


def _add_term(
    assignment: Assignment, term: re.Match, index_by_name: dict[str, int]
) -> None:
    start, end = term.span(term.lastgroup)
    if term.lastgroup != "bare":
        assignment.is_quoted = True
    else:
        names = [_SELF_PREFIX_PATTERN.sub("", name) for name in term[0].split("+")]
        if all(name in index_by_name for name in names):
            assignment.uses += [index_by_name[name] for name in names]
            return
    for placeholder in _INTERPOLATION_PATTERN.finditer(term.string, start, end):
        if placeholder[placeholder.lastindex] in index_by_name:
            assignment.uses.append(index_by_name[placeholder[placeholder.lastindex]])
            if start < placeholder.start():
                assignment.literals.append((start, placeholder.start()))
            start = placeholder.end()
    if start < end:
        assignment.literals.append((start, end))


def parse_assignments(text: str) -> list[Assignment]:
    """Parse all assignments in order, resolving each referenced name to its latest assignment.

    Values are rescanned for nested key-value pairs, as in connection strings and URLs.
    Recursion is limited to one level to keep the runtime linear in the text length.
    """
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}

    def scan(pos: int, end: int, is_inside_value: bool) -> None:
        while target := _TARGET_PATTERN.search(text, pos, end):
            name = (
                "password" if target.lastgroup == "login" else target[target.lastgroup]
            )
            assignment = Assignment(_SELF_PREFIX_PATTERN.sub("", name))
            pos = target.end()
            for term in _iter_terms(text, target):
                if term.lastgroup == "bare" and _is_next_target(term):
                    break
                _add_term(assignment, term, index_by_name)
                if not is_inside_value:
                    scan(*term.span(term.lastgroup), is_inside_value=True)
                pos = term.end()
            index_by_name[assignment.name] = len(assignments)
            assignments.append(assignment)

    scan(0, len(text), is_inside_value=False)
    return assignments
