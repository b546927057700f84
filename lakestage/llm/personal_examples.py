"""Synthetic training sentences for the PII model, for use when no hand-labelled data exists.

All values are randomly generated from templates, not taken from real people.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakestage.llm.personal_candidates import CONTEXT_KEYWORDS, KINDS, passes_luhn
from lakestage.llm.spans import SPANS_TYPE, Span
from lakestage.operators.tasks import Record, map_batches

# Template placeholders: # is a digit, ~ a word, ^ a hex digit, * an integer up to 255, and ! the
# Luhn check digit. The None key holds negative examples that only resemble PII.
_FORMATS = {
    "email": ("~.~@~.com", "~##@~.~.org", "~é@~.fr", "~ @ ~.net", "~ [at] ~ [dot] com")
    + ("~(at)~.de", "~.~ at ~ dot org", "~[at]~[dot]~[dot]es"),
    "ip": ("*.*.*.*", "*[.]*[.]*[.]*", "2001:db8::^^^^:^^^", "fe80::^^^^:^^^^:^^^:^^^^")
    + ("2001:0db8:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",),
    "card": (
        "###############!",
        "#### #### #### ###!",
        "####-####-####-###!",
        "3### ###### ####!",
    )
    + (
        "####.####.####.###!",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": ("(###) ###-####", "###-###-####", "###.###.####", "+# (###) ###-####")
    + (
        "+## ## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
        "0## #### ####",
        "+###########",
    ),
    "national_id": ("###-##-####", "### ## ####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "ES" + "#" * 22,
        "GB## BANK #### #### #### ##",
    ),
    "birth_date": (),
    None: (
        "20##-0#-1#",
        "1#.0#.19##",
        "#/1#/20##",
        "20##-0#-2# 1#:3#",
        "1#:2#:3#",
        "19##-20##",
    )
    + (
        "#.###.###",
        "## ### ###",
        "#.###.###.###",
        "###.######",
        "#.##############",
        "17########",
    )
    + (
        "17###########",
        "978-#-###-#####-#",
        "#######",
        "########",
        "#########",
        "*.*.*.*.*",
    )
    + (
        "#.#.9##.#",
        "^^:^^:^^",
        "# # # # # # # #",
        "## ## ## ## ## ## ## ##",
        "~@#.##.#",
    )
    + ("0000000000000000", "AB##CDEF####", "^^^^^^^^-####-####-####-^^^^^^^^^^^^"),
}
# Formats that count as PII only after a context keyword of the same kind.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": ("##########", "###-####", "### ### ###"),
    "national_id": ("#########",),
    "birth_date": ("19##-0#-1#", "1#.0#.19##", "#/2#/19##"),
}
# Formats that count as PII unless a context keyword indicates otherwise.
_HARD_NEGATIVE_FORMATS = (
    "################",
    "####-####-####-####",
    "###-###-####",
    "###-##-####",
)
_VALUE_PREFIXES = (" ", ": ", " is ", " no. ", " number ", " me on ", "=")
_VALUE_SUFFIXES = (" ", " ", " ", ". ", ", ", "\n", ") ", "! ")


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_word(rng),
        "^": lambda: rng.choice("0123456789abcdef"),
        "*": lambda: str(rng.randrange(256)),
    }
    value = re.sub(r"[#~^*]", lambda match: generators[match[0]](), template)
    if not value.endswith("!"):
        return value
    digits = re.sub(r"\D", "", value)
    return value[:-1] + next(
        digit for digit in string.digits if passes_luhn(digits + digit)
    )


def _sample_keyword_and_value(kind: str | None, rng: random.Random) -> tuple[str, str]:
    if _FORMATS[kind] and rng.random() < 0.5:
        return "", _fill_template(rng.choice(_FORMATS[kind]), rng)
    context_formats = (
        _CONTEXT_DEPENDENT_FORMATS.get(kind, ()) if kind else 2 * _HARD_NEGATIVE_FORMATS
    )
    keyword_prefix = rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(_VALUE_PREFIXES)
    return keyword_prefix, _fill_template(
        rng.choice(_FORMATS[kind] + context_formats), rng
    )


def example(seed: int) -> tuple[str, list[Span]]:
    """Generate a sentence with up to three ground-truth spans (none for a negative example)."""
    rng = random.Random(seed)
    n_spans = rng.choice([0, 0, 0, 1, 1, 2, 3])
    text = "".join(f"{_random_word(rng)} " for _ in range(rng.randrange(4)))
    spans = []
    for kind in rng.sample(KINDS, n_spans) or [None]:
        keyword_prefix, value = _sample_keyword_and_value(kind, rng)
        text += keyword_prefix + value
        spans += [Span(kind, len(text) - len(value), len(text))] if kind else []
        text += rng.choice(_VALUE_SUFFIXES)
    return text + _random_word(rng), spans


def generate_examples(spark: SparkSession, n_examples: int = 8_000) -> DataFrame:
    """Generate a deterministic DataFrame of `text` and ground-truth `spans`."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        seeds = (seed for batch in batches for seed in batch["id"].to_pylist())
        return (dict(zip(("text", "spans"), example(seed))) for seed in seeds)

    schema = StructType.fromDDL(f"text string, spans {SPANS_TYPE}")
    return map_batches(spark.range(n_examples), generate, schema)
