"""Small test corpora. All text, credentials and personal data are synthetic."""

import random
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "part",
    "start",
    "row",
    "spans",
    "kept",
    "shard",
    "tokens",
    "payload",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


_SCHEMA = pa.schema(zip(Doc._fields, [pa.int64(), *[pa.string()] * 3, pa.int64()]))
_SYLLABLES = ("ka", "lo", "mi", "ten", "ur", "sa", "vé", "do", "ri", "an", "pe", "ol")
_FILLERS = ("the", "of", "and", "a", "to", "in")


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed, n_words):
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])[0]
        parts.append((rng.choice(_FILLERS) if rng.random() < 0.3 else word) + separator)
    return "".join(parts).strip()


def edge_case_docs():
    duplicate_text = generate_text(1, 120)
    return [
        Doc(0, None),
        Doc(1, "", source=""),
        Doc(2, " \t\n\x0b\x0c\r", lang=None, source="blank"),
        Doc(3, "Été 😀 a b c\x00\x1c", source="é"),
        Doc(4, duplicate_text),
        Doc(4, duplicate_text),
        Doc(4, generate_text(2, 90)),
        Doc(5, duplicate_text, source=None),
        Doc(None, duplicate_text + " more"),
        Doc(None, generate_text(3, 70), source="😀"),
        Doc(None, None, None, None),
        Doc(-(2**62), generate_text(4, 30_000), source="Books"),
        Doc(2**62 + 1, "x" * 70_000 + " " + "x" * 69_999 + "y"),
        Doc(6, "same line\n\n\nsame line\n \n \nsame line \nsame line"),
        Doc(7, "one two three " * 40),
        *(
            Doc(n, generate_text(n, 60 + 7 * n), source=f"s{n % 3}")
            for n in range(10, 50)
        ),
    ]


def to_dataframe(spark, rows):
    """Build a three-partition DataFrame from the rows, with CONFLICTING_COLUMNS appended."""
    table = pa.Table.from_pylist([Doc(*row)._asdict() for row in rows], _SCHEMA)
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)
