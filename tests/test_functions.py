"""Test column functions against pure-Python reference implementations on generated strings."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, transform

from lakestage.functions import text, values
from lakestage.functions.csv_text import split_fields, split_records, write_field
from tests import by_hand
from tests.support import collect_tuples


def _apply(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": texts}))
    return dict(collect_tuples(df.select("text", column_fn(col("text")))))


def _enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def _edit_variants(example):
    """Return variants of `example` with up to two characters replaced, inserted or deleted."""
    rng, variants = random.Random(8), {example}
    for _ in range(3_000):
        characters = list(example)
        for idx in rng.sample(range(len(example)), rng.randint(1, 2)):
            random_char = rng.choice("0001269 -:\t\n٣")
            characters[idx] = rng.choice(
                [random_char, random_char, characters[idx] + random_char, ""]
            )
        variants.add("".join(characters))
    return sorted(variants)


def test_strip_matches_python_whitespace_handling(spark):
    characters = [chr(code_point) for code_point in [*range(0x3100), 0xFEFF, 0x1F600]]
    texts = [*characters, *(f"{c}{c}a{c}b{c}" for c in characters)]
    assert _apply(spark, text.strip, texts) == {value: value.strip() for value in texts}


@pytest.mark.parametrize(
    ("parser", "expected", "texts"),
    [
        (values.number, by_hand.number, _enumerate_strings("09.-+ed ", 5)),
        (values.whole_number, by_hand.whole_number, _enumerate_strings("09.-+e ", 5)),
        (values.iso_date, by_hand.iso_date, _edit_variants("2000-02-29")),
        (values.iso_time, by_hand.iso_time, _edit_variants("2000-02-29 23:50:50")),
        (
            values.day_first_time,
            by_hand.day_first_time,
            _edit_variants("29-02-2000 23:50"),
        ),
    ],
)
def test_parser_matches_reference_implementation(spark, parser, expected, texts):
    assert _apply(spark, parser, texts) == {value: expected(value) for value in texts}


def test_csv_round_trip_preserves_text(spark):
    def round_trip(value):
        record = concat_ws(",", write_field(value), write_field(value))
        return transform(split_records(concat_ws("\r\n", record, record)), split_fields)

    texts = _enumerate_strings('a ,"\r\n\\', 4)
    assert _apply(spark, round_trip, texts) == {
        value: [[value] * 2] * 2 for value in texts
    }
