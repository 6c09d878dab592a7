import hashlib
import hmac
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swipelake.functions.conditions import is_in_values
from swipelake.functions.csv import (
    field_at,
    has_open_quote,
    is_well_formed,
    split_fields,
)
from swipelake.functions.money import truncate_to_int
from swipelake.functions.parsing import read_decimal, read_time
from swipelake.functions.text import fingerprint, hmac_sha256, mask_card
from tests.builders import make_df, get_physical_plan
from tests.comparison import assert_same_rows, collect_rows


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(
        collect_rows(df.select("text", column_fn(F.col("text")).alias("result")))
    )


def test_read_decimal_rounds_half_away_from_zero(spark):
    expected = {
        "1.239": "1.24",
        "-0.005": "-0.01",
        "  +1.5 ": "1.50",
        ".5": "0.50",
        "5.": "5.00",
        "1E+3": "1000.00",
        "15e-00001": "1.50",
        "9999999999.994": "9999999999.99",
        "0e50": "0.00",
        "1e-999999999": "0.00",
    }
    assert apply_to_texts(spark, read_decimal, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_read_decimal_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "NaN",
        "1,473.55",
        "₹5",
        "\t1",
        "1\n",
        "१२",
        "1d",
        "1e",
        "9999999999.995",
    ]
    assert set(
        apply_to_texts(spark, read_decimal, [*texts, "1e99999999999"]).values()
    ) == {None}


def test_read_time_requires_exact_format(spark):
    invalid = [
        None,
        "2025-08-18",
        "2025-08-18T21:56:06",
        "2025-8-18 21:56:06",
        "2025-02-29 00:00:00",
        "2025-08-18 24:00:00",
        "2025-08-18 23:59:60",
        "2025-08-18 21:56:06 ",
        "2025-08-18 21:56:06\n",
        "0000-01-01 00:00:00",
    ]
    expected = {
        **dict.fromkeys(invalid),
        "2024-02-29 21:56:06": datetime(2024, 2, 29, 21, 56, 6),
    }
    assert apply_to_texts(spark, read_time, expected) == expected


def test_read_time_parses_custom_formats_strictly(spark):
    expected = {
        "18/08/2025": datetime(2025, 8, 18),
        "1/8/2025": None,
        "31/02/2025": None,
    }
    assert (
        apply_to_texts(spark, lambda text: read_time(text, "dd/MM/yyyy"), expected)
        == expected
    )


def test_is_in_values_pushes_down_filter_for_arbitrary_strings(spark, root):
    values = ["", "it's", "back\\", "${env:HOME}", "😀", "007"]
    make_df(spark, zip([*values, "7", "its", None]), "text string").write.parquet(root)
    df = spark.read.parquet(root)
    assert_same_rows(df.filter(is_in_values("text", values)), zip(values))
    assert "PushedFilters: [In(text" in get_physical_plan(
        df.filter(is_in_values("text", values))
    )
    assert df.filter(is_in_values("text", [])).isEmpty()


def test_parses_csv_fields(spark):
    expected = {
        "a,,b,": ["a", None, "b", None],
        ' a ,"b,c",""': [" a ", "b,c", None],
        r'"say \"hi\"","end\\",c\d': ['say "hi"', "end\\", "c\\d"],
        'in"side,b': ['in"side', "b"],
        'a,"cut, short': ["a", "cut, short"],
        ',"x"': [None, "x"],
        '"' + "long" * 50_000 + '",b': ["long" * 50_000, "b"],
    }

    def parse_fields(line):
        return F.transform(
            split_fields(line), lambda _, index: field_at(split_fields(line), index)
        )

    assert apply_to_texts(spark, parse_fields, expected) == expected


def test_truncate_to_int_rounds_toward_zero_and_clamps_on_overflow(spark):
    expected = {
        "1.99": 1,
        "-1.99": -1,
        "9999999999": 2**31 - 1,
        "-9999999999": -(2**31),
    }
    expected[None] = None
    assert (
        apply_to_texts(
            spark, lambda text: truncate_to_int(read_decimal(text)), expected
        )
        == expected
    )


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", None),
        ("", "abc"),
        ("-", "abc"),
    ]
    fingerprints_df = make_df(spark, rows * 2, "one string, two string").select(
        fingerprint("one", "two")
    )
    assert fingerprints_df.distinct().count() == len(rows)


# These secrets are dummy test values.
@pytest.mark.parametrize("secret", [b"", b"short", b"longer than a block " * 5])
def test_hmac_sha256_matches_standard_library(spark, secret):
    names = ["ann", "", "Ünï 😀"]
    expected = {
        name: hmac.new(secret, name.encode(), hashlib.sha256).hexdigest()
        for name in names
    }
    tokens = apply_to_texts(
        spark, lambda text: hmac_sha256(text, secret), [*names, None]
    )
    assert tokens == {**expected, None: None}


def test_mask_card_shows_at_most_four_digits(spark):
    # These card numbers are dummy test values.
    expected = {
        "0012-3456 78": "XXXXXX5678",
        "12345": "X2345",
        "12 34": None,
        "१२३४५": None,
    }
    assert apply_to_texts(spark, mask_card, expected) == expected


def test_distinguishes_unclosed_quotes_from_well_formed_records(spark):
    well_formed = ["", "a,b", '"a\nb",c', r'"a\"b\\",c']
    unclosed = ['a,"b', 'a",b', r'"a\"']
    continuation_line = 'a",b,"c'
    lines = [*well_formed, *unclosed, continuation_line]
    assert apply_to_texts(spark, is_well_formed, lines) == {
        line: line in well_formed for line in lines
    }
    assert apply_to_texts(spark, has_open_quote, lines) == {
        line: line in unclosed for line in lines
    }
