"""Tests for column expressions using hand-picked input values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from firmlink.functions.rules import is_business_number
from firmlink.functions.text import (
    core_name,
    normalized,
    stripped,
    trigrams,
    unaccented,
    words,
)
from firmlink.functions.times import written_date
from firmlink.functions.urls import host, host_label
from tests.comparing import create_df

CASES = {
    normalized: {" Café Ltd ": "café ltd", "\tA\xa0": "\ta\xa0", None: None},
    stripped: {"\xa0\t a b\u3000\n": "a b", "\u200ba": "\u200ba", None: ""},
    words: {"O'Neil & SÖHNE-24": ["o", "neil", "söhne", "24"], "--": [], None: None},
    unaccented: {"zürich café 公司": "zurich cafe 公司"},
    trigrams: {"ab": [], "aaaa": ["aaa"], "a🌿\nb": ["a🌿\n", "🌿\nb"]},
    core_name: {
        "The Trustee for Wattle Trust": "wattle trust",
        "Co-op Mulga & Co. Pty. Ltd.": "co op mulga",
        "The Trustee Forum": "the trustee forum",
        "The Trustee for Pty Ltd": "",
        "Taco": "taco",
    },
    host: {
        "HTTP://A.Example/x://y": "a.example",
        "http://u@a.example:80?x": "u@a.example:80?x",
        "http://a.example://b": "a.example",
        "http:///a.b": "",
        "a.example": "",
        None: None,
    },
    host_label: {
        "www.a-b.example": "ab",
        "www.www.a": "www",
        "intranet": "intranet",
        "www.": "",
    },
    is_business_number: {
        "0" * 11: True,
        "0" * 11 + "\n": False,
        "١" * 11: False,
        "1": False,
        None: False,
    },
    written_date: {
        "20240229": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(["20230229", "00000101", "2001-2-3", "2001-0203"]),
        **dict.fromkeys([" 20010203", "20010203\n", "", None]),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    input_df = create_df(spark, zip(CASES[function]), "value string")
    assert (
        dict(input_df.select("value", function(col("value"))).collect())
        == CASES[function]
    )
