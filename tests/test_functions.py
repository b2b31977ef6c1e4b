"""Test the scalar parsing functions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from staylens.functions import hosts, parsing, text
from tests.support.session import session_settings
from tests.support.tables import create_df

CASES = {
    parsing.parse_flag: {"t": True, "f": False, "T": False, "true": False, None: False},
    parsing.price_digits: {
        "$1,250.00": 125000,
        "$85": 85,
        "-$5.00": 500,
        "2147483647": 2147483647,
        "2147483648": None,
        "free": None,
        "٣": None,
        None: None,
    },
    parsing.price_amount: {
        "$1,250.00": Decimal("1250.00"),
        "$85": Decimal("85.00"),
        "-$5.005": Decimal("-5.01"),
        "9" * 16: Decimal("9" * 16),
        "9" * 17: None,
        "0." + "4" * 60: Decimal("0.44"),
        "1.2.3": None,
        "5-": None,
        "free": None,
    },
    parsing.parse_percent: {
        "93%": 93,
        "99.5%": 99,
        " -7 % ": -7,
        "93\n": None,
        ".5": None,
        "1e2": None,
        "2147483648": None,
        "N/A": None,
        "": None,
        None: None,
    },
    parsing.parse_key: {
        "0042": 42,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "+1": None,
        " 1": None,
        "1\n": None,
        "1.0": None,
    },
    parsing.parse_day: {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024-02-09 ": None,
        "0000-01-01": None,
    },
    hosts.response_grade: {
        "within an hour": 4,
        "within a few hours": 3,
        "within, a day": 2,
        "a few days or more": 1,
        "Within an hour": 0,
        "N/A": 0,
        None: 0,
    },
    text.tokenize: {
        "Wasn't BAD, café’s 2nd": ["wasn't", "bad", "caf", "s", "nd"],
        "": [],
        None: None,
    },
    text.amenity_list: {
        '{Wifi, "Free parking",Wifi,wifi,}': ["Wifi", "Free parking", "wifi"],
        "{}": [],
        None: None,
    },
    text.street_key: {
        "ÉLM  St.,Stone\tAve": "élm street stone avenue",
        "3rd Rd": "3rd road",
        " ,. ": "",
        None: None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(spark, function, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_df(
            spark, "text string", [(value,) for value in CASES[function]]
        ).repartition(2)
        assert (
            dict(input_df.select("text", function("text")).collect()) == CASES[function]
        )


def test_response_score_is_null_on_missing_rate_or_int_overflow(spark):
    rows = [
        ("within an hour", 90),
        ("N/A", 90),
        ("N/A", None),
        ("within an hour", 10**9),
    ]
    df = create_df(spark, "host_response_time string, host_response_rate int", rows)
    scores_df = df.select(hosts.response_score())
    assert [score for (score,) in scores_df.collect()] == [360, 0, None, None]
