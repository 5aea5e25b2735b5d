"""Unit tests for parsing, text and measure functions. The malformed values and email addresses are synthetic."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, expr, lit, unix_millis

from sluicebox.functions.measures import (
    money_total,
    month_key,
    round_money,
    rounded_ratio,
    stable_sum,
    utc_date,
)
from sluicebox.functions.parsing import (
    read_date,
    read_id,
    read_number,
    read_strict_date,
    read_time,
)
from sluicebox.functions.text import (
    MASK_EMAIL_FUNCTION,
    looks_like_email,
    mask_email,
    text_lower,
    text_title,
    text_upper,
)
from sluicebox.session import create_small_df

NON_BREAKING_SPACE = "\N{NO-BREAK SPACE}"


def check(spark, function, cases: dict, data_type: str = "string") -> None:
    input_df = create_small_df(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def unparseable_cases(*texts: str) -> dict:
    return dict.fromkeys([None, "", " ", *texts])


@pytest.fixture(
    params=[("UTC", True), ("America/Los_Angeles", False)],
    ids=["utc-ansi", "pacific-legacy"],
)
def any_session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", request.param[0])
    session.conf.set("spark.sql.ansi.enabled", request.param[1])
    return session


def test_id_parsing(any_session):
    valid_cases = {
        "7": 7,
        "007": 7,
        " +7\t": 7,
        "-1": -1,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_cases = unparseable_cases(
        "7.0",
        "TBD",
        "9" * 20,
        "1e3",
        "7 7",
        "-",
        f"{NON_BREAKING_SPACE}7",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
    )
    check(any_session, read_id, valid_cases | invalid_cases)


def test_number_parsing(any_session):
    valid_cases = {
        "12.99": 12.99,
        " -3\t": -3.0,
        "1299e-2": 12.99,
        ".5": 0.5,
        "5.": 5.0,
    }
    check(
        any_session,
        read_number,
        valid_cases
        | unparseable_cases("$12.99", "12,99", "3 pcs", "1d", "Infinity", "nan", "."),
    )
    assert math.isnan(any_session.range(1).select(read_number(lit(" NaN"))).first()[0])


def test_strict_date_parsing(any_session):
    invalid_cases = unparseable_cases(
        "2024-1-5", " 2024-01-05", "2024-01-05 00:00:00", "2023-02-29", "2024-01-05\n"
    )
    check(
        any_session, read_strict_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_lenient_date_parsing(any_session):
    valid_cases = dict.fromkeys(
        ["2024-01-05", "2024-1-5", "\t2024-01-5 ", "2024-01-05Tlunch"], date(2024, 1, 5)
    )
    check(
        any_session,
        read_date,
        valid_cases
        | unparseable_cases(
            "2024/01/05", "05-01-2024", "2024-02-30", "45296", "2024-01"
        ),
    )


def test_timestamps_without_offset_default_to_utc(any_session):
    midnight = datetime(2024, 3, 10, tzinfo=timezone.utc).timestamp()
    expected_seconds = {
        "2024-03-10": 0,
        " 2024-3-10\t": 0,
        "2024-03-10 02:30:00": 9000,
        "2024-03-10T02:30:00.5Z": 9000.5,
        "2024-03-10 08:00:00+05:30": 9000,
    }
    invalid_cases = unparseable_cases(
        "2024-03-10 25:00:00", "10/03/2024 10:00:00", "10:00:00", "2024-03-10 10"
    )
    check(
        any_session,
        lambda text: unix_millis(read_time(text)) / 1000 - midnight,
        expected_seconds | invalid_cases,
    )


def test_utc_date_and_month_key_ignore_session_time_zone(any_session):
    expected_dates = {
        "2024-03-01 01:00:00": date(2024, 3, 1),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    check(any_session, lambda text: utc_date(read_time(text)), expected_dates)
    check(
        any_session,
        month_key,
        {date(2024, 3, 1): "2024-03", date(987, 12, 31): "0987-12", None: None},
        "date",
    )


def test_only_leading_and_trailing_spaces_are_trimmed(spark):
    check(
        spark,
        text_lower,
        {
            " ÉMILE  Z ": "émile  z",
            f"\tA{NON_BREAKING_SPACE}": f"\ta{NON_BREAKING_SPACE}",
            "  ": "",
            None: None,
        },
    )
    check(spark, text_upper, {" chèque": "CHÈQUE"})
    check(
        spark,
        text_title,
        {" in TRANSIT ": "In Transit", "on-HOLD": "On-hold", "\tshipped": "\tshipped"},
    )


def test_email_validation(spark):
    check(
        spark,
        looks_like_email,
        {"a@example.in": True, "@.com": True, "a@example.org": False, "a.com": False},
    )
    check(
        spark,
        lambda text: looks_like_email(text, [".org"]),
        {"a@example.org": True, "a@example.com": False},
    )


def test_email_masking_matches_in_python_and_sql(spark):
    cases = {
        "ann@example.com": "a***@example.com",
        "é@b@x.in": "é***@x.in",
        "@.com": "@***@.com",
        "ann": "***",
    }
    spark.sql(MASK_EMAIL_FUNCTION)
    check(spark, mask_email, cases | {None: None})
    check(spark, lambda _: expr("mask_email(value)"), cases | {None: None})


def test_money_and_ratios_are_rounded_half_up(spark):
    check(
        spark,
        round_money,
        {1.00005: 1.0001, -2.67495: -2.675, 0.00004: 0.0, 1234.56785: 1234.5679},
        "double",
    )
    check(
        spark,
        round_money,
        {20000000.03125: 20000000.0313, -20000000.03125: -20000000.0313},
        "double",
    )
    check(
        spark,
        lambda denominator: rounded_ratio(lit(29), denominator),
        {200: 0.15, 29: 1.0, 0: None},
        "bigint",
    )


def test_sums_do_not_depend_on_partitioning(spark):
    amounts_df = spark.range(20_000).select(
        (col("id") * 37 % 9973 / 100).alias("amount")
    )
    sums = {
        amounts_df.repartition(num_partitions).agg(stable_sum("amount")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert sums == {sum(number * 37 % 9973 for number in range(20_000)) / 100}
    assert tuple(
        amounts_df.limit(0).agg(stable_sum("amount"), money_total("amount")).first()
    ) == (None, 0.0)


@pytest.mark.parametrize("term", [4e-10, 1e-30, 1 / 3, 1e298, float("inf")])
def test_sums_preserve_precision_at_extreme_magnitudes(spark, term):
    total = spark.range(1000).agg(stable_sum(lit(term))).first()[0]
    assert total == pytest.approx(1000 * term, rel=1e-12, abs=0)
