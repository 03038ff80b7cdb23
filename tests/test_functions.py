import datetime as dt
import math
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, var_pop

from stakeline.functions import text, values
from stakeline.functions.draws import normal_draw, uniform_draw
from stakeline.functions.json_values import parse_json_strict
from stakeline.home_health import FINANCIAL_PHRASES
from stakeline.runtime.small_tables import create_small_dataframe

HEADERS = {
    "Quality of Patient Care Star Rating": "quality_of_patient_care_star_rating",
    "﻿CMS Certification Number (CCN)*": "cms_certification_number_ccn",
    "Percent Ownership (%)": "percent_ownership",
    " Type of\xa0\nOwnership ": "type_of_ownership",
    "type__of _ownership": "type_of_ownership",
    "EnrollmentID": "enrollmentid",
    "_Footnote": "_footnote",
    "Región / Área²": "región_área²",
    "%": "",
}


@pytest.fixture
def check(spark):
    def assert_transform(transform, cases: dict, input_type: str = "string") -> None:
        df = create_small_dataframe(spark, zip(cases), f"value {input_type}")
        assert dict(df.select("value", transform(F.col("value"))).collect()) == cases

    return assert_transform


def test_clean_identifier_normalizes_raw_values(check):
    check(
        values.clean_identifier,
        {
            "197001": "197001",
            "  7001 ": "007001",
            "\xa05120.0\t": "005120",
            "45e123": "45E123",
            "1234567": "1234567",
            "1.0.0": "0001.0",
            "-37": "-00037",
            "+": "+00000",
            ".0": "000000",
            "N/A": "000N/A",
            "na.0": "0000NA",
            " nan": None,
            "None": None,
            "": None,
            None: None,
        },
    )


def test_clean_identifier_padding_matches_zfill(check):
    alphabet = "0-.\U00020000"
    raw_ids = [
        "".join(chars)
        for size in range(1, 8)
        for chars in product(alphabet, repeat=size)
    ]
    check(
        values.clean_identifier,
        {raw: raw.removesuffix(".0").zfill(6) for raw in raw_ids},
    )


def test_clean_identifier_supports_numeric_input_and_custom_width(check):
    check(values.clean_identifier, {197001: "197001", 12: "000012"}, "bigint")
    check(values.clean_identifier, {197001.0: "197001"}, "double")
    check(lambda col: values.clean_identifier(col, width=8), {"123456": "00123456"})


def test_parse_number_parses_valid_input_and_returns_null_otherwise(check):
    numbers = {
        "4.5": 4.5,
        "1,200": 1200,
        "62,5": 625,
        " .5\xa0": 0.5,
        "5.": 5,
        "+1e3": 1000,
    }
    infinite = {"-Inf": -math.inf, "+INFINITY": math.inf, "1e999": math.inf}
    invalid = [
        "Not Available",
        "-",
        "*",
        "",
        "50%",
        "3f",
        "1d",
        "0x1p3",
        "NaN",
        "٣",
        ".",
        None,
    ]
    check(values.parse_number, numbers | infinite | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_and_us_dates(check):
    leap_day = dict.fromkeys(["2024-02-29", " 02/29/2024\t"], dt.date(2024, 2, 29))
    invalid = [
        "2023-02-29",
        "13/01/2024",
        "2024-2-9",
        "2024-02-29T00",
        "0000-01-01",
        "",
        None,
    ]
    check(values.parse_date, leap_day | dict.fromkeys(invalid))


def test_snake_case_is_consistent_for_column_values_and_names(check):
    check(text.snake_case, HEADERS)
    assert {header: text.snake_case_name(header) for header in HEADERS} == HEADERS


def test_keyword_matching_is_literal_and_case_insensitive(check):
    flagged = dict.fromkeys(["INVESTMENT FIRM", "Family Holding Company"], True)
    unflagged = dict.fromkeys(
        ["Individual", "private-equity", "HOLDING  COMPANY", None], False
    )
    check(lambda col: text.flag_keywords(col, FINANCIAL_PHRASES), flagged | unflagged)
    check(lambda col: text.flag_keywords(col, []), {"anything": False})


def test_name_key_lowercases_and_strips_punctuation_and_one_legal_suffix(check):
    check(
        text.name_key,
        {
            "Larkspur  Capital, L.P.": "larkspur capital l p",
            "ÑANDÚ_Care, LLC.": "ñandú care",
            "Zinc": "zinc",
            "Inc LLC": "inc",
            "LLC": None,
            " - ": None,
            None: None,
        },
    )


def test_category_label_is_never_blank(check):
    check(text.category_label, {" qa\xa0": "QA", " ": "UNKNOWN", None: "UNKNOWN"})


def test_parse_json_strict_requires_single_value_matching_schema(check):
    # The malformed inputs are synthetic test data.
    malformed = [
        "[1",
        "[1] x",
        "[1],[2]",
        '["a"]',
        "{}",
        "['1']",
        "[1,]",
        "[1]]}",
        "",
        None,
    ]
    malformed += ['[1]],"x":[[1]', '[1],[2]],"x":[[1]', '[1]],"found":[[2]']
    expected = {" [1]\n": [1]} | dict.fromkeys(malformed)
    check(lambda col: parse_json_strict(col, "array<int>"), expected)


def test_random_draws_have_expected_moments(spark):
    draws = spark.range(100_000).select(
        uniform_draw("id").alias("u"), normal_draw("id").alias("z")
    )
    moments = draws.agg(avg("u"), var_pop("u"), avg("z"), var_pop("z"), corr("u", "z"))
    assert tuple(moments.first()) == pytest.approx((0.5, 1 / 12, 0, 1, 0), abs=0.015)
