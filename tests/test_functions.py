"""Tests for column expressions."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, values
from tidydesk import rules
from tidydesk.functions import dates, delimited, draws, numbers, text
from tidydesk.functions.aggregates import mean
from tidydesk.schemas import AMOUNT, BIGINT, DOUBLE


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(cases, values(make_df(spark, f"x {data_type}", cases), column_fn("x")))
        )
        == cases
    )


def test_parse_date_accepts_all_supported_formats(spark):
    inputs = [
        "2025-03-04",
        "04-03-2025",
        "4-03-2025",
        "03/04/2025",
        "Mar 04 2025",
        "MAR 04 2025",
    ]
    assert_column_results(
        spark, dates.parse_date, dict.fromkeys(inputs, date(2025, 3, 4))
    )


def test_parse_date_returns_null_for_unsupported_formats_and_invalid_dates(spark):
    inputs = [
        "3/4/2025",
        " 2025-03-04",
        "2025-03-04\n",
        "29-02-2025",
        "0000-01-01",
        "٢٠٢٥-03-04",
        "soon",
        "",
        None,
    ]
    assert_column_results(spark, dates.parse_date, dict.fromkeys(inputs))


def test_parse_date_supports_full_date_range(spark):
    cases = {
        "0001-01-01": date(1, 1, 1),
        "10-10-1582": date(1582, 10, 10),
        "12/31/9999": date(9999, 12, 31),
    }
    assert_column_results(spark, dates.parse_date, cases)


def test_parse_month(spark):
    cases = dict.fromkeys(
        ["2025-03", "03-2025", "mar 2025"], "2025-03"
    ) | dict.fromkeys(["March 2025", "2025-13"])
    assert_column_results(
        spark, lambda x: dates.month_label(dates.parse_month(x)), cases
    )


def test_time_of_day(spark):
    assert_column_results(
        spark,
        dates.time_of_day,
        {" 23:59:59 ": "23:59:59", "24:00:00": None, "9:30:00": None, "10:60:00": None},
    )


def test_epoch_conversion_ignores_daylight_saving(spark):
    dst_gap_df = make_df(
        spark, "day date, time string", [(date(2025, 3, 9), "02:30:00")]
    )
    timestamp = dates.from_epoch_seconds(dates.epoch_seconds("day", "time"))
    assert values(dst_gap_df, timestamp) == [datetime(2025, 3, 9, 2, 30)]


def test_sentence_case(spark):
    cases = {
        " TEAM BETA ": "Team beta",
        "o'neil": "O'neil",
        "élODIE": "Élodie",
        "": "",
        None: None,
    }
    assert_column_results(spark, text.sentence_case, cases)


def test_title_case_matches_python(spark):
    inputs = [" TEAM BETA ", "o'neil", "miller's delta 4", "anne-ÉLODIE", "x9y", "a  b"]
    inputs += ["\ta", "😀b", "4th st", "$1", ""]
    assert_column_results(
        spark, text.title_case, {name: name.strip(" ").title() for name in inputs}
    )


def test_merge_name_applies_fallback_per_part(spark):
    parts_df = make_df(
        spark,
        "a string, b string",
        [(" nORA ", "DIAZ"), (None, "diaz"), ("nora", ""), (None, " ")],
    )
    merged = values(parts_df, text.merge_name("a", "b", rules.AGENT_NAME_FALLBACKS))
    assert merged == ["Nora Diaz", "Alex Diaz", "Nora Smith", "James Carter"]


def test_unknown_flag_values_use_default(spark):
    assert_column_results(
        spark,
        rules.CALLBACK_FLAG.label,
        {" N": "No", "TRUE": "Yes", "maybe": "Yes", None: "Yes"},
    )
    assert_column_results(
        spark, rules.DSAT_FLAG.label, {"YES ": "Yes", "y": "No", None: "No"}
    )


def test_word_tokenization_handles_accents_emoji_and_scripts_without_spaces(spark):
    assert_column_results(
        spark,
        text.words,
        {"Très DÉÇU!😠 まあ": ["très", "déçu", "😠", "ま", "あ"], "--": []},
    )


def test_fit_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    integer_cases = {2.5: 3, -2.5: -3, 0.49: 0, 1e30: None, float("inf"): None}
    assert_column_results(
        spark, lambda x: numbers.fit(x, BIGINT), integer_cases, "double"
    )
    decimal_cases = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        99999999.995: None,
    }
    assert_column_results(
        spark, lambda x: numbers.fit(x, AMOUNT), decimal_cases, "double"
    )


def test_parse_number_accepts_only_decimal_literals(spark):
    rejected = dict.fromkeys(
        [" 1", "1d", "NaN", "Infinity", "0x10", "1e999", "1,5", ""]
    )
    assert_column_results(
        spark,
        lambda x: numbers.parse_number(x, DOUBLE),
        {"+1.5e2": 150.0, "-3": -3.0} | rejected,
    )


def test_parse_number_preserves_precision_and_handles_extreme_exponents(spark):
    cases = {
        "9007199254740993.0": 9007199254740993,
        "-2.5": -3,
        "1e19": None,
        "1e999999999": None,
        "1e-999999999": 0,
    }
    assert_column_results(spark, lambda x: numbers.parse_number(x, BIGINT), cases)


def test_division_by_zero_is_null(spark):
    assert_column_results(
        spark,
        lambda x: numbers.percent(F.lit(1), x),
        {0: None, 8: 12.5, None: None},
        "bigint",
    )
    assert_column_results(
        spark, lambda x: numbers.scale_measure(x, 60, places=1), {1212: 20.2}, "bigint"
    )


def test_equal_decimal_means_are_equal_doubles(spark):
    rows = [("a", Decimal("0.10")), ("a", Decimal("0.20")), ("b", Decimal("0.15"))]
    means = (
        make_df(spark, "k string, x decimal(10,2)", rows)
        .groupBy("k")
        .agg(mean("x").alias("mean"))
    )
    assert values(means, "mean") == [0.15, 0.15]


def test_keyed_index_is_uniform_independent_and_partition_invariant(spark):
    def sample_pairs(num_partitions: int, seed: int = 42) -> list:
        pair = F.struct(
            *[draws.keyed_index(4, ["id"], salt, seed) for salt in ("a", "b")]
        )
        return values(spark.range(8000, numPartitions=num_partitions), pair)

    baseline = sample_pairs(1)
    assert baseline == sample_pairs(7) != sample_pairs(1, seed=43)
    assert list(Counter(baseline).values()) == pytest.approx([500] * 16, abs=100)


def test_split_fields_enforces_strict_quoting(spark):
    long_field = 'x""' * 20_000
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,""b""",c\\,""': ['a,"b"', "c\\", ""],
        f'"{long_field}",z': ['x"' * 20_000, "z"],
    }
    assert_column_results(
        spark,
        delimited.split_fields,
        cases | dict.fromkeys(['a"b', '"open', '"a"b', ' "a"']),
    )
