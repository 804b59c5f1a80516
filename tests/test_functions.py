from datetime import date

from pyspark.sql.functions import col, concat_ws, when

from tertulia.functions.json_text import with_json_object
from tertulia.functions.numbers import ceil_div, floor_div, percent, ratio
from tertulia.functions.text import contains_any_ignore_case, trimmed
from tertulia.functions.times import iso_text, parse_time, utc_day, utc_hour
from tests.helpers import at, frame, collect_rows


def applied(spark, data_type, values, column_fn):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(df.select("value", column_fn("value").alias("result"))))


def test_parse_time_accepts_only_iso_8601(spark):
    expected = {
        "2024-02-29": at("2024-02-29"),
        "2024-01-31 10:00:00.5": at("2024-01-31T10:00:00.500"),
        "2024-01-31T10:00:00Z": at("2024-01-31T10:00:00"),
        "2024-01-31T00:10:00+02:00": at("2024-01-30T22:10:00"),
        "2024-01-31T00:10:00-00:30": at("2024-01-31T00:40:00"),
        "2023-02-29": None,
        "2024-01-31T23:59:60": None,
        "2024-01-31T10:00": None,
        "2024-1-31": None,
        "0000-01-01": None,
        "now": None,
        "": None,
    }
    assert applied(spark, "string", expected, parse_time) == expected


def test_iso_text_has_six_fractional_digits_or_none(spark):
    iso_strings = [
        "2024-03-10T02:30:00",
        "2024-01-31T10:00:00.120000",
        "1969-12-31T23:59:59.000001",
    ]
    assert applied(spark, "timestamp", map(at, iso_strings), iso_text) == {
        at(t): t for t in iso_strings
    }


def test_utc_day_and_hour_handle_pre_epoch_timestamps(spark):
    df = frame(
        spark, "ts timestamp", [(at("1969-12-31T23:59:59.9"),), (at("2024-01-31"),)]
    )
    result_df = df.select(utc_day("ts").alias("day"), utc_hour("ts").alias("hour"))
    assert collect_rows(result_df) == [(date(1969, 12, 31), 23), (date(2024, 1, 31), 0)]


def test_ratio_rounds_half_away_from_zero(spark):
    df = frame(spark, "a bigint, b bigint", [(201, 200), (-201, 200), (1, 3), (5, 0)])
    result_df = df.select(
        ratio("a", "b").alias("ratio"), percent("a", "b").alias("percent")
    )
    assert collect_rows(result_df) == [
        (None, None),
        (-1.01, -100.5),
        (0.33, 33.33),
        (1.01, 100.5),
    ]


def test_integer_division_is_exact(spark):
    values = [-7, 0, 7, 2**62 + 1]
    floors = applied(spark, "bigint", values, lambda value: floor_div(value, 3))
    ceilings = applied(spark, "bigint", values, lambda value: ceil_div(value, 3))
    assert floors == {value: value // 3 for value in values}
    assert ceilings == {value: -(-value // 3) for value in values}


def test_trimmed_strips_unicode_whitespace(spark):
    expected = {
        "\t\u00a0ana b\u3000\n": "ana b",
        "\u200bana": "\u200bana",
        " \u2003": "",
    }
    assert applied(spark, "string", expected, trimmed) == expected


def test_contains_any_ignores_case_but_not_accents(spark):
    expected = {
        "MAÑANA": True,
        "manana": False,
        "man\u0303ana": False,
        "pasadomañana": True,
    }
    assert (
        applied(
            spark,
            "string",
            expected,
            lambda text: contains_any_ignore_case(text, ["mañana"]),
        )
        == expected
    )


def test_parses_only_single_well_formed_json_objects(spark):
    # The malformed JSON strings are synthetic test data.
    expected = {
        '{"id":1,"name":"a"}\n': "1 a",
        '{"id":"one","name":"a"}': "a",
        '{"id":1,"name":"a"': None,
        '{"id":1,"name":"a"} and more': None,
        '{"id":1,"name":"a"}}': None,
        '{"id":1},"name":"a"': None,
        '{"id":1},{"id":2}': None,
        '{"id":1},{"_seal":0}]': None,
        '{"id":1,"_seal":"x"}': "1",
        "null": None,
        '[{"id":1}]': None,
        "{'id':1}": None,
        "": None,
    }
    df = frame(spark, "text string", [(text,) for text in expected])
    parsed_df = with_json_object(df, "doc", "text", {"id": "bigint", "name": "string"})
    formatted_col = when(col("doc").isNotNull(), concat_ws(" ", "doc.id", "doc.name"))
    assert (
        dict(collect_rows(parsed_df.select("text", formatted_col.alias("shown"))))
        == expected
    )
