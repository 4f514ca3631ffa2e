"""Column expression tests on handwritten inputs. Phone numbers and malformed text are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from tests.support import make_df, rows
from tillflow.functions import json_objects, people, text, times, values
from tillflow.functions.images import ROW_IMAGE_TYPE, get_image_value, tidy_image
from tillflow.session import changed_settings


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column expression on a list of inputs."""

    def evaluate(function, inputs, input_type="string"):
        df = make_df(spark, f"n int, x {input_type}", enumerate(inputs))
        return [
            result
            for _, result in rows(df.select("n", function(F.col("x")).alias("y")))
        ]

    return evaluate


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (
            values.read_time,
            {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC)},
            [
                "2019-03-04",
                "2019-02-29 00:00:00",
                "2019-03-04 24:00:00",
                "2019-03-04 01:00:60",
            ]
            + ["2019-3-4 01:00:00", "2019-03-04 01:00:00\n", "0000-01-01 00:00:00"],
        ),
        (
            values.read_date,
            {"1500-03-01": date(1500, 3, 1), "2031-07-09": date(2031, 7, 9)},
            [
                "1997-02-29",
                "0000-00-00",
                "1990/01/01",
                " 1990-01-01",
                "1990-01-01 00:00:00",
            ],
        ),
        (
            values.read_money,
            {amount: Decimal(amount) for amount in ("-0.5", "007", "9999999999.99")},
            ["1,50", "1.234", "1.", ".5", "+1", "1e3", " 1", "12345678901", "５"],
        ),
        (values.read_quantity, {"0": 0, "0012": 12}, ["-1", "1.0", "10000", "2 "]),
    ],
)
def test_parsers_accept_only_the_exact_format(spark, apply, ansi, reader, good, bad):
    invalid = [*bad, "", None]
    with changed_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(reader, [*good, *invalid]) == [*good.values()] + [None] * len(
            invalid
        )


def test_dates_and_hours_are_utc_before_and_after_the_epoch(apply):
    timestamps_ms = [-1, 0, 86_399_999, 86_400_000]
    expected_dates = [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]
    assert apply(times.date_of_ms, timestamps_ms, "bigint") == expected_dates
    assert apply(times.hour_of_ms, timestamps_ms, "bigint") == ["23", "00", "23", "00"]


def test_window_starts_treats_window_end_as_exclusive(apply):
    starts = apply(lambda ts: times.window_starts(ts, 10, 4), [9, 10, 12], "bigint")
    assert starts == [[0, 4, 8], [4, 8], [4, 8, 12]]


@pytest.mark.parametrize(
    "day", ["2019-3-4", "20190304", "2019-02-30", "2019-03-04 00:00", ""]
)
def test_parse_day_rejects_malformed_dates(day):
    with pytest.raises(ValueError):
        times.parse_day(day)


def test_mask_phone_keeps_first_four_code_points(apply):
    masked = apply(people.mask_phone, ["12345678901", "12", "", "😀 555", None])
    assert masked == ["1234*******", "12*******", "*******", "😀 55*******", None]


def test_age_counts_whole_365_day_years(apply):
    def age_from_days(days):
        return people.age_on(
            lit(date(2019, 3, 4)), date_sub(lit(date(2019, 3, 4)), days)
        )

    assert apply(age_from_days, [-1, 0, 7299, 7300, None], "int") == [
        None,
        0,
        19,
        20,
        None,
    ]
    groups = apply(people.age_group, [19, 20, 30, 31, None], "int")
    assert groups == ["under_20", "20_to_30", "20_to_30", "over_30", "unknown"]


def test_tokens_are_runs_of_letters_and_digits(apply):
    names = ["【新品】Crème_X1/½ ÉTÉ", "--", None]
    assert apply(text.tokens, names) == [["新品", "crème", "x1", "été"], [], None]


def test_keyword_match_requires_all_whole_tokens(apply):
    names = ["PHONE, smart", "smartphone", "smart watch", None]
    assert (
        apply(lambda col: text.has_all_tokens(col, "Smart phone"), names)
        == [True] + [False] * 3
    )
    assert apply(lambda col: text.has_all_tokens(col, " - "), names) == [True] * 4


def test_search_terms_split_chinese_into_unigrams_and_bigrams(apply):
    assert apply(text.search_terms, ["X1黑色机"]) == [
        ["x1", "黑", "色", "机", "黑色", "色机"]
    ]


def test_object_fields_accepts_only_a_single_valid_json_object(apply):
    invalid = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        '[{"a":1}]',
        "null",
    ]
    invalid += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', '{"a":"\t"}', '{"a":[']
    invalid += ["5", "", None]
    assert apply(json_objects.object_fields, invalid) == [None] * len(invalid)
    assert apply(json_objects.object_fields, [" {}\n", '{"a":{"b":1,"b":2}}']) == [
        [],
        [("a", '{"b":1,"b":2}')],
    ]


def test_with_number_field_preserves_other_fields_exactly(apply):
    bodies = [
        "{}",
        ' {\r\n "big": 123456789012345678901234567890123456789012345, "f": 1.10 }\t',
        '{"ts": null}',
        '{"huge": 1e400, "ts": 1, "id": 1234567890123456789012345678901234567890123}',
        '{"ts": [1, {"a": ","}], "exact": 1.2345678901234567890123e5, "ts": "twice"}',
        '{"half": "\\ud83d", "twice": {"a": 1, "a": 2}, "ts\\"": "ts", "ts": 1}',
        '{"t\\u0073": "client", "ext": {"ts": 1}, "n": "12", "x": [1.5, true, null], "s": "a\\n}"}',
    ]

    def set_timestamp(body):
        fields = json_objects.object_fields(body)
        return json_objects.with_number_field(body, fields, "ts", lit(7))

    for body, updated_body in zip(bodies, apply(set_timestamp, bodies), strict=True):
        expected = {**json.loads(body, parse_float=Decimal), "ts": 7}
        assert json.loads(updated_body, parse_float=Decimal) == expected
        assert len(json.loads(updated_body, object_pairs_hook=list)) == len(expected)
        assert len(updated_body.splitlines()) == 1


def test_field_types_distinguishes_quoted_and_unquoted_values(apply):
    body = r'{"a":"1","b":1e3,"c":"true","d":false,"e":null,"f":"{\"","g":{},"h\n":[],"":"","a":2}'
    assert dict(apply(json_objects.field_types, [body])[0]) == {
        **dict.fromkeys(["c", "f", ""], "string"),
        **dict.fromkeys(["a", "b"], "number"),
        **{"d": "boolean", "e": "null", "g": "object", "h\n": "array"},
    }


def test_field_types_handles_very_long_strings(apply):
    body = json.dumps({"trace": 'at "x"\n' * 100_000, "last": 1})
    assert apply(json_objects.field_types, [body]) == [
        [("trace", "string"), ("last", "number")]
    ]


def test_row_image_uses_last_value_for_duplicate_columns(apply):
    cells = [("b", "1"), (None, "x"), None, ("a", "2"), ("b", None)]
    expected = [
        {"col_name": "a", "col_value": "2"},
        {"col_name": "b", "col_value": None},
    ]
    assert apply(tidy_image, [cells, None], ROW_IMAGE_TYPE) == [expected, []]
    assert apply(
        lambda image: get_image_value(image, "a"), [cells, []], ROW_IMAGE_TYPE
    ) == ["2", None]
    assert apply(
        lambda image: get_image_value(image, "b"), [cells, None], ROW_IMAGE_TYPE
    ) == [None, None]
