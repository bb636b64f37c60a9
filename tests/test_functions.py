import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from scoreloom.functions import numeric, text, times
from scoreloom.session import using_settings


def evaluate(spark, function, schema: str, cases: list[tuple]) -> list:
    df = spark.createDataFrame(cases, schema)
    return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.franchise_key,
            {
                "劇場版\N{IDEOGRAPHIC SPACE}星空の旅人": "星空の旅",
                "星劇場版空": "星空",
                "劇劇場版場版": "劇場版",
                "ＡＢＣＤＥ": "abcd",
                "One Two": "one",
                "\N{NO-BREAK SPACE}a\N{NO-BREAK SPACE}b": "a",
                "ｶﾞﾝﾊﾞﾙｿﾞ": "ガンバル",
                "A™B": "aTMb",
                "ΟΔΟΣ": "οδος",
                "𠮷田家物語": "𠮷田家物",
                "\N{ACUTE ACCENT}a": None,
                "劇場版": None,
                "": None,
                None: None,
            },
        ),
        (
            text.first_year,
            {
                "Apr 3, 1998 to Apr 24, 1999": 1998,
                "07122005": 712,
                "１９９９年": 1999,
                "199": None,
                None: None,
            },
        ),
        (
            text.duration_minutes,
            {
                "1 hr. 55 min.": 115,
                "2 hrs 5 minutes": 125,
                "1.5 hr.": 300,
                "２４ min. per ep.": 24,
                "24 min\r": 24,
                "24 min\n3 min.": 3,
                "24 min": 0,
                "24 MIN.": 0,
                "30 sec.": 0,
                None: 0,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_features(spark, function, expected):
    actual = evaluate(spark, function, "text string", [(case,) for case in expected])
    assert dict(zip(expected, actual)) == expected


def test_ratio_with_zero_denominator_is_signed_infinity(spark):
    cases = [(5, 10), (5, 0), (-1, 0), (0, 0), (None, 3), (3, None), (None, 0)]
    expected = [0.5, math.inf, -math.inf, None, None, None, None]
    assert (
        evaluate(spark, numeric.ratio, "count bigint, base bigint", cases) == expected
    )


def test_clamp_score_preserves_null_and_nan(spark):
    cases = [(-3.0,), (5.5,), (math.inf,), (None,), (math.nan,)]
    *actual, nan_result = evaluate(
        spark, numeric.clamp_score, "prediction double", cases
    )
    assert actual == [1, 5.5, 10, None]
    assert math.isnan(nan_result)


def test_utc_date_ignores_the_session_time_zone(spark):
    timestamps = [
        (datetime(2024, 3, 1, 23, 59, 59, 999_999, UTC),),
        (datetime(1969, 12, 31, 23, tzinfo=UTC),),
    ]
    with using_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert evaluate(spark, times.utc_date, "instant timestamp", timestamps) == [
            date(2024, 3, 1),
            date(1969, 12, 31),
        ]
