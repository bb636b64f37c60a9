from scoreloom.operators import joins, offsets
from tests.helpers import assert_same_rows, get_shuffle_columns


def test_iterations_do_not_shuffle_ratings(spark, request, monkeypatch):
    def record_shuffles(*args, original=offsets._with_image):
        shuffles.extend(get_shuffle_columns(original(*args)))
        return original(*args)

    ratings = spark.range(300).selectExpr(
        "id AS row_id", "id % 70 AS user_id", "id % 3 AS anime_id", "id % 9 AS score"
    )
    expected = offsets.fit_offsets(ratings).toArrow()
    shuffles = []
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(joins, "salts_per_key", lambda *_: None)
    monkeypatch.setattr(offsets, "_with_image", record_shuffles)
    assert_same_rows(offsets.fit_offsets(ratings), expected)
    assert shuffles and not any(
        {"user_id", "anime_id"} <= columns for columns in shuffles
    )
