"""Test jobs on small synthetic datasets against hand-computed results."""

import math

import pytest
from scoreloom.plans import encoding, features, loading, maintenance, reports
from scoreloom.sources.inputs import Inputs
from scoreloom.sources.stored import BatchTable, StoredTable, VersionedFolder
from tests.sample_tables import BASE_TIMESTAMP, write_tables

TRAIN_ROWS = [
    (1, 20, 5, 1),
    (2, 20, 5, 11),
    (3, 3, 9, 6),
    (4, 3, None, None),
    (5, 100, 6, 2),
    (6, 100, 5, 6),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_anime_row(anime_id: int, name: str, genres: str, source: str) -> tuple:
        return anime_id, name, genres, None, None, None, source, None, None, *[1] * 6

    return write_tables(
        tmp_path_factory.mktemp("worked"),
        train_ratings=TRAIN_ROWS,
        test_pairs=[(1, 20, 5), (2, 7, 6)],
        sample_submission=[(2, 0.0), (3, 0.0), (4, 0.0)],
        anime=[
            make_anime_row(5, "Zeta One", "b, a", "Novel"),
            make_anime_row(6, "Alphabet", "a", "Manga"),
        ],
        model_genres=[("b",), ("a",)],
        rating_feed=[
            (*event, BASE_TIMESTAMP, BASE_TIMESTAMP)
            for event in [(1, 3, 9, 8), (2, 3, 9, None), (3, 3, 9, 0), (3, 3, 9, 0)]
        ],
        rating_csv_lines=[
            (i, "f", line)
            for i, line in enumerate(["a,b,c,d", "1,1,x,", "-2,2.5,3,", "too,short"])
        ],
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_score_histogram(spark, data_dir):
    expected = [
        (i, i + 1, i + 2, n) for i, n in enumerate([1, 1, 0, 0, 0, 2, 0, 0, 0, 1])
    ]
    assert collect_sorted_rows(reports.score_histogram(spark, data_dir)) == expected


def test_validate_inputs(spark, data_dir):
    assert dict(
        collect_sorted_rows(
            loading.validate_inputs(spark, data_dir), "check_name", "n_bad"
        )
    ) == {
        "train_score_null": 1,
        "train_score_range": 1,
        "train_title_null": 1,
        "test_title_null": 0,
        "train_title_unknown": 1,
        "test_title_unknown": 0,
        "train_pair_repeated": 1,
        "test_pair_in_train": 1,
        "test_without_template": 1,
        "template_without_test": 2,
        "row_count": 0,
    }


def test_preview(spark, data_dir):
    assert collect_sorted_rows(loading.preview_rows(spark, data_dir, n=3)) == [
        (1, "test", 1, 20, 5, 0, "Zeta One", 3),
        (1, "train", 1, 20, 5, 1, "Zeta One", 3),
        (2, "test", 2, 7, 6, 0, "Alphabet", 1),
        (2, "train", 2, 20, 5, 11, "Zeta One", 3),
        (3, "train", 3, 3, 9, 6, None, 2),
    ]


def test_inferred_types(spark, data_dir):
    assert collect_sorted_rows(loading.infer_csv_types(spark, data_dir)) == [
        ("f", 0, "a", "bigint", 2, 0),
        ("f", 1, "b", "double", 2, 0),
        ("f", 2, "c", "string", 2, 0),
        ("f", 3, "d", "double", 0, 2),
    ]


def test_label_encode(spark, data_dir):
    encoded_df = (
        encoding.label_encode(spark, data_dir).filter("split = 'train'").drop("split")
    )
    assert collect_sorted_rows(encoded_df) == [
        (1, 2, 0, 1, 0, 0, 0, 1, 1),
        (2, 2, 0, 1, 0, 0, 0, 1, 1),
        (3, 0, 2, 2, 0, 0, 0, 2, 2),
        (4, 0, 3, 2, 0, 0, 0, 2, 2),
        (5, 3, 1, 0, 0, 0, 0, 0, 0),
        (6, 3, 0, 1, 0, 0, 0, 1, 1),
    ]


def test_stored_oof_base_matches_train_rows(spark, data_dir, tmp_path):
    loading.load_inputs(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted_rows(StoredTable(spark, f"{tmp_path}/oof_skeleton").load())
        == TRAIN_ROWS
    )


def test_load_fails_on_malformed_sample_submission_row(spark, data_dir, tmp_path):
    exported = Inputs(spark, data_dir).export_csv(str(tmp_path))
    (tmp_path / "version=1/sample_submission.csv/more.csv").write_text(
        "row_id,score\n9,high\n"
    )
    with pytest.raises(Exception, match="MALFORMED"):
        loading.load_rows(exported, str(tmp_path / "out"))


def test_design_matrix_stores_feature_names_in_order(spark, data_dir, tmp_path):
    features.design_matrix(spark, data_dir, str(tmp_path))
    expected = """members watching completed on_hold dropped plan_to_watch user_count user_franchise_count aired_year
        duration_min dropped_rate completed_rate watching_rate genre_a genre_b"""
    assert (
        VersionedFolder(spark, f"{tmp_path}/feature_names").details()["feature_names"]
        == expected.split()
    )


def test_invalid_ratings_are_quarantined_once(spark, data_dir, tmp_path):
    maintenance.merge_rating_feed(spark, data_dir, str(tmp_path))
    quarantine_df = BatchTable(
        spark, f"{tmp_path}/quarantine", lambda df: df.distinct()
    ).read()
    expected = [
        (2, None, "bad_score"),
        (4, None, "no_title"),
        (None, 2, "no_score"),
        (None, 3, "bad_score"),
    ]
    assert (
        collect_sorted_rows(quarantine_df, "row_id", "event_id", "reason") == expected
    )
