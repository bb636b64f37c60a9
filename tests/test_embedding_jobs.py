import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from scoreloom.operators.views import VIEW_COLUMNS, VIEWS
from scoreloom.plans import quick
from scoreloom.plans.features_sql import DESIGN_MATRIX
from scoreloom.plans.presets import QUICK_NMF
from scoreloom.plans.shared_sql import ENRICHED
from tests import dense_nmf
from tests.helpers import run_sql, to_pandas

NULL_PLACEHOLDER = "<null>"
TINY_NMF_SETTINGS = replace(QUICK_NMF, rank=2, max_iterations=2)
PAIRS_SQL = "SELECT user_id, anime_id FROM interactions"
EVENTS_SQL = "SELECT user_id, anime_id FROM (SELECT DISTINCT * FROM rating_feed)"


def build_count_matrix(
    data_dir: str, view: str, pairs_sql: str = PAIRS_SQL
) -> pd.DataFrame:
    pair_counts = run_sql(
        data_dir,
        f"""WITH {ENRICHED}
        SELECT user_id::VARCHAR AS who, coalesce({VIEW_COLUMNS[view]}::VARCHAR, '{NULL_PLACEHOLDER}') AS what, count(*)::DOUBLE AS n
        FROM ({pairs_sql}) LEFT JOIN titles USING (anime_id) GROUP BY ALL""",
    )
    return (
        pair_counts.to_pandas().pivot(index="who", columns="what", values="n").fillna(0)
    )


def side(
    embeddings: pd.DataFrame, side_name: str, entities, column: str = "factors"
) -> np.ndarray:
    side_rows = embeddings[embeddings.side == side_name]
    assert sorted(side_rows.entity.fillna(NULL_PLACEHOLDER)) == sorted(entities)
    return np.stack(
        side_rows.set_index(side_rows.entity.fillna(NULL_PLACEHOLDER))[column][entities]
    )


def align_factors(
    x: pd.DataFrame, embeddings: pd.DataFrame, column: str = "factors"
) -> tuple:
    return (
        x.to_numpy(),
        side(embeddings, "w", x.index, column),
        side(embeddings, "h", x.columns, column),
    )


def test_multi_view_embeddings_fit_every_view(spark, given_dir):
    embeddings = to_pandas(quick.multi_view_embeddings(spark, given_dir))
    assert set(embeddings.factors.map(len)) == {8}
    for view in VIEWS:
        dense_nmf.assert_good_fit(
            *align_factors(
                build_count_matrix(given_dir, view),
                embeddings[embeddings.view_name == view],
            )
        )


@pytest.mark.parametrize("tables", ["given_dir", "odd_dir"])
def test_user_anime_nmf_fits_at_full_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    embeddings = to_pandas(
        quick.nmf_user_anime(spark, data_dir).selectExpr(
            "*", "string(entity_id) AS entity"
        )
    )
    assert set(embeddings.factors.map(len)) == {128}
    dense_nmf.assert_good_fit(
        *align_factors(build_count_matrix(data_dir, "anime"), embeddings)
    )


@pytest.mark.parametrize("tables", ["given_dir", "odd_dir"])
def test_new_user_factors_are_optimal_given_saved_column_factors(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    embeddings = to_pandas(quick.embed_new_users(spark, data_dir))
    known_user_counts = build_count_matrix(data_dir, "studios")
    new_user_counts = build_count_matrix(
        data_dir, "studios", f"{EVENTS_SQL} ANTI JOIN interactions USING (user_id)"
    )
    x, w, h = align_factors(
        new_user_counts.reindex(columns=known_user_counts.columns, fill_value=0),
        embeddings,
    )
    penalty = dense_nmf.default_alpha(known_user_counts.to_numpy()) * len(h)

    def compute_row_losses(factors):
        return np.sum((x - factors @ h.T) ** 2, axis=1) + penalty * np.sum(
            factors**2, axis=1
        )

    assert w.min() >= 0
    assert (
        compute_row_losses(w)
        <= 1.0001 * compute_row_losses(dense_nmf.solve_row_factors(x, h, penalty, w))
    ).all()


def test_similar_users_match_exact_search_within_tolerance(spark, given_dir):
    users = to_pandas(quick.similar_users_by_embedding(spark, given_dir)).set_index(
        "user_id"
    )
    norms = users.factors.map(np.linalg.norm)
    unit_vectors = (users.factors / norms.where(norms > 0))[norms > 0]
    candidates = unit_vectors[users.in_train]
    candidate_matrix = np.stack(candidates)
    query_user_ids = unit_vectors.index.difference(candidates.index)
    assert (
        len(query_user_ids)
        and users.drop(query_user_ids).neighbour_ids.map(len).sum() == 0
    )
    for user_id, row in users.loc[query_user_ids].iterrows():
        cosines = pd.Series(candidate_matrix @ unit_vectors[user_id], candidates.index)
        assert len(set(row.neighbour_ids)) == 10 and (np.diff(row.cosines) <= 0).all()
        assert np.allclose(cosines[row.neighbour_ids], row.cosines)
        assert row.cosines[-1] >= np.sort(cosines)[-10] - 0.01
