"""Expert ranking: a small site worked out by hand, and a solution by linear algebra."""

from __future__ import annotations

import numpy as np
import pytest
from compare import data_dir

from threadline.operators.experts import answer_links, rank_experts
from threadline.plans import posts

POSTS = "id long, post_type_id int, parent_id long, owner_user_id long"


def _exact(links):
    """The equations of the rank, solved as a linear system."""
    users = sorted({u for link in links for u in link})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    matrix = np.zeros((n, n))
    for asker, answerer in links:
        matrix[place[answerer], place[asker]] += 1
    out = matrix.sum(0)
    matrix = np.where(out > 0, matrix / np.maximum(out, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    return {u: rank[i] for u, i in place.items()}


def test_two_users_by_hand(spark):
    # 1 asks and 2 answers: x2 = .075 + .85 * (x2 / 2 + x1) and x1 = .075 + .85 * x2 / 2.
    got = {r.user_id: r for r in rank_experts(spark.createDataFrame([(1, 2)], "asker long, answerer long")).collect()}
    assert (got[1].answers, got[2].answers) == (0, 1)
    assert got[1].expertise == pytest.approx(0.5 / 1.425, rel=1e-4)
    assert got[2].expertise == pytest.approx(0.925 / 1.425, rel=1e-4)


def test_links_leave_out_unknown_and_own_answers(spark):
    rows = [(1, 1, None, 10), (2, 2, 1, 11), (3, 2, 1, 10), (4, 2, 1, None), (5, 2, 99, 12), (6, 1, None, None),
            (7, 2, 6, 11), (8, 2, 2, 12), (9, None, 1, 12), (10, 2, 1, 11), (11, 2, None, 11)]
    links = answer_links(spark.createDataFrame(rows, POSTS))
    assert sorted(map(tuple, links.collect())) == [(10, 11), (10, 11)]
    assert rank_experts(links.where("false")).count() == 0


@pytest.mark.parametrize("accuracy, links", [
    # One user between all others: the walk alternates, so one step alone says nothing of the next.
    (1e-2, [(0, i) for i in range(1, 40)] + [(i, 0) for i in range(1, 40)]),
    # A ring of three, a chain and a repeated link.
    (1e-4, [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (1, 2), (1, 6)]),
])
def test_rank_solves_its_equations(spark, accuracy, links):
    ranked = rank_experts(spark.createDataFrame(links, "asker long, answerer long"), accuracy=accuracy)
    assert {r.user_id: r.expertise for r in ranked.collect()} == pytest.approx(_exact(links), rel=2 * accuracy)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rank_of_a_whole_site(spark, scale):
    typed = posts._stat_posts(spark, data_dir(scale)).toPandas().set_index("id")
    answers = typed[(typed["post_type_id"] == 2) & typed["owner_user_id"].notna()]
    askers = typed[typed["post_type_id"] == 1]["owner_user_id"].dropna()
    answers = answers[answers["parent_id"].isin(askers.index)]
    links = [(a, b) for a, b in zip(askers.loc[answers["parent_id"]], answers["owner_user_id"]) if a != b]
    got = posts.rank_experts(spark, data_dir(scale)).toPandas().set_index("user_id")
    assert got["expertise"].to_dict() == pytest.approx(_exact(links), rel=1e-4)
    assert got["expertise"].sum() == pytest.approx(1) and got["answers"].sum() == len(links)
