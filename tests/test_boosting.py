"""Boosted trees against sums over all rows, and the same trees however the rows are dealt out."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from cardsentry.operators import boosting as B


@pytest.fixture(scope="module")
def rows(spark):
    rnd, out = random.Random(5), []
    for i in range(900):
        number, shop = rnd.randrange(12), rnd.randrange(300)
        fraud = shop == 7 or rnd.random() < (0.6 if number > 8 else 0.05)
        out.append((i, float(number), float(7 if i % 20 == 0 else shop), float(fraud), rnd.choice([1.0, 2.5])))
    return spark.createDataFrame(out, "id long, number double, shop double, _label double, _weight double")


def test_every_split_is_the_best_of_all_and_leaves_are_means(rows):
    data = rows.toPandas()
    values, weight = data[["number", "shop"]].to_numpy().T.astype(int), data["_weight"].to_numpy()
    model = B.boost(rows, ["number"], {"shop": 300}, 3, 0.5, 2)
    total, label, one_hot = np.zeros(len(data)), 2 * data["_label"].to_numpy() - 1, np.array([False, True])
    for t in model.fitted():
        residual = 4 * label / (1 + np.exp(2 * label * total))

        def part(mask):
            return (weight * residual)[mask].sum()**2 / weight[mask].sum() if mask.any() else 0.0

        for node in range(3):
            depth = (node + 1).bit_length() - 1
            here = B.nodes_of(values, one_hot, t.inputs, t.values, depth) == node + 1 - 2**depth
            sides = {(i, v): (values[i] == v if i else values[i] > v) & here for i in (0, 1) for v in range(300 if i else 12)}
            gains = {k: part(side) + part(here & ~side) - part(here) for k, side in sides.items()}
            assert gains[t.inputs[node], t.values[node]] == pytest.approx(max(gains.values()), rel=1e-6)
        leaf = B.nodes_of(values, one_hot, t.inputs, t.values, 2)
        means = [np.average(residual[leaf == n], weights=weight[leaf == n]) for n in range(4)]
        assert t.leaves == pytest.approx(np.array(means) * (0.5 if total.any() else 1.0), rel=1e-6)
        total += t.leaves[leaf]
    scored = model.transform(rows).orderBy("id").toPandas()["probability"]
    assert scored.to_numpy() == pytest.approx(1 / (1 + np.exp(-2 * total)))


def test_trees_do_not_depend_on_tasks_or_on_where_sums_meet(rows, monkeypatch):
    def trees(n):
        return B.boost(rows.repartition(n), ["number"], {"shop": 300}, 5, 0.5, 3).getOrDefault("trees")

    one = trees(1)
    monkeypatch.setattr(B, "FEW_SUMS", 0)
    monkeypatch.setattr(B, "TREES_PER_LINEAGE", 2)
    assert trees(5) == one


def test_models_fitted_together_share_jobs_and_are_those_fitted_alone(rows, monkeypatch):
    some = rows.where("id % 3 > 0").repartition(3)
    trainings = [B.Training(rows, ["number"], {"shop": 300}, 6, 0.5, 3), B.Training(some, ["number"], {"shop": 300}, 6, 0.5, 2),
                 B.Training(some, ["number"], {}, 4, 0.1, 3)]
    context = rows.sparkSession.sparkContext

    def fitted(group, *some_trainings):
        context.setJobGroup(group, group)
        try:
            trees = [model.getOrDefault("trees") for model in B.boost_together(some_trainings)]
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return trees, len(context.statusTracker().getJobIdsForGroup(group))

    alone = [fitted(f"alone {m}", training) for m, training in enumerate(trainings)]
    together, jobs = fitted("together", *trainings)
    assert together == [trees for (trees,), _ in alone]
    assert jobs < 2 * alone[0][1]
    monkeypatch.setattr(B, "FEW_SUMS", 0)
    monkeypatch.setattr(B, "TREES_PER_LINEAGE", 3)
    assert fitted("shuffled", *trainings)[0] == together


def test_values_without_a_row_cost_nothing():
    """A task hands on sums of the values that it has, not of all that exist."""
    few = B.Rows(np.array([[3, 900_000, 3]]), np.ones(3), np.ones(3), np.zeros(3), np.ones(3))
    nothing = np.zeros(0, np.int64)
    (_, (places, residuals, weights)), = B._sums(np.array([True]), [1_000_000], (nothing, nothing), 0, few)
    assert (places.tolist(), residuals.tolist(), weights.tolist()) == ([3, 900_000], [2, 1], [2, 1])


def test_finding_the_nodes_of_rows_takes_little_memory():
    """Small numbers stay small on the way down a tree, so that many rows fit into a task."""
    rnd, n = np.random.default_rng(3), 200_000
    values = rnd.integers(0, 60, (3, n)).astype(np.uint8)
    inputs, cuts = rnd.integers(0, 3, 31), rnd.integers(0, 60, 31)
    cuts[4] = B.NO_SPLIT
    one_hot = np.array([False, True, False])
    tracemalloc.start()
    nodes = B.nodes_of(values, one_hot, inputs, cuts, 5)
    assert tracemalloc.get_traced_memory()[1] < 20 * n
    tracemalloc.stop()
    for row in range(0, n, 5000):
        node = 0
        for _ in range(5):
            value, cut = values[inputs[node], row], cuts[node]
            node = 2 * node + 1 + int(value == cut if one_hot[inputs[node]] else value > cut)
        assert nodes[row] == node - 31
