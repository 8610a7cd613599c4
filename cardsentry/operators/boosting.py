"""Gradient-boosted trees over binned inputs, grown from sums that Spark collects.

Numbers come as bins and categories as the positions of their values.  A bin splits a node at
a border.  A position stands for the one-hot slot of its value, so it splits a node into the
rows with that value and all others; that takes one pass however many values there are.

Every level of a tree is one Spark job: tasks sum residuals and weights by node and value,
and the sums of each input meet in one place, where its best splits are found.  The sums are of whole numbers and therefore exact, so the trees
don't depend on the number or order of the tasks.  Models that are fitted together share these
jobs, since starting a job takes longer than summing a model's rows.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_SPLIT = 2**31 - 1  # a value above all others: every row stays on the left
LARGEST_SUM = 2.0**52  # whole numbers up to here are exact as doubles
LARGEST_RESIDUAL = 4.0
FEW_SUMS = 2_000_000  # up to this many are added up by the driver, which saves a shuffle
TREES_PER_LINEAGE = 50  # then the state of the rows is made from the rows anew


class Tree(NamedTuple):
    """A full tree, level by level: the children of split i are 2i + 1 (left) and 2i + 2."""
    inputs: np.ndarray
    values: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray


class Rows(NamedTuple):
    """Rows of one partition: a line of values per input, the label as -1 or 1, the weight as a
    whole number, the sum of all trees so far, and what the next tree is to learn, times the weight."""
    values: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    residual: np.ndarray


class Inputs(NamedTuple):
    """A model's inputs: which hold categories, how many values each has, and how deep the trees get."""
    one_hot: np.ndarray
    widths: Sequence[int]
    max_depth: int


class Training(NamedTuple):
    """What one model is fitted to, and how; see ``boost``."""
    rows: DataFrame
    numbers: Sequence[str]
    categories: dict[str, int]
    max_iter: int
    step_size: float
    max_depth: int
    label: str = "_label"
    weight: str = "_weight"


def nodes_of(values: np.ndarray, one_hot: np.ndarray, inputs: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
    """The node, counted from the left, in which each row is after ``depth`` splits.

    Every split is tested on all rows, as comparing a whole line of small numbers is much
    faster than looking up each row's own split.
    """
    first = 2**depth - 1
    names = np.arange(2**depth, dtype=np.min_scalar_type(first))

    def reached(node: int) -> np.ndarray:
        if node >= first:
            return names[node - first]
        line, cut = values[inputs[node]], int(cuts[node])
        goes_right = line == cut if one_hot[inputs[node]] else line > cut
        left, right = reached(2 * node + 1), reached(2 * node + 2)
        return left + (right - left) * goes_right

    return np.broadcast_to(reached(0), values.shape[1]).astype(np.int64)


def _with_residuals(rows: Rows, total: np.ndarray) -> Rows:
    residual = 4 * rows.label / (1 + np.exp(2 * rows.label * total))
    return rows._replace(total=total, residual=np.rint(rows.weight * residual))


def _after_trees(one_hot: np.ndarray, trees: Sequence[Tree], rows: Rows) -> Rows:
    total = rows.total.copy()
    for tree in trees:
        total += tree.leaves[nodes_of(rows.values, one_hot, tree.inputs, tree.values, len(tree.leaves).bit_length() - 1)]
    return _with_residuals(rows, total)


def _sums(one_hot: np.ndarray, widths: Sequence[int], splits: tuple, depth: int, rows: Rows) -> Iterator[tuple]:
    """Residuals and weights by input, node and value, without the empty places."""
    first = nodes_of(rows.values, one_hot, *splits, depth)
    for i, width in enumerate(widths):
        place = first * width + rows.values[i]
        weights = np.bincount(place, rows.weight)
        used = np.flatnonzero(weights)
        yield i, (used, np.bincount(place, rows.residual)[used], weights[used])


def _best_splits(one_hot: np.ndarray, widths: Sequence[int], depth: int, sums: tuple) -> tuple:
    """The best split of every node by one input: gain, value, and both sides' residuals and weights."""
    i, parts = sums
    place, residuals, weights = (np.concatenate(p) for p in zip(*parts))
    shape = 2**depth, widths[i]
    residuals, weights = (np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in (residuals, weights))
    all_residuals, all_weights = residuals.sum(1, keepdims=True), weights.sum(1, keepdims=True)
    if not one_hot[i]:  # above a border are all rows that are not below it
        residuals, weights = (all_ - x.cumsum(1) for all_, x in ((all_residuals, residuals), (all_weights, weights)))
    left = all_residuals - residuals, all_weights - weights
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0]**2 / left[1] + residuals**2 / weights - all_residuals**2 / all_weights
    gain = np.where((weights > 0) & (left[1] > 0), gain, 0.0)
    gain[:, -1] = 0  # nothing lies above the last bin, and unknown categories have no slot
    best = gain.argmax(1)
    node = np.arange(shape[0])
    return i, gain[node, best], best, *(x[node, best] for x in (*left, residuals, weights)), all_residuals[:, 0], all_weights[:, 0]


def _sums_of_model(models: Sequence[Inputs], splits: dict[int, tuple], depth: int, part: tuple[int, Rows]) -> Iterator[tuple]:
    """The sums of some rows of one model, named by model and input."""
    m, rows = part
    if m in splits:
        for i, sums in _sums(models[m].one_hot, models[m].widths, splits[m], depth, rows):
            yield (m, i), sums


def _best_splits_of_model(models: Sequence[Inputs], depth: int, sums: tuple) -> tuple:
    (m, i), parts = sums
    return m, *_best_splits(models[m].one_hot, models[m].widths, depth, (i, parts))


def _with_level(tree: Tree, found: Sequence[tuple]) -> Tree:
    """The tree with one level more, split by the best of the splits found for each input."""
    gain, value, *sides = (np.stack(x) for x in zip(*(splits for _, _, *splits in found)))
    best, node = gain.argmax(0), np.arange(gain.shape[1])
    left, left_weight, right, right_weight, whole, whole_weight = (x[best, node] for x in sides)
    split = gain[best, node] > 1e-9 * whole_weight
    residuals = np.stack([np.where(split, left, whole), np.where(split, right, 0)], 1).ravel()
    weights = np.stack([np.where(split, left_weight, whole_weight), np.where(split, right_weight, 0)], 1).ravel()
    return Tree(np.append(tree.inputs, np.where(split, best, 0)),
                np.append(tree.values, np.where(split, value[best, node], NO_SPLIT)),
                np.append(tree.gains, np.where(split, gain[best, node], 0.0)),
                residuals / np.maximum(weights, 1))


def grow_trees(state: RDD, models: Sequence[Inputs], growing: Sequence[int]) -> dict[int, Tree]:
    """The next tree of each growing model: the split with the largest gain in every node, and the mean residual in every leaf."""
    trees = {m: Tree(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(1)) for m in growing}
    for depth in range(max(models[m].max_depth for m in growing)):
        splits = {m: (tree.inputs, tree.values) for m, tree in trees.items() if depth < models[m].max_depth}
        sums = state.flatMap(partial(_sums_of_model, models, splits, depth))
        best_splits = partial(_best_splits_of_model, models, depth)
        widths = [width for m in splits for width in models[m].widths]
        if state.getNumPartitions() * 2**depth * sum(widths) <= FEW_SUMS:
            parts = sorted(sums.collect(), key=itemgetter(0))
            found = [best_splits((name, [part for _, part in same])) for name, same in groupby(parts, itemgetter(0))]
        else:
            found = sums.groupByKey(min(len(widths), state.getNumPartitions())).map(best_splits).collect()
        for m, of_model in groupby(sorted(found, key=itemgetter(0, 1)), itemgetter(0)):
            trees[m] = _with_level(trees[m], list(of_model))
    return trees


def _packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All rows of a partition as one value."""
    frames = list(frames)
    if frames:
        yield pd.DataFrame({"rows": [pickle.dumps(pd.concat(frames).to_numpy(np.float64).T)]})


def _unpacked(dtype: np.dtype, scale: float, packed) -> Rows:
    *values, label, weight = pickle.loads(packed["rows"])
    start = np.zeros(len(label))
    rows = Rows(np.stack(values).astype(dtype), (2 * label - 1).astype(np.int8), np.rint(weight * scale), start, start)
    return _with_residuals(rows, start)


def _start(training: Training) -> tuple[RDD, Inputs]:
    """The rows of a model before its first tree, one value a partition."""
    columns = [*training.numbers, *training.categories]
    sizes = training.rows.agg(F.sum(training.weight), *[F.max(c) for c in training.numbers]).first()
    widths = [*(int(s) + 1 for s in sizes[1:]), *(n + 1 for n in training.categories.values())]
    # A power of two, so that scaling itself rounds nothing.
    scale = 2.0 ** np.floor(np.log2(LARGEST_SUM / (LARGEST_RESIDUAL * sizes[0])))
    packed = training.rows.select(*[F.col(c).cast("double") for c in (*columns, training.label, training.weight)])
    rows = packed.mapInPandas(_packed, "rows binary").rdd.map(partial(_unpacked, np.min_scalar_type(max(widths)), scale))
    return rows, Inputs(np.array([c in training.categories for c in columns]), widths, training.max_depth)


def _dealt_out(parts: Sequence[RDD]) -> RDD:
    """The rows of all models with the model's number, so that every task has its share of each."""
    sizes = [rows.getNumPartitions() for rows in parts]
    context = parts[0].context

    def numbered(m: int, rows: RDD) -> RDD:
        first = sum(sizes[:m])
        return rows.mapPartitionsWithIndex(lambda i, part: ((first + i, (m, x)) for x in part))

    together = context.union([numbered(m, rows) for m, rows in enumerate(parts)])
    if len(parts) > 1:
        together = together.partitionBy(max(*sizes, min(sum(sizes), context.defaultParallelism)), int)
    return together.values()


def _after_trees_of_model(models: Sequence[Inputs], trees: Sequence[Sequence[Tree]], part: tuple[int, Rows]) -> tuple[int, Rows]:
    m, rows = part
    return m, _after_trees(models[m].one_hot, trees[m], rows)


def boost_together(trainings: Sequence[Training]) -> list[BoostedTrees]:
    """Fit several models in the same Spark jobs; each gets the trees that it would get alone."""
    parts, models = zip(*map(_start, trainings))
    start = _dealt_out(parts).persist(StorageLevel.MEMORY_AND_DISK)
    if start.context.getCheckpointDir():  # else every task is sent all the steps that made the rows
        start.checkpoint()
    state, previous, trees = start, start, [[] for _ in trainings]
    try:
        for i in range(max(t.max_iter for t in trainings)):
            new = grow_trees(state, models, [m for m, t in enumerate(trainings) if i < t.max_iter])
            if previous is not start:
                previous.unpersist()
            for m, tree in new.items():
                trees[m].append(tree._replace(leaves=tree.leaves * (trainings[m].step_size if i else 1.0)))
            if (i + 1) % TREES_PER_LINEAGE:
                source, added = state, [grown[i:] for grown in trees]
            else:
                source, added = start, [grown[:] for grown in trees]
            previous, state = state, source.map(partial(_after_trees_of_model, models, added)).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        for kept in (state, previous, start):
            kept.unpersist()
    return [BoostedTrees(inputCols=[*t.numbers, *t.categories], oneHot=[int(x) for x in model.one_hot],
                         trees=json.dumps([[x.tolist() for x in tree] for tree in grown]))
            for t, model, grown in zip(trainings, models, trees)]


def boost(rows: DataFrame, numbers: Sequence[str], categories: dict[str, int], max_iter: int, step_size: float,
          max_depth: int, label: str = "_label", weight: str = "_weight") -> BoostedTrees:
    """Fit ``max_iter`` trees to a 0/1 label by logistic loss; the first counts fully, the others by ``step_size``.

    ``numbers`` are columns of bins, ``categories`` columns of positions with their numbers of values.
    """
    return boost_together([Training(rows, numbers, categories, max_iter, step_size, max_depth, label, weight)])[0]


class BoostedTrees(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a pipeline stage that adds ``probability``, that of label 1."""

    oneHot = Param(Params._dummy(), "oneHot", "1 for each input column that holds categories, else 0", TypeConverters.toListInt)
    trees = Param(Params._dummy(), "trees", "the trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, oneHot=None, trees=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted(self) -> list[Tree]:
        return [Tree(*map(np.array, tree)) for tree in json.loads(self.getOrDefault("trees"))]

    def splits(self) -> list[tuple[int, int, float]]:
        """Input, value and gain of every split in all trees."""
        return [(int(i), int(v), float(g)) for t in self.fitted() for i, v, g in zip(t.inputs, t.values, t.gains) if v != NO_SPLIT]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, one_hot = self.fitted(), np.array(self.getOrDefault("oneHot"), bool)

        def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                values = np.stack([c.to_numpy(np.int32) for c in columns])
                total = np.zeros(values.shape[1])
                for t in trees:
                    total += t.leaves[nodes_of(values, one_hot, t.inputs, t.values, len(t.leaves).bit_length() - 1)]
                yield pd.Series(1 / (1 + np.exp(-2 * total)))

        score = F.pandas_udf(probability, "double")
        return dataset.withColumn("probability", score(*[F.col(c).cast("int") for c in self.getInputCols()]))
