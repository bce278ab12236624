"""Random forests whose trees grow to full depth over tables of any size.

Values are replaced by the number of the range they lie in. A node with more rows than one task
should hold is split by counts that all tasks add up. The rows below such nodes are then dealt out
by tree and node, and each task grows what is left of its trees level by level. A deep tree thus
costs one shuffle of its rows, not a table of counts for each of its many small nodes.

Bootstrap weights depend on a row's id and the seed only, so a forest is the same however its rows
are dealt out. A forest of fewer or shallower trees is a part of the larger one with the same seed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.operators.common import JsonStateParams
from phreatic.session import ensure_checkpoint_dir

#: Ranges that the values of a feature are put into.
BINS = 32
#: Rows whose values propose the borders of the ranges.
BORDER_ROWS = 20_000
#: Rows of a node that one task may hold.
LOCAL_ROWS = 1_000_000
#: Grown trees that reach the driver together.
FETCHED_TREES = 10
#: Rows that are scored at a time, few enough to stay in a processor's cache.
SCORED_ROWS = 8192
#: Splits must lessen impurity by more than rounding does.
LEAST_GAIN = 1e-7
NO_MORE = -1

BLOCK = "ids binary, labels binary, bins binary"
PART = "tree int, node int, labels binary, weights binary, bins binary"


class Tree(NamedTuple):
    """Nodes as arrays. Rows with a range above ``cut`` go to ``left + 1``, others to ``left``.

    A leaf leads to itself. ``share`` is the class of a node with one class; from the number of
    classes on, it counts rows of ``shares``. It is -1 where no forest ends.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray
    shares: np.ndarray
    gains: np.ndarray

    @staticmethod
    def of(row, n_classes: int) -> "Tree":
        kinds = (np.int16, np.uint8, np.int32, np.int32, np.float32, np.float64)
        tree = Tree(*(np.frombuffer(row[name], kind) for name, kind in zip(Tree._fields, kinds, strict=True)))
        return tree._replace(shares=tree.shares.reshape(-1, n_classes))

    def walk(self, bins: np.ndarray, depths: Sequence[int]) -> list[np.ndarray]:
        """The node each row has reached at each depth; ``bins`` has a row for each row and a column for each feature."""
        flat, start = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
        reached, rows, found = np.zeros(len(bins), np.int32), np.arange(len(bins)), {}
        node = reached
        for depth in range(1, max(depths) + 1):
            after = self.left[node] + (flat[start[rows] + self.feature[node]] > self.cut[node])
            moved = after != node
            reached[rows] = after
            rows, node = rows[moved], after[moved]
            if not len(rows):
                break
            if depth in depths:
                found[depth] = reached.copy()
        return [found.get(depth, reached) for depth in depths]


def find_borders(values: np.ndarray) -> list[list[float]]:
    """Upper ends of all ranges but the last, for each column."""
    borders = []
    for column in values.T:
        distinct = np.unique(column)
        if len(distinct) > BINS:
            distinct = np.unique(np.quantile(column, np.arange(1, BINS + 1) / BINS, method="inverted_cdf"))
        borders.append(((distinct[:-1] + distinct[1:]) / 2).tolist())
    return borders


def to_bins(vectors: pa.Array, borders: Sequence[Sequence[float]]) -> np.ndarray:
    """The range of each value: a row for each feature and a column for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(borders))
    return np.stack([np.searchsorted(own, column).astype(np.uint8) for own, column in zip(borders, values.T, strict=True)])


def drawn_shares(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """A number from 0 to 1 for each row, from a hash of its id, so that it does not depend on the other rows."""
    with np.errstate(over="ignore"):
        mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 1_000_003 + tree) * np.uint64(0xD1B54A32D192ED03)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    return mixed / 2.0**64


def bootstrap_weights(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often a tree draws each row: Poisson numbers with mean 1 from a hash of the id."""
    through = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(through, drawn_shares(ids, seed, tree)).astype(np.uint8)


def binned_blocks(dataset: DataFrame, key: str, label: str, features: str, seed: int) -> tuple[DataFrame, list[list[float]], int, int]:
    """Stored blocks of rows with ranges instead of values, the borders of the ranges, and the numbers of rows and classes."""
    ensure_checkpoint_dir(dataset.sparkSession)
    rows = dataset.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("label"), vector_to_array(features).alias("vector")).checkpoint()
    n, n_classes = rows.agg(F.count("*"), F.max("label") + 1).first()
    share = min(1.0, BORDER_ROWS / max(n, 1))
    sample = rows.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000)).select("vector")
    borders = find_borders(np.array([row.vector for row in (sample if n > BORDER_ROWS else rows.select("vector")).collect()]))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in range(2))
            found = [ids.tobytes(), labels.astype(np.uint8).tobytes(), to_bins(batch.column(2), borders).tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in found], ["ids", "labels", "bins"])

    return rows.mapInArrow(to_blocks, BLOCK).checkpoint(), borders, n, n_classes


def _best_cuts(place: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node its best cut, the decrease of Gini impurity there times its rows, and the counts to the left.

    ``place`` is node * BINS + range, in order and with at least one place for each node.
    """
    node = place // BINS
    left = np.cumsum(counts, axis=0) - (np.cumsum(totals, axis=0) - totals)[node]
    right = totals[node] - left
    ones = np.ones(totals.shape[1])
    n_left, n_right = left @ ones, right @ ones
    purity = np.einsum("ij,ij->i", left, left) / n_left + np.einsum("ij,ij->i", right, right) / np.maximum(n_right, 1)
    purity[n_right < 0.5] = 0
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    most = np.maximum.reduceat(purity, starts)
    hits = np.flatnonzero(purity == most[node])[::-1]
    best = np.empty(len(totals), np.int64)
    best[node[hits]] = hits
    gain = most - np.einsum("ij,ij->i", totals, totals) / totals.sum(axis=1)
    return place[best] % BINS, gain, left[best]


def _count(place: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_nodes: int, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that occur, in order, and the drawn rows of each class there."""
    if n_nodes * BINS <= len(place):
        counts = np.bincount(place * n_classes + labels, weights, n_nodes * BINS * n_classes).reshape(-1, n_classes)
        found = np.flatnonzero(counts @ np.ones(n_classes))
        return found, counts[found]
    key = (place * n_classes + labels) * 16 + weights
    key.sort()
    cell = key >> 4
    place = cell // n_classes
    new = np.diff(place, prepend=-1) != 0
    slot = (np.cumsum(new) - 1) * n_classes + (cell - place * n_classes)
    found = place[new]
    return found, np.bincount(slot, key & 15, len(found) * n_classes).reshape(-1, n_classes)


def grow(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_classes: int, rng: np.random.Generator, depth: int, max_depth: int, ends: Sequence[int] = ()
) -> Tree:
    """A tree over the given rows, whose root lies at ``depth``; ``ends`` are depths where smaller forests end."""
    n_features, n = bins.shape
    n_tried, flat = math.ceil(math.sqrt(n_features)), bins.ravel()
    rows, node = np.arange(n), np.zeros(n, np.int64)
    labels, weights = labels.astype(np.int64), weights.astype(np.int64)
    totals = np.bincount(labels, weights, n_classes)[None]
    levels, shares, gains = [], [], np.zeros(n_features)
    n_nodes, n_shares = 1, n_classes
    while len(totals):
        first = n_nodes - len(totals)
        feature, cut = np.zeros(len(totals), np.int16), np.full(len(totals), 255, np.uint8)
        left, share = np.arange(first, n_nodes, dtype=np.int32), totals.argmax(axis=1).astype(np.int32)
        size = totals.sum(axis=1)
        mixed = totals.max(axis=1) < size
        open_nodes, children = np.flatnonzero(mixed & (depth < max_depth)), totals[:0]
        splits = open_nodes[:0]
        if len(open_nodes):
            number = np.full(len(totals), -1)
            number[open_nodes] = np.arange(len(open_nodes))
            node = number[node]
            rows, node = rows[node >= 0], node[node >= 0]
            own, y, w = totals[open_nodes], labels[rows], weights[rows]
            tried = rng.random((len(own), n_features), np.float32).argpartition(n_tried - 1, axis=1)[:, :n_tried]
            most, best, at, below = np.full(len(own), LEAST_GAIN), np.zeros(len(own), np.int64), np.zeros(len(own), np.int64), np.zeros_like(own)
            for column in tried.T:
                values = flat[column[node] * n + rows]
                places, counts = _count(node * BINS + values, y, w, len(own), n_classes)
                found_at, gain, found_below = _best_cuts(places, counts, own)
                better = gain > most
                most[better], best[better], at[better], below[better] = gain[better], column[better], found_at[better], found_below[better]
            split = np.flatnonzero(most > LEAST_GAIN)
            splits = open_nodes[split]
            gains += np.bincount(best[split], most[split], n_features)
            feature[splits], cut[splits] = best[split], at[split]
            left[splits] = n_nodes + 2 * np.arange(len(splits))
            number = np.full(len(own), -1)
            number[split] = np.arange(len(split))
            above = flat[best[node] * n + rows] > at[node]
            stays = number[node] >= 0
            rows, node = rows[stays], (2 * number[node] + above)[stays]
            children = np.stack([below[split], own[split] - below[split]], axis=1).reshape(-1, n_classes)
        if depth not in ends:
            share[splits] = -1
        several = np.flatnonzero(mixed & (share >= 0))
        share[several] = n_shares + np.arange(len(several))
        shares.append((totals[several] / size[several, None]).astype(np.float32))
        n_shares += len(several)
        levels.append((feature, cut, left, share))
        totals, depth = children, depth + 1
        n_nodes += len(totals)
    return Tree(*(np.concatenate(part) for part in zip(*levels, strict=True)), np.concatenate(shares), gains)


class _Top:
    """The nodes of one tree that are too large for one task, and those below them.

    ``depth`` is NO_MORE for nodes that stay leaves.
    """

    def __init__(self, n_features: int, n_classes: int, n: float):
        self.feature, self.cut, self.left, self.share, self.depth, self.size = [0], [255], [0], [-1], [0], [n]
        self.shares, self.gains, self.n_classes = [], np.zeros(n_features), n_classes

    def tree(self) -> Tree:
        arrays = (np.array(self.feature, np.int16), np.array(self.cut, np.uint8), np.array(self.left, np.int32), np.array(self.share, np.int32))
        return Tree(*arrays, np.array(self.shares, np.float32).reshape(-1, self.n_classes), self.gains)

    def open_nodes(self) -> list[int]:
        return [node for node, left in enumerate(self.left) if left == node and self.depth[node] != NO_MORE]

    def _note_share(self, node: int, counts: np.ndarray) -> None:
        self.share[node] = self.n_classes + len(self.shares)
        self.shares.append(counts / counts.sum())

    def split(self, node: int, row, max_depth: int, ends: Sequence[int]) -> None:
        """Splits a node as ``row`` says; without a gain it stays a leaf."""
        below, total, depth = np.frombuffer(row.below), np.frombuffer(row.total), self.depth[node]
        if row.gain <= LEAST_GAIN:
            self._note_share(node, total)
            self.depth[node] = NO_MORE
            return
        if depth in ends:
            self._note_share(node, total)
        self.feature[node], self.cut[node], self.left[node] = row.feature, row.cut, len(self.left)
        self.gains[row.feature] += row.gain
        for counts in (below, total - below):
            child = len(self.left)
            for column, value in zip((self.feature, self.cut, self.left, self.share, self.depth, self.size), (0, 255, child, -1, depth + 1, counts.sum()), strict=True):
                column.append(value)
            if depth + 1 == max_depth or counts.max() == counts.sum():
                self._note_share(child, counts)
                self.depth[child] = NO_MORE

    def joined(self, grown: dict[int, Tree]) -> Tree:
        """The whole tree: each leaf replaced by what was grown below it."""
        tree = self.tree()
        parts, n_nodes, n_shares = [tree], len(tree.left), self.n_classes + len(tree.shares)
        for node, below in grown.items():
            left = np.where(below.left == 0, node, below.left + n_nodes - 1).astype(np.int32)
            share = np.where(below.share >= self.n_classes, below.share + n_shares - self.n_classes, below.share).astype(np.int32)
            moved = below._replace(left=left, share=share)
            for whole, part in zip(tree[:4], moved[:4], strict=True):
                whole[node] = part[0]
            parts.append(Tree(*(part[1:] for part in moved[:4]), *moved[4:]))
            n_nodes, n_shares = n_nodes + len(left) - 1, n_shares + len(below.shares)
        return Tree(*(np.concatenate(part) for part in list(zip(*parts, strict=True))[:5]), sum(part.gains for part in parts))


def _tried(seed: int, tree: int, node: int, n_features: int) -> np.ndarray:
    """Features that a large node may be split by."""
    return np.random.default_rng([seed, tree, node, 1]).permutation(n_features)[: math.ceil(math.sqrt(n_features))]


class DeepForest(Estimator):
    """Forest with square-root feature sampling and one bootstrap sample for each tree.

    ``ends`` are depths at which ``part`` of the fitted model may cut its trees.
    """

    def __init__(self, label: str, features: str, prediction: str, key: str, num_trees: int, max_depth: int, seed: int, ends: Sequence[int] = ()):
        super().__init__()
        self.label, self.features, self.prediction, self.key = label, features, prediction, key
        self.num_trees, self.max_depth, self.seed, self.ends = num_trees, max_depth, seed, tuple(ends)

    def _fit(self, dataset: DataFrame) -> "DeepForestModel":
        blocks, borders, n, n_classes = binned_blocks(dataset, self.key, self.label, self.features, self.seed)
        tops = [_Top(len(borders), n_classes, n) for _ in range(self.num_trees)]
        while wide := {(tree, node) for tree, top in enumerate(tops) for node in top.open_nodes() if top.size[node] > LOCAL_ROWS}:
            for row in sorted(self._split_wide(blocks, [top.tree() for top in tops], wide, n_classes)):
                tops[row.tree].split(row.node, row, self.max_depth, self.ends)
        grown: list[dict[int, Tree]] = [{} for _ in tops]
        found = self._grow_rest(blocks, tops, n_classes)
        # Each partition is fetched by a job of its own.
        for row in found.coalesce(max(1, found.rdd.getNumPartitions() // FETCHED_TREES)).toLocalIterator():
            grown[row.tree][row.node] = Tree.of(row, n_classes)
        # With very few rows a tree may have drawn none.
        trees = [top.joined(below) for top, below in zip(tops, grown, strict=True) if below or len(top.left) > 1 or not top.open_nodes()]
        state = {"borders": borders, "n_classes": n_classes, "max_depth": self.max_depth, "features": self.features, "prediction": self.prediction}
        return DeepForestModel().set_state(state).with_trees(trees)

    def _split_wide(self, blocks: DataFrame, tops: list[Tree], wide: set[tuple[int, int]], n_classes: int) -> list:
        """Best split of each large node, from counts that the tasks add up."""
        seed = self.seed

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[tuple[int, int], np.ndarray] = {}
            for ids, labels, bins in _blocks(batches):
                for tree in sorted({tree for tree, _ in wide}):
                    weights, ends = bootstrap_weights(ids, seed, tree), tops[tree].walk(np.ascontiguousarray(bins.T), [len(tops[tree].left)])[0]
                    for node in sorted(node for other, node in wide if other == tree):
                        rows = np.flatnonzero((ends == node) & (weights > 0))
                        cells = [
                            np.bincount(bins[feature, rows].astype(np.int64) * n_classes + labels[rows], weights[rows], BINS * n_classes)
                            for feature in _tried(seed, tree, node, len(bins))
                        ]
                        sums[tree, node] = sums.get((tree, node), 0) + np.array(cells)
            if sums:
                trees, nodes = zip(*sums, strict=True)
                columns = [pa.array(trees, pa.int32()), pa.array(nodes, pa.int32()), pa.array([cells.tobytes() for cells in sums.values()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "node", "cells"])

        def choose(group: pa.Table) -> pa.Table:
            tree, node = group["tree"][0].as_py(), group["node"][0].as_py()
            cells = sum(np.frombuffer(part.as_py()) for part in group["cells"]).reshape(-1, BINS, n_classes)
            total, options = cells[0].sum(axis=0), []
            features = _tried(seed, tree, node, n_features)
            for feature, counts in zip(features, cells, strict=True):
                places = np.flatnonzero(counts.any(axis=1))
                cut, gain, below = _best_cuts(places, counts[places], total[None])
                options.append((float(gain[0]), int(feature), int(cut[0]), below[0].tobytes()))
            gain, feature, cut, below = max(options)
            best = {"tree": tree, "node": node, "feature": feature, "cut": cut, "gain": gain, "below": below, "total": total.tobytes()}
            return pa.Table.from_pylist([best], pa.schema(shape))

        n_features = len(tops[0].gains)
        shape = [(name, pa.int32()) for name in ("tree", "node", "feature", "cut")] + [("gain", pa.float64()), ("below", pa.binary()), ("total", pa.binary())]
        counts = blocks.mapInArrow(count, "tree int, node int, cells binary").groupBy("tree", "node")
        return counts.applyInArrow(choose, "tree int, node int, feature int, cut int, gain double, below binary, total binary").collect()

    def _grow_rest(self, blocks: DataFrame, tops: list[_Top], n_classes: int) -> DataFrame:
        """(tree, node, arrays of the tree below): each group of rows below the large nodes, grown by one task."""
        seed, max_depth, ends = self.seed, self.max_depth, self.ends
        trees, depths, n_features = [top.tree() for top in tops], [top.depth for top in tops], len(tops[0].gains)
        open_nodes = [top.open_nodes() for top in tops]

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, labels, bins in _blocks(batches):
                by_row = np.ascontiguousarray(bins.T)
                for tree, top in enumerate(trees):
                    weights = bootstrap_weights(ids, seed, tree)
                    nodes = top.walk(by_row, [len(top.left)])[0]
                    for node in np.intersect1d(nodes[weights > 0], open_nodes[tree]):
                        rows = np.flatnonzero((nodes == node) & (weights > 0))
                        found = [labels[rows].tobytes(), weights[rows].tobytes(), bins[:, rows].tobytes()]
                        columns = [pa.array([tree], pa.int32()), pa.array([node], pa.int32()), *(pa.array([value], pa.binary()) for value in found)]
                        yield pa.RecordBatch.from_arrays(columns, ["tree", "node", "labels", "weights", "bins"])

        def finish(group: pa.Table) -> pa.Table:
            tree, node = group["tree"][0].as_py(), group["node"][0].as_py()
            labels, weights = (np.concatenate([np.frombuffer(part.as_buffer(), np.uint8) for part in group[name]]) for name in ("labels", "weights"))
            bins = np.concatenate([np.frombuffer(part.as_buffer(), np.uint8).reshape(n_features, -1) for part in group["bins"]], axis=1)
            rng = np.random.default_rng([seed, tree, node])
            below = grow(bins, labels, weights, n_classes, rng, depths[tree][node], max_depth, ends)
            return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()), **_as_columns([below])})

        n_groups = max(1, sum(map(len, open_nodes)))
        dealt = blocks.mapInArrow(deal, PART).repartition(n_groups, "tree", "node")
        shape = ", ".join(f"{name} binary" for name in Tree._fields)
        return dealt.groupBy("tree", "node").applyInArrow(finish, f"tree int, node int, {shape}").checkpoint()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and ranges (a row for each feature) of each stored block."""
    for batch in batches:
        for ids, labels, bins in zip(*batch.columns, strict=True):
            ids = np.frombuffer(ids.as_buffer(), np.int64)
            yield ids, np.frombuffer(labels.as_buffer(), np.uint8), np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, len(ids))


def _as_columns(trees: Sequence[Tree]) -> dict[str, pa.Array]:
    return {name: pa.array([getattr(tree, name).tobytes() for tree in trees], pa.binary()) for name in Tree._fields}


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.instance.trees
        table = pa.table({"tree": pa.array(range(len(trees)), pa.int32()), **_as_columns(trees)})
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> "DeepForestModel":
        model = super().load(path)
        rows = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").toLocalIterator()
        return model.with_trees([Tree.of(row, model.get_state()["n_classes"]) for row in rows])


class DeepForestModel(Model, JsonStateParams, MLReadable, MLWritable):
    """A fitted forest: the class with the largest mean share in the leaves of all trees wins."""

    trees: list[Tree]
    _sent = None

    def with_trees(self, trees: list[Tree]) -> "DeepForestModel":
        self.trees = trees
        return self

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def part(self, num_trees: int, max_depth: int) -> "DeepForestModel":
        """The forest that the same seed gives with fewer trees or less depth."""
        return DeepForestModel().set_state({**self.get_state(), "max_depth": max_depth}).with_trees(self.trees[:num_trees])

    @property
    def featureImportances(self) -> DenseVector:
        """Decrease of impurity by each feature, normalised for each tree and then over all trees."""
        total = sum(tree.gains / (tree.gains.sum() or 1) for tree in self.trees)
        return Vectors.dense(total / (total.sum() or 1))

    def predictions(self, dataset: DataFrame, parts: Sequence[tuple[int, int]]) -> Column:
        """What each part of the forest, a number of trees and a depth, predicts: an array, from one walk through all trees."""
        state = self.get_state()
        if self._sent is None:
            self._sent = dataset.sparkSession.sparkContext.broadcast([tuple(tree) for tree in self.trees])
        predict = F.arrow_udf(_predictor(self._sent, state["borders"], state["n_classes"], parts), "array<double>")
        return predict(vector_to_array(state["features"]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.get_state()
        return dataset.withColumn(state["prediction"], self.predictions(dataset, [(len(self.trees), state["max_depth"])])[0])


def _predictor(sent, borders: list[list[float]], n_classes: int, parts: Sequence[tuple[int, int]]) -> Callable[[pa.Array], pa.Array]:
    depths = sorted({depth for _, depth in parts})

    def predict(vectors: pa.Array) -> pa.Array:
        winners = [np.empty((0, len(parts)))]
        for start in range(0, len(vectors), SCORED_ROWS):
            bins = np.ascontiguousarray(to_bins(vectors.slice(start, SCORED_ROWS), borders).T)
            votes, found = np.zeros((len(depths), len(bins), n_classes)), np.zeros((len(bins), len(parts)))
            for number, arrays in enumerate(sent.value, start=1):
                tree = Tree(*arrays)
                for own, nodes in zip(votes, tree.walk(bins, depths), strict=True):
                    share = tree.share[nodes]
                    one = share < n_classes
                    own[np.flatnonzero(one), share[one]] += 1
                    own[~one] += tree.shares[share[~one] - n_classes]
                for place, (trees, depth) in enumerate(parts):
                    if number == min(trees, len(sent.value)):
                        found[:, place] = votes[depths.index(depth)].argmax(axis=1)
            winners.append(found)
        found = np.concatenate(winners)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(parts), found.ravel())

    return predict
