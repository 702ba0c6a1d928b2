"""Histogram-based gradient-boosted regression trees, trained on cached blocks of examples.

``GBTRegressor`` keeps several objects per row and caches new ones for every tree. Here a row takes about 30 bytes in an
array. Each tree level is one Spark job over all rows, whose tasks return only counts and sums per node, feature and
bin. The result is the ``GBTRegressionModel`` that ``GBTRegressor`` would fit, up to floating-point error in those sums.
"""

import gc
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.bins import (
    FEATURES_PER_WORD,
    TREES_PER_BYTE,
    BinLookup,
    Block,
    JvmRandom,
    build_blocks,
    compute_bin_edges,
    get_radix,
    unpack_bins,
)
from riskloom.session import new_scratch_path
from riskloom.sources.folders import discard, own_folder

# Row count from which joint three-feature histograms and sibling histogram subtraction pay off.
# Smaller fits use MLlib's summation order, because tied gains are common in them and rounding decides the split.
_LARGE_FIT_ROWS = 100_000
# Accumulate several blocks into a joint histogram while it is still in the CPU cache.
_BLOCKS_PER_BATCH = 8
# Cached predictions are updated incrementally for this many trees and then recomputed from the blocks, which bounds
# both their lineage and the number of sample bits they carry.
_TREES_PER_SPAN = 5 * TREES_PER_BYTE
# Blocks reach the JVM as bytes, so avoid serialising and compressing them a second time.
_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# A flattened tree for tasks: each split's node ID, feature, threshold bin and child IDs, and each node's weighted value.
Tree = tuple[list[tuple[int, ...]], np.ndarray]
# A partially grown tree and the IDs of the nodes that need histograms.
HistogramRequest = tuple[Tree, list[int]]
# A block and each model's current predictions for it.
PredictedBlock = tuple[Block, list[np.ndarray]]
# A node's rows within one block: packed bins, and (target, target squared) as complex numbers so one addition sums both.
NodeChunk = tuple[list[np.ndarray], np.ndarray]


@dataclass(eq=False)
class Node:
    """A tree node with the count, sum and sum of squares of its targets. Its split sends bins <= ``cut`` left."""

    moments: np.ndarray
    feature: int = -1
    cut: int = -1
    gain: float = -1.0
    children: tuple["Node", ...] = ()

    @property
    def mean(self) -> float:
        return float(self.moments[1] / self.moments[0]) if self.moments[0] else 0.0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def numbered(self) -> dict["Node", int]:
        return {node: node_id for node_id, node in enumerate(self.walk())}

    def flat(self, weight: float = 1.0) -> Tree:
        ids = self.numbered()
        splits = [
            (ids[node], node.feature, node.cut, *map(ids.get, node.children))
            for node in ids
            if node.children
        ]
        return splits, np.array([node.mean * weight for node in ids])


class GrowingTree:
    """Builds a tree level by level. ``open`` maps each node that may still split to its candidate features.

    With ``use_subtraction``, the larger sibling's histogram is derived as the parent's minus the smaller sibling's.
    """

    def __init__(
        self,
        settings: GBTRegressor,
        feature_subsets: Iterator[list[int]],
        use_subtraction: bool,
    ):
        self.root = Node(np.zeros(3))
        self.open = {self.root: next(feature_subsets)}
        self._offers = feature_subsets
        self._subtracts = use_subtraction
        self._levels_left = settings.getMaxDepth()
        self._min_leaf_rows = settings.getMinInstancesPerNode()
        # Maps each open node whose histogram is derived by subtraction to its sibling and its parent's histogram.
        self._remainders: dict[Node, tuple[Node, np.ndarray]] = {}

    def measured(self) -> list[Node]:
        """Return the nodes whose histograms the next pass must compute."""
        siblings = {node: sibling for node, (sibling, _) in self._remainders.items()}
        return list(dict.fromkeys(siblings.get(node, node) for node in self.open))

    def question(self) -> HistogramRequest:
        ids = self.root.numbered()
        return self.root.flat(), [ids[node] for node in self.measured()]

    def grow(self, histograms: Iterator[np.ndarray]) -> None:
        """Consume one histogram per node in ``measured()`` and split each open node to maximise variance reduction."""
        hists = {node: next(histograms) for node in self.measured()}
        hists |= {
            node: _subtract_histogram(parent_hist, hists[sibling])
            for node, (sibling, parent_hist) in self._remainders.items()
        }
        for node, features in self.open.items():
            left = hists[node][:, features].cumsum(axis=2)
            right = left[:, :, -1:] - left
            if node is self.root:
                node.moments = left[:, 0, 0] + right[:, 0, 0]
            num_rows = max(node.moments[0], 1)
            if self._subtracts:
                # Equivalent gain formula without the sums of squares, which lose precision when an outlier is subtracted.
                mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
                    right[0], 1
                )
                gains = left[0] * right[0] * (mean_diff / num_rows) ** 2
            else:
                left_impurity, right_impurity = (
                    side[0] / num_rows * _variance(side) for side in (left, right)
                )
                gains = _variance(node.moments) - left_impurity - right_impurity
            gains[np.minimum(left[0], right[0]) < self._min_leaf_rows] = -np.inf
            best_index, best_bin = divmod(int(gains.argmax()), gains.shape[1])
            if self._levels_left and gains[best_index, best_bin] > 0:
                node.feature, node.cut, node.gain = (
                    features[best_index],
                    best_bin,
                    float(gains[best_index, best_bin]),
                )
                node.children = tuple(
                    Node(side[:, best_index, best_bin].copy()) for side in (left, right)
                )
        self._levels_left -= 1
        parents = [
            node for node in self.open if node.children and self._levels_left > 0
        ]
        children = [child for node in parents for child in node.children]
        impure = (
            child
            for child in reversed(children)
            if abs(_variance(child.moments)) >= np.finfo(float).eps
        )
        self.open = {child: next(self._offers) for child in impure}
        self._remainders = {}
        for parent in parents:
            smaller, larger = sorted(
                parent.children, key=lambda child: child.moments[0]
            )
            if self._subtracts and larger in self.open:
                self._remainders[larger] = smaller, hists[parent]

    def pruned(self) -> Node:
        """Prune splits into two leaves of equal value, whose gain was only rounding error, and return the root."""
        for node in reversed(self.root.numbered()):
            leaf_means = [child.mean for child in node.children if not child.children]
            if len(leaf_means) == 2 and leaf_means[0] == leaf_means[1]:
                node.feature, node.gain, node.children = -1, -1.0, ()
        return self.root


def fit_trees(
    examples: DataFrame, count: int, settings: GBTRegressor, depths: Sequence[int]
) -> list[GBTRegressionModel]:
    """Fit boosted trees with squared-error loss on ``count`` examples in training layout, one model per depth.

    The columns must be doubles: the features, then the label. All models share the same passes over the data.
    """
    spark = examples.sparkSession
    num_features = len(examples.columns) - 1
    seeds = range(settings.getSeed(), settings.getSeed() + settings.getMaxIter())
    weights = [1.0] + [settings.getStepSize()] * (len(seeds) - 1)
    subset_size = math.ceil(float(settings.getFeatureSubsetStrategy()) * num_features)
    rng = JvmRandom(spark)
    bin_edges = compute_bin_edges(
        examples.select(*examples.columns[:-1]), count, settings.getSeed()
    )
    radix = get_radix(bin_edges)
    is_large = count >= _LARGE_FIT_ROWS
    estimators = [settings.copy({settings.maxDepth: depth}) for depth in depths]
    roots_by_model: list[list[Node]] = [[] for _ in depths]
    models: list[list[Tree]] = [[] for _ in depths]

    def sample_feature_subsets(seed: int) -> Iterator[list[int]]:
        return (
            rng.subset(node_seed, subset_size, num_features)
            for node_seed in iter(rng.seeds(seed).nextLong, None)
        )

    def add_trees(predicted: RDD, start: int, tree_index: int) -> None:
        builders = [
            GrowingTree(estimator, sample_feature_subsets(seeds[tree_index]), is_large)
            for estimator in estimators
        ]
        while any(builder.open for builder in builders):
            requests = [
                (trees[start:], builder.question())
                for trees, builder in zip(models, builders, strict=True)
            ]
            compute_histograms = partial(
                _compute_histograms, requests, tree_index == 0, radix, is_large
            )
            histograms = iter(
                predicted.mapPartitions(compute_histograms).reduce(np.add)
            )
            for builder in builders:
                builder.grow(histograms)
        for builder, roots, trees in zip(builders, roots_by_model, models, strict=True):
            roots.append(builder.pruned())
            trees.append(roots[-1].flat(weights[tree_index]))

    def add_span(predicted: RDD, span: range) -> None:
        # Cached predictions are refreshed every few trees. In between, each pass applies the newer trees on the fly.
        with ExitStack() as caches:
            for start in span[::TREES_PER_BYTE]:
                # Fitting the first tree materialises the new cache from the previous one, which is then unpersisted.
                with caches.pop_all():
                    add_trees(caches.enter_context(_persisted(predicted)), start, start)
                for tree_index in range(start, span.stop)[1:TREES_PER_BYTE]:
                    add_trees(predicted, start, tree_index)
                predicted = predicted.map(
                    partial(
                        _update_predictions, [trees[start:] for trees in models], radix
                    )
                )

    with _persisted(
        build_blocks(examples, count, bin_edges, seeds, settings.getSubsamplingRate())
    ) as blocks:
        for span_start in range(0, len(seeds), _TREES_PER_SPAN):
            broadcast_models, span = (
                spark.sparkContext.broadcast(models),
                range(span_start, len(seeds))[:_TREES_PER_SPAN],
            )
            add_span(
                blocks.map(
                    partial(
                        _with_predictions, broadcast_models, span_start, radix, is_large
                    )
                ),
                span,
            )
            broadcast_models.destroy()
    return [
        _to_mllib_model(spark, estimator, roots, weights, bin_edges)
        for estimator, roots in zip(estimators, roots_by_model, strict=True)
    ]


@contextmanager
def _persisted(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(_CACHE_STORAGE_LEVEL)
    finally:
        blocks.unpersist()


def _find_leaf_indices(tree: Tree, get_bins: BinLookup, num_rows: int) -> np.ndarray:
    """Return the leaf index of each row, computed with branchless arithmetic on small integers."""
    splits, values = tree
    leaf_ids = list(np.arange(len(values), dtype=np.min_scalar_type(len(values))))
    for node, feature, split_bin, left, right in reversed(splits):
        leaf_ids[node] = leaf_ids[left] + (get_bins(feature) > split_bin).view(
            np.uint8
        ) * (leaf_ids[right] - leaf_ids[left])
        leaf_ids[left] = leaf_ids[right] = None
    return np.broadcast_to(leaf_ids[0], num_rows)


def _apply_trees(
    trees: Iterable[Tree], get_bins: BinLookup, predictions: np.ndarray
) -> np.ndarray:
    for tree in trees:
        predictions += tree[1].take(
            _find_leaf_indices(tree, get_bins, len(predictions)), mode="wrap"
        )
    return predictions


def _with_predictions(
    models: Broadcast, start: int, radix: int, is_large: bool, block: Block
) -> PredictedBlock:
    """Attach each model's current predictions to a block, keeping only the sample bits for the span from ``start``.

    Only the residual matters, so large fits subtract the label from both label and prediction to transfer less data.
    """
    words, labels, sample_bits = block
    span_bits = sample_bits[start // TREES_PER_BYTE :][
        : _TREES_PER_SPAN // TREES_PER_BYTE
    ]
    get_bins = unpack_bins(words, radix)
    labels, initial_preds = (
        (np.zeros(1), -labels) if is_large else (labels, np.zeros(len(labels)))
    )
    return (words, labels, span_bits), [
        _apply_trees(trees, get_bins, initial_preds.copy()) for trees in models.value
    ]


def _update_predictions(
    newer: Sequence[list[Tree]], radix: int, predicted: PredictedBlock
) -> PredictedBlock:
    """Apply each model's newer trees to its predictions and drop the byte of sample bits those trees used."""
    (words, labels, sample_bits), model_preds = predicted
    get_bins = unpack_bins(words, radix)
    return (words, labels, sample_bits[1:]), [
        _apply_trees(trees, get_bins, preds)
        for trees, preds in zip(newer, model_preds, strict=True)
    ]


def _compute_histograms(
    asked: Sequence[tuple[list[Tree], HistogramRequest]],
    is_first: bool,
    radix: int,
    is_large: bool,
    blocks: Iterator[PredictedBlock],
) -> Iterator[np.ndarray]:
    """Yield the targets' count, sum and sum of squares per feature and bin for each model's requested nodes."""
    _freeze_imports()

    def iter_node_chunks(predicted: PredictedBlock) -> Iterator[NodeChunk]:
        (words, labels, sample_bits), model_preds = predicted
        get_bins = unpack_bins(words, radix)
        for (new_trees, (tree, nodes)), preds in zip(asked, model_preds, strict=True):
            if nodes:
                in_sample = (
                    (sample_bits[0] & (1 << len(new_trees))) > 0
                    if len(sample_bits)
                    else np.ones(len(preds), bool)
                )
                leaves = np.ascontiguousarray(
                    _find_leaf_indices(tree, get_bins, len(preds))
                )
                indices_by_node = [
                    np.flatnonzero((leaves == node) & in_sample) for node in nodes
                ]
                indices = np.concatenate(indices_by_node)
                *row_words, row_labels, row_preds = (
                    column.take(indices, mode="clip")
                    for column in (*words, labels, preds)
                )
                residuals = row_labels - _apply_trees(
                    new_trees, unpack_bins(row_words, radix), row_preds
                )
                target_stats = (residuals if is_first else 2 * residuals).astype(
                    complex
                )
                np.square(target_stats.real, out=target_stats.imag)
                for start, end in pairwise(np.cumsum([0, *map(len, indices_by_node)])):
                    yield [word[start:end] for word in row_words], target_stats[
                        start:end
                    ]

    build_histogram = _histogram_by_packed_word if is_large else _histogram_by_feature
    while batch := [
        list(iter_node_chunks(predicted))
        for predicted in islice(blocks, _BLOCKS_PER_BATCH)
    ]:
        counts, sums = map(
            np.array,
            zip(*(build_histogram(node_chunks, radix) for node_chunks in zip(*batch))),
        )
        yield np.stack([counts, sums.real, sums.imag], axis=1)


def _histogram_by_feature(
    pieces: Sequence[NodeChunk], radix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a node's row counts and target sums per feature and bin."""
    counts, sums = (
        np.zeros((len(pieces[0][0]) * FEATURES_PER_WORD, radix), dtype)
        for dtype in (np.int64, complex)
    )
    for words, target_stats in pieces:
        get_bins = unpack_bins(words, radix)
        chunk_sums = np.zeros_like(sums)
        for feature in range(len(counts) if len(target_stats) else 0):
            bin_indices = get_bins(feature).astype(np.intp)
            np.add.at(chunk_sums[feature], bin_indices, target_stats)
            counts[feature] += np.bincount(bin_indices, minlength=radix)
        sums += chunk_sums
    return counts, sums


def _histogram_by_packed_word(
    pieces: Sequence[NodeChunk], radix: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as ``_histogram_by_feature`` from the three marginals of each word's joint histogram."""
    counts, sums = [], []
    for word_index in range(len(pieces[0][0])):
        joint_counts, joint_sums = (
            np.zeros(radix**FEATURES_PER_WORD, dtype) for dtype in (np.int32, complex)
        )
        for words, target_stats in pieces:
            bin_indices = words[word_index].astype(np.intp)
            np.add.at(joint_counts, bin_indices, np.int32(1))
            np.add.at(joint_sums, bin_indices, target_stats)
        for marginals, joint in ((counts, joint_counts), (sums, joint_sums)):
            by_high_digit = joint.reshape(radix, -1)
            by_low_digits = by_high_digit.sum(axis=0).reshape(radix, radix)
            marginals.extend(
                (
                    by_low_digits.sum(axis=0),
                    by_low_digits.sum(axis=1),
                    by_high_digit.sum(axis=1),
                )
            )
    return np.array(counts), np.array(sums)


@cache
def _freeze_imports() -> None:
    """Exclude imported modules from the worker's post-task GC, where scanning them takes longer than a short pass."""
    gc.collect()
    gc.freeze()


def _subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Return the sibling's histogram. Empty bins are exactly zero so that splits on either side of them tie."""
    return np.where(parent[0] > child[0], parent - child, 0.0)


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = np.maximum(moments[0], 1), *moments[1:]
    return (sum_squares - total * total / count) / count


def _to_mllib_model(
    spark: SparkSession,
    settings: GBTRegressor,
    roots: Sequence[Node],
    weights: Sequence[float],
    bin_edges: Sequence,
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them back as a ``GBTRegressionModel``."""
    params = {param.name: value for param, value in settings.extractParamMap().items()}

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": settings.uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | extra_fields
            | {"timestamp": 0, "paramMap": params, "defaultParamMap": {}}
        )

    def serialise_nodes(root: Node) -> Iterator[tuple]:
        for node, node_id in (ids := root.numbered()).items():
            stats = (
                node.mean,
                float(_variance(node.moments)),
                node.moments.tolist(),
                int(node.moments[0]),
            )
            threshold = (
                [float(bin_edges[node.feature][node.cut])] if node.children else []
            )
            child_ids = [ids[child] for child in node.children] or [-1, -1]
            yield node_id, *stats, node.gain, *child_ids, (node.feature, threshold, -1)

    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        table = pa.table(
            [list(column) for column in zip(*rows)],
            schema=to_arrow_schema(StructType.fromDDL(schema)),
        )
        return spark.createDataFrame(table).coalesce(1)

    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(bin_edges), numTrees=len(roots)
    )
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel",
        {name: params[name] for name in ("impurity", "maxDepth")},
    )
    tree_rows = (
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    )
    node_rows = (
        (tree_id, node)
        for tree_id, root in enumerate(roots)
        for node in serialise_nodes(root)
    )
    with own_folder(spark, new_scratch_path(spark, "trees")) as folder:
        create_df("value string", [(model_metadata,)]).write.text(f"{folder}/metadata")
        create_df(
            "treeID int, metadata string, weights double", tree_rows
        ).write.parquet(f"{folder}/treesMetadata")
        create_df(_MLLIB_NODE_SCHEMA, node_rows).write.parquet(f"{folder}/data")
        model = GBTRegressionModel.load(folder)
    discard(spark, [folder])
    return model
