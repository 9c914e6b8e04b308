"""Text quality by a generalised additive model with pairwise interactions.

Each feature has a lookup table from its bin to a share of the log-odds, and so have a
few pairs of features. The tables are learned by boosting: in each round every
feature in turn gets one shallow tree on what the others leave open. To score a
text is to look up its bins and add.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chemlists.llm.boosting import BINS, Tree, bin_edges, sigmoid, to_bins
from chemlists.llm.rows import add_by_batch, filter_by
from chemlists.llm.samples import sample_by_hash

#: Labelled rows that a model is fitted on at most.
SAMPLE_ROWS = 20_000
ROUNDS = 80
RATE = 0.2
PAIRS = 6
#: A text is kept from this score on.
THRESHOLD = 0.3

FEATURES = ("log_bytes", "letters", "capitals", "digits", "spaces", "stops", "symbols", "beyond_ascii", "word_length",
            "distinct_words", "log_lines", "distinct_lines", "line_length")


def _bytes(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), np.uint8)


_CAPITALS, _SMALL = np.arange(65, 91), np.arange(97, 123)
_DIGITS, _SPACES, _STOPS = np.arange(48, 58), _bytes(" \t\r\n"), _bytes(".,;:'\"?")


def features(text: str | None) -> list[float]:
    """The numbers in :data:`FEATURES`; all 0 for a text that is null or empty."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * len(FEATURES)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, small, digits, spaces, stops = (int(count[k].sum()) for k in (_CAPITALS, _SMALL, _DIGITS, _SPACES, _STOPS))
    other = int(count[128:].sum())
    words, lines, n = data.split(), data.split(b"\n"), len(data)
    return [float(np.log1p(n)), (capitals + small + other) / n, capitals / (capitals + small + 1), digits / n, spaces / n, stops / n,
            (n - capitals - small - digits - spaces - stops - other) / n, other / n, (n - spaces) / (len(words) + 1),
            len(set(words)) / (len(words) + 1), float(np.log1p(len(lines))), len(set(lines)) / len(lines), n / len(lines)]


class QualityModel(NamedTuple):
    """Lookup tables over bins: a few tens of KB, whatever they were fitted on."""

    edges: list[np.ndarray]
    start: float
    single: np.ndarray  # feature, bin
    pairs: list[tuple[int, int]]
    double: np.ndarray  # pair, bin, bin

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = to_bins(values, self.edges)
        total = self.start + self.single[np.arange(len(self.edges)), bins].sum(axis=1)
        for table, (a, b) in zip(self.double, self.pairs):
            total += table[bins[:, a], bins[:, b]]
        return sigmoid(total)


def fit(values: np.ndarray, labels: np.ndarray) -> QualityModel:
    """The model for feature rows and their 0/1 labels; with one label only, it gives that label's share."""
    edges = bin_edges(values)
    bins, n = to_bins(values, edges), values.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    single, score = np.zeros((n, BINS)), np.full(len(labels), start)
    each_bin = np.repeat(np.arange(BINS, dtype=np.uint8)[:, None], n, axis=1)

    def tree(columns: list[int], depth: int) -> Tree:
        p = sigmoid(score)
        return Tree(bins, p - labels, p * (1 - p), columns, depth)

    for _ in range(ROUNDS):
        for column in range(n):
            step = RATE * tree([column], 2).predict(each_bin)
            single[column] += step
            score += step[bins[:, column]]
    p = sigmoid(score)

    def gain(pair: tuple[int, int]) -> float:
        guess = tree(list(pair), 2).predict(bins)
        return float(((p - labels) * guess + p * (1 - p) * guess ** 2 / 2).sum())

    pairs = sorted(combinations(range(n), 2), key=gain)[:PAIRS]
    grid = np.zeros((BINS * BINS, n), np.uint8)
    double = np.zeros((len(pairs), BINS, BINS))
    for _ in range(ROUNDS // 2):
        for k, (a, b) in enumerate(pairs):
            grid[:, a], grid[:, b] = np.divmod(np.arange(BINS * BINS), BINS)
            step = RATE * tree([a, b], 2).predict(grid).reshape(BINS, BINS)
            double[k] += step
            score += step[bins[:, a], bins[:, b]]
    return QualityModel(edges, start, single, pairs, double)


def fit_on_labels(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                  most: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``most`` labelled documents, chosen by the hash of their keys.

    Rows with a null key or label are left out; if no labelled document remains, the
    model scores every text 0.5. The texts are turned into
    features where they lie; only those reach the driver (about 100 bytes a row).
    """
    chosen = (sample_by_hash(labels.where(F.col(label).isin(0, 1)), key, most)
              .groupBy(key).agg(F.max(label).cast("int").alias("_label")))
    rows = (docs.select(key, text).join(F.broadcast(chosen), key).select("_label", F.col(text).alias("_text")))
    wanted = [T.StructField("_features", T.ArrayType(T.DoubleType()))]
    table = add_by_batch(rows, "_text", wanted, lambda texts: [
        pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))]).select("_label", "_features").collect()
    if not table:
        n = len(FEATURES)
        return QualityModel([np.empty(0)] * n, 0.0, np.zeros((n, BINS)), [], np.zeros((0, BINS, BINS)))
    return fit(np.array([r[1] for r in table]), np.array([r[0] for r in table], float))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) over whole texts; a column of that name is replaced. Null counts as empty."""
    def score(texts: pa.Array) -> list[pa.Array]:
        if not len(texts):
            return [pa.array([], pa.float64())]
        return [pa.array(model.score(np.array([features(t.as_py()) for t in texts])), pa.float64())]

    return add_by_batch(docs, text, [T.StructField("score", T.DoubleType())], score)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows whose texts reach ``threshold``, with the columns of ``docs``."""
    return filter_by(docs, {"score"}, lambda rows: score_quality(rows, model, text).where(F.col("score") >= threshold))
