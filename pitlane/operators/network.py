"""Training of a feed-forward classifier whose rows are spread over a cluster.

The rows stay on the executors as blocks of numbers. Each step sends the network's weights to them and adds up the
gradients of all rows, which are as small as the weights however many rows there are. The result is MLlib's own model.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import ship_library

ROWS_AT_ONCE = 256  # few enough for their layers to stay in a core's cache


def layer_weights(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The matrix (inputs x outputs) and the offsets of each layer, as views of MLlib's flat vector of weights."""
    found, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        found.append((weights[at:end].reshape(n_in, n_out), weights[end:end + n_out]))
        at = end + n_out
    return found


def loss_and_gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray,
                      y: np.ndarray) -> tuple[float, np.ndarray]:
    """Cross entropy summed over the rows, and its gradient. Hidden units are sigmoids, the last layer is a softmax."""
    parts = layer_weights(weights, layers)
    gradient = np.empty_like(weights)
    slopes = layer_weights(gradient, layers)
    seen = [x]
    for w, b in parts[:-1]:
        seen.append(0.5 + 0.5 * np.tanh(0.5 * (seen[-1] @ w + b)))
    z = seen[-1] @ parts[-1][0] + parts[-1][1]
    z -= z.max(axis=1, keepdims=True)
    e = np.exp(z)
    total = e.sum(axis=1)
    row = np.arange(len(y))
    loss = (np.log(total) - z[row, y]).sum(dtype=np.float64)
    delta = e / total[:, None]
    delta[row, y] -= 1.0
    for i in reversed(range(len(parts))):
        np.matmul(seen[i].T, delta, out=slopes[i][0])
        slopes[i][1][:] = delta.sum(axis=0)
        if i:
            delta = delta @ parts[i][0].T * (seen[i] * (1.0 - seen[i]))
    return loss, gradient


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tol: float,
             memory: int = 10, window: int = 20) -> np.ndarray:
    """L-BFGS from ``start``, until the loss falls by no more than ``tol`` of its first value in ``window`` steps."""
    x, (f, g) = start, loss(start)
    first, values, pairs = abs(f), deque([f], maxlen=window), deque(maxlen=memory)
    for _ in range(max_iter):
        if np.linalg.norm(g) <= max(tol * abs(f), 1e-8):
            break
        d, used = -g, []
        for s, t in reversed(pairs):
            used.append(s @ d / (s @ t))
            d = d - used[-1] * t
        if pairs:
            d = d * (pairs[-1][0] @ pairs[-1][1] / (pairs[-1][1] @ pairs[-1][1]))
        for (s, t), a in zip(pairs, reversed(used)):
            d = d + s * (a - t @ d / (s @ t))
        slope, step, low, high = g @ d, 1.0 if pairs else 1.0 / np.linalg.norm(g), 0.0, np.inf
        for _ in range(30):  # halves or doubles the step until the loss falls enough and its slope flattens
            f_new, g_new = loss(x + step * d)
            if not f_new <= f + 1e-4 * step * slope:
                high = step
            elif g_new @ d < 0.9 * slope:
                low = step
            else:
                break
            step = 2.0 * low if high == np.inf else (low + high) / 2.0
        else:
            break
        pairs.append((step * d, g_new - g))
        x, f, g = x + step * d, f_new, g_new
        if abs(f - max(values)) <= tol * first:
            break
        values.append(f)
    return x


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = batch.column(0).flatten().to_numpy(), batch.column(1).to_numpy()
        yield pa.RecordBatch.from_pydict({"x": pa.array([x.tobytes()], pa.binary()), "y": pa.array([y.tobytes()], pa.binary())})


class NetworkClassifier:
    """Fits MLlib's multilayer perceptron, from the same starting weights as MLlib's own training."""

    def __init__(self, layers: Sequence[int], label: str, max_iter: int, seed: int, tol: float = 1e-6):
        self.layers, self.label, self.max_iter, self.seed, self.tol = list(layers), label, max_iter, seed, tol

    def fit(self, vectors: DataFrame) -> MultilayerPerceptronClassificationModel:
        """Fit on the columns ``__features`` and the label; the rows are read once for each evaluation of the loss."""
        layers, sc = self.layers, vectors.sparkSession.sparkContext
        # Without iterations MLlib only sets the weights up, for which a row is enough.
        blank = MultilayerPerceptronClassifier(featuresCol="__features", labelCol=self.label, layers=layers, maxIter=0,
                                               seed=self.seed)
        one = vectors.limit(1).cache()
        start = blank.fit(one).weights.toArray()
        ship_library(vectors.sparkSession)
        blocks = vectors.select(vector_to_array("__features", "float32"), F.col(self.label).cast("long")).mapInArrow(
            _packed, "x binary, y binary").rdd.map(tuple).cache()

        def added(weights, rows) -> Iterator[np.ndarray]:
            # Single precision within a few rows, double precision for sums over all of them.
            w = weights.value.astype(np.float32)
            total = np.zeros(2 + len(w))
            for x, y in rows:
                x, y = np.frombuffer(x, np.float32).reshape(-1, layers[0]), np.frombuffer(y, np.int64)
                for i in range(0, len(y), ROWS_AT_ONCE):
                    part, gradient = loss_and_gradient(w, layers, x[i:i + ROWS_AT_ONCE], y[i:i + ROWS_AT_ONCE])
                    total[0] += part
                    total[1:-1] += gradient
                total[-1] += len(y)
            yield total

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sent = sc.broadcast(weights)
            total = blocks.mapPartitions(lambda rows: added(sent, rows)).treeReduce(np.add)
            sent.destroy()
            return total[0] / total[-1], total[1:-1] / total[-1]

        try:
            found = minimise(loss, start, self.max_iter, self.tol)
            return blank.setInitialWeights(Vectors.dense(found)).fit(one)
        finally:
            blocks.unpersist()
            one.unpersist()
