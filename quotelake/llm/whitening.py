"""Whitening of embeddings on their leading principal components.

The components come from subspace iteration: each round multiplies a small
block of directions by a Chebyshev polynomial of the covariance, which damps
all components outside the wanted ones, and then solves the small problem left
inside the block. The covariance itself is never formed; every multiplication
is one pass over all vectors, with one small partial sum per task. Rounds end
when a further pass certifies the components.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100000
LARGEST = 2.0**40
DEGREE = 8
ROUNDS = 100
TOLERANCE = 1e-13


@dataclass
class Whitening:
    """Statistics and leading components of a set of vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_numbers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors of a list column as rows of whole numbers, and where in the column they stand.

    A vector is usable if it has ``size`` entries, none null, NaN or infinite.
    Each entry c becomes floor(1024 c) + 100000, held within +-2^40.
    """
    lengths = vectors.value_lengths().fill_null(-1).to_numpy()
    rows = np.flatnonzero(lengths == size)
    entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(rows), size)
    finite = np.isfinite(entries).all(axis=1)
    return np.clip(np.floor(entries[finite] * SCALE), -LARGEST, LARGEST).astype(np.int64) + SHIFT, rows[finite]


def _summed(vectors: DataFrame, size: int, width: int, kind: str, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of a matrix of ``width`` columns that ``partial`` gives for a block of them."""
    names = [f"c{i}" for i in range(width)]

    def run(batches):
        total = None
        for batch in batches:
            part = partial(whole_numbers(batch.column(0), size)[0])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), *(pa.array(total[:, i]) for i in range(width))], ["row", *names])

    parts = vectors.mapInArrow(run, "row int, " + ", ".join(f"{c} {kind}" for c in names))
    rows = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).orderBy("row").collect()
    return np.array([r[1:] for r in rows])


def _filtered(covariance: Callable, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """Apply the Chebyshev polynomial that is small on [low, high], scaled to about 1 at ``top``.

    ``image`` is the covariance times ``block``, known from the pass before.
    """
    half, centre = (high - low) / 2, (high + low) / 2
    sigma = first = half / (top - centre)
    before, now = block, (image - centre * block) * (sigma / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, (covariance(now) - centre * now) * (2 * following / half) - sigma * following * before
        sigma = following
    return now


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Find the leading principal components of a one-column DataFrame of vectors.

    Vectors of another than the most frequent length are left out, like those
    that are null or hold a null, NaN or infinite entry. Fewer components are
    found where the vectors vary in fewer directions, and the result is None
    where no vector is left. Components are unit vectors in order of falling
    variance, with a residual of at most 1e-13 of the total variance or as
    small as rounding allows.
    """
    column = vectors.columns[0]
    sizes = vectors.groupBy(F.size(column).alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    sums = _summed(vectors, size, 2, "long", lambda x: np.stack([x.sum(axis=0), np.full(size, len(x))], axis=1))
    n, sums = int(sums[0, 1]), sums[:, 0]
    if not n:
        return None
    mean = sums / n

    def covariance(block):
        def partial(x):
            centred = x - mean
            return centred.T @ (centred @ block)

        return _summed(vectors, size, block.shape[1], "double", partial) / n

    def spread(x):
        return ((x - mean) ** 2).sum(axis=0)[:, None]

    total = float(_summed(vectors, size, 1, "double", spread).sum()) / n
    width = min(size, 4 * components)
    wanted = min(size, components)
    block = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    low, best = None, np.inf
    for _ in range(ROUNDS):
        image = covariance(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # Rounding keeps the residual from falling for ever: stop where a round no longer lowers it.
        if residual <= TOLERANCE * total or (residual >= best / 2 and best <= 100 * TOLERANCE * total):
            break
        # The unwanted variances lie between zero and the block's smallest one. The first, random block shows how far down they reach.
        if low is None:
            low = max(0.0, values[-1] - (values[wanted - 1] - values[-1]) / 2)
        elif residual > best / 2:
            low /= 2
        best = min(best, residual)
        low = min(low, 0.9 * values[-1])
        block = np.linalg.qr(_filtered(covariance, block, image, low, max(values[-1], 1e-9 * total), values[0]))[0]
    keep = np.flatnonzero(values[:wanted] > 1e-12 * total)
    block, values = block[:, keep], values[keep]
    if not len(keep):
        return Whitening(n, sums, block, values, total, 0.0)
    # A pass of its own over the whitened vectors, to state how far their covariance is from the identity.
    projection = block / np.sqrt(values)

    def outer(x):
        white = (x - mean) @ projection
        return white.T @ white

    error = np.abs(_summed(vectors, size, len(keep), "double", outer) / n - np.eye(len(keep))).max()
    return Whitening(n, sums, block, values, total, float(error))


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Project every usable vector of ``df`` on the model's components, each scaled to variance one.

    Returns ``key``, ``whitened`` (one number per component) and ``deviation``,
    the exact sum over dimensions of (n x - sum of x)^2, null where it exceeds
    a long. Other rows are left out, see :func:`fit`.
    """
    n, sums, size = model.n, model.sums, len(model.sums)
    mean, projection = sums / n, model.components / np.sqrt(model.variances)

    def run(batches):
        for batch in batches:
            x, rows = whole_numbers(batch.column(1), size)
            # Whole-number arithmetic wraps around at 2^64, so a sum that fits a long is exact whatever happened on the way.
            off = n * x - sums
            exact = (off * off).sum(axis=1)
            large = (((x - mean) * n) ** 2).sum(axis=1) >= 2.0**63
            white = (x - mean) @ projection
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(exact, mask=large), lists], [key, "deviation", "whitened"])

    narrow = df.select(key, vector)
    return narrow.mapInArrow(run, f"`{key}` {narrow.schema[0].dataType.simpleString()}, deviation long, whitened array<double>")
