"""Whitening of embeddings: projections on the main directions, scaled to unit variance.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation.  Products of the centred
vectors X with a direction v, and of their transpose with the result u, alternate; Spark
computes both in one pass, as an entry of u needs only its own row.  The driver holds a few
arrays of the width of a vector.  u has an entry per row and is never stored: it is computed
again from the row wherever it is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored

STEPS_PER_UNIT, SHIFT = 1024, 100_000  # entries count as whole numbers, so that sums are exact in any order
LARGEST = 2.0**30  # entries beyond it would not fit
BLOCK_BYTES = 1 << 20
EXACT = 1e-13  # relative to the largest singular value
Sums = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


def in_blocks(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors as whole numbers, in blocks of about a megabyte: ``ids``, ``width`` and the ``entries``."""
    entry = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    valid = entry.where("vector is not null and size(vector) > 0").where(F.forall("vector", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                entries = np.floor(own.column("vector").flatten().to_numpy() * STEPS_PER_UNIT).astype(np.int64) + SHIFT
                entries, rows = entries.reshape(-1, width), max(1, BLOCK_BYTES // (8 * int(width)))
                cuts = range(0, len(entries), rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.column("id")[i : i + rows].to_pylist() for i in cuts], pa.list_(own.schema.field("id").type)),
                     pa.array([int(width)] * len(cuts), pa.int32()), pa.array([entries[i : i + rows].tobytes() for i in cuts])],
                    ["ids", "width", "entries"])

    id_type = valid.schema["id"].dataType.simpleString()
    return stored(valid.mapInArrow(packed, f"ids array<{id_type}>, width int, entries binary"), "whitening")


def summed(blocks: DataFrame, width: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of a function over all blocks.  Each task sends one array, and one task adds those up."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            for entries in frame["entries"]:
                value = function(np.frombuffer(entries, np.int64).reshape(-1, width))
                total = value if total is None else total + value
        if total is not None:
            yield pd.DataFrame({"sums": [total.tobytes()], "kind": total.dtype.str})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        arrays = (np.frombuffer(s, kind) for frame in frames for s, kind in zip(frame["sums"], frame["kind"]))
        total = next(arrays, None)
        if total is not None:
            for array in arrays:
                total = total + array
            yield pd.DataFrame({"sums": [total.tobytes()], "kind": total.dtype.str})

    kind = "sums binary, kind string"
    # collect, not first: Python workers that are stopped early are not used again.
    (row,) = blocks.select("entries").mapInPandas(partial, kind).repartition(1).mapInPandas(added, kind).collect()
    return np.frombuffer(row["sums"], row["kind"])


def rejected(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What is left of vectors (columns) without their part along an orthonormal basis; twice, against rounding."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors


def main_directions(sums: Sums, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right singular vectors (columns).

    ``sums`` adds up a function of the blocks of X.  Every u and v is orthogonalised against all
    earlier ones.  X V = U B always holds, with a bidiagonal B up to rounding and new
    starts.  One start vector finds one direction of each singular value, so another start
    follows once all wanted ones are exact, until that changes nothing.
    """
    random = np.random.default_rng(0)
    v_all, b, back = np.zeros((width, 0)), np.zeros((0, 0)), np.zeros((width, 0))  # back: transpose of X times U
    values, turned, before = np.zeros(0), np.zeros((0, 0)), None
    while v_all.shape[1] < width:
        start = random.normal(size=width)
        start = sums(lambda x: x.T @ (x @ start))
        v = rejected(start, v_all)
        if np.linalg.norm(v) <= 1e-10 * np.linalg.norm(start):
            break  # the rows span no further direction
        while True:
            v = v / np.linalg.norm(v)
            to_u = np.linalg.solve(b.T, v_all.T).T  # X times this is U
            along = back.T @ v  # of X v along every earlier u
            k = len(b)

            def products(x: np.ndarray) -> np.ndarray:
                u_all = x @ to_u
                u = x @ v - u_all @ along
                return np.concatenate([[u @ u], u_all.T @ u, x.T @ u])

            result = sums(products)
            squares, left_over, product = result[0], result[1 : k + 1], result[k + 1 :]
            length = np.sqrt(squares - left_over @ left_over)
            b = np.block([[b, (along + left_over)[:, None]], [np.zeros((1, k)), np.array([[length]])]])
            back = np.column_stack([back, (product - back @ left_over) / length])
            v_all = np.column_stack([v_all, v])
            left, values, turned = np.linalg.svd(b)
            v = rejected(back[:, -1], v_all)
            error = np.linalg.norm(rejected(back @ left[:, :wanted], v_all), axis=0).max()
            if v_all.shape[1] == width or min(error, np.linalg.norm(v)) <= EXACT * values[0]:
                break
        if before is not None and len(before) == len(values[:wanted]) and np.allclose(before, values[:wanted], rtol=1e-12, atol=0):
            break
        before = values[:wanted]
    return values[:wanted], v_all @ turned[:wanted].T


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on up to ``components`` main directions, one row each.

    Entries count in whole steps of 1/1024.  Vectors that are NULL or empty, or hold a NULL, NaN, infinite or
    huge entry (2**30 or more), are left out, and so are those that differ in width from
    most.  Repeated rows count each time.  There are fewer components where the vectors span fewer
    directions, and no rows where all are equal or the table is empty.

    Returns the id, ``component`` (from 1, by falling variance), ``n`` (vectors that count), ``deviation``
    (squared distance from the mean times n squared, exact; NULL where it exceeds a long), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (largest difference between
    the covariance of all whitened values and the identity matrix).
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    blocks = in_blocks(vectors, id_col, vector_col)
    usual = blocks.groupBy("width").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = usual
    blocks = blocks.where(F.col("width") == width)

    total = [int(s) for s in summed(blocks, width, lambda x: x.sum(0))]
    whole = np.array([s // n for s in total])
    part = np.array([s % n / n for s in total])
    centred = lambda x: (x - whole) - part
    sums = lambda function: summed(blocks, width, lambda x: function(centred(x)))
    variance = sums(lambda x: np.array([(x * x).sum()]))[0] / n
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions = main_directions(sums, width, components)
    scaled = directions * (np.sqrt(n) / values)
    explained = values**2 / n / variance
    k = len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = x @ scaled
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    moment = sums(moments) / n
    covariance = moment[k:].reshape(k, k) - np.outer(moment[:k], moment[:k])
    identity_error = float(np.abs(covariance - np.eye(k)).max())
    rest = np.array([s % n for s in total])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, entries in zip(batch.column("ids"), batch.column("entries")):
                x = np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, width)
                away = (x - whole) * n - rest
                fits = (away.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((away * away).sum(1), mask=~fits)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), n, np.int64)), deviation.take(pa.array(each)), pa.array((centred(x) @ scaled).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), identity_error))],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "entries").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight main directions."""
    return whiten(read_table(spark, folder, "embeddings"))
