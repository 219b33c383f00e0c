"""Helpers shared by the corpus operators: stored intermediate tables, hashing and word views of text."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\v\f\r"
ROW_GROUP_BYTES = 16 << 20  # of stored tables: a task holds a whole group of long texts when it writes or reads
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def text_or_empty(column: str | Column) -> Column:
    """A text column with NULL read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have Python workers take 1,000 rows at a time: texts are long, and a worker holds a whole batch."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    What follows starts from files that every executor sees: a lost executor costs
    no more than its own tasks, and Spark knows the size when it plans a join.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a one-to-one map)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 19)
            self.up, self.down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up, self.down


_POWERS = _Powers()


class Words:
    """The words of a batch of texts as arrays.

    ``data`` holds the UTF-8 bytes of all texts; word ``i`` is ``data[start[i]:end[i]]``
    and ``first[k]:first[k + 1]`` are the words of text ``k``.  ``separators`` are the
    bytes that part words.
    """

    def __init__(self, texts: list[str], separators: bytes = BLANKS) -> None:
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        table = np.zeros(256, bool)
        table[np.frombuffer(separators, np.uint8)] = True
        inside = ~table[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        offsets = np.cumsum([1, *(len(e) + 1 for e in encoded)])
        self.offset = offsets
        self.first = np.searchsorted(self.start, offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process."""
        up, down = _POWERS.get(len(self.data) + 1)
        total = np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)])
        return mixed((total[self.end - 1] - total[self.start - 1]) * down[self.start])


def batches(texts: list[str], characters: int = 1 << 18):
    """Cut a list of texts into ranges of about ``characters`` characters; a longer text gets its own range."""
    begin = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > characters:
            yield begin, i
            begin, size = i, 0
        size += len(t)
    if begin < len(texts):
        yield begin, len(texts)


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of every ``words`` consecutive word hashes; empty when there are fewer."""
    n = len(hashes) - words + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(words):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + n]
    return mixed(out)
