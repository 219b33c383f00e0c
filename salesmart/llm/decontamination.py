"""Benchmark items inside training documents, by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Words, batches, in_small_batches, mixed, read_table, shingles, stored, text_or_empty

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 32
SMALLEST = 8  # shingles; items up to this size share the first size class
BLOCK_SHINGLES = 200_000  # of benchmark items searched for in one pass over the documents
#: Words are runs of letters and digits: all other ASCII characters part them.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
MULTIPLIERS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Distinct hashed five-word shingles of each text, in lower case and without punctuation."""
    w = Words([t.lower() for t in texts], SEPARATORS)
    hashes = w.hashes()
    return [np.unique(shingles(hashes[a:b], SHINGLE_WORDS)) for a, b in zip(w.first, w.first[1:])]


class ContainmentIndex:
    """MinHash index of short texts, partitioned by their number of shingles.

    A long document has almost no MinHash value in common with a short item inside it.
    So each size class reads a document in overlapping windows one and a half times the
    class's upper size, one of which holds the whole of any passage of that size: item and
    window then have at least a quarter of their shingles in common, and one of 32 values
    agrees with a probability over 0.9999.
    """

    def __init__(self, items: list[tuple[int | None, np.ndarray]]) -> None:
        self.items = items
        members = defaultdict(list)
        for i, (_, s) in enumerate(items):
            members[max(SMALLEST, 1 << int(len(s) - 1).bit_length())].append(i)
        self.classes = []
        for size, own in sorted(members.items()):
            least = np.array([[(items[i][1] * m).min() for i in own] for m in MULTIPLIERS])
            order = np.argsort(least, axis=1)
            self.classes.append((size // 2, np.take_along_axis(least, order, 1), np.array(own)[order]))

    def candidates(self, stream: np.ndarray) -> set[tuple[int, int, int]]:
        """Item, begin and end of the windows of a stream of shingles that share a MinHash value with the item."""
        found = set()
        for k, m in enumerate(MULTIPLIERS):
            step = self.classes[0][0]
            least = np.minimum.reduceat(stream * m, np.arange(0, len(stream), step))
            for half, values, own in self.classes:
                while step < half:
                    least = np.minimum.reduceat(least, np.arange(0, len(least), 2))
                    step *= 2
                padded = np.concatenate([least, least[-1:], least[-1:]])
                window = np.minimum(np.minimum(padded[:-2], padded[1:-1]), padded[2:])
                low = np.searchsorted(values[k], window)
                for at in np.flatnonzero(values[k][np.minimum(low, len(values[k]) - 1)] == window):
                    j = low[at]
                    while j < len(values[k]) and values[k][j] == window[at]:
                        found.add((int(own[k][j]), int(at) * step, (int(at) + 3) * step))
                        j += 1
        return found

    def search(self, texts: list[str]) -> list[list[tuple[int | None, float]]]:
        """Ids of the items in each text, with the share of their shingles that the whole text holds."""
        out: list[list] = [[] for _ in texts]
        for begin, end in batches(texts):
            w = Words([t.lower() for t in texts[begin:end]], SEPARATORS)
            stream = shingles(w.hashes(), SHINGLE_WORDS)
            if not len(stream):
                continue
            pairs = set()
            for item, low, high in self.candidates(stream):
                first, last = np.searchsorted(w.first, [low, min(high, len(stream)) - 1], "right") - 1
                pairs.update((text, item) for text in range(first, last + 1))
            for text, item in sorted(pairs):
                own = stream[w.first[text] : max(w.first[text], w.first[text + 1] - SHINGLE_WORDS + 1)]
                name, wanted = self.items[item]
                share = float(np.isin(wanted, own).mean())
                if share >= CONTAINMENT:
                    out[begin + text].append((name, share))
        return out


def index_blocks(items: DataFrame) -> Iterator[ContainmentIndex]:
    """Indexes over the benchmark, each of a bounded number of shingles.  Items under five words have none and are left out."""
    block, size = [], 0
    for item_id, text in items.select("item_id", text_or_empty("text")).distinct().toLocalIterator():
        own = shingle_sets([text])[0]
        if len(own):
            block.append((item_id, own))
            size += len(own)
        if size >= BLOCK_SHINGLES:
            yield ContainmentIndex(block)
            block, size = [], 0
    if block:
        yield ContainmentIndex(block)


def items_inside(text: Column, index: ContainmentIndex) -> Column:
    """An array of ``item_id`` and ``containment`` for each text."""

    @F.pandas_udf("item_id array<long>, containment array<double>")
    def search(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in frames:
            found = index.search(list(texts))
            yield pd.DataFrame({"item_id": [[i for i, _ in f] for f in found], "containment": [[c for _, c in f] for f in found]})

    pair = search(F.coalesce(text, F.lit("")))
    return F.arrays_zip(pair["item_id"].alias("item_id"), pair["containment"].alias("containment"))


def find_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds at least 0.8 of the item's five-word shingles.

    The benchmark is searched for in blocks of bounded size, each sent to the executors and
    compared with all documents where they lie: nothing is shuffled, and every text is read
    whole.  NULL texts are empty and match nothing; a NULL id is reported as NULL; a document
    row that is repeated is reported as often.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for index in index_blocks(items):
        hits = in_small_batches(docs).select("doc_id", F.inline(items_inside(F.col("text"), index)).alias("item_id", "containment"))
        found = found.union(stored(hits, "decontamination"))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with their columns unchanged."""
    for index in index_blocks(items):
        docs = in_small_batches(docs).where(F.size(items_inside(F.col("text"), index)) == 0)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return find_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
