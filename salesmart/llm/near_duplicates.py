"""Near-duplicate documents: a Jaccard join on five-word shingles with Bayesian pruning."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Words, batches, in_small_batches, mixed, read_table, shingles, stored, text_or_empty

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5  # a pair at the threshold shares no band with a probability of 5 in 100,000
HASHES = 128
STEP = 32  # MinHash values compared before each decision
TOLERANCE = 1e-6  # a pair goes when the probability that it reaches the threshold is lower
BAND_TEXTS = 4096  # with one band in common, compared by one call
PART_ROWS = 50_000
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1_000_000
MULTIPLIERS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """MinHash values of every lower-case text (a row each, 32 bits kept) and its number of shingles."""
    values, sizes = [np.zeros((0, HASHES), np.uint32)], []
    for begin, end in batches(texts):
        w = Words([t.lower() for t in texts[begin:end]])
        stream = shingles(w.hashes(), SHINGLE_WORDS)
        size = np.maximum(np.diff(w.first) - SHINGLE_WORDS + 1, 0)
        own = np.zeros((end - begin, HASHES), np.uint32)
        full = np.flatnonzero(size)
        if len(full):
            bounds = np.stack([w.first[full], w.first[full] + size[full]], 1).ravel()
            padded = np.append(stream, np.uint64(0))
            for k, m in enumerate(MULTIPLIERS):
                own[full, k] = np.minimum.reduceat(padded * m, bounds)[::2] & np.uint64(0xFFFFFFFF)
        values.append(own)
        sizes.append(size)
    return np.vstack(values), np.concatenate(sizes) if sizes else np.zeros(0, int)


def minhash_of_sets(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of sets of shingles, none of them empty."""
    first = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(every * m, first) & np.uint64(0xFFFFFFFF) for m in MULTIPLIERS], 1).astype(np.uint32)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 63-bit key per text and band."""
    keys = shingles_of_rows(values[:, : BANDS * ROWS].reshape(len(values), BANDS, ROWS).astype(np.uint64))
    return (mixed(keys ^ mixed(np.arange(1, BANDS + 1, dtype=np.uint64))) >> np.uint64(1)).astype(np.int64)


def shingles_of_rows(values: np.ndarray) -> np.ndarray:
    """Hash the last axis."""
    out = np.zeros(values.shape[:-1], np.uint64)
    for k in range(values.shape[-1]):
        out = mixed(out * np.uint64(31) + values[..., k])
    return out


@cache
def least_agreement(compared: int) -> int:
    """Fewest equal values among ``compared`` with which a pair may still reach the threshold.

    With nothing known about a pair beforehand, the probability that its similarity is at
    least t after m of n values agreed equals that of at most m successes in n + 1 draws
    that each succeed with probability t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * SIMILARITY**m * (1 - SIMILARITY) ** (compared + 1 - m)
        if total >= TOLERANCE:
            return m
    return compared


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray], va: np.ndarray, vb: np.ndarray) -> np.ndarray:
    """Which texts of two blocks have a Jaccard similarity of at least the threshold, as a boolean matrix.

    MinHash values are compared a few at a time, and pairs that hardly can reach the
    threshold are dropped after each step.  What is left is verified on the whole sets.
    """
    i, j = (x.ravel() for x in np.indices((len(a), len(b))))
    agree = np.zeros(len(i), int)
    for k in range(0, HASHES, STEP):
        for part in range(0, len(i), 1 << 16):
            s = slice(part, part + (1 << 16))
            agree[s] += (va[i[s], k : k + STEP] == vb[j[s], k : k + STEP]).sum(1)
        likely = agree >= least_agreement(k + STEP)
        i, j, agree = i[likely], j[likely], agree[likely]
    found = np.zeros((len(a), len(b)), bool)
    if len(i):
        left, right = np.unique(i), np.unique(j)
        la, lb = [a[x] for x in left], [b[x] for x in right]
        both = np.intersect1d(np.concatenate(la), np.concatenate(lb))
        common = np.zeros((len(left), len(right)), np.float32)
        for part in range(0, len(both), 1 << 14):
            words = both[part : part + (1 << 14)]
            ma, mb = (np.stack([np.isin(words, s, assume_unique=True) for s in sets]).astype(np.float32) for sets in (la, lb))
            common += ma @ mb.T
        shared = common[np.searchsorted(left, i), np.searchsorted(right, j)]
        sizes = np.array([len(a[x]) for x in i]) + np.array([len(b[x]) for x in j]) - shared
        keep = shared >= SIMILARITY * sizes - 1e-6
        found[i[keep], j[keep]] = True
    return found


def connected(edges: DataFrame) -> DataFrame:
    """Component of every ``node`` of a graph given as (``node``, ``hub``) rows: nodes of one hub belong together.

    Every node takes the smallest label around it, then that label's own label, until
    nothing changes; the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.select("node", "hub").distinct(), "components")
    labelled = edges.withColumn("label", F.col("node"))
    while True:
        low = stored(labelled.groupBy("hub").agg(F.min("label").alias("low")), "components")
        nodes = stored(labelled.join(low, "hub").groupBy("node").agg(F.min("low").alias("label"), F.max("label").alias("was")), "components")
        if nodes.where("label <> was").isEmpty():
            return nodes.select("node", "label")
        further = nodes.select(F.col("node").alias("label"), F.col("label").alias("next"))
        nodes = stored(nodes.join(further, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "components")
        labelled = edges.join(nodes, "node")


def text_key(text: Column) -> Column:
    """Key of a text: documents that differ in case alone are one text."""
    return F.unhex(F.md5(F.lower(text)))


def _sketch(text: Column) -> Column:
    @F.pandas_udf("bands array<long>, size int, sketch binary")
    def sketch(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in frames:
            values, sizes = signatures(list(texts))
            yield pd.DataFrame({"bands": list(band_keys(values)), "size": sizes.astype(np.int32), "sketch": [v.tobytes() for v in values.astype(np.uint8)]})

    return sketch(text)


def likely_groups(sketches: np.ndarray) -> np.ndarray:
    """For every row of MinHash values, the first row that a chain of likely links joins it to.

    A pair is left as soon as it hardly can reach the threshold.  Eight bits of each value are
    enough: unequal values that look equal add candidates and lose none.
    """
    root, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        first, left = left[0], left[1:]
        todo = [first]
        while todo and len(left):
            own, near, agree = sketches[todo.pop()], np.arange(len(left)), 0
            for k in range(0, HASHES, STEP):
                agree = agree + (sketches[left[near], k : k + STEP] == own[k : k + STEP]).sum(1)
                likely = agree >= least_agreement(k + STEP)
                near, agree = near[likely], agree[likely]
            root[left[near]] = first
            todo.extend(left[near])
            left = np.delete(left, near)
    return root


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """Texts with a likely near duplicate among those that share a band with them, each with one that it is connected to."""
    rows = rows.sort_values(["hub", "low", "high"], ignore_index=True)
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, HASHES)
    names, place = rows["node"].to_numpy(), rows[["hub", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(1)])
    root = np.concatenate([begin + likely_groups(sketches[begin:end]) for begin, end in zip(starts, [*starts[1:], len(rows)])])
    found = np.bincount(root)[root] > 1
    return pd.DataFrame({"node": names[found], "hub": names[root[found]]}).drop_duplicates()


def _compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """Links of the texts of one or two blocks: their number, and a text that each is connected to.

    ``key`` ends with the numbers of the two blocks.  Few long texts may leave a block empty.
    """
    one = key[-2] == key[-1]
    block = block.drop_duplicates(["node", "side"])
    a, b = (block[block["side"] == s] for s in ("a", "b"))
    if not one and (a.empty or b.empty):
        return pd.DataFrame(columns=["node", "links", "hub"], dtype=object)
    sets = [[np.unique(shingles(Words([t.lower()]).hashes(), SHINGLE_WORDS)) for t in s["text"]] for s in ([a] if one else [a, b])]
    values = [minhash_of_sets(s) for s in sets]
    found = similar_pairs(sets[0], sets[-1], values[0], values[-1])
    if one:
        np.fill_diagonal(found, False)
    names = list(a["node"]) + ([] if one else list(b["node"]))
    root = list(range(len(names)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for x, y in zip(*np.nonzero(found)):
        root[top(int(x))] = top(int(y) + (0 if one else len(a)))
    links = np.concatenate([found.sum(1), [] if one else found.sum(0)]).astype(int)
    return pd.DataFrame({"node": names, "links": links, "hub": [names[top(x)] for x in range(len(names))]})[links > 0]


def link_texts(docs: DataFrame) -> DataFrame:
    """For every text with a near duplicate: ``node`` (its key), ``links`` and the ``label`` of its group.

    ``docs`` has ``doc_id`` and ``text``.  The MinHash values of texts that share a band are
    compared first.  Only texts with a likely near duplicate are gathered into candidate groups,
    so pages that share a template but little else never travel.  Each group is compared in
    blocks of bounded size, every pair of blocks in a task of its own.  Counts and one connection
    per text leave a task, not pairs.
    """
    texts = in_small_batches(docs).select(F.col("doc_id"), text_or_empty("text").alias("text")).withColumn("node", text_key(F.col("text")))
    sketched = texts.select("node", "doc_id", _sketch(F.col("text")).alias("s")).select("node", "doc_id", "s.*")
    # One document stands for all with its text.  Bands travel with a short key: two texts that
    # share one are candidates too many, never too few.
    chosen = sketched.groupBy("node").agg(F.max(F.struct("doc_id", "size", "bands", "sketch")).alias("d"))
    # Short texts go after the grouping: Spark would sketch every text once more to filter before it.
    chosen = stored(chosen.select("node", F.xxhash64("node").alias("short"), "d.*").where("size > 0"), "near-duplicates")
    banded = chosen.select(F.col("short").alias("node"), F.explode(F.array_distinct("bands")).alias("hub"))
    shared = banded.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BAND_TEXTS).cast("int"))
    shared = stored(shared, "near-duplicates")
    parts = 1 + (shared.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // PART_ROWS
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = banded.join(shared, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", other)
    met = met.select("node", "hub", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    sketches = met.join(chosen.select(F.col("short").alias("node"), "sketch"), "node")
    likely = sketches.groupBy(F.pmod(F.xxhash64("hub", "low", "high"), F.lit(parts))).applyInPandas(_candidates, "node long, hub long")
    groups = connected(likely).withColumnRenamed("node", "short")

    members = stored(groups.join(chosen.drop("bands", "sketch"), "short"), "near-duplicates")
    blocks = members.groupBy("label").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(stored(blocks, "near-duplicates"), "label").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = stored(placed.select("node", "doc_id", "label", "block", "blocks"), "near-duplicates")
    same = lambda left, right: (left["node"] == right["node"]) & left["doc_id"].eqNullSafe(right["doc_id"])
    # The candidates grow with the documents, so they are merged with the texts and never broadcast.
    with_text = texts.join(placed.hint("merge"), same(texts, placed)).select(placed["*"], "text")
    dealt = with_text.withColumn("other", other).select(
        "label", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.when(F.col("block") <= F.col("other"), "a").otherwise("b").alias("side"), "node", "text")
    found = stored(dealt.groupBy("label", "low", "high").applyInPandas(_compare, "node binary, links long, hub binary"), "near-duplicates")
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(connected(found), "node")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``text_key`` and ``kept``.

    Documents are in one class when a chain of links joins them; a link is a Jaccard
    similarity of at least 0.8 between the sets of five-word shingles, in lower case.  The
    class is named by its largest ``doc_id``.  ``n_links`` counts the different texts that a
    document is linked to; copies are in one class without being links.  Texts under five
    words, and NULL texts, which count as empty, have copies only.  A class whose ids are all
    NULL has a NULL ``class_id``.  ``kept`` marks the document that stands for its class: the
    one with the largest id, and of several texts under that id the one with the largest key.
    """
    links = stored(link_texts(docs), "near-duplicates")
    keyed = docs.select("doc_id", text_key(text_or_empty("text")).alias("node"))
    grouped = stored(keyed.join(links, "node", "left").select("doc_id", "node", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("label", "node").alias("label")), "near-duplicates")
    classes = stored(grouped.groupBy("label").agg(F.max(F.struct("doc_id", "node")).alias("best"), F.count("*").alias("class_size")), "near-duplicates")
    kept = F.struct("doc_id", "node").eqNullSafe(F.col("best"))
    return grouped.join(classes, "label").select("doc_id", F.col("best.doc_id").alias("class_id"), "n_links", "class_size", F.col("node").alias("text_key"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document that stands for each class, with its columns unchanged.

    Rows that repeat both id and text are one document and stay or go together.
    """
    gone = near_duplicate_classes(docs).where("not kept").select("doc_id", "text_key").distinct()
    gone = stored(gone, "near-duplicates")
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (text_key(text_or_empty(docs["text"])) == gone["text_key"])
    return docs.join(gone, same, "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class, number of links and class size of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text_key", "kept")
