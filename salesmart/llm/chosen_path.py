"""Groups of similar documents by a chosen-path similarity join.

Several independent trees deal the documents into nodes.  At each node a few of its documents'
minwise tokens are chosen, the same ones for all, and a document moves on by those it has.
Similar documents often meet again further down, others hardly.  Nodes that stay crowded branch
on; small ones are compared exhaustively on whole sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Words, batches, in_small_batches, mixed, read_table, shingles, stored, text_or_empty
from .exact_dedup import fold_ascii_case
from .near_duplicates import connected, minhash_of_sets

SHINGLE_WORDS = 5
SIMILARITY = 85  # in hundredths: shingles in common, of all that two documents have
TREES = 8  # with the branches below, two documents at the threshold miss each other in all trees 5 times in 100,000
FIRST_BRANCHES = (1, 2, 1, 1, 2)  # tokens chosen at each level before nodes are counted
NEXT_BRANCHES = (1, 1, 1, 2)  # so that documents at the threshold meet about as often as before
DEEPEST = 8  # times that crowded nodes branch on
CROWDED = 2048  # documents of a node that are not in its largest group
BLOCK = 256  # documents that a task holds and compares with others
TOKENS = 128
LEAST_AGREEMENT = 0.69  # of minwise tokens; five standard deviations below the threshold


def shingle_sets(texts: list[str]) -> Iterator[list[np.ndarray]]:
    """The distinct shingles of each text as sorted hashes, some texts at a time; of fewer than five words, all of them as one."""
    for begin, end in batches(texts):
        words = Words(texts[begin:end])
        hashes = words.hashes()
        each = (hashes[first:last] for first, last in zip(words.first, words.first[1:]))
        yield [np.unique(shingles(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own for own in each]


def set_key(members: np.ndarray) -> bytes:
    """128 bits that equal sets have in common."""
    return np.array([mixed(members).sum(), mixed(members ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def next_nodes(tokens: np.ndarray, nodes: np.ndarray, branches: tuple[int, ...]) -> np.ndarray:
    """Where documents get from the given nodes (a row of them per document) after some levels."""
    for chosen in branches:
        nodes = mixed(nodes[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, chosen + 1, dtype=np.uint64)).reshape(len(nodes), -1)
        nodes = mixed(nodes ^ np.take_along_axis(tokens, (nodes >> np.uint64(40)).astype(np.int64) % TOKENS, 1).astype(np.uint64))
    return nodes


def _tokens(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, TOKENS)


def _sketch(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in frames:
        rows = []
        for sets in shingle_sets(list(texts)):
            full = [members for members in sets if len(members)]
            tokens = iter(minhash_of_sets(full).astype(np.uint16) if full else [])
            rows += [(set_key(members), len(members), next(tokens).tobytes()) if len(members) else (None, 0, None) for members in sets]
        yield pd.DataFrame(rows, columns=["key", "size", "tokens"])


def _first_nodes(tokens: pd.Series) -> pd.Series:
    roots = np.tile(np.arange(1, TREES + 1, dtype=np.uint64), (len(tokens), 1))
    return pd.Series(list(next_nodes(_tokens(tokens), roots, FIRST_BRANCHES).view(np.int64)))


def _further_nodes(tokens: pd.Series, node: pd.Series) -> pd.Series:
    return pd.Series(list(next_nodes(_tokens(tokens), node.to_numpy().view(np.uint64)[:, None], NEXT_BRANCHES).view(np.int64)))


def _members(texts: pd.Series) -> pd.Series:
    return pd.Series([members.tobytes() for sets in shingle_sets(list(texts)) for members in sets])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets, as sorted arrays, have enough in common."""
    if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= SIMILARITY * (len(both) - common)


def _are_similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)], dtype=bool)


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links in every block; its rows follow each other, those held first."""
    rows = (row for frame in frames for row in frame.itertuples(index=False))
    links = chain.from_iterable(_block_links(block) for _, block in groupby(rows, key=lambda row: (row.node, row.block)))
    while batch := list(islice(links, 10_000)):
        yield pd.DataFrame(batch, columns=["node", "hub"])


def _block_links(block: Iterator) -> Iterator[tuple[bytes, bytes]]:
    """Links between the documents held, and from them to those that pass by, of which a few are in memory at a time."""
    held: list = []
    for first, part in groupby(block, key=lambda row: row.held):
        if first:
            held = list(part)
            yield from new_links([row for row in held if row.other], held)
        while held and (some := list(islice(part, BLOCK))):
            yield from new_links(held, some)


def new_links(left: list, right: list) -> list[tuple[bytes, bytes]]:
    """Links between the documents of two lists that no known link joins yet.

    Those most like the others come first.  A link joins two groups, whose other pairs then
    need no comparison.  Two documents that share several nodes are compared in the first alone.
    """
    if not left or not right:
        return []
    tokens, others = (np.frombuffer(b"".join(row.tokens for row in side), np.uint16).reshape(-1, TOKENS) for side in (left, right))
    agreement = np.stack([(others == own).mean(1) for own in tokens])
    most = max(len(row.nodes) for row in right)
    nodes = np.stack([np.pad(row.nodes, (0, most - len(row.nodes)), "edge") for row in right])
    for i, row in enumerate(left):
        first = np.isin(nodes, row.nodes).argmax(1)
        agreement[i, nodes[np.arange(len(right)), first] != row.node] = 0
    group = {row.label: row.label for row in chain(left, right)}

    def top(x: bytes) -> bytes:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    links = []
    for i in np.argsort(-agreement.sum(1), kind="stable"):
        likely = np.flatnonzero(agreement[i] >= LEAST_AGREEMENT)
        for j in likely[np.argsort(-agreement[i, likely], kind="stable")]:
            a, b = left[i], right[j]
            one, other = top(a.label), top(b.label)
            if one != other and similar(np.frombuffer(a.members, np.uint64), np.frombuffer(b.members, np.uint64)):
                group[one] = other
                links += [(a.key, b.key), (b.key, b.key)]
    return links


def _shared(placed: DataFrame) -> DataFrame:
    """Documents (``key``) in nodes that they share, with the node's ``leader``.  Of nodes with the same documents one stays."""
    placed = placed.distinct()
    nodes = placed.groupBy("node").agg(F.count("*").alias("n"), F.min("key").alias("leader"), F.bit_xor(F.xxhash64("key")).alias("who")).where("n > 1")
    nodes = nodes.groupBy("who", "n", "leader").agg(F.min("node").alias("node")).select("node", "leader")
    return stored(placed.join(nodes, "node"), "chosen-path")


def _mixed_nodes(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Nodes that hold more than one group: members with their ``label``, and whether it is that of most."""
    labelled = shared.select("node", "key").join(labels, "key", "left").select("node", "key", F.coalesce("label", "key").alias("label"))
    groups = labelled.groupBy("node", "label").agg(F.count("*").alias("n"))
    nodes = groups.groupBy("node").agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("most")).where("groups > 1")
    nodes = nodes.select("node", "n", (F.col("n") - F.col("most.n")).alias("others"), F.col("most.label").alias("usual"))
    return stored(labelled.join(nodes, "node").withColumn("other", F.col("label") != F.col("usual")).drop("usual"), "chosen-path")


def _leaves(shared: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of small nodes, after crowded ones have branched on."""
    further = F.pandas_udf(_further_nodes, "array<long>")
    leaves = None
    for _ in range(DEEPEST):
        nodes = _mixed_nodes(shared, labels)
        crowded = nodes.where(F.col("others") > CROWDED)
        if crowded.isEmpty():
            return nodes if leaves is None else leaves.union(nodes)
        small = nodes.where(F.col("others") <= CROWDED)
        leaves = small if leaves is None else leaves.union(small)
        shared = _shared(crowded.select("node", "key").join(sketches, "key").select("key", F.explode(further("tokens", "node")).alias("node")))
    return leaves.union(_mixed_nodes(shared, labels))


def _blocks(n: str) -> Column:
    return F.ceil(F.col(n) / BLOCK).cast("int")


def _block_of(n: str) -> Column:
    return F.pmod(F.xxhash64("key"), _blocks(n)).cast("int")


def dealt_across(nodes: DataFrame) -> DataFrame:
    """Members of nodes with several groups, dealt so that any two of different groups meet.

    Blocks hold those that are not of the most frequent group; the other members pass by each
    block.  So a document is copied once per block of these, however large the node is.
    """
    nodes = nodes.withColumn("own", F.when(F.col("other"), _block_of("others")))
    passed = F.explode(F.sequence(F.coalesce("own", F.lit(0)), _blocks("others") - 1))
    return nodes.withColumn("block", passed).select("node", "key", "label", "other", "block", F.col("own").eqNullSafe(F.col("block")).alias("held"))


def link_sets(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The group (``label``) of every set (``node``) that is similar to another.

    ``docs`` has ``doc_id``, ``text`` and ``digest``; ``sketches`` one row per different set.
    """
    first_nodes, are_similar, members = F.pandas_udf(_first_nodes, "array<long>"), F.pandas_udf(_are_similar, "boolean"), F.pandas_udf(_members, "binary")
    shared = _shared(sketches.select("key", F.explode(first_nodes("tokens")).alias("node")))
    wanted = shared.select("key").distinct().join(sketches, "key").select("key", "tokens", F.col("doc.doc_id").alias("id"), F.col("doc.digest").alias("of"))
    same = (docs["digest"] == F.col("of")) & docs["doc_id"].eqNullSafe(F.col("id"))
    sets = docs.join(wanted.hint("merge"), same).groupBy("key").agg(F.first("text").alias("text"), F.first("tokens").alias("tokens"))
    sets = stored(sets.select("key", "tokens", members("text").alias("members")), "chosen-path")

    # Most groups are found by comparing each document with one other, the leader of most of its nodes.
    votes = shared.where("key <> leader").groupBy("key", "leader").agg(F.count("*").alias("nodes"))
    pairs = votes.groupBy("key").agg(F.max(F.struct("nodes", "leader")).alias("best")).select("key", F.col("best.leader").alias("leader"))
    leaders = sets.select(F.col("key").alias("leader"), F.col("members").alias("theirs"))
    pairs = pairs.join(sets, "key").join(leaders, "leader").where(are_similar("members", "theirs")).select("key", "leader")
    found = stored(pairs.select(F.explode(F.array("key", "leader")).alias("node"), F.col("leader").alias("hub")).distinct(), "chosen-path")
    labels = connected(found).withColumnRenamed("node", "key")

    # What is left are nodes with several groups.  First their documents are dealt into blocks that are compared within themselves.
    leaves = _leaves(shared, labels, sketches.select("key", "tokens"))
    nodes = leaves.groupBy("key").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    compared = lambda dealt: stored(
        dealt.join(sets.join(nodes, "key"), "key").repartition("node", "block").sortWithinPartitions("node", "block", F.desc("held"))
        .mapInPandas(_compare, "node binary, hub binary"), "chosen-path")
    found = found.union(compared(leaves.select("node", "key", "label", "other", _block_of("n").alias("block"), F.lit(True).alias("held"))))
    large = leaves.where(F.col("n") > BLOCK)
    if large.isEmpty():
        return connected(found)

    # That joins most groups of larger nodes; what it leaves apart is compared across blocks.
    rest = _mixed_nodes(large, connected(found).withColumnRenamed("node", "key"))
    return connected(found.union(compared(dealt_across(rest))))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space.  Documents are linked when
    they share 85 hundredths of their distinct five-word shingles; a shorter text is one shingle.
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks that document.
    NULL texts and those without words have no shingles and no links.  A row with a NULL id takes part;
    it is never kept, and its component is NULL if no row in it has an id.  An empty
    table gives an empty result.  Other columns are left out.
    """
    sketch = F.pandas_udf(_sketch, "key binary, size int, tokens binary")
    text = text_or_empty("text")
    docs = in_small_batches(docs).select("doc_id", fold_ascii_case(text).alias("text"), F.unhex(F.md5(text)).alias("digest"))
    sketched = stored(docs.select("doc_id", "digest", sketch("text").alias("s")).select("doc_id", "digest", "s.*"), "chosen-path")
    sketches = sketched.where("size > 0").groupBy("key").agg(F.min(F.struct("doc_id", "digest")).alias("doc"), F.first("tokens").alias("tokens"))
    labels = link_sets(docs, stored(sketches, "chosen-path")).withColumnRenamed("node", "key")

    grouped = sketched.select("doc_id", "key", "size").join(labels, "key", "left").select("doc_id", "size", F.coalesce("label", "key").alias("label"))
    grouped = stored(grouped, "chosen-path")
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return grouped.join(smallest, "label", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(read_table(spark, folder, "documents"))
