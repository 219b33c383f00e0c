"""Removal of passages that repeat within or across documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Words, batches, in_small_batches, read_table, shingles, stored, text_or_empty
from .fm_index import FMIndex

WINDOW = 35  # words
ANCHOR = 18  # words; every window has as many places for an anchor
SHARD_WORDS = 200_000
CROWD = 2_000  # different pieces around one anchor, from which on its windows are counted one by one
WORD = re.compile(r"[^ \t-\r]+")


def anchored_runs(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every text the anchors of its windows: their hashes, and the first and last window of each.

    The anchor of a window is the sequence of 18 words in it with the smallest hash, the
    leftmost of equals.  It depends on the window's words alone, so equal windows have equal
    anchors wherever they stand, and neighbouring windows mostly share theirs.
    """
    for begin, end in batches(texts):
        w = Words(texts[begin:end])
        grams = shingles(w.hashes(), ANCHOR)
        least, place, span = grams, np.arange(len(grams)), 1
        while span < WINDOW - ANCHOR + 1:
            shift = min(span, WINDOW - ANCHOR + 1 - span)
            n = max(len(least) - shift, 0)
            right = least[shift:] < least[:n]
            least, place = np.where(right, least[shift:], least[:n]), np.where(right, place[shift:], place[:n])
            span += shift
        for a, b in zip(w.first, w.first[1:]):
            own = place[a : max(a, b - WINDOW + 1)]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            yield (grams[own[first]] >> np.uint64(1)).astype(np.int64), first, np.append(first[1:], len(own)) - 1 if len(own) else first


def _anchors(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def anchors(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in frames:
            yield pd.Series([hashes for hashes, _, _ in anchored_runs(list(texts))], dtype=object)

    return anchors(text)


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of text around anchors that recur: just the windows that have the anchor."""
    for f in frames:
        rows = []
        for rid, text, wanted, (hashes, first, last) in zip(f["rid"], f["text"], f["anchors"], anchored_runs(list(f["text"]))):
            words = WORD.findall(text)
            for i in np.flatnonzero(np.isin(hashes, wanted)):
                rows.append((rid, first[i], hashes[i], " ".join(words[first[i] : last[i] + WINDOW])))
        yield pd.DataFrame(rows, columns=["rid", "first", "anchor", "piece"])


def _search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index the pieces of a shard and look up every window of theirs; pieces come in the order of their anchors."""

    def found(shard: pd.DataFrame) -> pd.DataFrame:
        w = Words(list(shard["piece"]))
        lengths = np.diff(w.first)
        index = FMIndex(w.hashes(), lengths)
        windows = lengths - WINDOW + 1
        ends = np.cumsum(windows)
        offset = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
        again = np.repeat(shard["n"].to_numpy() > 1, windows)
        again[~again] = index.recurs((np.repeat(index.start, windows) + offset)[~again], WINDOW)
        hits = [o[a] for o, a in zip(np.split(offset, ends[:-1]), np.split(again, ends[:-1]))]
        return pd.DataFrame({"anchor": shard["anchor"], "key": shard["key"], "again": hits})

    kept, size = [], 0
    for f in frames:
        kept.append(f)
        size += int(f["piece"].str.count(" ").sum())
        if size >= SHARD_WORDS:
            rows = pd.concat(kept)
            open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]  # the next rows may belong to it
            if not open_anchor.all():
                yield found(rows[~open_anchor])
            kept = [rows[open_anchor]]
            size = int(kept[0]["piece"].str.count(" ").sum())
    if kept and len(rows := pd.concat(kept)):
        yield found(rows)


def _remove(text: Column, cuts: Column) -> Column:
    """What is left of a text without its repeated windows, and how many words went."""

    @F.pandas_udf("kept string, n_removed long, n_words long")
    def remove(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, all_cuts in frames:
            rows = []
            for text, starts in zip(texts, all_cuts):
                words = WORD.findall(text)
                edge = np.zeros(len(words) + 1, int)
                if starts is not None and len(starts):
                    starts = np.unique(starts)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + WINDOW, -1)
                gone = np.cumsum(edge)[:-1] > 0
                rows.append((" ".join(w for w, g in zip(words, gone) if not g), int(gone.sum()), len(words)))
            yield pd.DataFrame(rows, columns=["kept", "n_removed", "n_words"])

    return remove(text, cuts)


def repeated_windows(pieces: DataFrame) -> DataFrame:
    """``anchor``, ``key`` and the offsets ``again`` of the windows of each different piece that stand elsewhere too."""
    different = stored(pieces.groupBy("anchor", "key").agg(F.any_value("piece").alias("piece"), F.count("*").alias("n")), "substring-dedup")
    crowded = stored(different.groupBy("anchor").agg(F.count("*").alias("pieces")).where(F.col("pieces") > CROWD).select("anchor"), "substring-dedup")
    shards = different.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    searched = shards.mapInPandas(_search, "anchor long, key binary, again array<int>")

    # Around a very common passage each document has a piece of its own, too many for one
    # shard.  Their windows are groups by themselves.
    words = F.split("piece", " ")
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.array_join(F.slice(words, i, WINDOW), " "))
    single = different.join(crowded, "anchor").select("anchor", "key", "n", F.posexplode(windows).alias("offset", "window"))
    single = single.withColumn("window", F.unhex(F.sha2("window", 256)))
    often = stored(single.groupBy("window").agg(F.sum("n").alias("times")).where("times > 1").select("window"), "substring-dedup")
    counted = single.join(often, "window").groupBy("anchor", "key").agg(F.collect_list("offset").alias("again"))
    return searched.where(F.size("again") > 0).union(counted)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of 35 words that also starts at another place of any document.

    Returns the id, ``kept`` (the words left, joined by one blank), ``n_words`` and ``n_removed``.
    Words are parted by ASCII white space and compared as they are.  Windows are judged on the
    input, so all copies of a passage go.  A text of fewer than 35 words, or NULL, which counts
    as empty, loses nothing; a repeated row is a repetition like any other.

    Anchors that occur once rule out most of the text.  The pieces around the others are
    sharded by anchor, which brings equal windows together; each shard is indexed and its
    pieces are looked up in it.  Copies of a piece are counted before they are shuffled.
    """
    text = text_or_empty(text_col)
    texts = in_small_batches(docs).select(F.col(id_col), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    anchors = stored(texts.select("key", _anchors(F.col("text")).alias("anchors")), "substring-dedup")
    single = anchors.select("key", F.explode("anchors").alias("anchor"))
    recurring = stored(single.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "substring-dedup")
    wanted = stored(single.join(recurring, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors")), "substring-dedup")

    spaced = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    rows = stored(texts.join(wanted, "key", "left").select(
        F.monotonically_increasing_id().alias("rid"), id_col, "anchors", F.when(F.col("anchors").isNull(), spaced).otherwise(F.col("text")).alias("text")), "substring-dedup")
    suspects = rows.where("anchors is not null")
    pieces = stored(suspects.select("rid", "text", "anchors").mapInPandas(_cut, "rid long, first int, anchor long, piece string").withColumn("key", F.unhex(F.md5("piece"))), "substring-dedup")
    again = stored(repeated_windows(pieces), "substring-dedup")
    cuts = pieces.select("rid", "first", "anchor", "key").join(again, ["anchor", "key"]).groupBy("rid").agg(
        F.flatten(F.collect_list(F.transform("again", lambda o: o + F.col("first")))).alias("cuts"))

    clean = rows.where("anchors is null").select(
        id_col, F.col("text").alias("kept"),
        F.when(F.col("text") == "", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "))) + 1).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"))
    cut = suspects.join(stored(cuts, "substring-dedup"), "rid", "left").select(id_col, _remove(F.col("text"), F.col("cuts")).alias("r"))
    return clean.union(cut.select(id_col, "r.kept", "r.n_words", "r.n_removed"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words, of removed words, and the digest of what is left, for every document."""
    left = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
