"""Exact duplicates by distributed radix partitioning on successive bytes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored, text_or_empty

FIRST_BYTES = 128
NEXT_BYTES = 4096
GROWTH = 16


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` does just that to texts of ASCII characters and is much faster than a
    character map, which the other texts need.
    """
    mapped = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(mapped)


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          carry: list[str | Column] | None = None) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Documents are split by the first bytes of their text; groups of one are done.
    The others are split again by the next bytes, in steps that grow, until every
    group is a single document or its texts have ended.  Equality therefore rests on
    all bytes and on no digest, and only documents that still have company move on.
    Members of a group are counted with partial aggregation and joined to their
    group's row, so a group with a large share of all rows is never in one task.

    Returns ``row`` (a struct of the columns in ``carry``, all of the input by default), ``keep_id`` (the largest id of the
    group), ``group_size`` and ``kept``.  A NULL text counts as empty; a NULL id loses to
    every other; of rows that repeat an id, exactly one stays.  An empty table gives an
    empty result.
    """
    head = F.substring(fold_ascii_case(F.substring(text_or_empty(text_col), 1, FIRST_BYTES)).cast("binary"), 1, FIRST_BYTES)
    # A text is shuffled once: where the whole row travels, its text is taken from there.
    text = [F.col(text_col).alias("text")] if carry else []
    body = fold_ascii_case(text_or_empty("text" if carry else F.col("row")[text_col]))
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(id_col).alias("id"), head.alias("head"), *text)
    crowded = stored(rows.groupBy("head").agg(F.count("*").alias("n")).where("n > 1"), "exact-dedup")
    rows = stored(
        rows.join(crowded.hint("merge"), "head", "left").select(
            F.monotonically_increasing_id().alias("rid"), "row", "id",
            F.when(F.col("n") > 1, body.cast("binary")).alias("rest")),
        "exact-dedup")
    alone = rows.where("rest is null").select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))

    pending = rows.where("rest is not null").select("rid", "id", F.lit(0).cast("long").alias("part"), "rest")
    done, width = None, NEXT_BYTES
    while True:
        split = pending.withColumn("piece", F.substring("rest", 1, width))
        parts = stored(split.groupBy("part", "piece").agg(F.count("*").alias("n"), F.max(F.struct("id", "rid")).alias("top")), "exact-dedup")
        goes_on = (F.col("n") > 1) & (F.length("piece") == width)
        level = stored(
            split.join(parts, ["part", "piece"]).select(
                "rid", "id", F.col("top.rid").alias("part"), F.col("top.id").alias("keep_id"), F.col("n").alias("group_size"),
                F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest")),
            "exact-dedup")
        ended = level.where("rest is null").select("rid", "keep_id", "group_size", (F.col("rid") == F.col("part")).alias("kept"))
        done = ended if done is None else done.union(ended)
        pending = level.where("rest is not null").select("rid", "id", "part", "rest")
        if pending.isEmpty():
            break
        width *= GROWTH
    grouped = rows.where("rest is not null").select("rid", "row").join(done, "rid").select("row", "keep_id", "group_size", "kept")
    return alone.union(grouped)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their columns unchanged."""
    return find_exact_duplicates(docs, id_col, text_col).where("kept").select("row.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts, and the digest of its normalised text."""
    digest = F.sha2(fold_ascii_case(text_or_empty("text")), 256).alias("text_sha256")
    found = find_exact_duplicates(read_table(spark, folder, "documents"), carry=["doc_id", digest])
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")
