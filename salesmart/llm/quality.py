"""Document quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Words, batches, in_small_batches, read_table, stored, text_or_empty

PASSAGE_WORDS = 64
SYMBOLS = b".,;:!?'\"()-|*#$%&@/=_<>"  # characters with a share of their own in a passage's encoding
BIGRAM_BUCKETS = 32
TRAINING_ROWS = 4000
THRESHOLD = 0.3


def _byte_classes() -> np.ndarray:
    """Class of each byte: one per symbol, then lower case, upper case, digit, white space, other ASCII, the rest."""
    n = len(SYMBOLS)
    table = np.full(256, n + 5)
    table[:128] = n + 4
    for name, low, high in ((n, "a", "z"), (n + 1, "A", "Z"), (n + 2, "0", "9")):
        table[ord(low) : ord(high) + 1] = name
    table[[9, 10, 11, 12, 13, 32]] = n + 3
    table[list(SYMBOLS)] = np.arange(n)
    return table


CLASSES = _byte_classes()
FEATURES = len(SYMBOLS) + 6 + BIGRAM_BUCKETS + 4


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode every passage of every text: a matrix with a row per passage, and the number of passages of each text.

    A passage is up to 64 consecutive words.  Its encoding holds the shares of character
    classes and of hashed pairs of neighbouring letters, word length, and how often a word
    repeats the one before it.  A text without words has one passage of zeros.
    """
    rows, counts = [np.zeros((0, FEATURES), np.float32)], []
    for begin, end in batches(texts):
        w = Words(texts[begin:end])
        n_words = np.diff(w.first)
        n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
        base = np.cumsum(n_passages) - n_passages
        text_of = np.repeat(np.arange(end - begin), n_words)
        passage = base[text_of] + (np.arange(len(text_of)) - w.first[text_of]) // PASSAGE_WORDS
        total, classes = int(n_passages.sum()), len(SYMBOLS) + 6
        length = w.end - w.start
        at = np.repeat(passage, length)
        inside = np.arange(length.sum()) + np.repeat(w.start - (np.cumsum(length) - length), length)
        letters = w.data[inside].astype(np.int64)
        shares = np.bincount(at * classes + CLASSES[letters], minlength=total * classes).reshape(total, classes)
        pairs = ((letters[1:] | 32) * 37 + (letters[:-1] | 32) * 11) % 251 % BIGRAM_BUCKETS
        paired = np.bincount(at[1:] * BIGRAM_BUCKETS + pairs, minlength=total * BIGRAM_BUCKETS).reshape(total, BIGRAM_BUCKETS)
        size = np.maximum(np.bincount(at, minlength=total), 1)[:, None]
        words = np.maximum(np.bincount(passage, minlength=total), 1)[:, None]
        hashes = w.hashes()
        again = np.zeros(len(hashes))
        again[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
        repeats = np.bincount(passage, weights=again, minlength=total)[:, None]
        full = np.bincount(passage, minlength=total)[:, None]
        rows.append(np.hstack([5 * shares / size, 5 * paired / size, repeats / words, size / words / 10, full / PASSAGE_WORDS, full > 0]).astype(np.float32))
        counts.append(n_passages)
    return np.vstack(rows), np.concatenate(counts) if counts else np.zeros(0, int)


class AttentionModel:
    """Gated attention over passages: a document is the weighted mean of its encoded passages.

    Only documents carry labels; which passages decide is learnt with them.
    """

    def __init__(self, hidden: int = 16, gates: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.p = {"enc": draw(FEATURES, hidden), "enc0": np.zeros(hidden), "tanh": draw(hidden, gates), "gate": draw(hidden, gates),
                  "att": draw(gates), "out": draw(hidden), "out0": np.zeros(1)}

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, first = self.p, np.cumsum(counts) - counts
        h = np.tanh(x @ p["enc"] + p["enc0"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (t * g) @ p["att"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), counts))
        a = e / np.repeat(np.add.reduceat(e, first), counts)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ p["out"] + p["out0"])))}

    def score(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return self.forward(*encode_passages(texts))["score"]

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Minimise the log loss with Adam over all given documents."""
        p, first = self.p, np.cumsum(counts) - counts
        mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = self.forward(x, counts)
            miss = (f["score"] - labels) / len(labels)
            dz = np.repeat(miss[:, None] * p["out"], counts, axis=0)
            da = (dz * f["h"]).sum(1)
            de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), counts))
            dt = de[:, None] * p["att"] * f["g"] * (1 - f["t"] ** 2)
            dg = de[:, None] * p["att"] * f["t"] * f["g"] * (1 - f["g"])
            dh = (dz * f["a"][:, None] + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
            slope = {"enc": x.T @ dh, "enc0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                     "att": (f["t"] * f["g"]).T @ de, "out": f["z"].T @ miss, "out0": np.array([miss.sum()])}
            for k, v in slope.items():
                v = v + decay * p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.999 * square[k] + 0.001 * v * v
                p[k] = p[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, that no model learns from; a NULL id is not one of them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AttentionModel | None:
    """Fit a model on at most ``rows`` labelled documents outside the held-out fifth; None when there are none.

    The sample is the first ``rows`` labels in the order of a hash of the id, so it is the
    same on every run.  It is small enough to broadcast; only encoded passages of the
    sampled documents reach the driver.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = stored(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "quality-sample")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x, counts = encode_passages(list(f["text"]))
            parts = np.split(x, np.cumsum(counts)[:-1])
            yield pd.DataFrame({"doc_id": f["doc_id"], "quality": f["quality"], "x": [a.tobytes() for a in parts]})

    texts = in_small_batches(docs).select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(sample), "doc_id")
    found = texts.mapInPandas(encode, "doc_id long, quality int, x binary").toPandas().sort_values(["doc_id", "x"])
    if found.empty:
        return None
    parts = [np.frombuffer(a, np.float32).reshape(-1, FEATURES) for a in found["x"]]
    return AttentionModel().fit(np.vstack(parts), np.array([len(a) for a in parts]), found["quality"].to_numpy(float))


def quality_score(text: Column, model: AttentionModel | None) -> Column:
    """Probability that a text is of good quality; NULL texts are scored as empty, and without a model all score 0.5."""

    @F.pandas_udf("double")
    def score(batches_of_texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches_of_texts:
            yield pd.Series(model.score(list(texts)), dtype=float)

    return score(F.coalesce(text, F.lit(""))) if model else F.lit(0.5).cast("double")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that a model learnt from ``labels`` does not reject, with their columns unchanged."""
    return docs.where(quality_score(F.col("text"), train_quality_model(docs, labels)) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document, from the text alone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
