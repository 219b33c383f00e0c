"""SentencePiece byte-pair encoding and decoding in linear time per word, from the vocabulary alone."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_small_batches, read_table, text_or_empty

SPACE = "▁"  # how pieces write a blank
MODEL_FILE = "piece_bpe_32k.model"
KNOWN_WORDS, KNOWN_PAIRS = 150_000, 250_000  # kept in a process at most
KNOWN_LETTERS = 32  # longer words are not kept: texts without blanks are one word
PROBE = " ﬁ①  Ａe\u0301 \t x "  # model normalisers change such letters and blanks


class PieceCodec:
    """Encoder and decoder for a byte-pair SentencePiece model with byte fallback.

    Two pieces can stand side by side when merging their joined text gives the same two
    back.  The encoding of a word is its only cut into pieces that can all stand so, and
    the same holds for each of its prefixes.  Going through a word, the longest piece that
    can follow the last one is taken.  Where none can, the last piece gives way to a shorter
    one, and no piece ends there again, so that each place is left once at most.
    """

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        self.bos, self.eos = library.bos_id(), library.eos_id()
        self.ids = {library.id_to_piece(i): i for i in range(len(library)) if not special(i)}
        self.score = {p: library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or library.unk_id() in self.bytes:
            raise ValueError("the model must keep blanks at the start of pieces and have a piece for every byte")
        self.written = [b""] * len(library)
        for p, i in self.ids.items():
            self.written[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.packed = {p: np.uint32(i).tobytes() for p, i in self.ids.items()}
        self.width = max(map(len, self.ids))
        self.beginnings = ahocorasick.Automaton()
        self.longest: dict[str, str] = {}  # the longest piece, or single letter, that a beginning of a piece starts with
        self.shorter: dict[str, str] = {}  # the same for a piece without its last letter; none for a single letter
        for p in self.ids:
            self.beginnings.add_word(p, p)
            best = ""
            for n in range(1, len(p) + 1):
                start = p[:n]
                if start in self.ids or n == 1:
                    self.shorter[start], best = best, start
                self.longest[start] = best
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        if self.encode(PROBE).tolist() != library.encode(PROBE, add_bos=True, add_eos=True):
            raise ValueError("the model must take texts as they are, without a normaliser")

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the leftmost first, until none is left; for the short texts of pair tests."""
        parts = list(text)
        while True:
            found = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def can_follow(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay as they are side by side; an empty ``left`` is the start of the word."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KNOWN_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [x for x in (left, right) if x]
        return known

    def encode_word(self, word: str) -> bytes:
        """Packed ids of a run of blanks and the letters after it."""
        longest, shorter, known, reach, width = self.longest, self.shorter, self.pairs.get, self.beginnings.longest_prefix, self.width
        pieces, closed, end, last, size = [""], set(), 0, "", len(word)
        while end < size:
            ahead = word[end : end + width]
            piece = longest.get(ahead[: reach(ahead)]) or ahead[0]  # a letter that no piece has stands for itself
            while True:
                follows = known((last, piece))
                if follows is None:
                    follows = self.can_follow(last, piece)
                if follows and not (closed and end + len(piece) in closed):
                    break
                piece = shorter.get(piece)
                while not piece:
                    closed.add(end)
                    end -= len(last)
                    piece = shorter.get(pieces.pop())
                    last = pieces[-1]
            pieces.append(piece)
            end += len(piece)
            last = piece
        packed = self.packed.get
        return b"".join([packed(p) or np.array([self.bytes[b] for b in p.encode()], "<u4").tobytes() for p in pieces[1:]])

    def encode_new(self, word: str) -> bytes:
        """Packed ids of a word, given without its first blank, that is not among the latest; short words are kept.

        When half of the memory is full, the latest words take the place of the older half.
        """
        ids = self.older_words.get(word) or self.encode_word(SPACE + word.replace(" ", SPACE))
        if len(word) < KNOWN_LETTERS:
            if len(self.words) >= KNOWN_WORDS // 2:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, with the begin and end ids."""
        text = text.replace(SPACE, " ")
        if text.startswith(" ") or "  " in text:
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ") if text else []
        known = self.words.get
        ids = [known(w) or self.encode_new(w) for w in words]
        return np.frombuffer(b"".join([np.uint32(self.bos).tobytes(), *ids, np.uint32(self.eos).tobytes()]), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; control ids have none, and the blank put before the text goes."""
        return b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """One codec per process and model."""
    return PieceCodec(model)


def coded(text: Column, model: bytes) -> Column:
    """A struct of ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, the text they give back."""

    @F.pandas_udf("ids binary, decoded string")
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model)
        for batch in texts:
            ids = [codec.encode(t) for t in batch]
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids], "decoded": [codec.decode(i.tolist()) for i in ids]})

    return code(text)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes | None = None, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` to every row; columns of these names are replaced.

    The ids are packed as little-endian unsigned 32-bit integers.  A NULL text counts as
    empty and has only the begin and end ids.  Rows are independent, so repeated rows,
    ties and NULLs in other columns change nothing; an empty table stays empty.  A text
    is encoded whole, whatever its length.
    """
    both = in_small_batches(docs).select("*", coded(text_or_empty(text_col), model or read_model()).alias("__coded"))
    return both.withColumns({
        "token_ids": F.col("__coded.ids"), "n_tokens": (F.octet_length("__coded.ids") / 4).cast("long"),
        "decoded": F.col("__coded.decoded")}).drop("__coded")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document."""
    coded_docs = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return coded_docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
