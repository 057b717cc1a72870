"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to
n (repeating the largest one). Every piece is a sequence of its own, so no sequence crosses
documents and none needs padding; training batches are drawn from pieces of equal length.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from operator import add
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import table

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
_SPACES = "\t\n\r\x0b\x0c"
# the letters that a word begins with, and the rest of it
_PARTS = re.compile(r"([^\W\d_]*)([^ ]*) ")


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit values.

    If the tokenizer drops white space, a text's ids are those of its words in a row, and the
    ids of about `limit` words are remembered. If it also ignores case, marks the ends of words
    and parts letters from what follows them, new words are encoded by their letters, many at a
    time. Other tokenizers get the whole text.
    """

    def __init__(self, path: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.limit, self.words, self.stems = Tokenizer.from_file(path), limit, {"": b""}, {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        one, two, both, letters, rest, joined = self._encode(["one", "two", "one \n two", "ab", "'s...", "Ab's..."])
        self.by_word = one + two == both
        self.by_stem = self.by_word and letters + rest == joined

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        if not self.by_stem:
            self.words.update(zip(words, self._encode(words)))
            return
        joined = " ".join(words)
        if "Σ" in joined or "İ" in joined or not is_normalized("NFC", joined):
            whole = [word for word in words if "Σ" in word or "İ" in word or not is_normalized("NFC", word)]
            self.words.update(zip(whole, self._encode(whole)))
            words = list(set(words).difference(whole))
            joined = " ".join(words)
        if not words:
            return
        stems, rests = zip(*_PARTS.findall(joined + " "))
        stems = " ".join(stems).lower().split(" ")
        if new := list(set(stems).difference(self.stems)):
            data = self._encode([" ".join(new)])[0]
            ends = 4 * np.flatnonzero(self.ends[np.frombuffer(data, "<u4")]) + 4
            cut = [data[a:b] for a, b in pairwise([0, *ends.tolist()])] if len(ends) == len(new) else self._encode(new)
            self.stems.update(zip(new, cut))
        if new := list(set(rests).difference(self.stems)):
            self.stems.update(zip(new, self._encode(new)))
        known = self.stems.__getitem__
        self.words.update(zip(words, map(add, map(known, stems), map(known, rests))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_word:
            yield from self._encode(texts)
            return
        for known in (self.words, self.stems):
            if len(known) > self.limit:
                known.clear()
                known[""] = b""
        split = []
        for text in texts:
            for space in _SPACES:
                text = text.replace(space, " ")
            split.append(text.split(" "))
        if new := list(set().union(*split).difference(self.words)):
            self._learn(new)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))


def piece_lengths(tokens: int, longest: int) -> np.ndarray:
    """Powers of two, largest first and none above `longest`, that add up to `tokens`."""
    rest = tokens % longest
    return np.array([longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                                                       if rest >> b & 1], np.int64)


_encoders: dict[str, WordEncoder] = {}


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of the columns doc_id and text of `docs`, each a piece of one document.

    Returns doc_id, start (the document's ids before the piece), length, ids (binary, unsigned
    32-bit little-endian: `np.frombuffer(ids, "<u4")`), doc_tokens, sequence_id and offset (0).
    Each document ends with `end_id`; a null text counts as empty and gives that id alone.
    Every row of `docs` is packed, also if its doc_id is null or repeated. sequence_id is
    unique within one evaluation: write the result before using it twice.

    `tokenizer` is the path of a `tokenizers` file on every machine, by default
    word_bpe_49k.json in the folder that the variable TOKENIZER_DIR names there.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encoder = _encoders.get(path) or _encoders.setdefault(path, WordEncoder(path))
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for at in range(0, len(batch), 256):
                part = [t or "" for t in texts[at:at + 256].to_pylist()]
                rows, ids, starts, lengths, totals = [], [], [], [], []
                for i, data in enumerate(encoder.encode(part)):
                    data += end
                    sizes = piece_lengths(len(data) // 4, longest)
                    begins = np.cumsum(sizes) - sizes
                    rows += [at + i] * len(sizes)
                    ids += [data[4 * a:4 * (a + n)] for a, n in zip(begins.tolist(), sizes.tolist())]
                    starts.append(begins)
                    lengths.append(sizes)
                    totals.append(np.full(len(sizes), len(data) // 4))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(rows)), pa.array(np.concatenate(starts)), pa.array(np.concatenate(lengths)),
                     pa.array(ids, pa.binary()), pa.array(np.concatenate(totals))],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length; fails if `path` exists."""
    packed.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with a checksum in place of its ids."""
    return pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
