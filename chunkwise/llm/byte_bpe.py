"""Byte-level BPE encoding and decoding with a rank file.

A text is split into pre-tokens.  A minimal perfect hash finds pre-tokens that
are vocabulary entries as a whole; the others are merged from single bytes, the
pair of lowest rank first, with a heap over a linked list, so a pre-token of n
bytes costs n log n.  What a space-separated piece encodes to is remembered per
Python worker in a table of bounded size.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from chunkwise.llm.tables import read

#: The split pattern that the rank files are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Remembered pieces per Python worker; up to twice as many are held.
REMEMBERED = 400_000

_ODD = [0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * k & (1 << 64) - 1 for k in range(64)]


class PerfectHash:
    """A minimal perfect hash from byte strings to 0..n-1, with the keys kept to reject others.

    Level by level, keys that share their slot with no other key stay; the rest
    go to the next, smaller level.  A key's number is the count of taken slots
    before its own.
    """

    def __init__(self, keys: list[bytes]):
        left = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        which = np.arange(len(keys))
        self.levels, slots, owners, start = [], [], [], 0
        while len(left):
            size = len(left)
            at = (left * np.uint64(_ODD[len(self.levels)]) >> np.uint64(32)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size)[at.astype(np.int64)] == 1
            slots.append(at[alone].astype(np.int64) + start)
            owners.append(which[alone])
            self.levels.append((_ODD[len(self.levels)], size, start))
            left, which, start = left[~alone], which[~alone], start + size
        number = np.full(start, -1)
        if slots:
            at, owner = np.concatenate(slots), np.concatenate(owners)
            order = np.argsort(at)
            number[at[order]] = np.arange(len(at))
            self.keys = [keys[k] for k in owner[order]]
            self.values = owner[order].tolist()
        else:
            self.keys, self.values = [], []
        self.number = number.tolist()

    def find(self, key: bytes) -> int:
        """The position of ``key`` in the list of keys, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        for odd, size, start in self.levels:
            n = self.number[start + ((h * odd & 0xFFFFFFFFFFFFFFFF) >> 32) % size]
            if n >= 0:
                return self.values[n] if self.keys[n] == key else -1
        return -1


class Codec(dict):
    """Encodes and decodes by the ranks in a file.  As a dict: piece after a space -> packed ids."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        with open(path, "rb") as lines:
            pairs = [(base64.b64decode(a), int(b)) for a, b in map(bytes.split, lines)]
        self.remembered, self.older = remembered, {}
        self.tokens = {rank: token for token, rank in pairs}
        ranks, self.span = dict(pairs), max(self.tokens) + 1
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        #: Ids of two neighbours, packed -> the rank, and so the id, of what they join to.
        self.pairs = {ranks[t[:k]] * self.span + ranks[t[k:]]: rank for t, rank in pairs
                      for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.whole = PerfectHash([token for token, _ in pairs])
        self.whole_ids = [rank for _, rank in pairs]
        self.pattern = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.remembered:
            self.older = dict(self)  # pieces in use come back from here, the others go next time
            self.clear()
        packed = self[piece] = self.older.pop(piece, None) or self.encode_piece(" " + piece)
        return packed

    def encode_piece(self, text: str) -> bytes:
        """The packed ids of a piece of text, which may hold several pre-tokens."""
        if text[:1] == " " and text[1:].isalpha():
            return self.encode_token(text)
        tokens = self.pattern.findall(text)
        # Words after a space are shared with the other pieces, and so remembered once.
        return b"".join([self[t[1:]] if len(t) > 1 and t[0] == " " and len(tokens) > 1 else self.encode_token(t)
                         for t in tokens])

    def encode_token(self, token: str) -> bytes:
        raw = token.encode()
        k = self.whole.find(raw)
        ids = self.merge(raw) if k < 0 else (self.whole_ids[k],)
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, raw: bytes) -> list[int]:
        """The ids of a pre-token that is no vocabulary entry itself.

        The heap holds ``rank * length + place`` of neighbouring pairs; entries
        that a merge has made stale are skipped when they come up.
        """
        joined, span, n = self.pairs.get, self.span, len(raw)
        ids = [*map(self.bytes.__getitem__, raw)]
        heap = [r * n + i for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := joined(a * span + b)) is not None]
        heapify(heap)
        after, before = [*range(1, n + 1)], [*range(-1, n)]
        ids.append(-1)
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i] if ids[i] >= 0 else n
            if ids[j] < 0 or joined(ids[i] * span + ids[j]) != rank:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            before[k] = i
            if k < n and (r := joined(rank * span + ids[k])) is not None:
                heappush(heap, r * n + i)
            h = before[i]
            if h >= 0 and (r := joined(ids[h] * span + rank)) is not None:
                heappush(heap, r * n + h)
        return [x for x in ids if x >= 0]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; null counts as empty."""
        first, *rest = pieces(text or "")
        return np.frombuffer(self.encode_piece(first) + b"".join(map(self.__getitem__, rest)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_AFTER_SPACE = re.compile(r"\s ")


def pieces(text: str) -> list[str]:
    """``text`` cut at spaces that follow a visible character; the space itself is left out.

    No pre-token spans such a space, so the pieces can be encoded one by one.
    """
    parts = text.split(" ")
    if text[:1] != " " and not _AFTER_SPACE.search(text):
        return parts
    joined = [parts[0]]
    for part in parts[1:]:
        if joined[-1] and not joined[-1][-1].isspace():
            joined.append(part)
        else:
            joined[-1] += " " + part
    return joined


@functools.lru_cache(2)
def codec(path: str) -> Codec:
    """The codec of a rank file, made once in each Python worker."""
    return Codec(path)


def encode(documents: DataFrame, path: str) -> DataFrame:
    """Adds ``ids``, the BPE ids of ``text``, to every document."""
    schema = documents.drop("ids").schema.add("ids", ArrayType(IntegerType()))
    names = [f.name for f in schema]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in batches:
            ids = [own.encode(t.as_py()).astype(np.int32) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch[n] for n in names[:-1]] + [pa.array(ids, pa.list_(pa.int32()))], names=names)

    return documents.drop("ids").mapInArrow(encoded, schema)


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """Encodes and decodes every text and returns digests of the ids and of the decoded bytes."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        decimal = {k: str(k) for k in own.tokens}
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch["text"]:
                ids = own.encode(text.as_py())
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest())
                text_sha.append(hashlib.sha256(own.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizers`` holds the rank file."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS)
    return round_trip(read(spark, folder, "documents"), path)
