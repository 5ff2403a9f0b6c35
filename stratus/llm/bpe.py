"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal perfect hash
resolves a pre-token that is itself in the vocabulary; any other one is merged pair by
pair, lowest rank first, with a heap over its linked bytes. Decoding joins the tokens'
bytes, which gives back the text's UTF-8 exactly.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.frames import map_rows, table

# The characters that \s stands for in the split pattern (Unicode's White_Space).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Encodings remembered by a task, and the longest string worth remembering.
REMEMBERED = 400_000
REMEMBERED_CHARS = 64


class PerfectHash:
    """A minimal perfect hash from the given distinct keys to their positions in the list.

    Keys fall into buckets; each bucket gets the first displacement that sends all its keys
    to free slots, large buckets first. A bucket of one key names its slot directly.
    """

    KEYS_PER_BUCKET = 3
    TRIES_AT_A_TIME = 256

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        self.displacement = np.zeros(n // self.KEYS_PER_BUCKET + 1, dtype=np.int64)
        self.position = np.full(n, -1, dtype=np.int64)
        buckets: dict[int, list[tuple[int, int, int]]] = {}
        for i, key in enumerate(keys):
            bucket, base, step = self._hashes(key)
            buckets.setdefault(bucket, []).append((base, step, i))
        free = np.ones(n, dtype=bool)
        alone = []
        for bucket, members in sorted(buckets.items(), key=lambda b: (-len(b[1]), b[0])):
            if len(members) == 1:
                alone.append((bucket, members[0][2]))
                continue
            base, step = (np.array([m[k] for m in members], dtype=np.uint64) for k in (0, 1))
            self.displacement[bucket], slots = self._displace(base, step, free)
            free[slots] = False
            self.position[slots] = [m[2] for m in members]
        for (bucket, i), slot in zip(alone, np.flatnonzero(free)):
            self.displacement[bucket] = -slot - 1
            self.position[slot] = i

    def _displace(self, base, step, free) -> tuple[int, np.ndarray]:
        start = 0
        while True:
            tries = np.arange(start, start + self.TRIES_AT_A_TIME, dtype=np.uint64)[:, None]
            slots = ((base + tries * step) >> np.uint64(24)) % np.uint64(self.size)
            for row in np.flatnonzero(free[slots].all(axis=1)):
                if len(set(slots[row].tolist())) == len(base):
                    return start + row, slots[row]
            start += self.TRIES_AT_A_TIME

    def _hashes(self, key: bytes) -> tuple[int, int, int]:
        digest = xxhash.xxh3_128_intdigest(key)
        base, step = digest & 0xFFFFFFFFFFFFFFFF, digest >> 64
        return (base ^ step) % len(self.displacement), base, step

    def find(self, key: bytes) -> int:
        """The position of ``key`` if it is one of the keys; else the position of some key."""
        bucket, base, step = self._hashes(key)
        d = int(self.displacement[bucket])
        slot = -d - 1 if d < 0 else ((base + d * step & 0xFFFFFFFFFFFFFFFF) >> 24) % self.size
        return int(self.position[slot])


class Memo(dict):
    """Remembers ``function``'s results for short strings, up to ``REMEMBERED`` of them."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encodes text to token ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, vocabulary: list[bytes], index: PerfectHash | None = None):
        self.vocabulary = vocabulary
        self.index = index or PerfectHash(vocabulary)
        self.ranks = {piece: rank for rank, piece in enumerate(vocabulary)}
        self._pre_tokens = regex.compile(SPLIT_PATTERN).findall
        self._space_before_space = regex.compile(rf" (?:[{SPACE}]|\Z)").search
        self._token = Memo(self._encode_pre_token)
        self._first = Memo(self._encode_pieces)
        self._after_space = Memo(lambda word: self._encode_pieces(" " + word))

    def __reduce__(self):
        return ByteBpe, (self.vocabulary, self.index)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Read a rank file: one base64 token and its rank a line, ranks from 0 without gaps."""
        with open(path, "rb") as lines:
            ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranked[i] for i in range(len(ranked))])

    def encode(self, text: str) -> bytes:
        # A space before a visible character always starts a pre-token, so the text can be
        # cut there and each word looked up whole.
        if self._space_before_space(text):
            return self._encode_pieces(text)
        first, *words = text.split(" ")
        return b"".join([self._first[first], *map(self._after_space.__getitem__, words)])

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.vocabulary.__getitem__, ids))

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._token.__getitem__, self._pre_tokens(text)))

    def _encode_pre_token(self, text: str) -> bytes:
        piece = text.encode()
        known = self.index.find(piece)
        if self.vocabulary[known] == piece:
            return struct.pack("<I", known)
        return self._merge(piece)

    def _merge(self, piece: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is known."""
        n, rank_of = len(piece), self.ranks.get
        end = [*range(1, n + 1), 0]  # where the part that starts here ends; 0: merged away
        before = list(range(-1, n))  # where the part before this one starts
        heap = [
            (rank, i, i + 2)
            for i in range(n - 1)
            if (rank := rank_of(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, left, stop = heapq.heappop(heap)
            middle = end[left]
            if not middle or end[middle] != stop:
                continue  # one of the two has been merged since
            end[left], end[middle] = stop, 0
            before[stop] = left
            if stop < n and (rank := rank_of(piece[left : end[stop]])) is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
            if left and (rank := rank_of(piece[before[left] : stop])) is not None:
                heapq.heappush(heap, (rank, before[left], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return struct.pack(f"<{len(ids)}I", *ids)


def encode_and_decode(
    docs: DataFrame,
    codec: ByteBpe,
    id_col: str = "doc_id",
    text_col: str = "text",
    also: Sequence[str] = (),
) -> DataFrame:
    """One row per document: its id, ``token_ids`` and the bytes ``decoded`` from them.

    ``token_ids`` are packed little-endian unsigned 32-bit integers. A null text counts as
    empty and has no ids. Rows are independent: repeated rows and null ids stay as they
    are, other columns are passed on if named in ``also``, an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)  # as large as its vocabulary

    def make():
        bpe = shared.value

        def convert(batch: pa.RecordBatch) -> dict:
            packed = [bpe.encode(text or "") for text in batch.column(1).to_pylist()]
            return {
                id_col: batch.column(0),
                "token_ids": packed,
                "decoded": [bpe.decode(ids) for ids in packed],
            }

        return convert

    rows = docs.select(id_col, text_col, *[c for c in also if c != text_col])
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(rows, make, f"`{id_col}` {kind}, token_ids binary, decoded binary", also)


def default_ranks_path() -> str:
    """The 50,256-token rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its token ids and of their decoding."""
    codec = ByteBpe.from_file(ranks_path or default_ranks_path())
    return encode_and_decode(table(spark, root, "documents"), codec).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
