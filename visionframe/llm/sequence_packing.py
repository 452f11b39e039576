"""Packing tokenised documents into training sequences of equal length.

Documents longer than a sequence are cut into full ones; what is left of each
waits in a pool.  For every new sequence the longest waiting piece is taken,
and a subset-sum table over the pool's lengths, kept as a bit set, finds the
pieces that fill the rest with the least slack.  A piece is cut only where no
choice fills the sequence.  Each task packs the documents it reads, so nothing
is shuffled and memory stays at one pool.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.llm.rows import table
from visionframe.session import ship_package

TOKENIZER = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}  # strings that are one token of their own in this vocabulary
#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE = 1 << 20  # characters of a long text that are tokenised at once
CUT = re.compile(r"\S(?= \S)")
POOL = 4096  # waiting pieces


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary given as ranked byte strings.

    The strings of special tokens get their own ids.  Such a vocabulary never
    joins what a space between two visible characters separates, so very long
    texts are cut there and encoded slice by slice.
    """

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "corpus",
            pat_str=PATTERN,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
            special_tokens=SPECIAL,
        )

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        parts, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + SLICE)
            end = cut.end() if cut else len(text)
            part = text[at:end]
            if any(special in part for special in SPECIAL):
                ids = self.encoding.encode(part, allowed_special="all")
            else:
                ids = self.encoding.encode_ordinary(part)
            parts.append(np.array(ids, "<u4").tobytes())
            at = end
        return b"".join(parts)


def least_slack(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum is as near below ``capacity`` as possible."""
    reach, steps, full = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, take = counts[length] if length <= capacity else 0, 1
        while left > 0 and not reach >> capacity & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left, take = left - take, take * 2
    total, taken = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            taken[length] = taken.get(length, 0) + take
    return taken


class Packer:
    """Places pieces (doc, start, ids, document tokens) in sequences; ``placed`` collects the result."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = {}
        self.waiting = 0
        self.placed: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        n, step = len(ids) // 4, 4 * self.capacity
        for at in range(0, len(ids), step):
            piece = (doc, at // 4, ids[at : at + step], n)
            if len(piece[2]) == step:
                self._place([piece])
            else:
                self._wait(piece)
        if self.waiting > POOL:
            self.pack(POOL // 2)

    def _wait(self, piece: tuple) -> None:
        self.pool.setdefault(len(piece[2]) // 4, []).append(piece)
        self.waiting += 1

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.waiting -= 1
        return piece

    def _cut(self, piece: tuple, length: int) -> tuple:
        """The first ``length`` ids of ``piece``; the others wait."""
        doc, start, ids, n = piece
        if len(ids) > 4 * length:
            self._wait((doc, start + length, ids[4 * length :], n))
        return doc, start, ids[: 4 * length], n

    def _place(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, n in pieces:
            self.placed.append((doc, start, len(ids) // 4, ids, n, self.sequence, at))
            at += len(ids) // 4
        self.sequence += 1

    def pack(self, keep: int = 0) -> None:
        """Fill sequences until at most ``keep`` pieces wait.

        The last tokens, too few for a whole sequence, go to sequences whose
        lengths are powers of two, which need no padding.
        """
        while self.waiting > keep:
            room = self.capacity
            if keep == 0:
                left = sum(length * len(pieces) for length, pieces in self.pool.items())
                if left < room:
                    room = 1 << (left.bit_length() - 1)
            chosen = [self._cut(self._take(max(self.pool)), room)]
            room -= len(chosen[0][2]) // 4
            for length, n in least_slack({k: len(v) for k, v in self.pool.items()}, room).items():
                chosen += [self._take(length) for _ in range(n)]
                room -= n * length
            if room:
                chosen.append(self._cut(self._take(min(k for k in self.pool if k > room)), room))
            self._place(chosen)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    tokenizer: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers.  Every document ends with ``end_id``, so null and empty texts are
    that one token.  Rows that repeat an id are packed as documents of their
    own.  Other columns are not read; an empty table gives no rows.
    ``tokenizer`` is the path of a byte-level BPE vocabulary as ranked tokens,
    by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    ship_package(docs.sparkSession)
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, doc_type = ByteTokenizer(ranks.value), None
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def placed() -> pa.RecordBatch:
            columns = list(zip(*packer.placed, strict=True))
            packer.placed = []
            types = [doc_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc.as_py(), tokens.ids(text.as_py() or "") + end)
                if len(packer.placed) >= POOL:
                    yield placed()
        packer.pack()
        if packer.placed:
            yield placed()

    return source.mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    packed = pack_documents(table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
