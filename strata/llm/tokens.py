"""Byte-level BPE: texts to token ids and back.

A text is cut by a pattern, and each piece is merged on its own: of all neighbouring
parts whose joint bytes are a token, the pair with the lowest rank is merged, the
leftmost first, until none is left. Which rank comes next is read from a bitmap over
all ranks, with a bitmap over its words above it, and so on: finding the first set
bit on each level takes the same few steps however many pairs wait. Each rank has a
bucket with the places of its pairs in a linked list of parts. A merge changes its
neighbours' pairs, and their old entries stay where they are and are skipped when their
turn comes.

The different pieces of many texts lie in one list and share one queue, so a bucket is
merged at a time and not a pair. A piece of a million bytes is just a longer stretch.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from strata.llm.common import batches_of, read_documents, text_bytes

#: How texts are cut for the byte-level vocabularies: English contractions, words, numbers, other signs, white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bits in a word of the bitmaps, as a power of two.
WORD_BITS = 6
#: About how many bytes of texts a task encodes at a time.
TEXT_BYTES = 6 << 20
NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """The rank of each token, which is also its id, and the pattern that cuts texts. Every single byte is a token."""

    ranks: dict[bytes, int]
    pattern: str = PATTERN


def read_vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """Read a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)


class Merges:
    """Which two tokens join into which: the sorted ``keys`` of all such pairs and the rank of each one's ``joint`` token.

    ``hasty`` marks the tokens that may join a neighbour into one of a lower rank
    than their own. Training gives few or none of them.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.hasty = ranks, np.zeros(max(ranks.values()) + 1, bool)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        found = []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found.append((left << 32 | right, rank))
                    self.hasty[[x for x in (left, right) if x > rank]] = True
        self.keys, joint = np.array(sorted(found), np.int64).reshape(-1, 2).T.copy()
        self.joint = joint.astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's joint token, or NONE."""
        if not len(self.keys):
            return np.full(len(left), NONE, np.int32)
        keys = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.joint[at], np.int32(NONE))


class RankQueue:
    """Buckets of places by rank; gives the bucket of the lowest rank first."""

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = -(-ranks >> WORD_BITS)
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Put each place into the bucket of its rank; those of rank NONE are left out."""
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        ranks, places = ranks[order], places[order]
        begins = np.flatnonzero(np.diff(ranks, prepend=NONE)).tolist()
        for rank, begin, end in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(places[begin:end])
                continue
            self.buckets[rank] = [places[begin:end]]
            for words in self.levels:
                rank, bit = rank >> WORD_BITS, rank & (1 << WORD_BITS) - 1
                words[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its places in order, each once; None when nothing waits."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for words in reversed(self.levels):
            rank = (rank << WORD_BITS) + (words[rank] & -words[rank]).bit_length() - 1
        at = rank
        for words in self.levels:
            at, bit = at >> WORD_BITS, at & (1 << WORD_BITS) - 1
            words[at] ^= 1 << bit
            if words[at]:
                break
        bucket = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(bucket) if len(bucket) > 1 else bucket[0])


def merge_pieces(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all pieces, one after the other, and how many each piece has."""
    # A place per byte, and one of token NONE before and after each piece, which joins with nothing.
    walls = np.cumsum([0, *(len(piece) + 1 for piece in pieces)])
    token = merges.byte[np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)] if pieces else np.array([NONE], np.int32)
    token[walls] = NONE
    after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)
    pair = np.append(merges.rank(token[:-1], token[1:]), np.int32(NONE))
    queue = RankQueue(len(merges.hasty))
    queue.push(pair, np.arange(len(token), dtype=np.int32))
    while (found := queue.pop()) is not None:
        rank, places = found
        places = waiting = places[pair[places] == rank]
        if len(places) > 1:
            # Where pairs overlap in a row, every other one is merged, from the left.
            at = np.arange(len(places))
            begins = np.append(True, after[places[:-1]] != places[1:])
            places = places[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
        if merges.hasty[rank] and len(places):
            # Of a piece's merges from left to right, one may bring forth a pair of lower rank. What lies to its right waits for that.
            merged = np.full(len(places), rank, np.int32)
            left = np.where(np.append(False, after[after[places[:-1]]] == places[1:]), merged, token[before[places]])
            forth = np.stack([merges.rank(left, merged), merges.rank(merged, token[after[after[places]]])])
            lower = places[((forth != NONE) & (forth < rank)).any(axis=0)]
            if len(lower):
                some, first = np.unique(np.searchsorted(walls, lower), return_index=True)
                last = np.full(len(walls), len(token))
                last[some] = lower[first]
                waiting = waiting[waiting > last[np.searchsorted(walls, waiting)]]
                queue.push(np.full(len(waiting), rank), waiting)
                places = places[places <= last[np.searchsorted(walls, places)]]
        if not len(places):
            continue
        gone = after[places]
        follows = after[gone]
        token[places], token[gone], pair[gone] = rank, NONE, NONE
        after[places], before[follows] = follows, places
        changed = np.concatenate([places, before[places]])
        pair[changed] = ranks = merges.rank(token[changed], token[after[changed]])
        queue.push(ranks, changed)
    left = token != NONE
    return token[left], np.diff(np.cumsum(left)[walls])


class Numbers(dict):
    """Numbers pieces from 0 in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


def encode_all(texts: list[str], pattern: str, merges: Merges) -> list[bytes]:
    """The tokens of each text as little-endian unsigned 32-bit integers. Each different piece is merged once."""
    cut, numbers = regex.compile(pattern).findall, Numbers()
    of_text = [np.fromiter(map(numbers.__getitem__, cut(text)), np.int32) for text in texts]
    pieces = [piece.encode() for piece in numbers]
    # A piece that is a token is never taken apart.
    whole = np.array([merges.ranks.get(piece, NONE) for piece in pieces], np.int64)
    apart = whole == NONE
    merged, counts = merge_pieces([piece for piece, a in zip(pieces, apart) if a], merges)
    lengths = np.ones(len(pieces), np.int64)
    lengths[apart] = counts
    ids = np.repeat(whole, lengths)
    ids[np.repeat(apart, lengths)] = merged
    starts, ids = np.cumsum(lengths) - lengths, ids.astype("<u4")

    def tokens(found: np.ndarray) -> bytes:
        n = lengths[found]
        return ids[np.repeat(starts[found] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes()

    return [tokens(found) for found in of_text]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each document and its ``tokens``: their ids as little-endian unsigned 32-bit integers.

    Text that looks like a special token is encoded like any other. A null or empty
    text has no tokens. Texts are encoded whole; long ones, also without a break,
    take time and memory in proportion. Bytes that aren't UTF-8 count as U+FFFD. Rows
    that repeat an id are each returned. An empty table gives an empty result.
    """
    merges, pattern = Merges(vocabulary.ranks), vocabulary.pattern

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in batches_of(["id", "text"], batches):
            part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // TEXT_BYTES
            for begin, end in pairwise([*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]):
                found = [text.decode("utf-8", "replace") for text in texts[begin:end].to_pylist()]
                yield pa.record_batch({"id": ids[begin:end], "tokens": pa.array(encode_all(found, pattern, merges), pa.binary())})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text")).mapInArrow(encode, f"id {kind}, tokens binary")
    return rows.withColumnRenamed("id", id_col)


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens") -> DataFrame:
    """``rows`` with ``decoded``, the bytes that their tokens stand for; null tokens give null.

    A column ``decoded`` that ``rows`` has already is replaced. An id that the
    vocabulary lacks stops the job.
    """
    token_of = {rank: token for token, rank in vocabulary.ranks.items()}
    rows = rows.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(batch.schema.get_field_index(tokens_col)).to_pylist()
            texts = [t if t is None else b"".join(map(token_of.__getitem__, np.frombuffer(t, "<u4").tolist())) for t in found]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has, and digests of the tokens and of what they decode to.

    ``vocabulary`` is a rank file, by default the English one in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    found = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return decode_tokens(encode_texts(read_documents(spark, base), found), found).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
