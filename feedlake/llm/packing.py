"""Packing documents into fixed-length token sequences along a Hilbert curve.

A document's hashed token vector is projected to three dimensions; the cell it falls in
has a position on a Hilbert curve, and documents that are near each other on the curve
have similar vectors. Documents are range-partitioned and sorted by that position. Whole
sequences inside a long document are kept as they are; what remains of each document is
laid end to end in curve order and cut every ``length`` tokens. Only the last sequence
can be shorter, so there is no padding elsewhere.

Only the remainders (less than one sequence per document) are shuffled, never texts or
the ids of whole sequences, whose checksums are taken where they are tokenized.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.store import checkpointed, table, written

# How the vocabulary's byte-level BPE splits text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
DIMENSIONS, BITS = 3, 10
KNOWN_WORDS = 600_000
BLOCK = 500  # texts that are encoded in one go
BARE = "\x01"  # begins words that no space stands before
#: Runs of white space that pieces may divide elsewhere than before their last character.
ODD_SPACE = r"  | \n|\n\n[\n ]|\n[\n ]\z"


class Vocabulary(NamedTuple):
    """The content of a rank file in tiktoken's format, and the ids of tokens that stand for whole strings."""

    ranks: bytes
    added: dict[str, int]


class Encoder:
    """Token ids of texts; those of each distinct word are computed once per task.

    A piece never goes on past a space or line end that follows a letter or sign, so most texts can be
    split there, which is much cheaper than splitting them into pieces. Texts with longer runs of white
    space or with added tokens are split into pieces. Full stops and commas are set apart from the letter
    before them, which leaves fewer distinct words.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        import regex
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=merges, special_tokens={})
        self.find = regex.compile(PIECES).findall
        self.added = added
        # Texts are split at added tokens before anything else, at the longest where several begin.
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")").split if added else lambda text: [text]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I", [END]), array("q", [0, 1])  # the end mark comes first

    def _place(self, word: str) -> int:
        """Where in ``ends`` the ids of ``word`` begin; -1 if its white space needs its neighbours."""
        bare = word[1:] if word[:1] == BARE else f" {word}"
        if bare[1:] and bare[1:].split() != [bare[1:]]:
            return -1
        return self._add([self.added[bare]] if bare in self.added else self.bpe.encode_ordinary(bare))

    def _add(self, ids: list[int]) -> int:
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        return len(self.ends) - 2

    def _places(self, words: list[str]) -> np.ndarray:
        known, ids, ends, encode = self.known, self.ids, self.ends, self.bpe.encode_ordinary
        for word in words:
            if word not in known:
                if word.isalpha():
                    known[word] = len(ends) - 1
                    ids.extend(encode(f" {word}"))
                    ends.append(len(ids))
                else:
                    known[word] = self._place(word)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def _pieces(self, text: str) -> np.ndarray:
        parts = [piece for i, part in enumerate(self.split(text)) for piece in ([part] if i % 2 else self.find(part))]
        return np.array([self._add([self.added[p]] if p in self.added else self.bpe.encode_ordinary(p)) for p in parts], np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``END``, and where each text's begin (one more than texts)."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        odd = pc.match_substring_regex(texts, ODD_SPACE)
        for mark in (BARE, *self.added):
            odd = pc.or_(odd, pc.match_substring(texts, mark))
        plain = pc.replace_substring(pc.if_else(odd, "", texts), "\n", f" {BARE}\n")
        lists = pc.split_pattern(pc.binary_join_element_wise(BARE, pc.replace_substring_regex(plain, "([a-z])([.,])", rf"\1 {BARE}\2"), ""), " ")
        words = pc.list_flatten(lists).dictionary_encode()
        bounds = np.cumsum(np.append(0, pc.list_value_length(lists)))
        places = self._places(words.dictionary.to_pylist())[words.indices]
        apart = odd.to_numpy(zero_copy_only=False)
        apart[np.searchsorted(bounds, np.flatnonzero(places < 0), "right") - 1] = True
        parts = [self._pieces(texts[i].as_py()) if apart[i] else places[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
        found = np.concatenate([x for part in parts for x in (part, [0])] or [np.empty(0, np.int64)]).astype(np.int64)
        bounds = np.cumsum([0] + [len(part) + 1 for part in parts])
        ends = np.array(self.ends)
        starts, sizes = ends[found], np.diff(ends)[found]
        before = np.cumsum(sizes) - sizes
        ids = np.array(self.ids)[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]
        return ids, np.append(before, sizes.sum())[bounds]


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points, one per row, each coordinate below ``2 ** bits``."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the rotations of the sub-cubes, from the largest on
        low = (1 << level) - 1
        for axis in x:
            inverted = (axis >> level) & 1 == 1
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


@cache
def _directions() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)


def curve_positions(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The curve position of each document's token vector."""
    sums = np.add.reduceat(_directions()[ids & 0xFFFF], bounds[:-1], axis=0)
    means = sums / np.diff(bounds)[:, None]
    cells = np.clip((means + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
    return hilbert_key(cells.astype(np.int64))


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def pack(docs: DataFrame, vocabulary: Vocabulary, length: int = 1024) -> DataFrame:
    """Cut ``docs`` (``doc_id``, ``text``) into pieces and place them in sequences of ``length`` tokens.

    :func:`read_vocabulary` gives ``vocabulary``. Returns a row per
    piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. A null or
    empty text has one token, the end mark. Repeated rows are packed as often as they occur;
    an empty table gives no rows; other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def tokenized(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*shipped.value)
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK]
                ids, bounds = encoder.encode(pa.array(part["text"], pa.string()))
                whole = np.diff(bounds) // length * length
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "position": curve_positions(ids, bounds), "tokens": np.diff(bounds),
                    "crcs": [[_crc(ids[i:i + length]) for i in range(a, a + n, length)]
                             for a, n in zip(bounds, whole, strict=False)],
                    "rest": [ids[a + n:b].astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()
                             for a, n, b in zip(bounds, whole, bounds[1:], strict=False)]})

    encoded = written(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        tokenized, "doc_id long, position long, tokens long, crcs array<long>, rest binary"), "tokens")
    ordered = checkpointed(encoded.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"))
    totals = {r.part: r for r in ordered.groupBy(F.spark_partition_id().alias("part")).agg(
        F.sum(F.col("tokens") % length).alias("rest"), F.sum(F.size("crcs")).alias("whole")).collect()}
    rest_before, whole_before, rest, whole = {}, {}, 0, 0
    for part in sorted(totals):  # one entry per partition
        rest_before[part], whole_before[part] = rest, whole
        rest, whole = rest + totals[part].rest, whole + totals[part].whole
    shared = -(-rest // length)

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        at, own = rest_before.get(part, 0), shared + whole_before.get(part, 0)
        for frame in frames:
            rows = []
            for doc, tokens, crcs, raw in zip(frame["doc_id"], frame["tokens"], frame["crcs"], frame["rest"], strict=True):
                for k, crc in enumerate(crcs):
                    rows.append((doc, k * length, length, crc, tokens, own, 0))
                    own += 1
                n, start = tokens % length, len(crcs) * length
                ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")
                while len(ids):
                    piece = ids[:length - at % length]
                    rows.append((doc, start, len(piece), _crc(piece), tokens, at // length, at % length))
                    at, start, ids = at + len(piece), start + len(piece), ids[len(piece):]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ordered.select("doc_id", "tokens", "crcs", "rest").mapInPandas(
        placed, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every document into 1024-token sequences, similar documents side by side.

    ``vocabulary`` is the path of a tiktoken rank file, by default ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack(table(spark, tables_dir, "documents"), read_vocabulary(vocabulary))


def read_vocabulary(vocabulary: str | None = None) -> Vocabulary:
    """The rank file, and the added tokens of the tokenizer file (``.json``) of the same name, if there is one."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    tokenizer, added = f"{os.path.splitext(path)[0]}.json", {}
    if os.path.exists(tokenizer):
        with open(tokenizer, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return Vocabulary(ranks, added)
