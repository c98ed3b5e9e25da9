"""Token ids in binary files from which single documents can be read.

A file is a series of independent zstandard frames, each with the ids of ``FRAME_IDS`` tokens
as little-endian unsigned 32-bit integers, so any zstandard tool unpacks it to the plain ids.
Two skippable frames follow:

* the documents: their ids and lengths in tokens, as two runs of 64-bit integers;
* the seek table of the public zstandard seekable format: each frame's packed and unpacked
  size and the low half of the XXH64 of its content.

A reader of some documents takes the end of the file and the frames that hold them, nothing else.
Files of a folder follow each other by name, and so do the documents in them by id.
"""

from __future__ import annotations

import contextlib
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import workspace
from feedlake.llm.store import table, written

FRAME_IDS = 1 << 18
END = 2
DOCUMENTS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 1 << 7
NO_ID = np.iinfo(np.int64).min  # stands for a null document id
KNOWN_WORDS = 1_000_000
BLOCK_BYTES = 8_000_000


class WordEncoder:
    """Token ids of texts whose words are encoded on their own, each distinct word once.

    This fits tokenizers over bytes that ignore white space and case and whose tokens don't span
    letters and signs. So capitals are made small, and a full stop or comma is set apart from the
    letter before it, which leaves fewer distinct words. Those of Latin letters go straight to the
    tokenizer's merges; all others take its full way.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merge = self.tokenizer.model.tokenize
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.latin = {letter: as_bytes(chr(letter))[0][0] for letter in range(0xC0, 0x180)}
        self.plain = re.compile("[a-zA-Z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F]+").fullmatch
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _places(self, words: list[str]) -> np.ndarray:
        """Where in ``ends`` each word's ids begin; new words are added."""
        known, merge, latin = self.known, self.merge, self.latin
        for word in [w for w in words if w not in known]:
            if self.plain(word):
                self.ids.extend([t.id for t in merge(word if word.isascii() and word.islower() else word.lower().translate(latin))])
            else:
                self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
            known[word] = len(self.ends) - 1
            self.ends.append(len(self.ids))
        return np.array([known[w] for w in words], np.int64)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by ``end``, and where each text's begin (one more than texts)."""
        small = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))  # "<|" begins marks, whose case counts
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(small, "([a-z])([.,])", r"\1 \2"))
        words = pc.list_flatten(lists).dictionary_encode()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        places = self._places(words.dictionary.to_pylist())
        ends = np.array(self.ends)
        # The end mark counts as a word after each text's last one.
        bounds = np.cumsum(np.append(0, pc.list_value_length(lists)))
        starts = np.insert(ends[places][words.indices], bounds[1:], len(self.ids))
        sizes = np.insert(np.diff(ends)[places][words.indices], bounds[1:], 1)
        before = np.cumsum(sizes) - sizes
        ids = np.append(np.array(self.ids), np.uint32(end))[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]
        return ids, np.append(before, sizes.sum())[bounds + np.arange(len(bounds))]


def encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end: int) -> Iterator[tuple[int, bytes]]:
    """Each document's id and the ids of its tokens and the end mark, as little-endian bytes."""
    encoder = WordEncoder(tokenizer)
    for batch in batches:
        sizes, at = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)), 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES, "right")))
            ids, bounds = encoder.encode(batch["text"].slice(at, to - at), end)
            for doc_id, a, b in zip(batch["doc_id"].slice(at, to - at).fill_null(int(NO_ID)).to_pylist(), bounds, bounds[1:], strict=False):
                yield doc_id, ids[a:b].astype("<u4").tobytes()
            at = to


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_file(out, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write ``documents`` (id, token ids as bytes) to the open file ``out``; returns their number and that of the ids."""
    import xxhash
    import zstandard

    packer = zstandard.ZstdCompressor(level=3)
    doc_ids, sizes, frames, waiting = [], [], [], bytearray()

    def pack(size: int) -> None:
        content = bytes(waiting[:size])
        del waiting[:size]
        packed = packer.compress(content)
        out.write(packed)
        frames.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        sizes.append(len(ids) // 4)
        waiting += ids
        while len(waiting) >= 4 * FRAME_IDS:
            pack(4 * FRAME_IDS)
    if waiting:
        pack(len(waiting))
    out.write(_skippable(DOCUMENTS_MAGIC, np.array([doc_ids, sizes], "<i8").tobytes()))
    out.write(_skippable(TABLE_MAGIC, np.array(frames, "<u4").tobytes() + struct.pack("<IBI", len(frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)))
    return len(doc_ids), sum(sizes)


class Contents(NamedTuple):
    """What the end of a file tells: its documents, where their ids begin, and its frames."""

    doc_ids: np.ndarray
    starts: np.ndarray  # one more than documents
    frame_starts: np.ndarray  # in the file, in bytes
    frames: np.ndarray  # packed size, unpacked size, checksum


def read_contents(file) -> Contents:
    file.seek(file.size() - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("no seek table at the end of the file")
    at = file.size() - 9 - 12 * count
    file.seek(at)
    frames = np.frombuffer(file.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
    frame_starts = np.cumsum(np.append(0, frames[:, 0]))
    file.seek(int(frame_starts[-1]) + 8)
    doc_ids, sizes = np.frombuffer(file.read(at - 16 - int(frame_starts[-1])), "<i8").reshape(2, -1)
    return Contents(doc_ids, np.cumsum(np.append(0, sizes)), frame_starts, frames)


def read_documents(file, contents: Contents, rows: Iterable[int]) -> Iterator[np.ndarray]:
    """The token ids of the documents at ``rows``; only frames that hold some of them are unpacked."""
    import xxhash
    import zstandard

    unpacker, unpacked = zstandard.ZstdDecompressor(), (-1, b"")
    for row in rows:
        begin, end, parts = 4 * int(contents.starts[row]), 4 * int(contents.starts[row + 1]), []
        for k in range(begin // (4 * FRAME_IDS), -(-end // (4 * FRAME_IDS))):
            if unpacked[0] != k:
                file.seek(int(contents.frame_starts[k]))
                content = unpacker.decompress(file.read(int(contents.frames[k, 0])), max_output_size=int(contents.frames[k, 1]))
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != contents.frames[k, 2]:
                    raise ValueError(f"frame {k} is damaged")
                unpacked = k, content
            offset = k * 4 * FRAME_IDS
            parts.append(unpacked[1][max(0, begin - offset):end - offset])
        yield np.frombuffer(b"".join(parts), "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to files in ``folder``, in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a file of the tokenizers library, of the kind that :class:`WordEncoder` fits.

    ``folder`` is new and can be reached from every executor. Returns a row per file, in order:
    ``file, n_docs, n_ids, ids_before``. Null and empty texts have the end mark alone. Repeated
    rows are written as often as they occur; documents without an id come first; an empty table
    gives no files; other columns are ignored. Each task writes under a name of its own and
    renames its file when it is whole, so a task that runs again leaves the same files.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(tokenizer)
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = encoded(batches, shipped.value, end)
        first = next(rows, None)
        if first is None:
            return
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"tokens-{TaskContext.get().partitionId():06d}.zst"
        draft = f"{path}/_{name}-{uuid.uuid4().hex}"
        try:
            with store.open_output_stream(draft, compression=None) as out:
                n_docs, n_ids = write_file(out, chain([first], rows))
            store.move(draft, f"{path}/{name}")
        except BaseException:
            with contextlib.suppress(OSError):
                store.delete_file(draft)
            raise
        yield pa.RecordBatch.from_pydict({"file": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    files = written(ordered.mapInArrow(each, "file string, n_docs long, n_ids long"), "token-files").toPandas().sort_values("file")
    files["ids_before"] = files["n_ids"].cumsum() - files["n_ids"]  # a row per file
    return spark.createDataFrame(files, "file string, n_docs long, n_ids long, ids_before long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in ``files`` as :func:`write_token_files` returned them: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, before in zip(frame["file"], frame["ids_before"], strict=True):
                with store.open_input_file(f"{path}/{name}") as file:
                    contents, n = read_contents(file), 0
                    rows: list[tuple] = []
                    for row, ids in enumerate(read_documents(file, contents, range(len(contents.doc_ids)))):
                        doc = int(contents.doc_ids[row])
                        rows.append((None if doc == NO_ID else doc, before + int(contents.starts[row]), ids.tobytes()))
                        n += len(ids)
                        if n > FRAME_IDS:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                            rows, n = [], 0
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    spread = files.select("file", "ids_before").repartition(max(1, files.count()), "file")
    return spread.mapInPandas(each, "doc_id long, start long, ids binary")


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the token ids of every document to binary files and return what a reader finds in them.

    ``tokenizer`` is the path of a file of the tokenizers library, by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names; ``folder`` is by default a new one in shared storage.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    target = folder or workspace.run_dir(spark, "token-files")
    files = write_token_files(table(spark, tables_dir, "documents"), content, target)
    return read_token_files(files, target).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
