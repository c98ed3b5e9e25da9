"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places drawn from its id, and its parts are put in another order with
marks before them: prefix, suffix, middle or suffix, prefix, middle. The cuts and the order
depend on the id and the seed alone, so a repeated run gives the same texts.

Texts pass through Arrow in blocks of bounded size: they are split into lists of characters,
which are flattened with the row each belongs to, numbered within their row, filtered by the
part they fall in, and joined again. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.store import table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
BLOCK_BYTES = 4_000_000


def characters(texts: pa.StringArray) -> pa.ListArray:
    """The characters (code points) of each text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = int(bounds[0])
    data = texts.buffers()[2].slice(first, int(bounds[-1]) - first) if bounds[-1] > first else pa.py_buffer(b"")
    begins = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80).astype(np.int32)  # other bytes go on with a character
    units = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, np.int32(len(data)))), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, bounds - first).astype(np.int32)), units)


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def rearranged(batch: pa.RecordBatch, plain_share: int, suffix_first_share: int) -> pa.RecordBatch:
    """The texts of ``batch``, cut and put in order by the numbers in ``draws``."""
    texts = batch["text"]
    units = characters(texts)
    n = pc.cast(pc.list_value_length(units), pa.int64())
    one, two, order, first = (pc.list_element(batch["draws"], i) for i in range(4))
    cuts = [_remainder(draw, pc.add(n, 1)) for draw in (one, two)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    values, row = pc.list_flatten(units), pc.list_parent_indices(units)
    place = pc.subtract(pa.array(np.arange(len(values), dtype=np.int32)), pc.take(units.offsets, row))
    after_low, after_high = (pc.greater_equal(place, pc.take(pc.cast(cut, pa.int32()), row)) for cut in (low, high))

    def part(chosen: pa.Array, lengths: pa.Array) -> pa.Array:
        ends = np.cumsum(np.append(0, lengths), dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pc.filter(values, chosen)), "")

    prefix = part(pc.invert(after_low), low)
    middle = part(pc.and_not(after_low, after_high), pc.subtract(high, low))
    suffix = part(after_high, pc.subtract(n, high))

    plain = pc.or_(pc.or_(pc.equal(n, 0), pc.match_substring_regex(texts, MARKS)),
                   pc.greater_equal(_remainder(order, pa.scalar(100)), 100 - plain_share))
    form = pc.if_else(plain, "plain", pc.if_else(pc.less(_remainder(first, pa.scalar(100)), suffix_first_share), "spm", "psm"))
    output = pc.choose(pc.index_in(form, pa.array(["plain", "psm", "spm"])), texts,
                       pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
                       pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""))
    gone = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], n, form, pc.if_else(plain, gone, low), pc.if_else(plain, gone, pc.subtract(high, low)), output],
        ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts have ``BLOCK_BYTES`` together, or one text that is longer."""
    ends, at = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)), 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def with_movable_middle(docs: DataFrame, seed: int = 1, plain_share: int = 10, suffix_first_share: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) rearranged: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's characters. ``form`` is ``psm`` or, for ``suffix_first_share`` percent,
    ``spm`` after the order of the parts in ``output``; ``plain`` texts stay as they are: these are
    ``plain_share`` percent, empty and null texts (output empty), and texts that hold a mark
    themselves. Repeated rows give equal rows; documents without an id are cut alike; an empty
    table gives no rows; other columns are ignored. A task needs memory for ``BLOCK_BYTES`` of
    text or for its longest text, about 50 times that size.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                yield rearranged(block, plain_share, suffix_first_share)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), draws.alias("draws")).mapInArrow(
        each, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, MARKS, -1)  # the first one is the empty text before the first mark
    first, second, middle = (F.element_at(parts, i) for i in (2, 3, 4))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for infilling, as digests of the new text and of the text restored from it."""
    made = with_movable_middle(table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
