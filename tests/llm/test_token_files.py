"""Token files: a round trip against the tokenizers library on whole texts, and reading single documents."""

import os
import random
import zlib

import numpy as np
import pytest
from pyarrow import fs

from feedlake.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, start int"  # the last two clash with names that the operator uses


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with marks of the vocabulary, accents that combine over word borders, and signs of many scripts."""
    rng = random.Random(3)
    signs = ["a", "Ä", "é", " ́", "ΣΑΣ ", "İ", "'s", "'RE ", "12", " ", " ", "\x1c", "\x85", "\n\t", " ", " ", "<|endoftext|>", "<|STARTOFTEXT|>", "漢字", "😀", "--", "the ", "ﬁ", "\x00"]
    odd = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return dict(enumerate([None, "", "  \n", "word " * 40_000, "x" * 20_000, *odd]))


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def tokenizer():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


def test_query_is_a_round_trip(spark, docs, ids, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = token_files.token_files(spark, str(tmp_path))
    assert got.dtypes == [("doc_id", "bigint"), ("start", "bigint"), ("n_tokens", "bigint"), ("ids_crc32", "bigint")]
    want, start = {}, 0
    for i in sorted(ids):
        want[i] = (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_single_documents_and_plain_tools(docs, ids, tokenizer, tmp_path):
    import zstandard

    files = token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}/out").collect()
    assert sorted(os.listdir(tmp_path / "out")) == [f.file for f in files] and sum(f.n_docs for f in files) == len(ids)
    unpacked = b""
    for f in files:
        with open(tmp_path / "out" / f.file, "rb") as file:
            unpacked += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        with fs.LocalFileSystem().open_input_file(str(tmp_path / "out" / f.file)) as file:
            contents = token_files.read_contents(file)
            rows = list(range(len(contents.doc_ids)))[::7]
            for row, found in zip(rows, token_files.read_documents(file, contents, rows), strict=True):
                assert found.tolist() == ids[int(contents.doc_ids[row])].tolist()
    assert unpacked == b"".join(ids[i].tobytes() for i in sorted(ids))


def test_only_the_frames_of_a_document_are_read(monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "FRAME_IDS", 10)
    made = [(i, np.arange(i, dtype="<u4").tobytes()) for i in range(40)]
    with fs.LocalFileSystem().open_output_stream(f"{tmp_path}/f") as out:
        assert token_files.write_file(out, made) == (40, 780)
    data = bytearray((tmp_path / "f").read_bytes())
    with fs.LocalFileSystem().open_input_file(f"{tmp_path}/f") as file:
        contents = token_files.read_contents(file)
    data[int(contents.frame_starts[0]):int(contents.frame_starts[1])] = bytes(int(contents.frame_starts[1]))  # damages the first frame
    (tmp_path / "f").write_bytes(data)
    with fs.LocalFileSystem().open_input_file(f"{tmp_path}/f") as file:
        assert [x.tolist() for x in token_files.read_documents(file, contents, [39, 20, 0])] == [list(range(39)), list(range(20)), []]
        with pytest.raises(Exception):
            list(token_files.read_documents(file, contents, [2]))


def test_repeated_rows_and_rows_without_id(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(5, "b"), (None, "a"), (5, "b"), (-1, None)], "doc_id long, text string")
    files = token_files.write_token_files(docs, tokenizer, f"file://{tmp_path}/out")
    rows = token_files.read_token_files(files, f"file://{tmp_path}/out").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, -1, 5, 5] and [len(r.ids) for r in rows] == [8, 4, 8, 8]


def test_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files.token_files(spark, str(tmp_path)).count() == 0
