"""Document operators against brute-force versions, on small made-up texts with odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from feedlake.llm import contamination, licenses, packing, passages
from feedlake.llm.store import joined_documents, shared

SCHEMA = "doc_id long, text string, spans string, n int"  # the last two clash with names that operators use inside


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, edited copies, shared passages, repeated lines and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["an", "to", "ri", "Sé", "mo"]) for _ in range(rng.randint(1, 4)))
    bases = [[word() for _ in range(rng.randint(60, 160))] for _ in range(12)]
    shared = [word() for _ in range(70)]
    out = [None, "", "  \n\t ", "one", "three word text", "x " * 30_000]
    for base in bases:
        out += [" ".join(base), " ".join(base)]
        for edits in (1, 2, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
        out.append(" ".join(base[:20] + shared + base[20:]))
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in texts.items()], SCHEMA).repartition(3).cache()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, texts):
    seen, want = {}, {}
    for i, text in texts.items():
        w = words(text)
        hit = {j for k in range(len(w) - 49) if seen.get(tuple(w[k:k + 50]), i) < i for j in range(k, k + 50)}
        for k in range(len(w) - 49):
            seen.setdefault(tuple(w[k:k + 50]), i)
        want[i] = (len(w), len(hit), " ".join(x for j, x in enumerate(w) if j not in hit))
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeated_passages(docs).collect()} == want


def test_repeated_passages_of_neighbouring_rows(spark):
    """Copies of exactly one window, side by side in one partition."""
    passage = " ".join(f"w{i}" for i in range(50))
    got = passages.without_repeated_passages(spark.createDataFrame([(i, passage) for i in range(4)], "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {0: 0, 1: 50, 2: 50, 3: 50}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joined_documents(spark, how):
    """Only documents that have a match are shuffled, and the rows are those of a plain join."""
    docs = spark.createDataFrame([(i % 900 - 50, f"text {i}", i) for i in range(1000)] + [(None, "no id", 0)], "doc_id long, text string, bits int")
    rows = spark.createDataFrame([(i * 30, i) for i in range(-3, 40)] + [(60, 7), (None, 1)], "doc_id int, n int")
    got = joined_documents(docs, rows, how)
    want = docs.join(rows, "doc_id", how)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    shuffled = joined_documents(docs, rows.hint("merge"), how)._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(doc_id#")
    assert len(shuffled) == 2 and "getbit" in shuffled[1]


def test_benchmark_matches(spark, docs, texts):
    items = {"a": " ".join(words(texts[6])[5:40]), "b": texts[8], "short": "Three word, TEXT", "none": None, "empty": "..."}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda t: contamination.find_words((t or "").translate(contamination.LETTERS))
    want = {}
    for i, text in texts.items():
        w, hit = split(text), set()
        for name, item in items.items():
            x = split(item)
            size = min(10, len(x))
            grams = {tuple(x[k:k + size]) for k in range(len(x) - size + 1)} if x else set()
            hit |= {(name, j) for k in range(len(w) - size + 1) if tuple(w[k:k + size]) in grams for j in range(k, k + size)}
        want[i] = (len(w), hit)
    for block in (20_000_000, 1):  # all items in one pass, and each in its own
        got = contamination.benchmark_matches(docs, bench, block_chars=block).collect()
        assert {r.doc_id: (r.n_words, {(m.item_id, j) for m in r.matches for j in range(m.doc_start, m.doc_start + m.length)}) for r in got} == want
    kept = contamination.without_benchmark(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit) in want.items() if not hit}


def test_clean_documents_are_not_shuffled(spark, docs, texts):
    """Only documents that may hold a benchmark passage take part in the join that removes them."""
    bench = spark.createDataFrame([("a", texts[6])], "item_id string, text string")
    plan = contamination.without_benchmark(docs, bench)._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "getbit" in plan


def test_packing_is_a_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer

    # Made-up texts that hold the vocabulary's added token.
    marked = {1000: "One  <|endoftext|> two!<|endoftext|><|endoftext|>\n", 1001: "<|endoftext|>", 1002: "<|endoftext"}
    texts = texts | marked
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(marked.items()), "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces = packing.pack(docs, packing.read_vocabulary(), length=64).collect()
    filled, covered = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == covered.get(p.doc_id, 0)
        covered[p.doc_id] = p.start + p.length
    assert covered == {i: len(x) for i, x in ids.items()}
    assert sorted(filled.values())[1:] == [64] * (len(filled) - 1)


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_key(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_licenses(spark):
    rows = {1: "Released under the Apache License, Version 2.0.", 2: "cc by, then CC-BY-SA 4.0", 3: "das ist mit Lizenz", 4: None, 5: "MIT\nLicense mit license"}
    found = {r.doc_id: r for r in licenses.detect(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert [d.label for d in found[1].detections] == ["apache-2.0"] and [b.a for b in found[1].base] == [3]
    assert [d.label for d in found[2].detections] == ["cc-by", "cc-by-sa-4.0"] and [b.a for b in found[2].base] == [0, 3]
    assert not found[3].detections and not found[4].detections and found[4].n_words == 0
    assert [(b.a, b.b) for b in found[5].base] == [(0, 1), (2, 3)]


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("operator", [passages.without_repeated_passages, licenses.detect,
                                      lambda d: packing.pack(d, packing.read_vocabulary())])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
