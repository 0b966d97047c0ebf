"""Byte-pair encoding in parts, and alignment of two tokenizers, against the libraries on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import alignment, byte_pairs

# Made-up pieces that meet badly when a text is cut between them.
PIECES = ["a", "aaaa", "'", "s", "re", "'ll", " ", "  ", "\n", "17", "é", "😀", "<|endoftext|>", "the", " and", "-=", "　", "中文", "\t", "ing", "\x00"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def texts(n: int, most: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(rng.sample(PIECES, rng.choice([1, 2, 4, 20])), k=rng.randrange(most))) for _ in range(n)]


def test_parts_join_to_the_tokens_of_the_whole(files):
    library, words = Tokenizer.from_file(files[0]), byte_pairs.Vocabulary(open(files[0]).read())
    for text in texts(500, 400):
        data = text.encode()
        cuts = byte_pairs.halves(data, 50)
        parts = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)])]
        ids = byte_pairs.join_parts(parts, [words.encode(p.decode()) for p in parts], words.encode, words.lengths)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert words.decode(ids) == data


def test_encode_keeps_all_rows_and_columns(spark, files):
    library = Tokenizer.from_file(files[0])
    rows = [(i % 7, t, "mine", i) for i, t in enumerate([None, "", "same", "same", *texts(40, 300)])]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string, `a.b` long")
    found = byte_pairs.encode(table, files[0], leaf_bytes=100)
    assert found.columns == ["doc_id", "text", "a.b", "ids"]
    got = found.withColumn("back", byte_pairs.decode("ids", spark, files[0])).collect()
    assert sorted(r["a.b"] for r in got) == list(range(len(rows)))
    for row in got:
        assert row["text"] == rows[row["a.b"]][1]
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")
    assert byte_pairs.encode(table.where("false"), files[0]).count() == 0


def test_decode_of_half_a_character(spark, files):
    half = spark.createDataFrame([([30325],), (None,)], "ids array<int>")
    assert [r.t for r in half.select(byte_pairs.decode("ids", spark, files[0]).alias("t")).collect()] == [" �", ""]


def test_alignment_equals_a_direct_calculation(spark, files):
    pair = alignment.Pair(*(open(f, "rb").read() for f in files))
    rows = [(i, t) for i, t in enumerate([None, "", "a▁b", " x ", "٠ one", *texts(300, 60)])]
    table = spark.createDataFrame(rows, "n long, text string").withColumn("aligned", F.lit("replaced"))
    found = alignment.align(table, *files)
    got = {r.n: r.aligned for r in found.collect()}
    linked: dict[tuple[int, int], int] = {}
    for n, text in rows:
        whole = f" {text}".encode() if text else b""
        a = pair._a.encode(whole.decode(), add_special_tokens=False).ids
        b = pair._b.encode(text) if text else []
        sizes = [[len(t.decode(np.array([i]))) for i in ids] for t, ids in ((pair._a_bytes, a), (pair._b_bytes, b))]
        if pair._b_bytes.decode(np.array(b, int)) != whole:
            a, b, sizes = [], [], [[], []]
        ends = [np.cumsum(s).astype(int).tolist() for s in sizes]
        met = sorted(set(ends[0]) & set(ends[1]))
        until = [[0, *(e.index(m) + 1 for m in met)] for e in ends]
        assert tuple(got[n]) == (a, b, np.diff(until[0]).tolist(), np.diff(until[1]).tolist()), text
        for i, j in zip(until[0][1:], until[1][1:]):
            linked[a[i - 1], b[j - 1]] = linked.get((a[i - 1], b[j - 1]), 0) + 1
    links = found.select("n", alignment.links("aligned").alias("links"))
    counts = alignment.link_counts(links)
    assert {(r.a, r.b): r.n for r in counts.collect()} == linked
    best = {b: max(n for (_, other), n in linked.items() if other == b) for _, b in linked}
    for row in links.withColumn("s", alignment.link_strength("links", counts)).collect():
        numbers = [(linked[a, b], best[b]) for a, b, n in zip(row.links.a, row.links.b, row.links.n) for _ in range(n)]
        assert len(numbers) == len(got[row.n].a_sizes)
        assert tuple(row.s) == (sum(n == most for n, most in numbers), sum(n for n, _ in numbers))


def test_alignment_of_no_texts(spark, files):
    none = alignment.align(spark.createDataFrame([], "text string"), *files).select(alignment.links("aligned").alias("links"))
    assert none.withColumn("s", alignment.link_strength("links", alignment.link_counts(none))).count() == 0
