"""SimHash, benchmark search and repeated runs against brute-force versions on small texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, repeated_lines, simhash
from reelhouse.llm.simhash import close_pairs

SCHEMA = "doc_id long, text string, key string, _rows int, size string"


def texts(n: int = 60, seed: int = 3) -> list[str | None]:
    """Invented texts with copies, near copies, a null, empty texts and one long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "x-y", "Z,"]
    made: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    made += [made[0], made[1] + " more", made[1].upper(), None, "", " \t\n", "one", "\n".join(made[2:8]), " ".join(rng.choices(words, k=3000))]
    return made


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "k", 1, "s") for i, t in enumerate(texts())], SCHEMA).repartition(3)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_simhash_matches_its_definition_and_all_pairs(spark, documents):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents).collect()}
    prints = {}
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[i].fp % 2**64 == prints[i]
    component = dict.fromkeys(prints)
    for i in prints:
        if component[i] is None:
            reached = [i]
            for a in reached:
                component[a] = i
                reached += [b for b in prints if component[b] is None and b not in reached and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == component


@pytest.mark.parametrize("meeting_size", [4, 4096])
def test_dense_fingerprints_stay_connected_in_tiles(spark, meeting_size):
    rng = np.random.default_rng(5)
    prints = {int(v) for v in [12345 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (40, 2))]}
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.linked_fingerprints(frame, 3, meeting_size).collect()
    values = np.array(sorted(prints), np.uint64)
    every = close_pairs(values, np.zeros(len(values), int), 3)

    def parts(pairs):
        groups = [{p} for p in prints]
        for a, b in pairs:
            one, two = (next(g for g in groups if int(x) in g) for x in (a, b))
            if one is not two:
                one |= two
                groups.remove(two)
        return sorted(map(sorted, groups))

    assert parts(links) == parts(zip(*every))


def test_benchmark_windows_match_brute_force(spark, documents):
    source = texts()
    long = source[-1].split()
    items = [("b", " ".join(long[100:140])), ("a", "one"), ("c", None), ("d", "..."), ("e", source[5]), ("f", " ".join(long[110:125]).upper())]
    found = {r.key: r for r in decontaminate.contamination(documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    keys = {r.doc_id: r.k for r in documents.select("doc_id", decontaminate.row_key().alias("k")).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(source):
        words, hit, names = word.findall(lower(text)), set(), set()
        for name, item in items:
            own = word.findall(lower(item))
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(name)
        row = found[keys[i]]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(names))


def test_proximity_allows_small_shifts(spark):
    docs = spark.createDataFrame([(1, "a b c x d e f"), (2, "a b c d e f"), (3, "f e d c b a")], "k long, text string")
    items = spark.createDataFrame([("i", "a b c d e f")], "item_id string, text string")
    index = decontaminate.build_index(docs, "k")
    exact = decontaminate.find_passages(index, items, window_words=6)
    near = decontaminate.find_passages(index, items, window_words=6, slack=1)
    assert {r.key for r in exact.collect()} == {2}
    assert {r.key for r in near.collect()} == {1, 2}


def test_later_repeated_runs_go_and_first_copies_stay(spark):
    passage = "\n".join(f"line {i} has five words" for i in range(8))
    rows = [(1, f"start\n{passage}\nend", 0), (2, f"other\n{passage}\nlast", 0), (3, "short line", 0), (4, "short line", 0),
            (5, None, 0), (6, "", 0), (7, passage + "\nbetween\n" + passage.replace("five", "5") + "\n" + passage.replace("five", "5"), 0)]
    cleaned = repeated_lines.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, removed_lines int"))
    found = {r.doc_id: (r.text, r.removed_lines) for r in cleaned.collect()}
    assert found == {1: (rows[0][1], 0), 2: ("other\nlast", 8), 3: ("short line", 0), 4: ("short line", 0), 5: (None, 0), 6: ("", 0),
                     7: ("between\n" + passage.replace("five", "5"), 16)}


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where(F.lit(False))
    items = spark.createDataFrame([], "item_id string, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(documents.limit(3), items).where("n_hit > 0").count() == 0
    assert repeated_lines.remove_repeated_runs(none).count() == 0
