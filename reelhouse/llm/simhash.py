"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Fingerprints within ``max_bits`` bits agree in some pair of five bit blocks
when up to three bits differ, so only fingerprints that share such a pair meet.  Where
they meet, each one's distances to many reference fingerprints (pivots) are
tabulated.  By the triangle inequality, two fingerprints cannot be closer than
the largest difference between their table rows, which discards most pairs;
the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.graph import connected_components
from reelhouse.llm.tokens import LOWER
from reelhouse.session import shared_dir

PIVOTS = np.random.default_rng(64).integers(0, 2**63, 16).astype(np.uint64) * np.uint64(2) + np.uint64(1)
# Distinct fingerprints that meet in one list; larger meetings are dealt out in tiles.
MEETING_SIZE = 4096
_LOWER = LOWER.tobytes()
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the lower-cased word shingles; no words give zero."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
        n = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for first in range(0, n, _SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(_SHINGLES_AT_ONCE, n - first))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.uint64)[0])


def fingerprint_column(text: str | Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each whole text as a BIGINT holding its 64 bits."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _block_masks(blocks: int = 5, equal: int = 2) -> list[int]:
    """Masks of the bit-block pairs, as signed 64-bit values."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(block, equal)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: np.ndarray, meeting: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` bits in the same meeting.

    Pairs that earlier links already connect are left out, so a dense group
    gives about as many links as it has members.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], meeting))
    prints, meeting, table = prints[order], meeting[order], table[order]
    root = np.arange(len(prints))
    links: list[tuple[np.ndarray, np.ndarray]] = []
    left, ahead = np.arange(len(prints) - 1), 1
    while len(left):
        right = left + ahead
        near = (meeting[left] == meeting[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        fits = (np.abs(table[left] - table[right]).max(axis=1, initial=0) <= max_bits) & (root[left] != root[right])
        a, b = left[fits], right[fits]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = a[linked], b[linked]
        if len(a):
            links.append((a, b))
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            root[high] = low
            while (root[root] != root).any():
                root = root[root]
        ahead += 1
        left = left[left + ahead < len(prints)]
    if not links:
        return prints[:0], prints[:0]
    a, b = (np.concatenate(side) for side in zip(*links))
    return prints[a], prints[b]


def _link_meetings(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            a, b = close_pairs(prints, np.repeat(np.arange(len(sizes)), sizes), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return link


def linked_fingerprints(prints: DataFrame, max_bits: int = 3, meeting_size: int = MEETING_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` (at most 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3: five blocks guarantee a shared pair only up to 3 bits")
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(_block_masks())])
    met = prints.select("fp", F.explode(keys).alias("meeting"))
    large = met.groupBy("meeting").agg(F.count("*").alias("n")).where(F.col("n") > meeting_size).checkpoint()
    if not large.isEmpty():
        # Every tile holds two parts of a large meeting, so each pair still meets in one tile.
        parts = F.ceil(F.col("n") / meeting_size)
        tiled = met.join(large, "meeting", "left").withColumns({
            "own": F.when(F.col("n").isNull(), 0).otherwise(F.pmod(F.xxhash64("fp"), parts)),
            "other": F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)).cast("int") - 1)),
        })
        met = tiled.select("fp", F.xxhash64("meeting", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    lists = met.groupBy("meeting").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return lists.select("fps").mapInArrow(_link_meetings(max_bits), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, fp, component_id) per document; close fingerprints share a component.

    The component is named by its smallest document id.  Copies share one
    fingerprint and are compared once.  Null and empty texts have fingerprint
    zero; rows without an id take part but never name a component.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    printed = documents.select(F.col(id_col), fingerprint_column(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    prints = printed.groupBy("fp").agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = connected_components(linked_fingerprints(prints, max_bits)).withColumnRenamed("node", "fp")
    linked = prints.join(roots, "fp")
    named = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("_smallest")), "root").select("fp", "_smallest")
    components = prints.join(named, "fp", "left").select(
        "fp", F.coalesce("_smallest", "first_id").alias("component_id"))
    return printed.join(components, "fp").select(id_col, "fp", "component_id")
