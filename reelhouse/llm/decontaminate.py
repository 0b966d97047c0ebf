"""Finding benchmark passages in training documents with a positional inverted index.

The index is stored in segments.  A segment holds some whole documents and,
for each of their words, the sorted list of positions where it occurs.  A
search takes windows of benchmark words: for each one it reads the position
list of the rarest word, shifts it to the window's start, and keeps the starts
that the other words' shifted lists hold too, rarest first.  Segments are
searched independently, so neither step shuffles postings.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tokens import ALNUM, text_groups, words
from reelhouse.session import scratch_path

WINDOW_WORDS = 10
# Benchmark text that one search reads into memory; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32_000_000
# Positions between two documents, more than any slack, so that no match spans them.
_GAP = 1024
_CANDIDATES_AT_ONCE = 500_000
# Text that one segment indexes, unless a document is longer.
SEGMENT_BYTES = 1_000_000
INDEX_SCHEMA = ("segment string, doc_ids binary, doc_starts binary, doc_words binary, "
                "terms binary, term_ends binary, positions binary")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the documents of each text group; column 0 holds row keys, column 1 texts."""
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for first, end, data, ends in text_groups(batch.column(1), SEGMENT_BYTES):
            w = words(data, ends, ALNUM)
            bounds = w.first_words()
            counts = np.diff(bounds)
            starts = bounds[:-1] + _GAP * np.arange(1, len(counts) + 1)
            position = np.arange(len(w.hash)) + _GAP * (w.text + 1)
            order = np.argsort(w.hash, kind="stable")
            by_term = w.hash[order]
            new = np.flatnonzero(np.append(True, by_term[1:] != by_term[:-1])) if len(by_term) else np.zeros(0, int)
            values = [keys[first:end].astype(np.int64), starts.astype(np.int64), counts.astype(np.int32), by_term[new],
                      np.append(new[1:], len(by_term)).astype(np.int32) if len(new) else new.astype(np.int32),
                      position[order].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([str(keys[first])])] + [pa.array([v.tobytes()], pa.binary()) for v in values],
                ["segment", "doc_ids", "doc_starts", "doc_words", "terms", "term_ends", "positions"])


def build_index(documents: DataFrame, key_col: str, text_col: str = "text", path: str | None = None) -> DataFrame:
    """Store the positional index of all words of all documents, and read it back.

    ``key_col`` is a BIGINT that tells rows apart.  Words are runs of ASCII
    letters, digits and any character outside ASCII, lower-cased in A-Z.
    """
    path = path or scratch_path(documents.sparkSession, "word-index")
    documents.select(key_col, text_col).mapInArrow(_segments, INDEX_SCHEMA).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _windows(items: list[tuple[str, str]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, length and item number of every window; short windows are padded with 0."""
    rows, lengths, owner = [], [], []
    for first, _, data, ends in text_groups(pa.array([text for _, text in items], pa.string())):
        w = words(data, ends, ALNUM)
        bounds = w.first_words()
        for i in range(w.n_texts):
            own = w.hash[bounds[i]:bounds[i + 1]]
            if not len(own):
                continue
            length = min(size, len(own))
            view = np.lib.stride_tricks.sliding_window_view(own, length)
            rows.append(np.pad(view, ((0, 0), (0, size - length))))
            lengths += [length] * len(view)
            owner += [first + i] * len(view)
    return (np.concatenate(rows) if rows else np.zeros((0, size), np.uint64),
            np.array(lengths, np.int64), np.array(owner, np.int64))


def search_segment(segment: dict, windows: np.ndarray, lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(window number, start position) of every window whose words all stand in place, give or take ``slack``."""
    terms = np.frombuffer(segment["terms"], np.uint64)
    if not len(terms) or not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.frombuffer(segment["term_ends"], np.int32).astype(np.int64)
    firsts = np.append(0, ends[:-1])
    positions = np.frombuffer(segment["positions"], np.int32).astype(np.int64)
    # Position lists one after the other, as one sorted array of (term, position).
    postings = (np.repeat(np.arange(len(terms)), ends - firsts) << 32) | positions

    distinct, place = np.unique(windows, return_inverse=True)
    rank = np.minimum(np.searchsorted(terms, distinct), len(terms) - 1)
    found = terms[rank] == distinct
    place = place.reshape(windows.shape)
    rank, found = rank[place], found[place]
    unused = np.arange(windows.shape[1]) >= lengths[:, None]
    chosen = np.flatnonzero((found | unused).all(axis=1))
    rank, unused = rank[chosen], unused[chosen]
    frequency = np.where(unused, np.iinfo(np.int64).max, (ends - firsts)[rank])
    rarest_first = np.argsort(frequency, axis=1, kind="stable")
    results: list[tuple[np.ndarray, np.ndarray]] = []
    counts = np.take_along_axis(frequency, rarest_first[:, :1], 1)[:, 0]
    groups = np.cumsum(counts) // _CANDIDATES_AT_ONCE if len(counts) else counts
    for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(groups)) + 1):
        if not len(part):
            continue
        offset = rarest_first[part, 0]
        term = rank[part, offset]
        n = counts[part]
        window = np.repeat(part, n)
        at = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(firsts[term], n)
        start = positions[at] - np.repeat(offset, n)
        for k in range(1, windows.shape[1]):
            offset = rarest_first[window, k]
            wanted = (rank[window, offset] << 32) + start + offset
            near = postings[np.minimum(np.searchsorted(postings, wanted - slack), len(postings) - 1)]
            stays = unused[window, offset] | ((near >= wanted - slack) & (near <= wanted + slack))
            window, start = window[stays], start[stays]
        results.append((chosen[window], start))
    if not results:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*results))


def _search(item_ids: list[str], windows: np.ndarray, lengths: np.ndarray, owner: np.ndarray, slack: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                # One segment at a time is copied out of the batch.
                segment = batch.slice(row, 1).to_pylist()[0]
                window, start = search_segment(segment, windows, lengths, slack)
                doc_starts = np.frombuffer(segment["doc_starts"], np.int64)
                doc_words = np.frombuffer(segment["doc_words"], np.int32)
                doc = np.maximum(np.searchsorted(doc_starts, start, "right") - 1, 0)
                first = np.maximum(start - doc_starts[doc], 0)
                last = np.minimum(start - doc_starts[doc] + lengths[window], doc_words[doc]) - 1
                item = owner[window]
                order = np.lexsort((first, item, doc))
                doc, item, first, last = doc[order], item[order], first[order], last[order]
                # Overlapping windows of one item become one span; windows of an item have one length.
                new = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1] + 1))
                begins = np.flatnonzero(new[:len(doc)])
                ends = np.append(begins[1:], len(doc))[:len(begins)] - 1
                keys = np.frombuffer(segment["doc_ids"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[doc[begins]]), pa.array([item_ids[i] for i in item[begins]], pa.string()),
                     pa.array(first[begins].astype(np.int32)), pa.array(last[ends].astype(np.int32))],
                    ["key", "item_id", "first_word", "last_word"])

    return search


def find_passages(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  window_words: int = WINDOW_WORDS, slack: int = 0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Spans of indexed documents that match ``window_words`` consecutive words of an item.

    Returns (key, item_id, first_word, last_word), words counted from 0; a
    shorter item matches as a whole.  With ``slack`` each word may stand up to
    that many places off (proximity); 0 asks for exact phrases.  Items without
    words match nothing.  Items are searched in blocks of bounded size.
    """
    if not 0 <= slack < _GAP // 4:
        raise ValueError(f"slack must be from 0 to {_GAP // 4 - 1}")
    items = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / block_bytes))
    found = None
    for block in range(blocks):
        own = [(r.id, r.text) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
               .orderBy("id", "text").toLocalIterator()]
        windows, lengths, owner = _windows(own, window_words)
        spans = index.mapInArrow(_search([i for i, _ in own], windows, lengths, owner, slack),
                                 "key bigint, item_id string, first_word int, last_word int")
        found = spans if found is None else found.unionByName(spans)
    return found


def word_counts(index: DataFrame) -> DataFrame:
    """(key, n_words) of every indexed document."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(keys, np.int64)), pa.array(np.frombuffer(n, np.int32).astype(np.int64))],
                    ["key", "n_words"])

    return index.select("doc_ids", "doc_words").mapInArrow(counts, "key bigint, n_words bigint")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells documents apart even where ids are null or repeated; equal rows share a key."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def contamination(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per ``row_key``: the document's words, how many stand inside a benchmark window, and the items found.

    Returns (key, n_words, n_hit, item_ids), items as sorted distinct strings.
    A null or empty text has no words and no hits.
    """
    keyed = documents.select(row_key(id_col, text_col).alias("_key"), F.col(text_col).alias("_text"))
    index = build_index(keyed, "_key", "_text")
    spans = find_passages(index, items, window_words=window_words).distinct()
    # Words covered by the union of the spans, counted along their sorted starts.
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("first_word", "last_word"))),
        F.struct(F.lit(-1).alias("upto"), F.lit(0).cast("bigint").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a.upto, s.last_word).alias("upto"),
            (a.n + F.greatest(F.lit(0), s.last_word - F.greatest(a.upto, s.first_word - 1))).alias("n")),
        lambda a: a.n)
    hits = spans.groupBy("key").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return word_counts(index).distinct().join(hits, "key", "left").select(
        "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
