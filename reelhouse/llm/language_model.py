"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word follows a context: the word before it, or the start of the text.  In the
model each context is a restaurant where words are dishes and their occurrences are
customers at tables; the tables are in turn customers of one parent restaurant
that all contexts share, and the parent draws its dishes evenly from the vocabulary.
Gibbs sampling seats the customers; probabilities are averaged over samples.

Texts are kept as segments of word numbers.  Each segment deals its distinct pairs of
context and word to cells by hash, so a cell holds an even share of all pairs however
frequent a word is.  A pair seen once always takes one table; only pairs seen more often
are seated anew in each sweep, given the totals per context and word of the sweep before.
Between sweeps only these totals are exchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokens import NOT_SPACE, distinct, mix, text_groups, words
from reelhouse.session import scratch_path, shared_dir

STRENGTH = 1.0
# Sweeps before the first sample, and samples.
SWEEPS, SAMPLES = 5, 4
# Words in one segment, unless a text is longer.
SEGMENT_WORDS = 5_000_000
# Words for each cell of pairs.
CELL_WORDS = 4_000_000
END = np.uint64(0xE0D)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data.as_py()), kind)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, token hashes (an end after each text) and each text's end, for groups of texts."""
    first, hashes, lengths, size = 0, [], [], 0
    for a, b, data, ends in text_groups(texts, 2_000_000):
        w = words(data, ends, NOT_SPACE)
        if size and size + len(w.hash) > SEGMENT_WORDS:
            yield first, a, np.concatenate(hashes), np.cumsum(np.concatenate(lengths))
            first, hashes, lengths, size = a, [], [], 0
        tokens = np.full(len(w.hash) + w.n_texts, END)
        tokens[np.arange(len(w.hash)) + w.text] = w.hash
        hashes.append(tokens)
        lengths.append(np.diff(w.first_words()) + 1)
        size += len(tokens)
    if hashes:
        yield first, len(texts), np.concatenate(hashes), np.cumsum(np.concatenate(lengths))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns id, text and learn become one row per segment."""
    for batch in batches:
        learn = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for first, end, tokens, ends in _tokens(batch.column(1)):
            known, places = np.unique(tokens.view(np.int64), return_inverse=True)
            learned = np.repeat(learn[first:end], np.diff(np.append(0, ends)))
            counts = np.bincount(places[learned], minlength=len(known))
            yield pa.RecordBatch.from_pydict({
                "segment": [uuid.uuid4().int >> 66], "ids": pa.array([batch.column(0).slice(first, end - first).to_pylist()], pa.list_(pa.int64())),
                "ends": [ends.tobytes()], "learned": [np.packbits(learned).tobytes()], "tokens": [places.astype(np.int32).tobytes()],
                "words": _lists(known), "counts": _lists(counts)})


SEGMENT = "segment bigint, ids array<bigint>, ends binary, learned binary, tokens binary, words array<bigint>, counts array<bigint>"


def _lists(*values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), pa.array(np.concatenate(values).astype(np.int64)))


def _flat(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """All numbers of a column of lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


def _pairs(tokens: np.ndarray, known: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's pair, the distinct pairs, their order by cell, and where each cell begins in it.

    A pair is the place of its context in ``known`` times the number of known words, plus the place of its word.
    """
    # The end of the text before stands for the start of a text.
    context = np.append(np.searchsorted(known, END.view(np.int64)), tokens[:-1])
    pair = context.astype(np.int64) * len(known) + tokens
    pairs = distinct(pair)
    u, w = (known[place].view(np.uint64) for place in np.divmod(pairs, len(known)))
    cell = (mix(u ^ mix(w ^ END)) % np.uint64(cells)).astype(np.int32)
    order = np.argsort(cell, kind="stable")
    return pair, pairs, order, np.searchsorted(cell[order], np.arange(cells + 1))


def _deal(cells: int):
    """Rows of a segment's pairs for each cell: the words in use, the pairs' contexts and words among these, and counts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, segment in enumerate(batch.column("segment").to_pylist()):
                known = _flat(batch.column("words").slice(i, 1))
                tokens = np.frombuffer(batch.column("tokens")[i].as_py(), np.int32)
                learned = np.unpackbits(np.frombuffer(batch.column("learned")[i].as_py(), np.uint8), count=len(tokens)).astype(bool)
                pair, pairs, order, starts = _pairs(tokens, known, cells)
                seen = np.sort(pair[learned])
                counts = np.searchsorted(seen, pairs, "right") - np.searchsorted(seen, pairs)
                del pair, seen
                for cell in np.flatnonzero(np.diff(starts)):
                    own = order[starts[cell]:starts[cell + 1]]
                    used, places = np.unique(np.concatenate(np.divmod(pairs[own], len(known))), return_inverse=True)
                    yield pa.RecordBatch.from_pydict({
                        "cell": [int(cell)], "segment": [segment], "words": [_pack(known[used])],
                        "pairs": [_pack(places.astype(np.int32))], "counts": [_pack(counts[own].astype(np.int32))]})

    return deal


def _merge(rows: pa.Table) -> pa.Table:
    """Add up a cell's pairs over all segments.

    ``numbers`` tells each segment, in the order it gave its pairs, which were never learned (0), learned once (1)
    or more often (2 and up, counting through ``u``, ``w`` and ``n``, whose words are in ``members``).
    """
    own = [_unpack(data, np.int64) for data in rows["words"]]
    known = distinct(np.concatenate(own))
    pairs = []
    for used, places in zip(own, rows["pairs"]):
        u, w = np.searchsorted(known, used)[_unpack(places, np.int32)].reshape(2, -1)
        pairs.append(u * len(known) + w)
    ends = np.cumsum([len(p) for p in pairs])
    pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
    n = np.bincount(place, np.concatenate([_unpack(c, np.int32) for c in rows["counts"]]), len(pairs)).astype(np.int64)
    u, w = np.divmod(pairs, len(known))
    once, often = n == 1, np.flatnonzero(n > 1)
    number = np.minimum(n, 1).astype(np.int32)
    number[often] = np.arange(2, len(often) + 2)
    members = distinct(np.concatenate([u[often], w[often]]))
    followers, contexts = np.bincount(u[once], minlength=len(known)), np.bincount(w[once], minlength=len(known))
    single = np.flatnonzero(followers + contexts)
    return pa.table({
        "cell": rows["cell"][:1], "segments": _lists(rows["segment"].to_numpy()),
        "numbers": pa.array([[_pack(part) for part in np.split(number[place], ends[:-1])]], pa.list_(pa.binary())),
        "members": _lists(known[members]), "u": [_pack(np.searchsorted(members, u[often]).astype(np.int32))],
        "w": [_pack(np.searchsorted(members, w[often]).astype(np.int32))], "n": [_pack(n[often])], "twice": [int((n == 2).sum())],
        "single": _lists(known[single]), "followers": _lists(followers[single]), "contexts": _lists(contexts[single])})


CELL = ("cell bigint, segments array<bigint>, numbers array<binary>, members array<bigint>, u binary, w binary, n binary, twice bigint, "
        "single array<bigint>, followers array<bigint>, contexts array<bigint>")


def seat(customers: np.ndarray, open_weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each dish take.

    The first customer opens a table.  Each later one opens another with weight
    ``open_weight``, against the number seated less the discount per table.  Beyond the
    first 16, customers are seated in blocks of an eighth of those seated.
    """
    tables = (customers > 0).astype(np.int64)
    rows, seated = np.flatnonzero(customers > 1), 1
    while len(rows):
        block = np.minimum(max(1, seated // 8), customers[rows] - seated)
        weight = open_weight[rows]
        chance = weight / (weight + np.maximum(seated - discount * tables[rows], 1e-9))
        tables[rows] += rng.binomial(block, chance)
        seated += max(1, seated // 8)
        rows = rows[customers[rows] > seated]
    return tables


def _seat_cell(discount: float, sweep: int):
    """Seat the customers of a cell's pairs, given ``open`` of their contexts and ``parent`` of their words."""

    def seat_cell(cell: pa.Table, totals: pa.Table) -> pa.Table:
        u, w, n = (_unpack(cell[c][0], kind) for c, kind in (("u", np.int32), ("w", np.int32), ("n", np.int64)))
        order = np.argsort(totals["word"].to_numpy())
        weight = totals["open"].to_numpy()[order][u] * totals["parent"].to_numpy()[order][w]
        tables = seat(n, weight, discount, np.random.default_rng([sweep, cell["cell"][0].as_py()]))
        size = len(order)
        return pa.table({"cell": cell["cell"], "single": cell["members"], "followers": _lists(np.bincount(u, tables, size)),
                         "contexts": _lists(np.bincount(w, tables, size)), "tables": [_pack(tables.astype(np.int32))]})

    return seat_cell


def _seat_parent(even: float, discount: float, sweep: int):
    """Add the ``tables`` of each word's customers in the parent restaurant."""

    def seat_parent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                customers = batch.column("contexts").to_numpy()
                rng = np.random.default_rng([sweep, abs(batch.column("word")[0].as_py())])
                yield batch.append_column("tables", pa.array(seat(customers, np.full(len(customers), even), discount, rng)))

    return seat_parent


def _write(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table written by this run that no later step reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _totals(rows: DataFrame) -> DataFrame:
    """Tables of every context (``followers``) and word (``contexts``) in rows of lists."""
    return rows.select(F.explode(F.arrays_zip("single", "followers", "contexts")).alias("t")).select(
        F.col("t.single").alias("word"), "t.followers", "t.contexts")


def _learn(segments: DataFrame, cells: DataFrame, strength: float) -> tuple[DataFrame, DataFrame, dict]:
    """Seat all customers.  Returns words (word, count, parent, back_off), samples (cell, tables) and single numbers.

    The probability of a word is its own share in the context plus the context's back_off times the word's parent.
    """
    spark = segments.sparkSession
    counted = segments.select(F.explode(F.arrays_zip("words", "counts")).alias("t")).select(F.col("t.words").alias("word"), F.col("t.counts").alias("count"))
    nothing = F.lit(0).cast("bigint")
    words, path = _write(_totals(cells).withColumn("count", nothing).unionByName(
        counted.where("count > 0").withColumns({"followers": nothing, "contexts": nothing})
    ).groupBy("word").agg(*[F.sum(c).alias(c) for c in ("count", "followers", "contexts")]), "words")
    total, vocabulary, once = (int(v or 0) for v in words.agg(F.sum("count"), F.count("*"), F.sum("followers")).first())
    twice = cells.agg(F.sum("twice")).first()[0] or 0
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    # Sums over the samples are carried along with each word.
    words = words.withColumns({"open": strength + discount * F.col("followers"), "parent": F.col("count") / F.lit(float(max(1, total))),
                               "opens": F.lit(0.0), "parents": F.lit(0.0)})
    parent_tables, unknown, samples = vocabulary, 0.0, []
    for sweep in range(SWEEPS + SAMPLES):
        asked = cells.select(F.col("cell").alias("cell"), F.explode("members").alias("word")).join(words.select("word", "open", "parent"), "word")
        seats, seats_path = _write(cells.select("cell", "members", "u", "w", "n").groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(
            _seat_cell(discount, sweep), "cell bigint, single array<bigint>, followers array<bigint>, contexts array<bigint>, tables binary"), "seats")
        seated = _totals(seats).select("word", F.col("followers").alias("more_followers"), F.col("contexts").alias("more_contexts"))
        guests = words.drop("open", "parent").unionByName(seated, allowMissingColumns=True).groupBy("word").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("count", "followers", "contexts", "opens", "parents", "more_followers", "more_contexts")]
        ).withColumn("customers", F.col("contexts") + F.col("more_contexts"))
        # Tables are the parent's customers.
        even = (strength + discount * parent_tables) / (vocabulary + 1)
        guests = guests.mapInArrow(_seat_parent(even, discount, sweep), guests.withColumn("tables", nothing).schema)
        guests, guests_path = _write(guests, "words")
        _remove(spark, path)
        path = guests_path
        customers, parent_tables = (int(v or 0) for v in guests.agg(F.sum("customers"), F.sum("tables")).first())
        even = (strength + discount * parent_tables) / (vocabulary + 1)
        words = guests.withColumns({
            "open": strength + discount * (F.col("followers") + F.col("more_followers")),
            "parent": (F.col("customers") - discount * F.col("tables") + even) / (strength + customers)})
        if sweep >= SWEEPS:
            words = words.withColumns({"opens": F.col("opens") + F.col("open"), "parents": F.col("parents") + F.col("parent")})
            unknown += even / (strength + customers) / SAMPLES
            samples.append(seats.select("cell", "tables"))
        else:
            _remove(spark, seats_path)
        words = words.select("word", "count", "followers", "contexts", "open", "parent", "opens", "parents")
    words = words.select("word", "count", (F.col("parents") / SAMPLES).cast("float").alias("parent"),
                         (F.col("opens") / SAMPLES / (strength + F.col("count"))).cast("float").alias("back_off"))
    return words, reduce(DataFrame.unionByName, samples), {"total": total, "vocabulary": vocabulary, "unknown": unknown, "discount": discount}


def _answer(discount: float):
    """Each segment's pairs of a cell with their customers less the discounts of their tables, in the order they were given."""

    def answer(cell: pa.Table, samples: pa.Table) -> pa.Table:
        tables = np.mean([_unpack(t, np.int32) for t in samples["tables"]], axis=0)
        own = np.concatenate([[0, 1 - discount], _unpack(cell["n"][0], np.int64) - discount * tables]).astype(np.float32)
        numbers = cell["numbers"].combine_chunks().flatten()
        return pa.table({"segment": _flat(cell["segments"]), "cell": pa.array([cell["cell"][0].as_py()] * len(numbers), pa.int64()),
                         "own": pa.array([_pack(own[_unpack(part, np.int32)]) for part in numbers], pa.binary())})

    return answer


def _score_segment(cells: int, strength: float, total: int, vocabulary: int, unknown: float, **_):
    floor = total + 0.1 * (vocabulary + 1)

    def score(segment: pa.Table, found: pa.Table) -> pa.Table:
        known = _flat(segment["words"])
        tokens, ends = (np.frombuffer(segment[c][0].as_py(), kind) for c, kind in (("tokens", np.int32), ("ends", np.int64)))
        answers = found.filter(pc.is_valid(found["own"])).sort_by("cell")
        words = found.filter(pc.is_valid(found["word"]))
        place = np.searchsorted(known, words["word"].to_numpy())
        count, parent, back_off = np.zeros(len(known)), np.full(len(known), unknown), np.ones(len(known))
        for values, name in ((count, "count"), (parent, "parent"), (back_off, "back_off")):
            values[place] = words[name].to_numpy()
        pair, pairs, order, _ = _pairs(tokens, known, cells)
        own = np.empty(len(pairs))
        own[order] = np.concatenate([_unpack(part, np.float32) for part in answers["own"]])
        u, w = np.divmod(pairs, len(known))
        chance = np.log10(own / (strength + count[u]) + back_off[u] * parent[w])
        starts = np.append(0, ends[:-1])

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pa.table({"id": segment["ids"].combine_chunks().flatten(), "n_tokens": ends - starts,
                         "n_known": sums((count > 0).astype(np.int64)[tokens]), "base_score": sums(np.log10((count + 0.1) / floor)[tokens]),
                         "score": sums(chance[np.searchsorted(pairs, pair)])})

    return score


def score_texts(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                strength: float = STRENGTH, cell_words: int = CELL_WORDS) -> DataFrame:
    """Score every whole text with a model learned from all texts where ``learn`` is true.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score).  Tokens are the
    white-space separated words, lower-cased in A-Z, and one end per text; null counts
    as an empty text, and repeated rows are each learned and scored.  ``score`` is the
    log10 probability of the text, where all words never learned are one;
    ``base_score`` that of smoothed word counts.  With nothing to learn from, all words
    are unknown and certain.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    segments, _ = _write(texts.mapInArrow(_segments, SEGMENT), "text-segments")
    size = segments.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    n_cells = 1 + size // 4 // cell_words
    dealt = segments.select("segment", "words", "tokens", "learned").mapInArrow(
        _deal(n_cells), "cell bigint, segment bigint, words binary, pairs binary, counts binary")
    cells, _ = _write(dealt.groupBy("cell").applyInArrow(_merge, CELL), "pair-cells")
    words, samples, numbers = _learn(segments, cells, strength)
    answers = cells.select("cell", "segments", "numbers", "n").groupBy("cell").cogroup(samples.groupBy("cell")).applyInArrow(
        _answer(numbers["discount"]), "segment bigint, cell bigint, own binary")
    known = segments.select("segment", F.explode("words").alias("word")).join(words, "word")
    scored = segments.select("segment", "ids", "ends", "tokens", "words").groupBy("segment").cogroup(
        answers.unionByName(known, allowMissingColumns=True).groupBy("segment")).applyInArrow(
        _score_segment(n_cells, strength, **numbers), "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(numbers["total"]).cast("bigint"))
