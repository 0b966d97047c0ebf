"""Where the tokens of two tokenizers meet: a byte-level BPE and a sentencepiece model.

Both encode the same text after one added space.  Where tokens of both end at the
same byte, the text is cut into groups, the smallest parts that both express in
whole tokens.  The last tokens of a group are linked.

The tokenizers report spans of characters, which give the cuts.  A token that ends
inside a character, or stands for one byte of it, is placed by counting back the
bytes of the tokens up to the next such cut.

Neither tokenizer joins text across a single space before a word.  So each
different word is encoded once, and a text's tokens are those of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from reelhouse.llm.byte_pairs import TokenBytes, byte_letters, shared_file
from reelhouse.llm.tokens import text_groups

# Different words are encoded together in stretches of about this many bytes.
STRETCH_BYTES = 8_192
# Stretches whose spans are held at a time; spans take many times the memory of the text.
STRETCHES = 16
# A worker remembers about this many words, some 100 bytes each, before it starts anew.
KNOWN_WORDS = 250_000
# Texts whose words are collected at a time.
GROUP_BYTES = 2_000_000
LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
ALIGNED = StructType([StructField(name, ArrayType(IntegerType())) for name in LISTS])

_SPACE = 0x20
# First bytes that surely begin a character other than white space.  C2 and E1 to
# E3 also begin the white space outside ASCII.
_BEGINS_WORD = np.array([b > _SPACE and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])


@dataclass(frozen=True)
class Tokens:
    """Token ids of one text and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray


def _byte_ends(starts: np.ndarray, ends: np.ndarray, inside: np.ndarray, sizes: np.ndarray, at_byte: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes: by their spans of characters, or, ``inside`` one, by the bytes up to the next cut."""
    if not len(ends):
        return ends
    sure = np.flatnonzero(~inside)
    following = sure[np.searchsorted(sure, np.arange(len(ends)))]
    total = np.cumsum(sizes)
    return at_byte[ends[following]] - (total[following] - total)


class Pair:
    """Both tokenizers, built from their files' contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self._a = Tokenizer.from_str(byte_level.decode())
        # The strings of special tokens are ordinary text here.
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        size = self._a.get_vocab_size()
        self._a_bytes = TokenBytes([bytes(letters[c] for c in self._a.id_to_token(i)) for i in range(size)])
        self._b_bytes = TokenBytes([
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))])

    def encode(self, texts: list[bytes]) -> list[tuple[Tokens, Tokens] | None]:
        """Tokens of texts that begin with a space; None where a tokenizer alters the text."""
        strings = [t.decode() for t in texts]
        found_a = self._a.encode_batch(strings, add_special_tokens=False)
        # This tokenizer puts the first space itself.
        found_b = self._b.encode([s[1:] for s in strings], return_type="offset_mapping", num_threads=1)
        return [self._tokens(*x) for x in zip(texts, found_a, found_b)]

    def _tokens(self, text: bytes, a, b: dict) -> tuple[Tokens, Tokens] | None:
        a_ids, b_ids = np.array(a.ids, np.int32), np.array(b["ids"], np.int32)
        if self._a_bytes.decode(a_ids) != text or self._b_bytes.decode(b_ids) != text:
            return None
        data = np.frombuffer(text, np.uint8)
        at_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts, ends = np.fromiter(chain.from_iterable(a.offsets), np.int64).reshape(-1, 2).T
        inside = np.append(starts[1:] < ends[:-1], False)
        a_ends = _byte_ends(starts, ends, inside, self._a_bytes.lengths[a_ids], at_byte)
        starts, ends = np.fromiter(chain.from_iterable(b["offsets"]), np.int64).reshape(-1, 2).T + 1
        # All but the last byte of a character that has no piece of its own get an empty span.
        inside = starts == ends
        inside[0] = False
        b_ends = _byte_ends(starts, ends, inside, self._b_bytes.lengths[b_ids], at_byte)
        return Tokens(a_ids, a_ends), Tokens(b_ids, b_ends)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Words:
    """Tokens and groups of the words met so far, kept in flat arrays."""

    def __init__(self, pair: Pair):
        self._pair = pair
        self.forget()

    def forget(self) -> None:
        """Start anew, without any word."""
        self._known = pa.array([], pa.large_string())
        # Per word: where its tokens of each kind and its groups begin, and how many there are.
        self.starts, self.counts = np.zeros((0, 3), np.int64), np.zeros((0, 3), np.int64)
        self.flat = {name: np.zeros(0, np.int32) for name in LISTS}

    def numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each of these different words in the arrays; new words are encoded first."""
        if len(self._known) > KNOWN_WORDS:
            self.forget()
        found = pc.index_in(words, self._known)
        new = words.filter(found.is_null())
        found = found.fill_null(-1).to_numpy().copy()
        if len(new):
            found[found < 0] = len(self._known) + np.arange(len(new))
            numbers, counts, flat = self._encoded(new)
            before = [len(self.flat[name]) for name in ("a_ids", "b_ids", "a_sizes")]
            starts = np.zeros_like(counts)
            starts[numbers] = np.cumsum(counts[numbers], axis=0) - counts[numbers] + before
            self.starts, self.counts = np.concatenate([self.starts, starts]), np.concatenate([self.counts, counts])
            self.flat = {name: np.concatenate([self.flat[name], *flat[name]]) for name in LISTS}
            self._known = pa.concat_arrays([self._known, new])
        return found

    def _encoded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[str, list[np.ndarray]]]:
        """Words in the order of their encoding, each word's counts, and the flat arrays' new parts."""
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8)
        # Words that could grow together with a neighbour stand alone.
        joinable = np.zeros(len(words), bool)
        longer = np.flatnonzero(np.diff(ends) > 1)
        joinable[longer] = _BEGINS_WORD[data[ends[longer] + 1]] & (data[ends[longer + 1] - 1] != _SPACE)
        together, alone = np.flatnonzero(joinable), np.flatnonzero(~joinable)
        stretch = np.cumsum(np.diff(ends)[together]) // STRETCH_BYTES
        open_parts = [s for s in np.split(together, np.flatnonzero(np.diff(stretch)) + 1) if len(s)] + [alone[i:i + 1] for i in range(len(alone))]
        open_parts.reverse()
        order: list[np.ndarray] = []
        counts = np.zeros((len(words), 3), np.int64)
        flat: dict[str, list[np.ndarray]] = {name: [] for name in LISTS}
        while open_parts:
            some = [open_parts.pop() for _ in range(min(STRETCHES, len(open_parts)))]
            texts = [data[_ranges(ends[part], ends[part + 1] - ends[part])].tobytes() for part in some]
            for part, found in zip(some, self._pair.encode(texts)):
                if found is None and len(part) > 1:
                    # One of the words is altered: each is tried alone.
                    open_parts += [part[i:i + 1] for i in range(len(part))]
                    continue
                order.append(part)
                if found is None:
                    continue
                a, b = found
                met = np.intersect1d(a.ends, b.ends, assume_unique=True)
                word_ends = np.cumsum(ends[part + 1] - ends[part])
                until = np.stack([np.searchsorted(x, word_ends, "right") for x in (a.ends, b.ends, met)], axis=1)
                counts[part] = np.diff(until, axis=0, prepend=0)
                sizes = [np.diff(np.searchsorted(x, met, "right"), prepend=0).astype(np.int32) for x in (a.ends, b.ends)]
                for name, values in zip(LISTS, (a.ids, b.ids, *sizes)):
                    flat[name].append(values)
        return np.concatenate(order), counts, flat


@lru_cache(maxsize=1)
def _words(byte_level: bytes, pieces: bytes) -> _Words:
    """The word store of a worker, which all its batches share."""
    return _Words(Pair(byte_level, pieces))


def _aligned_texts(words: _Words, data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The four lists of each text; ``data`` holds the texts, each after a space."""
    starts = np.append(0, ends[:-1])
    cut = (data == _SPACE) & _BEGINS_WORD[np.append(data[1:], _SPACE)]
    cut[1:] &= data[:-1] != _SPACE
    cut[starts] = True
    at = np.append(np.flatnonzero(cut), len(data))
    found = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
    number = words.numbers(found.dictionary)[found.indices.to_numpy()]
    text = np.searchsorted(ends, at[:-1], "right")
    # Empty texts, and those with a word that a tokenizer alters, have no tokens.
    empty = ends - starts == 1
    empty[text[words.counts[number, 0] == 0]] = True
    kept = ~empty[text]
    number, text = number[kept], text[kept]
    lists = []
    for name, kind in zip(LISTS, (0, 1, 2, 2)):
        sizes = words.counts[number, kind]
        values = words.flat[name][_ranges(words.starts[number, kind], sizes)]
        until = np.append(0, np.cumsum(np.bincount(text, sizes, len(ends)))).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(until, values))
    return pa.StructArray.from_arrays(lists, LISTS)


def align(documents: DataFrame, byte_level: str, pieces: str, text_col: str = "text",
          summary: tuple[Callable[[pa.Array], pa.Array], DataType] | None = None) -> DataFrame:
    """Add ``aligned``: both tokenizers' tokens of each whole text, and how many of each make up every group.

    ``byte_level`` is the path of a byte-level BPE tokenizer file, ``pieces`` that
    of a sentencepiece model, both on the driver.  All four lists are empty for
    texts that are null, empty or altered by a tokenizer.  Repeated rows stay and
    other columns pass unchanged, but a column named ``aligned`` is replaced.

    A ``summary``, a function of the lists and its result's type, is returned in
    place of them.  It runs where they arise, so that they need not be sent on.
    """
    summarize, kind = summary or ((lambda aligned: aligned), ALIGNED)
    spark = documents.sparkSession
    a_file, b_file = shared_file(spark, byte_level), shared_file(spark, pieces)
    kept = documents.drop("aligned")
    place = kept.columns.index(text_col)
    schema = StructType([*kept.schema.fields, StructField("aligned", kind)])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(a_file.value, b_file.value)
        for batch in batches:
            texts = batch.column(place).cast(pa.large_string()).fill_null("")
            spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
            for first, end, data, ends in text_groups(spaced, GROUP_BYTES):
                found = summarize(_aligned_texts(words, data, ends))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, found], [*batch.schema.names, "aligned"])
        # An idle worker stays alive, and should not keep memory from the next stage.
        words.forget()
        pa.default_memory_pool().release_unused()

    return kept.mapInArrow(aligned, schema)


def linked_tokens(aligned: pa.Array) -> pa.Array:
    """The different links of each text, and how often it has each: the last tokens, a and b, of its groups."""
    a, b = (aligned.field(f"{side}_ids").flatten().to_numpy()[np.cumsum(aligned.field(f"{side}_sizes").flatten().to_numpy()) - 1] for side in "ab")
    n_texts = len(aligned)
    text = np.repeat(np.arange(n_texts), np.asarray(pc.list_value_length(aligned.field("a_sizes"))))
    order = np.lexsort((a, b, text))
    a, b, text = a[order], b[order], text[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    until = np.searchsorted(text[first], np.arange(n_texts + 1)).astype(np.int32)
    values = a[first], b[first], np.diff(first, append=len(a)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(until, v) for v in values], ["a", "b", "n"])


def links(aligned: str | Column) -> Column:
    """The different links of each text as lists a, b and n: both last tokens of a group, and their number of groups."""
    return F.arrow_udf(linked_tokens, "struct<a array<int>, b array<int>, n array<int>>")(aligned)


def _codes(linked: pa.Array) -> np.ndarray:
    a, b = (linked.field(side).flatten().to_numpy() for side in "ab")
    return b.astype(np.int64) << 32 | a


def _parts(texts: pa.Array, rows: int = 500) -> list[pa.Array]:
    """A batch in parts of few texts, so that arrays over all their tokens stay small."""
    return [texts.slice(i, rows) for i in range(0, max(len(texts), 1), rows)]


def link_counts(documents: DataFrame, links_col: str = "links") -> DataFrame:
    """How often each pair of token ids is linked in all texts: a, b, n.

    Linked tokens end at the same byte, so the shorter one ends the longer one.
    A token has at most as many endings as bytes, so there are fewer pairs than
    bytes in both vocabularies, however many texts there are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch.column(0)):
                pairs, place = np.unique(_codes(part), return_inverse=True)
                n = np.bincount(place, part.field("n").flatten().to_numpy(), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    found = documents.select(links_col).mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return found.select(F.col("pair").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("a"), F.shiftright("pair", 32).cast("int").alias("b"), "n")


def link_strength(linked: str | Column, counts: DataFrame) -> Column:
    """For each text, ``n_best``: links that no other partner of their b token outnumbers, and ``count_sum``.

    ``counts`` comes from ``link_counts`` and is small enough for every worker.
    """
    pairs = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b"))).toPandas()
    code = (pairs["b"].to_numpy(np.int64) << 32) | pairs["a"].to_numpy(np.int64)
    order = np.argsort(code)
    table = counts.sparkSession.sparkContext.broadcast(
        (code[order], pairs["n"].to_numpy(np.int64)[order], pairs["best"].to_numpy(np.int64)[order]))

    def part_strength(linked: pa.Array) -> pa.Array:
        known, n, best = table.value
        at = np.searchsorted(known, _codes(linked))
        until = np.append(0, np.cumsum(pc.list_value_length(linked.field("a"))))
        times = linked.field("n").flatten().to_numpy()
        sums = [np.diff(np.append(0, np.cumsum(values[at] * times))[until]) for values in (best, n)]
        return pa.StructArray.from_arrays([pa.array(x) for x in sums], ["n_best", "count_sum"])

    @F.arrow_udf("struct<n_best bigint, count_sum bigint>")
    def strength(linked: pa.Array) -> pa.Array:
        return pa.concat_arrays([part_strength(part) for part in _parts(linked)])

    return strength(linked)
