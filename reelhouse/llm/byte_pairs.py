"""Byte-pair encoding of whole texts, and decoding.

A text of up to ``leaf_bytes`` is encoded at once.  A longer one is halved until
its parts are that short.  The parts are rows of their own, so many tasks encode
one text in parallel.  Joined up the tree, two halves keep their tokens except
around the cut: there a window of text is encoded again, and grows on each side
until its outer tokens are the ones that side already has.

The result is exactly what encoding the whole text gives.  Neighbouring tokens
that a correct encoding holds are right wherever they occur, so a window that
shares its outer tokens with both halves fits between them.  In the worst case,
such as a run of one letter, a window grows to the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

# Texts above this size are encoded in parts.
LEAF_BYTES = 16_384
# Bytes on each side of a cut that are encoded again at first, and how many of
# them, at the window's end, must come out as the tokens already known there.
REACH, AGREED = 64, 16
# Where byte-level vocabularies end a piece of text that is encoded on its own.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

Encoder = Callable[[str], np.ndarray]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, all other bytes, in
    order, for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenBytes:
    """The bytes of each token id, for many tokens at once."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The joined bytes of all tokens."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._bytes[places + np.arange(len(places))].tobytes()


class Vocabulary(TokenBytes):
    """Tokens of a byte-level BPE tokenizer file (JSON), with their bytes."""

    def __init__(self, definition: str):
        parts, letters = json.loads(definition), byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        self._encoding = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)
        known = ranks | {token.encode(): i for token, i in special.items()}
        tokens = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            tokens[i] = token
        super().__init__(tokens)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; a special token's string becomes that token."""
        return np.array(self._encoding.encode(text, allowed_special=self._special), np.int32)


@lru_cache(maxsize=4)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a file's content, built once in each worker."""
    return Vocabulary(definition)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, of a few MB, from the driver to all workers."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def halves(text: bytes, leaf_bytes: int) -> list[int]:
    """Where the parts of a text begin: halved, at characters, until each is short enough."""
    cuts, open_parts = [], [(0, len(text))]
    while open_parts:
        start, end = open_parts.pop()
        middle = (start + end) // 2
        while middle > start and text[middle] & 0xC0 == 0x80:
            middle -= 1
        if end - start <= leaf_bytes or middle == start:
            cuts.append(start)
        else:
            open_parts += [(middle, end), (start, middle)]
    return cuts


def _joined(text: bytes, left: np.ndarray, right: np.ndarray, cut: int,
            encode: Encoder, lengths: np.ndarray) -> np.ndarray:
    """Tokens of ``text`` from those of its two sides of ``cut``."""
    # Where each token begins, and where the last one ends.
    at_left = np.append(0, np.cumsum(lengths[left]))
    at_right = np.append(cut, cut + np.cumsum(lengths[right]))
    back = ahead = REACH
    while True:
        i = max(int(np.searchsorted(at_left, cut - back, "right")) - 1, 0)
        # A window begins at a character, and never at an apostrophe that could pass for a contraction's.
        while i and (text[at_left[i]] & 0xC0 == 0x80 or text[at_left[i]] == 0x27):
            i -= 1
        j = min(int(np.searchsorted(at_right, cut + ahead)), len(right))
        while j < len(right) and text[at_right[j]] & 0xC0 == 0x80:
            j += 1
        window = encode(text[at_left[i]:at_right[j]].decode())
        same_left = int(np.searchsorted(at_left, at_left[i] + AGREED)) - i
        same_right = j - int(np.searchsorted(at_right, at_right[j] - AGREED, "right")) + 1
        agrees_left = i == 0 or (i + same_left < len(at_left) and np.array_equal(window[:same_left], left[i:i + same_left]))
        agrees_right = j == len(right) or (same_right <= j and np.array_equal(window[-same_right:], right[j - same_right:j]))
        if agrees_left and agrees_right:
            return np.concatenate([left[:i], window, right[j:]])
        back, ahead = back * (1 if agrees_left else 2), ahead * (1 if agrees_right else 2)


def join_parts(parts: list[bytes], ids: list[np.ndarray], encode: Encoder, lengths: np.ndarray) -> np.ndarray:
    """Tokens of the joined parts: neighbours are joined in pairs, and the results again."""
    while len(parts) > 1:
        pairs = range(0, len(parts) - 1, 2)
        odd = len(parts) % 2
        joined = [_joined(parts[k] + parts[k + 1], ids[k], ids[k + 1], len(parts[k]), encode, lengths) for k in pairs]
        parts = [parts[k] + parts[k + 1] for k in pairs] + parts[len(parts) - odd:]
        ids = joined + ids[len(ids) - odd:]
    return ids[0]


def int_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32))


def _encoded(text: str | Column, file) -> Column:
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = vocabulary(file.value.decode()).encode
        return int_lists([encode(t or "") for t in texts.to_pylist()])

    return ids(text)


def encode(texts: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids",
           leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """Add the token ids of every whole text, as encoding it in one piece gives them.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver.
    Null and empty texts have no tokens.  Repeated rows stay, and a column named
    ``ids_col`` is replaced.  Other columns pass unchanged, whatever their names.
    """
    file = shared_file(texts.sparkSession, tokenizer)
    kept = [c for c in texts.columns if c != ids_col]
    texts = texts.select(*[F.col(f"`{c}`") for c in kept])
    is_long = F.coalesce(F.octet_length(text_col) > leaf_bytes, F.lit(False))
    short = texts.where(~is_long).withColumn(ids_col, _encoded(text_col, file))

    others = [F.col(f"`{c}`") for c in kept if c != text_col]
    rows = texts.where(is_long).select(
        F.struct(F.lit(0).alias("_"), *others).alias("others"), F.col(text_col).alias("text"),
        F.monotonically_increasing_id().alias("whole"))
    carried = rows.schema["others"].dataType
    fields = StructType().add("whole", "long").add("part", "integer").add("text", "string").add("others", carried)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                cuts = halves(text, leaf_bytes)
                parts = [text[a:b].decode() for a, b in zip(cuts, [*cuts[1:], len(text)])]
                # The first part carries the other columns.
                first = batch.column("others").take(pa.array([row] + [None] * (len(parts) - 1), pa.int32()))
                whole = batch.column("whole").take(pa.array([row] * len(parts), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [whole, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.string()), first],
                    ["whole", "part", "text", "others"])

    parts = rows.mapInArrow(cut, fields).repartition("whole", "part").withColumn("ids", _encoded("text", file))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part").combine_chunks()
        words = vocabulary(file.value.decode())
        found = [np.asarray(x.values) for x in table["ids"]]
        pieces = table["text"].to_pylist()
        ids = join_parts([p.encode() for p in pieces], found, words.encode, words.lengths)
        return pa.table([table["others"].slice(0, 1), pa.array(["".join(pieces)], pa.string()), int_lists([ids])],
                        ["others", "text", "ids"])

    joined = parts.groupBy("whole").applyInArrow(
        join, StructType().add("others", carried).add("text", "string").add("ids", ArrayType(IntegerType())))
    back = [F.col("text").alias(c) if c == text_col else F.col(f"others.`{c}`").alias(c) for c in kept]
    return short.unionByName(joined.select(*back, F.col("ids").alias(ids_col)))


def decode(ids: str | Column, spark: SparkSession, tokenizer: str) -> Column:
    """The text of each list of token ids, special tokens included; null lists give an empty text.

    Bytes that are no whole character, as when a list ends inside one, become U+FFFD.
    """
    file = shared_file(spark, tokenizer)

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        words = vocabulary(file.value.decode())
        return pa.array([words.decode(np.asarray(x.values) if x.is_valid else np.zeros(0, np.int32)).decode(errors="replace")
                         for x in lists], pa.string())

    return text(ids)
