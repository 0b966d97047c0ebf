"""Removing runs of lines that an earlier document already holds.

A window is the shortest stretch of lines from a given line on that reaches
``min_words`` words.  Its smallest line hash is its fingerprint.  A repeated run
of that many words holds at least one whole window, so both copies show the
same fingerprint.  Windows that share it are joined to the first place with
the same lines; overlapping windows carry a match to the left, and the lines
that follow are compared to carry it to the right.  The first copy stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.decontaminate import row_key
from reelhouse.session import scratch_path

MIN_WORDS = 30
_HASH_RANGE = 1 << 63


def windows(text: str | None, min_words: int) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """(fingerprint, hash of all lines, first line, last line, hashes of lines after) of each window.

    The lines after are those that no later window can cover: fewer than ``min_words`` words.
    """
    lines = (text or "").split("\n")
    hashes = [xxhash.xxh3_64_intdigest(line.strip()) - _HASH_RANGE for line in lines]
    sizes = [len(line.split()) for line in lines]
    last, held = -1, 0
    for first, size in enumerate(sizes):
        while held < min_words and last + 1 < len(lines):
            last += 1
            held += sizes[last]
        if held < min_words:
            return
        if size:
            own = hashes[first:last + 1]
            after, more = last + 1, 0
            while after < len(lines) and more + sizes[after] < min_words and after - last <= min_words:
                more += sizes[after]
                after += 1
            yield (min(own), xxhash.xxh3_64_intdigest(repr(own)) - _HASH_RANGE, first, last, hashes[last + 1:after])
        held -= size


def _windows(min_words: int):
    names = ["fingerprint", "lines", "first_line", "last_line", "after"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[dict] = []
            for key, number, text in zip(*[c for c in batch.columns]):
                for window in windows(text.as_py(), min_words):
                    rows.append({"key": key.as_py(), "id": number.as_py(), **dict(zip(names, window))})
                if len(rows) >= 20_000:
                    yield pa.RecordBatch.from_pylist(rows, _WINDOW_TYPE)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_TYPE)

    return find


_WINDOW_TYPE = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("fingerprint", pa.int64()), ("lines", pa.int64()),
                          ("first_line", pa.int32()), ("last_line", pa.int32()), ("after", pa.list_(pa.int64()))])


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the lines that lie in any of their (first, last) spans."""
    kept = []
    for text, own in zip(texts, spans):
        text, own = text.as_py(), own.as_py()
        if not own or text is None:
            kept.append({"text": text, "removed_lines": 0})
            continue
        lines, result, upto = text.split("\n"), [], 0
        for span in sorted(own, key=lambda s: s["first_line"]):
            result += lines[upto:max(upto, span["first_line"])]
            upto = max(upto, span["last_line"] + 1)
        result += lines[upto:]
        kept.append({"text": "\n".join(result), "removed_lines": len(lines) - len(result)})
    return pa.array(kept, pa.struct([("text", pa.string()), ("removed_lines", pa.int32())]))


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, first_line, last_line) of line runs that occurred before, in order of id and line.

    ``key`` is the document's ``row_key``.  Lines are compared without white space at their ends.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "line-windows")
    documents.select(row_key(id_col, text_col).alias("key"), F.col(id_col).cast("bigint").alias("id"), F.col(text_col)).mapInArrow(
        _windows(min_words), "key bigint, id bigint, fingerprint bigint, lines bigint, first_line int, last_line int, after array<bigint>"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    place = F.struct("id", "key", "first_line", "last_line", "after")
    firsts = found.groupBy("fingerprint", "lines").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1")
    later = found.join(firsts.drop("n"), ["fingerprint", "lines"]).where(
        (F.col("key") != F.col("source.key")) | (F.col("first_line") > F.col("source.last_line")))
    shorter = F.least(F.size("after"), F.size("source.after"))
    same = F.zip_with(F.slice("after", F.lit(1), shorter), F.slice("source.after", F.lit(1), shorter), lambda a, b: a == b)
    differs = F.array_position(same, False)
    more = F.when(differs > 0, differs - 1).otherwise(shorter)
    return later.select("key", "first_line", (F.col("last_line") + more).cast("int").alias("last_line")).distinct()


def remove_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take repeated runs of at least ``min_words`` words out of all later documents; adds ``removed_lines``.

    Of a run repeated within one document, the first copy stays too.  Null and
    empty texts stay as they are; rows equal in id and text are treated alike.
    An existing column named removed_lines is replaced.
    """
    spans = repeated_spans(documents, min_words, id_col, text_col).groupBy("key").agg(
        F.collect_list(F.struct("first_line", "last_line")).alias("_spans")).withColumnRenamed("key", "_key")
    marked = documents.drop("removed_lines").withColumn("_key", row_key(id_col, text_col)).join(spans, "_key", "left")
    without_spans = F.arrow_udf(_without_spans, "struct<text string, removed_lines int>")
    cleaned = marked.withColumn("_clean", without_spans(F.col(text_col), F.col("_spans")))
    return cleaned.withColumns({text_col: F.col("_clean.text"), "removed_lines": F.col("_clean.removed_lines")}).drop("_clean", "_spans", "_key")
