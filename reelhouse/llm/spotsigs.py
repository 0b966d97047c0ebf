"""Document fingerprints from spot signatures.

A spot is a common word (the anchor) with the chain of content words that
follow it; other common words in between are skipped.  Spots are dense in
running text and rare in menus and lists, so a document is known by its set of
spots.  Sets of very different length cannot be alike, so texts are compared
only within partitions of similar set length, and there only if they share one
of their rarest spots.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir

# Words that open a spot, and further common words that a chain skips, in English, German, French and Spanish.
ANCHORS = ("the", "a", "is", "to", "of", "and", "der", "die", "und", "das", "le", "la", "les", "et", "de", "el", "que", "y")
SKIPPED = ("an", "in", "it", "that", "was", "for", "on", "with", "be", "by", "this", "den", "von", "zu", "ist", "ein",
           "eine", "des", "un", "une", "du", "en", "est", "los", "las", "es", "se", "del")
CHAIN_WORDS = 2


def _plain(text: Column) -> Column:
    """Lower-cased words between single spaces; signs and white space only separate."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is costly to compute and needed more than once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spots(text: str | Column, anchors: tuple[str, ...] = ANCHORS, skipped: tuple[str, ...] = SKIPPED,
          chain_words: int = CHAIN_WORDS) -> Column:
    """The distinct spots of a whole text as a sorted array of 32-bit hashes.

    In a text without any spot every content word opens a chain, and one that is
    too short for a chain is one spot.  Null counts as an empty text; it has no spots.
    """
    opens = [F.hash(F.lit(w)) for w in anchors]
    common = opens + [F.hash(F.lit(w)) for w in skipped]
    nothing = F.array().cast("array<int>")

    def content(words: Column) -> Column:
        """Content words in order, each with the common word right before it, if that is an anchor."""
        def unit(word: Column, i: Column) -> Column:
            before = F.get(words, i - 1)
            return F.when(~word.isin(*common), F.struct(F.when(before.isin(*opens), before).alias("anchor"), word.alias("word")))

        return F.filter(F.transform(words, unit), lambda u: u.isNotNull())

    def chains(units: Column, anchored: bool) -> Column:
        def chain(u: Column, i: Column) -> Column:
            following = [F.get(units, i + k).word for k in range(1, chain_words)]
            complete = F.size(units) >= i + chain_words
            return F.when(complete & u.anchor.isNotNull() if anchored else complete, F.hash(u.anchor, u.word, *following))

        return F.filter(F.transform(units, chain), lambda h: h.isNotNull())

    def of_units(plain: Column) -> Callable[[Column], Column]:
        whole = F.when(plain != " ", F.array(F.hash(plain))).otherwise(nothing)
        return lambda units: _once(chains(units, True), lambda found: F.when(F.size(found) > 0, found).otherwise(
            _once(chains(units, False), lambda every: F.when(F.size(every) > 0, every).otherwise(whole))))

    def of_plain(plain: Column) -> Column:
        words = F.transform(F.split(F.trim(plain), " "), lambda w: F.hash(w))
        return _once(_once(words, content), of_units(plain))

    text = F.col(text) if isinstance(text, str) else text
    return F.array_sort(F.array_distinct(_once(_plain(F.coalesce(text, F.lit(""))), of_plain)))


def likeness(a: str | Column, b: str | Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two spot sets, from 0 to 1; two empty sets are equal.

    Below ``at_least`` the value may be given as 0: sets whose lengths alone rule it out are not intersected.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small < at_least * large), 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def text_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id): documents with equal spots form a class, named by its smallest id.

    Null and empty texts form one class.  Rows without an id are left out.
    """
    prints = documents.select(F.col(id_col).alias("id"), spots(text_col).alias("spots")).where("id IS NOT NULL")
    names = prints.groupBy("spots").agg(F.min("id").alias("class_id"))
    return prints.join(names, "spots").select("id", "class_id")


def similar_classes(documents: DataFrame, at_least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All pairs (a, b, likeness) of different spot sets that are ``at_least`` so alike, a having no more spots than b.

    Sets are named as by ``text_classes``, so copies are compared once and not
    listed as pairs.  Length partitions grow by 1 / ``at_least``, so a set's
    partners lie in its own or the next one.  Two sets alike enough share a spot
    among the rarest of each, as many as the limit allows to differ plus one.
    """
    if not 0 < at_least < 1:
        raise ValueError("at_least must lie between 0 and 1")
    shared_dir(documents.sparkSession)
    sets = (documents.select(F.col(id_col).alias("id"), spots(text_col).alias("spots")).where("id IS NOT NULL AND size(spots) > 0")
            .groupBy("spots").agg(F.min("id").alias("id")).withColumn("n", F.size("spots")).checkpoint())
    postings = sets.select("id", "n", F.explode("spots").alias("spot"))
    texts = postings.groupBy("spot").agg(F.count("*").alias("texts"))
    by_rarity = postings.join(texts, "spot").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("texts", "spot"))).alias("spots"))
    # The small margins keep pairs exactly at the limit in spite of rounding.
    rarest = F.slice("spots", F.lit(1), F.col("n") - F.ceil(F.col("n") * at_least - 1e-9).cast("int") + 1)
    partition = F.floor(F.log("n") / -log(at_least))
    index = by_rarity.select("id", "n", partition.alias("partition"), F.explode(rarest.spot).alias("spot")).checkpoint()
    small = index.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "spot",
                         F.explode(F.array("partition", F.col("partition") + 1)).alias("partition"))
    large = index.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "spot", "partition")
    candidates = small.join(large, ["partition", "spot"]).where(
        (F.col("n_a") >= at_least * F.col("n_b") - 1e-9) & ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))))
    ).select("a", "b").distinct()
    one, other = (sets.select(F.col("id").alias(name), F.col("spots").alias(f"spots_{name}")) for name in ("a", "b"))
    compared = candidates.join(one, "a").join(other, "b").select("a", "b", likeness("spots_a", "spots_b", at_least - 1e-9).alias("likeness"))
    return compared.where(F.col("likeness") >= at_least)


def as_text(fingerprint: str | Column) -> Column:
    """A spot set as a string of eight hexadecimal digits per spot."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
