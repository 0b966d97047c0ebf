"""Mixing sources to target token counts by entropy balancing.

Among all document rates that give every source its target, the balanced ones
stay closest to taking each document once.  They are exponentials of the
document's size, exp(tilt x size), up to a highest rate; Newton steps on the convex dual find
each source's tilt.  Rates depend on source and size alone, so the steps run
on counts of documents per source and size, and rates become whole copies
there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.session import shared_dir

MAX_COPIES = 2
# Documents of one source and size that are ranked together.
RANKED_TOGETHER = 100_000
_STEPS = 60


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _source_key(source: str | Column) -> Column:
    """A source name that is never null and sorts by code point; the null source has the empty key."""
    name = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), name.cast("string")), F.lit(""))


def token_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row (source, source_size) per source key.

    Sources in order, the null source last, take the weights in turn and share
    ``share`` times all tokens.  No target exceeds ``max_copies`` times its source; what
    is above is shared again by weight among the others, until none is above.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source") == "", "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    rows = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")),
        "_ceiling": F.lit(float(max_copies)) * F.col("source_size"),
    })
    # Sources fill up in order of ceiling per weight.  The level is what one unit of weight gets
    # once the sources before are full; it is the right one from the first source it doesn't fill.
    filling = Window.orderBy(F.col("_ceiling") / F.col("_weight"), "source")
    full = F.coalesce(F.sum("_ceiling").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (share * F.sum("source_size").over(everything) - full) / open_weight)
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_ceiling"), F.col("_level"))).over(everything)
    return rows.select("source", "source_size",
                       F.least("_ceiling", F.coalesce(level * F.col("_weight"), "_ceiling")).alias("target"))


def balance(counts: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES, tolerance: float = 1e-6) -> DataFrame:
    """Rates per (source, size): adds ``target`` and ``rate`` to the counts (source, size, n).

    Each pass is one distributed sum per source.  A Newton step that leaves the
    bracket known to hold the solution is replaced by widening or halving the bracket.
    """
    unit = counts.groupBy("source").agg(F.greatest(F.max("size"), F.lit(1)).alias("_unit"))
    none = F.lit(None).cast("double")
    state = targets.join(unit, "source").select(
        "source", "target", "_unit", F.lit(0.0).alias("tilt"), none.alias("low"), none.alias("high")).checkpoint()
    size = F.col("size") / F.col("_unit")
    rate = F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * size))
    for _ in range(_STEPS):
        sums = counts.join(state, "source").groupBy("source").agg(
            F.sum(F.col("n") * F.col("size") * rate).alias("_taken"),
            F.sum(F.when(rate < max_copies, F.col("n") * F.col("size") * size * rate).otherwise(0.0)).alias("_slope"))
        off = F.col("_taken") - F.col("target")
        tilt, low, high = F.col("tilt"), F.col("low"), F.col("high")
        moved = state.join(sums, "source").withColumns({
            "done": F.abs(off) <= tolerance * F.col("target"),
            "newton": F.when(F.col("_slope") > 0, tilt - off / F.col("_slope")),
            "low": F.when(off < 0, tilt).otherwise(low),
            "high": F.when(off >= 0, tilt).otherwise(high),
        })
        inside = ((low.isNull() | (F.col("newton") > low)) & (high.isNull() | (F.col("newton") < high))
                  & (F.abs("newton") <= 4 * F.abs(tilt) + 4))
        beside = (F.when(high.isNull(), 4 * F.abs(low) + 4).when(low.isNull(), -4 * F.abs(high) - 4)
                  .otherwise((low + high) / 2))
        state = moved.select(
            "source", "target", "_unit", F.when(F.col("done"), tilt).when(inside, F.col("newton")).otherwise(beside).alias("tilt"),
            "low", "high", "done").checkpoint()
        if state.where(~F.col("done")).isEmpty():
            break
    return counts.join(state, "source").select("source", "size", "n", "target", rate.alias("rate"))


def whole_copies(rates: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Turn rates into ``copies``, the whole number of documents taken per (source, size).

    Running totals are rounded, so the number of documents is never off by more
    than one.  The tokens still missing or in excess are then settled with the shortest documents.
    """
    of_source = Window.partitionBy("source")
    longest_first = of_source.orderBy(F.col("size").desc())
    shortest_first = of_source.orderBy("size")
    running = F.sum(F.col("n") * F.col("rate")).over(longest_first)
    rounded = rates.withColumn("_upto", F.round(running).cast("bigint")).withColumn(
        "copies", F.least(F.greatest(F.col("_upto") - F.coalesce(F.lag("_upto").over(longest_first), F.lit(0)), F.lit(0)),
                          max_copies * F.col("n")))
    missing = rounded.withColumn("_missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(of_source))
    room = F.when(F.col("_missing") > 0, max_copies * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
    settled = missing.withColumn("_room", room).withColumn(
        "_before", F.sum(F.col("_room") * F.col("size")).over(shortest_first) - F.col("_room") * F.col("size"))
    change = F.when(F.col("size") > 0, F.least(F.col("_room"), F.greatest(
        F.lit(0), F.floor((F.abs("_missing") - F.col("_before")) / F.col("size"))))).otherwise(0)
    return settled.select("source", "size", "n", "target",
                          (F.col("copies") + F.signum("_missing") * change).cast("bigint").alias("copies"))


def _draw(id_col: str) -> Column:
    """A reproducible draw from 0 (included) to 1 for each document id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col)), 11) / float(1 << 53)


def _cutoffs(sized: DataFrame, copies: DataFrame) -> DataFrame:
    """Per (source, size): copies that every document gets, and the draw up to which one more is given.

    Large groups are ranked in slices of the draw, each in a task of its own.
    """
    slices = F.ceil(F.col("n") / RANKED_TOGETHER)
    extra = copies.withColumns({"whole": F.floor(F.col("copies") / F.col("n")), "_extra": F.col("copies") % F.col("n")})
    drawn = sized.join(extra.where("_extra > 0"), ["source", "size"]).withColumn("_slice", F.floor(F.col("_draw") * slices))
    group = ["source", "size", "_slice"]
    before = Window.partitionBy("source", "size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy(*group).agg(F.count("*").alias("_n")).withColumn(
        "_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("_draw")) + F.col("_start")
    last = (drawn.join(starts, group).withColumn("_rank", rank).where(F.col("_rank") == F.col("_extra"))
            .select("source", "size", F.col("_draw").alias("_cutoff")))
    return extra.select("source", "size", "whole", "target").join(last, ["source", "size"], "left")


def mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_copies: int = MAX_COPIES,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add to every document its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    Copies run from 0 to ``max_copies``.  A null source is a source of its own;
    texts without words have size 0 and are taken once.  Which documents of equal
    source and size get one copy more depends on their ids alone; rows with the same id
    are treated alike.  Existing columns with these names are replaced.
    """
    shared_dir(documents.sparkSession)
    documents = documents.drop("size", "source_size", "target", "copies")
    keyed = documents.withColumns({"_source": _source_key(source_col), "size": word_count(text_col), "_draw": _draw(id_col)})
    sized = keyed.select(F.col("_source").alias("source"), "size", "_draw").checkpoint()
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sizes = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = token_targets(sizes, weights, share, max_copies).checkpoint()
    copies = whole_copies(balance(counts, targets.drop("source_size"), max_copies), max_copies).checkpoint()
    plan = (_cutoffs(sized, copies).join(targets.select("source", "source_size"), "source")
            .select(F.col("source").alias("_source"), "size", "source_size", "target", F.col("whole").alias("_whole"), "_cutoff").checkpoint())
    more = F.coalesce((F.col("_draw") <= F.col("_cutoff")).cast("int"), F.lit(0))
    taken = F.when(F.col("size") > 0, F.col("_whole") + more).otherwise(1).cast("int")
    return keyed.join(plan, ["_source", "size"]).select(
        *[keyed[c] for c in documents.columns], "size", "source_size", "target", taken.alias("copies"))
