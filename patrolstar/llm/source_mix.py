"""Mix documents from many sources to target weights.

The mix is a sequence of slots of equally many words.  Slot i takes the point
frac(i * golden ratio), which falls into the source whose share of [0, 1) holds
it.  Such points spread so evenly that every stretch of the mix, not only the
whole, follows the weights.  The slots of a source take, in turn, equal blocks
of its shuffled documents, starting again from the first when all were taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patrolstar.llm.storage import stored
from patrolstar.operators.joins import broadcast_if_small

GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"
MIN_SLOTS = 100_000
MAX_BLOCK_WORDS = 1 << 20
SHUFFLE_GROUPS = 1024
SLOT_GROUP = 4096


def _total_before(value: Column, group: list[str], order: list[str]) -> Column:
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(before), F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Words to take from each source: one row per source, null included.

    Sources in code point order, null last, get `weights` in turn.  Together
    they take as many words as there are.  A target stops at `most_repeats`
    times its source's size; what it leaves goes to the others by weight.  In
    the order in which targets stop, the water level is highest where the
    next one does not stop any more.
    """
    everything = Window.partitionBy()
    numbered = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("source_no") - 1) % len(weights) + 1))
                .withColumn("most", most_repeats * F.col("source_size"))
                .withColumn("stops_at", F.col("most") / F.col("weight")))
    order = ["stops_at", "source_no"]
    level = ((F.sum("source_size").over(everything) - _total_before(F.col("most"), [], order))
             / (F.sum("weight").over(everything) - _total_before(F.col("weight"), [], order)))
    return (numbered.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "most", "target"))


def slots(targets: DataFrame, n_sources: int, total: int, block: int) -> DataFrame:
    """The schedule: slot, source_no, and the slot's turn within its source."""
    spark = targets.sparkSession
    cells = 4 * n_sources
    low = _total_before(F.col("target"), [], ["source_no"]) / F.lit(float(max(total, 1)))
    shares = (targets.where("target > 0").select("source_no", low.alias("low"))
              .withColumn("high", F.lead("low", 1, 2.0).over(Window.orderBy("source_no")))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells),
                                                       F.floor(F.least("high", F.lit(1.0)) * cells)))))
    turn = F.col("id") * F.lit(GOLDEN)
    points = (spark.range(-(-total // block)).withColumn("point", turn - F.floor(turn))
              .withColumn("cell", F.floor(F.col("point") * cells)))
    dealt = (points.join(broadcast_if_small(shares), "cell").where("point >= low and point < high")
             .select(F.col("id").alias("slot"), "source_no", F.floor(F.col("id") / SLOT_GROUP).alias("part")))
    parts = dealt.groupBy("source_no", "part").count()
    parts = parts.select("source_no", "part", _total_before(F.col("count"), ["source_no"], ["part"]).alias("before"))
    within = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot"))
    return (dealt.withColumn("within", within).join(parts, ["source_no", "part"])
            .select("slot", "source_no", (F.col("before") + F.col("within") - 1).alias("turn")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix `docs` (doc_id, text, source; other columns are ignored).

    Returns the sized documents (doc_id, source, size, source_size, target,
    source_no, start) and the mix: one row per stretch of words taken, with
    slot, source_no and start of its document, first_word and n_words.  `start`
    is the document's place among its source's shuffled words, and with
    source_no tells documents with words apart, also repeated rows.

    Size is the number of words; a null text has none, and documents without
    words are never taken.  The same input gives the same mix.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
                   "sizes")
    targets = stored(source_targets(sizes, weights, most_repeats), "targets")
    n_sources, total = targets.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0))).first()
    block = max(1, min(MAX_BLOCK_WORDS, total // MIN_SLOTS))

    known = broadcast_if_small(targets.withColumnRenamed("source", "name"))
    placed = (sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("at", F.xxhash64("doc_id", F.lit(seed)))
              .withColumn("group", F.pmod("at", F.lit(SHUFFLE_GROUPS))))
    groups = placed.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
    groups = groups.select("source_no", "group", _total_before(F.col("words"), ["source_no"], ["group"]).alias("before"))
    placed = stored(placed.withColumn("inside", _total_before(F.col("size"), ["source_no", "group"], ["at", "doc_id", "size"]))
                    .join(groups, ["source_no", "group"])
                    .withColumn("start", F.col("before") + F.col("inside"))
                    .drop("at", "group", "before", "inside"), "placed")

    taken = (slots(targets, n_sources, total, block)
             .join(broadcast_if_small(targets.select("source_no", "source_size", "most")), "source_no")
             .withColumn("from", F.col("turn") * block)
             .withColumn("to", F.least(F.col("from") + block, "most")).where("from < to")
             .withColumn("pass", F.explode(F.sequence(F.floor(F.col("from") / F.col("source_size")),
                                                      F.floor((F.col("to") - 1) / F.col("source_size")))))
             .select("slot", "source_no",
                     F.greatest(F.col("from") - F.col("pass") * F.col("source_size"), F.lit(0)).alias("from"),
                     F.least(F.col("to") - F.col("pass") * F.col("source_size"), "source_size").alias("to")))

    def by_cell(rows: DataFrame, low: Column, high: Column) -> DataFrame:
        return rows.withColumn("cell", F.explode(F.sequence(F.floor(low / block), F.floor((high - 1) / block))))

    stretches = by_cell(placed.where("size > 0").select("source_no", "start", "size"),
                        F.col("start"), F.col("start") + F.col("size"))
    first = F.greatest("from", "start", F.col("cell") * block)
    last = F.least("to", F.col("start") + F.col("size"), (F.col("cell") + 1) * block)
    mix = (by_cell(taken, F.col("from"), F.col("to")).join(stretches, ["source_no", "cell"]).where(last > first)
           .select("slot", "source_no", "start", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words")))
    return placed, mix


def words_taken(placed: DataFrame, mix: DataFrame) -> DataFrame:
    """The sized documents with `taken`, the words the mix takes of each."""
    taken = mix.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    with_words = placed.where("size > 0").join(taken, ["source_no", "start"], "left")
    return with_words.unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("bigint"))).fillna(0, ["taken"])


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, columns unchanged: each as often as the mix
    takes its words, rounded to whole documents, so not at all for some."""
    taken = words_taken(*mix_sources(docs)).where("size > 0")
    copies = (taken.groupBy("doc_id", "source", "size").agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
              .where("copies > 0"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("row_id"),
                       F.col("source").cast("string").alias("row_source"),
                       F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("row_size"))
    same = (F.col("row_id").eqNullSafe(F.col("doc_id")) & F.col("row_source").eqNullSafe(F.col("source"))
            & (F.col("row_size") == F.col("size")))
    return rows.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
