"""Mix sources of a corpus to target weights.

The words of each source form one stream, cut into blocks of fixed length. Every
source fills as many slots as its target needs: slots are dealt to output shards
at random, so a shard's counts per source are a multinomial draw, and a
pseudorandom permutation of the source's blocks decides which block a slot gets.
Slots and blocks meet in a join on the block's number. The same input and seed
give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512
SHARD_BLOCKS = 4096
SEED = 7
_ROWS_AT_ONCE = 2000
_SLOTS_PER_TASK = 20_000
_SHUFFLE_ROUNDS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_of_all: float = SHARE_OF_ALL,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Number, size and target words of each ``source`` of a table with ``size``.

    Sources in code-point order, NULL last, get the weights in turn and divide
    ``share_of_all`` of all words by them. No target exceeds ``most_repeats``
    times its source; what a source cannot take goes to the others by weight.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    ahead = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # Sources fill up in the order of limit per weight; the level is what one unit
    # of weight gets once all sources ahead are full.
    left = share_of_all * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(ahead), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))
    return (per.withColumn("number", number).withColumn("weight", weight)
            .withColumn("most", most_repeats * F.col("source_size")).withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number"))).over(every))
            .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).cast("double"))
            .select("source", "number", "source_size", "target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Pseudorandom permutation of 0 .. size - 1 (a swap-or-not shuffle): each
    round pairs up the numbers and swaps a pair or not, by a keyed hash."""
    def swap(at: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit("pair"), step, *key), size) - at, size)
        return F.when(F.xxhash64(F.lit("swap"), step, F.greatest(at, partner), *key) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap)


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """``number`` (of the source), ``slot``, ``shard``, ``block`` and ``takes``,
    the words to take from the block's start.

    A source goes through all its blocks before any comes again. The short last
    block closes each pass, and the last slot takes just what the target lacks.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    goal = F.round("target").cast("long")
    passes = F.floor(goal / F.col("source_size"))
    n_slots = passes * blocks + F.ceil((goal - passes * F.col("source_size")) / block_words)
    table = (targets.where("source_size > 0 and round(target) > 0")
             .select("number", "source_size", blocks.alias("blocks"), goal.alias("goal"), n_slots.alias("n_slots")))
    # A fixed number of tasks: the rows are few before they unfold, and Spark would put them all into one.
    tasks = (table.agg(F.sum("n_slots")).first()[0] or 0) // _SLOTS_PER_TASK + 1
    table = (table.withColumn("shards", F.ceil(F.sum("n_slots").over(Window.partitionBy()) / SHARD_BLOCKS))
             .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(_ROWS_AT_ONCE).cast("long"))))
             .repartition(tasks, "number", "start")
             .withColumn("slot", F.explode(F.sequence("start", F.least(F.col("start") + _ROWS_AT_ONCE, F.col("n_slots")) - 1))))
    turn, place, full = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks"), F.col("blocks") - 1
    block = F.when(place == full, full).otherwise(permuted(place, full, F.lit(seed), F.col("number"), turn))
    before = turn * F.col("source_size") + place * block_words
    return table.select("number", "slot", F.pmod(F.xxhash64(F.lit(seed), "number", "slot"), F.col("shards")).alias("shard"),
                        block.alias("block"), F.least(F.lit(block_words), F.col("goal") - before).alias("takes"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """For every row its ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` words (repeats counted) and ``spans``: which words go to which
    ``shard`` and ``slot``.

    NULL and empty texts have no words and nothing is taken from them; a NULL
    source is a source of its own. Repeated rows count each. Columns named in
    ``keep`` are passed on; others are not read.
    """
    checkpoint_dir(docs.sparkSession)
    sizes = docs.select("doc_id", *keep, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    targets = source_targets(sizes).checkpoint()
    parts = sizes.count() // _ROWS_AT_ONCE + 1
    # Positions in the source's stream: inside parts of a few documents first, then the parts' own offsets.
    rows = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts))))
    order = Window.partitionBy("number", "part").orderBy("doc_id", "size")
    rows = (rows.withColumn("row", F.row_number().over(order))
            .withColumn("within", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    offsets = (rows.groupBy("number", "part").agg(F.sum("size").alias("words"))
               .withColumn("offset", F.sum("words").over(Window.partitionBy("number").orderBy("part")) - F.col("words")).drop("words"))
    placed = rows.join(offsets, ["number", "part"]).withColumn("begin", F.col("within") + F.col("offset")).drop("within", "offset").checkpoint()
    first, last = F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words)
    pieces = (placed.where("size > 0").select("number", "part", "row", "begin", "size", F.explode(F.sequence(first, last)).alias("block"))
              .join(slots(targets, block_words, seed).hint("merge"), ["number", "block"]))  # too many slots to broadcast
    start = F.greatest(F.lit(0), F.col("block") * block_words - F.col("begin"))
    end = F.least(F.col("size"), F.col("block") * block_words + F.col("takes") - F.col("begin"))
    taken = (pieces.select("number", "part", "row", F.struct("shard", "slot", start.alias("start"), end.alias("end")).alias("span"))
             .where("span.end > span.start").groupBy("number", "part", "row")
             .agg(F.sum(F.col("span.end") - F.col("span.start")).alias("taken"), F.sort_array(F.collect_list("span")).alias("spans")))
    return placed.join(taken, ["number", "part", "row"], "left").select(
        "doc_id", *keep, "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "spans")


def source_mix(spark, folder: str) -> DataFrame:
    """How many words the mix takes from every document in ``folder``."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).drop("spans")
