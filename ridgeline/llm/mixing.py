"""Mixing sources to target weights.

The words of each source form one long stream, packed into blocks of a fixed
length. A source's target says how many slots of the mix it fills, and a
multinomial draw says how many of them each output shard gets. The slots of a
source are numbered shard after shard, and a pseudorandom permutation of the
source's blocks gives each slot its block. Slots and documents then meet in a
join by block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridgeline.llm.prefix_sums import running_totals
from ridgeline.llm.tables import ROWS_PER_RUN, WORD, file_order, scan, word_count
from ridgeline.sources.storage import cut_lineage

#: Words in a block.
BLOCK = 1024
#: The mix has this many words for each word of the input.
SHARE = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2
#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Blocks that one row of the block table expands into, and about as many as
#: one task puts in their permuted order.
BLOCKS_PER_ROW = 16_384


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source: (source, source_size) gains ``target``.

    Targets are proportional to the weights and together ``SHARE`` times all
    words. A target stops at ``MOST_REPEATS`` times its source's size and the
    excess goes to the others by weight. Sources are ordered by the size they
    reach their stop at, relative to weight; those up to some point stop, and
    all later ones share what is left.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1)
    )
    stop = F.col("source_size") * MOST_REPEATS
    by_stop = W.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_stop.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("stop").over(earlier), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = sizes.withColumn("weight", weight).withColumn("stop", stop).withColumn("level", left / weights_left)
    # the first source below its stop sets the level of all later ones
    free = F.when(F.col("stop") / F.col("weight") >= F.col("level"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(by_stop.rowsBetween(W.unboundedPreceding, 0))
    return levels.select(
        "source",
        "source_size",
        F.coalesce(F.col("weight") * level, F.col("stop")).cast("double").alias("target"),
    )


def _permuted(targets: DataFrame) -> DataFrame:
    """Every block of every source with its ``slot`` in each turn.

    The order of hashes is the permutation. Only the last block of a source,
    which may be short, keeps its place, so slot k always starts after k full
    blocks.
    """
    blocks = targets.filter("source_size > 0").select(
        "source",
        "source_size",
        F.round("target").cast("long").alias("wanted"),
        F.ceil(F.col("source_size") / BLOCK).alias("blocks"),
        F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("turn"),
    )
    left = F.least(F.col("wanted") - F.col("turn") * F.col("source_size"), "source_size")
    rows = (
        blocks.withColumn("left", left)
        .filter("left > 0")
        .withColumn("row", F.explode(F.expr(f"sequence(0L, (blocks - 1) div {BLOCKS_PER_ROW})")))
        .repartition("source", "turn", "row")
    )
    first = F.col("row") * BLOCKS_PER_ROW
    last = F.least(first + BLOCKS_PER_ROW, "blocks") - 1
    parts = F.ceil(F.col("blocks") / BLOCKS_PER_ROW)
    draw = F.shiftrightunsigned(F.xxhash64("source", "turn", "block"), 33)
    spread = F.floor(F.col("draw") * parts / 2**31)
    numbered = (
        rows.withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("draw", draw)
        .withColumn("part", F.when(F.col("block") == F.col("blocks") - 1, parts).otherwise(spread))
        .select("source", "turn", "left", "block", "draw", "part")
    )
    return running_totals(numbered, {"slot": F.lit(1)}, ["part"], ["draw", "block"], ["source", "turn"])


def draw_slots(targets: DataFrame, shards: int) -> DataFrame:
    """Slots of the mix: source, turn, slot, shard, block and words to take.

    Turn 0 goes through a source's blocks once, turn 1 a second time. Only the
    last slot of a source takes less than its block, so that the source's
    words meet the rounded target exactly.

    Each slot of a source is one trial of a multinomial draw in which all
    shards are equally likely. A shard gets as many slots as it has drawn,
    next to each other, so its blocks are chosen by the permutation alone.
    """
    take = F.least(F.col("left") - F.col("slot") * BLOCK, F.lit(BLOCK))
    slots = cut_lineage(_permuted(targets).withColumn("take", take).filter("take > 0"))
    trial = F.pmod(F.xxhash64(F.lit("shard"), "source", "turn", "slot"), F.lit(shards)).cast("int")
    drawn = slots.groupBy("source", "turn", trial.alias("shard")).agg(F.count("*").alias("n"))
    upto = W.partitionBy("source", "turn").orderBy("shard")
    ends = (
        drawn.withColumn("end", F.sum("n").over(upto))
        .groupBy(F.col("source").alias("_source"), F.col("turn").alias("_turn"))
        .agg(F.sort_array(F.collect_list(F.struct("end", "shard"))).alias("ends"))
    )
    shard = F.filter("ends", lambda e: e["end"] > F.col("slot"))[0]["shard"]
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("turn") == F.col("_turn"))
    return slots.join(ends, same).select("source", "turn", "slot", shard.alias("shard"), "block", "take")


def mix_sources(documents: DataFrame, shards: int = 16) -> tuple[DataFrame, DataFrame]:
    """The words that a mix of ``documents`` takes.

    ``documents`` is a table read from Parquet files. Returns its documents
    (_file, _row, doc_id, source, size, source_size, target, start) and the
    pieces of them in the mix (_file, _row, turn, shard, slot, from, words):
    words ``from`` up to ``from + words`` of the document, counted from 0.

    Null sources are one source. Null texts have no words, and documents
    without words have no pieces. Equal rows are separate documents. The same
    stored table always gives the same mix.
    """
    narrow = cut_lineage(
        file_order(documents).select(
            "_file",
            "_row",
            F.floor(F.col("_row") / ROWS_PER_RUN).alias("_run"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
        )
    )
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes))
    starts = running_totals(narrow, {"start": F.col("size")}, ["_file", "_run"], ["_row"], ["source"])
    known = targets.withColumnRenamed("source", "_source")
    placed = cut_lineage(
        starts.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_run")
    )
    end = F.col("start") + F.col("size")
    covered = F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))
    stretches = placed.filter("size > 0").select(
        "_file", "_row", "start", end.alias("end"), F.col("source").alias("_source"), F.explode(covered).alias("_block")
    )
    same_block = (F.col("_block") == F.col("block")) & F.col("_source").eqNullSafe(F.col("source"))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK)
    stop = F.least(F.col("end"), F.col("block") * BLOCK + F.col("take"))
    pieces = stretches.join(draw_slots(targets, shards), same_block).select(
        "_file",
        "_row",
        "turn",
        "shard",
        "slot",
        (begin - F.col("start")).alias("from"),
        (stop - begin).alias("words"),
    )
    return placed, pieces.filter("words > 0")


def mixed_documents(documents: DataFrame, shard_column: str | None = None) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    Each turn of the mix that takes words of a document gives one row: the
    text as it is where all of it is taken, else the words taken, joined by
    single spaces, with a line for each place of the text that they come from.
    ``n_chars``, where present, follows the text.

    With ``shard_column``, each output shard gets rows of its own, holding the
    words that it takes, and the column of that name says which shard it is.
    The table can then be written partitioned by it.
    """
    placed, pieces = mix_sources(documents)
    shard = [] if shard_column is None else ["shard"]
    turns = pieces.groupBy("_file", "_row", "turn", *[F.col(c).alias("_shard") for c in shard]).agg(
        F.sum("words").alias("_taken"), F.sort_array(F.collect_list(F.struct("from", "words"))).alias("_cuts")
    )
    sizes = placed.select("_file", "_row", F.col("size").alias("_size"))
    chosen = turns.join(sizes, ["_file", "_row"]).drop("turn")

    def cut(words: Column) -> Column:
        """The words taken; those from another place of the text begin a new line."""

        def piece(c: Column, number: Column) -> Column:
            before = F.get("_cuts", number - 1)
            follows = before["from"] + before["words"] == c["from"]
            gap = F.when(number == 0, "").when(follows, " ").otherwise("\n")
            return F.concat(gap, F.array_join(F.slice(words, c["from"].cast("int") + 1, c["words"].cast("int")), " "))

        return F.array_join(F.transform("_cuts", piece), "")

    # as the one element of an array, the words of a text are split only once
    words = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(F.transform(words, cut)[0])
    mixed = file_order(documents).join(chosen, ["_file", "_row"]).withColumn("text", text)
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    kept = [c for c in documents.columns if c != shard_column]
    return mixed.select(*kept, *[F.col("_shard").alias(shard_column) for _ in shard])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in all and for each output shard."""
    placed, pieces = mix_sources(scan(spark, tables_dir, "documents"))
    by_shard = pieces.groupBy("_file", "_row", "shard").agg(F.sum("words").alias("words"))
    taken = by_shard.groupBy("_file", "_row").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards")
    )
    return placed.join(taken, ["_file", "_row"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array()).alias("shards"),
    )
