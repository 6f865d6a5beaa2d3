"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to be taken ``target / size`` times.
The expected copies are summed along the source, one offset drawn for the
source is added, and a document is taken once for each whole number its stretch
of the sum crosses.  Documents stand in order of size, so short and long ones
are taken in proportion and a source's words come close to its target.

No source is sorted as a whole: its documents fall into blocks of similar size,
large blocks are split by a hash of the id, and a block's place in the sum
follows from the counts of the blocks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.materialize import materialize


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeat: float) -> DataFrame:
    """Per source, the words the mix should take: ``source, source_size, target``.

    ``sizes`` has one row per source.  Sources in code-point order (null last)
    take the weights in turn and share ``share`` times all words; none gets more
    than ``repeat`` times its size, and what it leaves is shared out again by
    weight.  That is the level ``x`` at which ``least(repeat * size, x * weight)``
    adds up to the whole, found by going through the sources from the one that
    fills up first.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    filling = Window.orderBy("level", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("level", F.col("source").isNull(), "source").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(repeat)))
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("whole", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "shared",
            (F.col("whole") - F.coalesce(F.sum("most").over(filling), F.lit(0.0))) / F.sum("weight").over(rest),
        )
        # It grows while the sources before are filled up, and falls after that.
        .withColumn("x", F.max("shared").over(everything))
        .select(
            "source",
            "source_size",
            F.least("most", F.col("x") * F.col("weight")).alias("target"),
        )
    )


def _offset(source: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by source and seed; a multiple of 2**-20, so sums stay exact."""
    return F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    repeat: float = 2.0,
    seed: int = 42,
    block_rows: int = 50_000,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id, key`` (a hash of id, source and text),
    ``size`` (words), ``source_size, target`` (its source's) and ``copies``.  Equal input gives
    equal output.  Empty and null texts have size 0; null ids and sources are
    values like any other.  Rows equal in id, source and text may get different
    copies, which of them gets which is arbitrary.  One row per source is
    handled in one task; blocks of about ``block_rows`` documents bound the rest.
    """
    rows = materialize(
        documents.select(
            documents[id_column].alias("id"),
            documents[source_column].alias("source"),
            F.xxhash64(id_column, source_column, text_column).alias("key"),
            word_count(text_column).alias("size"),
        )
        # Sizes within about six per cent of each other fall into one band.
        .withColumn("band", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 12).cast("int"))
    )
    bands = rows.groupBy("source", "band").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(
        bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeat
    )
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    placed = (
        rows.alias("l")
        .join(bands.alias("b"), F.col("l.source").eqNullSafe(F.col("b.source")) & (F.col("l.band") == F.col("b.band")))
        .select("l.*", F.pmod(F.xxhash64(F.lit(seed), "key"), blocks).alias("block"))
    )
    before = (
        placed.groupBy("source", "band", "block")
        .agg(F.count("*").alias("n"))
        .withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("band", "block")))
        .select("source", "band", "block", (F.col("upto") - F.col("n")).alias("before"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    )
    in_block = Window.partitionBy("source", "band", "block").orderBy("size", F.xxhash64(F.lit(seed), "key"), "key")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.col("before") + F.col("place")
    offset = _offset(F.col("l.source"), seed)
    return (
        placed.withColumn("place", F.row_number().over(in_block))
        .alias("l")
        .join(
            before.alias("b"),
            F.col("l.source").eqNullSafe(F.col("b.source"))
            & (F.col("l.band") == F.col("b.band"))
            & (F.col("l.block") == F.col("b.block")),
        )
        .select(
            "id",
            "key",
            "size",
            "source_size",
            "target",
            (F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)).alias("copies"),
        )
    )


def mixed_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options
) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, all columns kept."""
    taken = (
        mix_sources(documents, id_column, text_column, source_column, **options)
        .groupBy("key")
        .agg(F.collect_list("copies").alias("copies"))
    )
    rows = documents.select(
        F.xxhash64(id_column, source_column, text_column).alias("key"), F.struct("*").alias("row")
    ).withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0))))
    copies = F.element_at("copies", F.col("nth"))
    return (
        rows.join(taken, "key")
        .where(copies > 0)
        .select("row", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
        .select("row.*")
    )
