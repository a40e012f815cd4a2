"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the
source's target over its size. Laid end to end in order of document size, these
expectations form a line for each source; a random offset shifts a ruler of unit
marks along it, and a document is taken once for each mark that falls on it.
Sorting by size makes the taken words follow the target closely, at most about
one document away.

The positions come from one range-partitioned sort of small rows, so a source
that holds most documents is spread over as many tasks as any other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.text import free_name, row_key, text_key, word_count

OFFSET_STEPS = 1 << 20


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``source_size``. Sources in code point order,
    null last, take the weights in turn and share the sum of all sizes by them.
    No target exceeds ``most`` times its source's size; what is over goes to the
    other sources by weight. There is one row per source, so one task orders them.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(turn) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Filled in order of cap over weight, the sources at their cap come first.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    level = weighed.withColumn("share", share)
    free = F.first(F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.col("share")),
                   ignorenulls=True).over(everything)
    return level.select("source", "source_size",
                        F.least(F.col("cap"), F.coalesce(free * F.col("weight"), F.col("cap"))).alias("target"))


def sample_copies(docs: DataFrame, weights: Sequence[float], most: float, seed: int = 0) -> DataFrame:
    """How often each document row is taken.

    Columns: ``doc_id, text_key, row_key, source, size`` (words), ``source_size,
    target, copies``. Rows that repeat a document have places of their own on the
    line, so they are taken as evenly as any others. A null text has size 0;
    sources without words get target 0 and no copies. The same rows give the
    same sample.
    """
    session.checkpoint_root(docs.sparkSession)
    keys = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), row_key(docs).alias("row_key"), "source",
                       word_count(F.col("text")).alias("size"))
    order = [F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("text_key"),
             F.col("row_key")]
    # The id of a row is its partition and its place there: sorted ranges give a global order. The spread
    # lets equal rows, whose order does not matter, lie in several ranges.
    place, spread = F.monotonically_increasing_id(), F.col("spread")
    ranked = (keys.withColumn("spread", place).checkpoint().repartitionByRange(*order, spread)
              .sortWithinPartitions(*order, spread).drop("spread").withColumn("place", place)
              .withColumns({"block": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
              .checkpoint())
    blocks = ranked.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("block", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("start"))
    placed = ranked.join(starts, "block").withColumn("rank", F.col("start") + F.col("place"))
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("rank").alias("first_rank"))
    targets = source_targets(totals.select("source", "source_size"), weights, most)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    sources = (totals.drop("source_size").join(targets.withColumnRenamed("source", "named"),
                                               F.col("source").eqNullSafe(F.col("named")))
               .select("named", "first_rank", "source_size", "target", offset.alias("offset"),
                       F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected")))
    at = F.col("rank") - F.col("first_rank")
    marks = lambda n: F.floor(n * F.col("expected") + F.col("offset"))
    return (placed.join(sources, F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "text_key", "row_key", "source", "size", "source_size", "target",
                    F.least(marks(at + 1) - marks(at), F.ceil(F.lit(float(most)))).alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float], most: float, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document row as often as it is taken; columns stay.

    Rows equal in all columns (maps aside) are gathered into one, which stands
    for the copies of all.
    """
    text, row, copy = (free_name(docs, n) for n in ("text_key", "row_key", "copy"))
    taken = (sample_copies(docs, weights, most, seed).groupBy(F.col("text_key").alias("taken_text"),
                                                              F.col("row_key").alias("taken_row"))
             .agg(F.sum("copies").alias("copies")).filter(F.col("copies") > 0))
    keyed = docs.withColumns({text: text_key(F.col("text")), row: row_key(docs)}).dropDuplicates([text, row])
    return (keyed.join(taken, (keyed[text] == taken["taken_text"]) & (keyed[row] == taken["taken_row"]))
            .select(*[keyed[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["copies"])).alias(copy))
            .drop(copy))
