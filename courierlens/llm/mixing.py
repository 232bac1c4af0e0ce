"""Mixing sources to target weights: repetition rates per source, then whole copies of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.tables import store

MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that are drawn together.
DRAW_SIZE = 10_000


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame) -> DataFrame:
    """``weight`` 1, 2, 3, 1, 2, 3 ... for the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``sources(source_size, weight, ...)``: the words to take from each.

    All sizes together are shared by weight. A target stops at ``MOST_COPIES`` times its source's
    size, and the excess is shared again by weight until no target is above. The sources reach their
    limits in the order of limit over weight, so one running sum finds which of them do. The rows are
    sources, not documents, and few enough for one ordered window.
    """
    limit = F.col("source_size") * MOST_COPIES
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sources.withColumn("_level", left / weights)
    full = limit / F.col("weight") <= F.col("_level")
    common = F.first(F.when(~full, F.col("_level")), ignorenulls=True).over(every)
    return level.withColumn("target", F.when(full, limit.cast("double")).otherwise(
        F.col("weight") * common)).drop("_level")


def draw_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``copies`` to ``docs(id, source, size)``: the floor of the source's rate, or one more.

    The extra copy comes with a probability equal to the rate's fraction. The draw is seeded by
    hashes, so reruns agree. Documents of similar size are drawn together, at even steps from one
    hashed starting point, which keeps the words taken close to the target. A source is drawn in
    hashed parts of about ``DRAW_SIZE`` documents, so no task holds a large source whole.
    """
    rates = targets.select("source", "source_size", "target", "documents", F.when(
        F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    joined = docs.withColumnRenamed("source", "_source").join(
        rates, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("documents") / DRAW_SIZE))
    start = (F.pmod(F.xxhash64("source", "part"), F.lit(1_000_003)) / 1_000_003.0)
    place = F.row_number().over(Window.partitionBy("source", "part").orderBy("size", F.xxhash64("id"), "id"))
    fraction = F.col("rate") - F.floor("rate")
    extra = F.floor(F.col("_place") * fraction + start) - F.floor((F.col("_place") - 1) * fraction + start)
    return (joined.withColumn("part", part).withColumn("_place", place)
            .withColumn("copies", (F.floor("rate") + extra).cast("int")).drop("_place", "part", "documents"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: ``id, source, size, source_size, target, rate, copies``.

    Sizes are words. Documents without words don't count towards a target and are taken at their
    source's rate. Null sources form one source; an empty source has the rate 0. Rows that repeat an
    id are drawn apart. An empty table gives an empty result. The columns named in ``keep`` come along.
    """
    sized = store(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              word_count(F.col(text_col)).alias("size"), *keep), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    return draw_copies(sized, source_targets(cycling_weights(sources)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as the mixing plan takes it.

    All columns come back as they are. Each row has its own number of copies, also where ids are null
    or repeat; for that, the rows are stored once with a number each.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "mixed-rows")
    plan = mixing_plan(rows, id_col, text_col, source_col, ("_row",)).where("copies > 0").select("_row", "copies")
    times = F.explode(F.sequence(F.lit(1), F.col("_copies")))
    return (rows.join(plan.withColumnRenamed("copies", "_copies"), "_row")
            .withColumn("_copy", times).select(*docs.columns))
