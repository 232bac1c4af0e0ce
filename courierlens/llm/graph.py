"""Connected components, and groups of candidates compared in bounded blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.tables import store


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph ``edges(a, b)``: ``id``, ``component``.

    ``component`` is the smallest id reachable. Ids without an edge to another id, and edges with a
    null end, don't appear. Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each takes a grouped minimum and a
    join, so a hub is never gathered in one place, and the number of passes grows with the logarithm
    of the longest path.
    """
    links = store(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "links")
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        joined = wide.join(least, "u")
        pulled = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = store(pulled.union(least).distinct(), "links")
        if _is_forest_of_stars(stars):
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct())
        links = stars


def _is_forest_of_stars(links: DataFrame) -> bool:
    """True if every ``u`` has one ``v`` and no ``v`` is itself a ``u``."""
    sides = links.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    mixed = sides.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return mixed.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def families(rows: DataFrame) -> DataFrame:
    """Group the ids that share buckets, directly or through others: ``id``, ``family``.

    ``rows`` has ``id`` and ``buckets``, an array of bucket keys. Any two ids with a common bucket
    fall into the same family, so later comparisons stay within a family and meet each pair once.
    Ids that share no bucket don't appear.
    """
    listed = rows.select("id", F.explode("buckets").alias("bucket"))
    heads = listed.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("tail")).where("head <> tail")
    return components(listed.join(heads.select("bucket", "head"), "bucket").select(
        F.col("head").alias("a"), F.col("id").alias("b"))).select("id", F.col("component").alias("family"))


def block_pairs(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """Deal the members of each family to blocks, so that every pair of a family meets exactly once.

    Adds ``task`` (the group to compare in one go), ``side`` (0 or 1) and ``whole``. A family whose
    ``weight`` is at most ``most`` is compared whole, together with other small ones. A larger one is
    cut into parts of about that weight; a task then holds one part (``whole``), or two parts whose
    rows are compared across the sides only.
    """
    sizes = members.groupBy("family").agg(F.sum(weight).alias("_weight"))
    total = sizes.agg(F.coalesce(F.sum("_weight"), F.lit(0)).alias("w")).first()["w"]
    shared = int(total // most) + 1
    cut = members.join(sizes.where(F.col("_weight") > most), "family", "left").withColumn(
        "_parts", F.coalesce(F.ceil(F.col("_weight") / most), F.lit(1)).cast("int"))
    part = F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int")
    low, high = F.least(F.col("_part"), F.col("_other")), F.greatest(F.col("_part"), F.col("_other"))
    small = F.concat(F.lit("s"), F.pmod(F.xxhash64("family"), F.lit(shared)).cast("string"))
    large = F.concat_ws("-", F.lit("f"), F.col("family").cast("string"), low.cast("string"), high.cast("string"))
    return (cut.withColumn("_part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
            .withColumn("task", F.when(F.col("_parts") == 1, small).otherwise(large))
            .withColumn("side", (F.col("_part") > F.col("_other")).cast("int"))
            .withColumn("side", F.when(F.col("_part") == F.col("_other"), 0).otherwise(F.col("side")))
            .withColumn("whole", F.col("_part") == F.col("_other"))
            .drop("_weight", "_parts", "_part", "_other"))
