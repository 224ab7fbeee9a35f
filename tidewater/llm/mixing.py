"""Mixing sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import documents

#: A source's weight is its number of documents to this power: below 1, small sources gain.
TEMPERATURE_POWER = 0.7
#: Larger rates are drawn as a sum of draws at this rate at most, whose terms stay far from underflow.
DRAW_RATE = 16.0
#: Rates of so many sources fit a broadcast, a few MB; more sources are joined by shuffle.
BROADCAST_SOURCES = 100_000


def uniform(*parts: Column | str) -> Column:
    """A number from 0 (included) to 1 (excluded) that follows from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson(rate: Column, *key: Column) -> Column:
    """A Poisson number with mean ``rate``, found by inverting the distribution at a hash of ``key``."""
    draws = F.greatest(F.ceil(rate / DRAW_RATE).cast("int"), F.lit(1))
    mean = rate / draws

    def invert(draw: Column) -> Column:
        """The number of terms that must be summed to pass the uniform number."""
        start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.lit(0).alias("n"))
        # Beyond 100 terms the rest of a distribution with a mean of 16 is less than a double can show.
        steps = F.sequence(F.lit(1), F.lit(100))
        at = uniform(*key, draw)

        def add(seen: Column, k: Column) -> Column:
            term = seen["term"] * mean / k
            more = F.struct(term.alias("term"), (seen["sum"] + term).alias("sum"), k.alias("n"))
            return F.when(at >= seen["sum"], more).otherwise(seen)

        return F.aggregate(steps, start, add, lambda seen: seen["n"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), invert), F.lit(0), lambda a, b: a + b)


def target_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, size: int | None = None) -> DataFrame:
    """``source`` and ``rate``: how often each document of a source is to be repeated on average.

    ``weights`` gives each source's share of the result, in any unit; sources
    it leaves out get none. Without it, shares follow the sources' sizes to
    ``TEMPERATURE_POWER``. ``size`` is the number of documents of the result,
    by default as many as there are.
    """
    spark = docs.sparkSession
    counts = docs.groupBy("source").count()
    if weights is None:
        shares = counts.withColumn("weight", F.pow("count", F.lit(TEMPERATURE_POWER)))
    else:
        given = spark.createDataFrame([(name, float(w)) for name, w in weights.items()], "name string, weight double")
        shares = counts.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    total = shares.agg(F.sum("weight")).first()[0]
    whole = size if size is not None else counts.agg(F.sum("count")).first()[0]
    return shares.select("source", (F.col("weight") / F.lit(total or 1.0) * F.lit(whole or 0) / F.col("count")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeats each document by a Poisson number with its source's rate, in a globally shuffled order.

    Adds ``copy``, counted from 0 (a column of that name is replaced); a count
    of 0 leaves the document out. The same seed gives the same copies. Null
    sources are a source of their own. Every row draws for itself, also those
    that lack a doc_id or repeat another row.
    """
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "copy"]).alias("doc"), F.xxhash64("text").alias("text_hash"))
    same = ["doc.source", "doc.doc_id", "text_hash"]
    # Numbering moves whole documents, so it is left out where every number would be 1.
    unique = rows.groupBy(*same).count().filter("count > 1").isEmpty()
    rows = rows.withColumn("number", F.lit(1) if unique else F.row_number().over(Window.partitionBy(*same).orderBy("text_hash")))
    key = [F.col("doc.doc_id"), F.col("text_hash"), F.col("number")]
    rated = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
    counted = rated.select("doc", "text_hash", "number", poisson(F.col("rate"), F.lit(seed), *key).alias("n")).filter("n > 0")
    copies = counted.select("doc", "text_hash", "number", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    placed = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), *key, "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder, mixed so that small sources count for more than their size."""
    docs = documents(spark, folder)
    return mix(docs, target_rates(docs))
