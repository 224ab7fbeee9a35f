"""Shards of near equal size from a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import discard, documents, saved

#: A row's place in a dimension: 20 bits of its value, 34 of its text's hash, 9 of its own. Equal texts are neighbours.
VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 34, 9
PLACE_BITS = VALUE_BITS + TEXT_BITS + ROW_BITS
#: The search for a median looks at this many bits at a time; its last step but one tells texts apart.
STEP_BITS = 9
#: A median is found when at most this share of a node's bytes lies beside it.
TOLERANCE = 0.001
NUMBERED_ROWS = 50_000


def text_dimensions() -> dict[str, Column]:
    """Metadata that follows from the text alone, so that copies of a text share it."""
    text = F.coalesce("text", F.lit(""))
    chars = F.char_length(text)
    return {
        "length": F.log2(F.octet_length(text) + F.lit(1)),
        "bytes_per_char": F.octet_length(text) / F.greatest(chars, F.lit(1)),
        "chars_per_line": F.log2(F.lit(1) + chars / (chars - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1)),
    }


def _split_points(rows: DataFrame, nodes: DataFrame, whole: int) -> DataFrame:
    """Each node's weighted median: the first place whose rows go right.

    All nodes are searched at once: sums over equal steps show in which step
    the median lies, then that step is divided, until little lies in it. Equal
    texts of up to ``whole`` bytes together stay on one side, the nearer one.
    ``nodes``: node, dim, share (of the bytes that go left), total.
    """
    earlier = []
    found = nodes.select("*", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before"), F.lit(False).alias("done"))
    for left in range(PLACE_BITS - STEP_BITS, -STEP_BITS, -STEP_BITS):
        shift, here = max(left, 0), F.element_at("places", F.col("dim"))
        inside = rows.join(F.broadcast(found.filter(~F.col("done"))), "node").filter(F.shiftright(here - F.col("low"), shift + STEP_BITS) == 0)
        step = F.shiftright(here - F.col("low"), shift)
        sums = inside.groupBy("node", step.alias("step")).agg(F.sum("size").alias("size")).join(F.broadcast(found), "node")
        below = F.sum("size").over(Window.partitionBy("node").orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
        below = F.col("before") + F.coalesce(below, F.lit(0))
        sums = sums.withColumn("below", below).filter(F.col("below") <= F.col("total") * F.col("share"))
        last = sums.groupBy("node").agg(F.max_by(F.struct("step", "below", "size"), "step").alias("at"))
        little = F.col("at.size") <= F.col("total") * TOLERANCE
        # Whole texts, or at last whole rows, go to the side that comes closer to its share.
        undivided = little | (F.col("at.size") <= whole) if shift == ROW_BITS else F.lit(shift == 0)
        beyond = undivided & (F.col("total") * F.col("share") - F.col("at.below") > F.col("at.size") / 2)
        narrowed = found.join(F.broadcast(last), "node", "left").select(
            "node", "dim", "share", "total",
            F.when(F.col("at").isNull(), F.col("low")).otherwise(F.col("low") + F.shiftleft(F.col("at.step") + beyond.cast("long"), shift)).alias("low"),
            F.coalesce("at.below", "before").alias("before"),
            (F.col("done") | little | undivided).alias("done"),
        )
        found = saved(narrowed, "shard-medians")
        discard(*earlier)
        earlier = [found]
        if shift == 0 or found.filter(~F.col("done")).isEmpty():
            break
    return found


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Deals all documents into ``shards`` (or as many as ``target_bytes`` asks for) of near equal bytes.

    The rows are split at the weighted median of their widest dimension, again
    and again, until every leaf has its target. Copies of a text stay in one
    shard unless they outweigh the largest document. Returns ``doc_id``, ``size``
    (UTF-8 bytes plus 1; a null text has none), ``text_crc32``, ``shard`` and
    ``slot``, the gapless place in the shard. Null dimensions count as their
    smallest value, repeated rows are all kept, an empty table gives no rows.
    """
    dims = dimensions or text_dimensions()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.array([c.cast("double") for c in dims.values()]).alias("values"),
    ).withColumn("row", F.monotonically_increasing_id())
    rows = stored = saved(rows.withColumn("node", F.lit(1).cast("long")), "shard-rows")
    ends = [f(F.col("values")[i]) for i in range(len(dims)) for f in (F.min, F.max)]
    total, largest, *bounds = rows.agg(F.sum("size"), F.max("size"), *ends).first()
    if total is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.col("row").alias("slot"))
    leaves = shards or math.ceil(total / target_bytes)
    spans = [(low or 0.0, (high or 0.0) - (low or 0.0)) for low, high in zip(bounds[::2], bounds[1::2])]
    tie = F.shiftleft(F.shiftrightunsigned("text_hash", 64 - TEXT_BITS), ROW_BITS) + F.shiftrightunsigned(F.xxhash64("doc_id", "row"), 64 - ROW_BITS)
    levels = [F.coalesce(((F.col("values")[i] - low) / (span or 1.0) * (2**VALUE_BITS - 2)).cast("long"), F.lit(0)) for i, (low, span) in enumerate(spans)]
    rows = rows.withColumn("places", F.array([F.shiftleft(v, TEXT_BITS + ROW_BITS) + tie for v in levels])).drop("values", "text_hash")
    parts = {1: leaves}
    while max(parts.values()) > 1:
        widths = [F.max(F.col("places")[i]) - F.min(F.col("places")[i]) for i in range(len(dims))]
        counts = rows.sparkSession.createDataFrame([(n, k, k // 2 / k) for n, k in parts.items() if k > 1], "node long, leaves long, share double")
        widest = F.array_position(F.array(widths), F.greatest(*widths)) if len(widths) > 1 else F.lit(1)
        nodes = rows.groupBy("node").agg(widest.cast("int").alias("dim"), F.sum("size").alias("total")).join(F.broadcast(counts), "node")
        nodes = saved(nodes.select("node", "dim", "share", "total"), "shard-nodes")
        splits = _split_points(rows, nodes, largest)
        right = F.coalesce((F.element_at("places", F.col("dim")) >= F.col("low")).cast("long"), F.lit(0))
        halves = rows.join(F.broadcast(splits.select("node", "dim", "low")), "node", "left").withColumn("node", F.col("node") * 2 + right)
        rows = saved(halves.drop("dim", "low"), "shard-rows")
        discard(stored, nodes, splits)
        stored = rows
        parts = {2 * n + side: size for n, k in parts.items() for side, size in ((0, k // 2 or k), (1, k - k // 2)) if k > 1 or side == 0}
    order = rows.sparkSession.createDataFrame([(n, i) for i, n in enumerate(sorted(parts))], "node long, shard int")
    return _with_slots(rows.join(F.broadcast(order), "node")).select("doc_id", "size", "text_crc32", "shard", "slot")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Adds ``block``: one for each shard, and one more for every ``NUMBERED_ROWS`` rows that it has."""
    blocks = rows.groupBy("shard").agg(F.ceil(F.count("*") / NUMBERED_ROWS).alias("blocks"))
    return rows.join(F.broadcast(blocks), "shard").withColumn("block", F.pmod(F.xxhash64("row"), "blocks")).drop("blocks")


def _with_slots(rows: DataFrame) -> DataFrame:
    """Numbers each shard's rows from 0 without gaps, in many small windows."""
    rows = in_blocks(rows)
    counts = rows.groupBy("shard", "block").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "block", F.coalesce(before, F.lit(0)).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row"))
    return rows.withColumn("n", number).join(F.broadcast(starts), ["shard", "block"]).withColumn("slot", F.col("first") + F.col("n") - 1)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder in eight shards of near equal bytes."""
    shards = kd_shards(documents(spark, folder), shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
