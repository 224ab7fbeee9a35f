"""Keyed merges: dimension labels, upserts and append-only inserts.

The stored tables are large and the daily batch small. Removing the batch's
keys from a stored table is therefore done with the batch's key set as the
broadcast side when that set is provably small (its size is counted or
bounded by a counted size, never guessed), so the stored table is scanned
once and never shuffled. Above the
limit the same result comes from an ordinary shuffled anti join, which AQE
can split when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import model

# Most keys broadcast as a join side: 8 bytes each plus hash-map overhead
# stays well below a typical 1 GB broadcast ceiling at this count.
BROADCAST_KEY_LIMIT = 1_000_000


def without_keys(stored: DataFrame, keys: DataFrame, key: str, key_count: int | None = None) -> DataFrame:
    """``stored`` rows whose ``key`` is not in ``keys`` (a one-column frame of distinct keys).

    ``key_count`` is the number of rows of ``keys``, or a proven upper bound
    on it, if the caller knows one; otherwise it is counted here. Only a key
    set within the limit is broadcast.
    """
    n = keys.count() if key_count is None else key_count
    if n <= BROADCAST_KEY_LIMIT:
        return stored.join(F.broadcast(keys), key, "left_anti")
    return stored.join(keys, key, "left_anti")


def stored_matches(stored: DataFrame, keys: DataFrame, key: str, key_count: int | None = None) -> DataFrame:
    """The distinct ``key`` values of ``stored`` that also occur in ``keys``.

    With a small key set this scans one column of the stored table through a
    broadcast semi join; the result has at most ``key_count`` rows.
    """
    n = keys.count() if key_count is None else key_count
    side = F.broadcast(keys) if n <= BROADCAST_KEY_LIMIT else keys
    return stored.select(key).join(side, key, "left_semi").distinct()


def skip_stored(batch: DataFrame, stored: DataFrame, key: str, batch_key: str | None = None, key_bound: int | None = None) -> DataFrame:
    """Batch rows whose key is not already stored.

    Reduces the stored side to the keys the batch actually has before the
    anti join, so a huge stored table is scanned (one column) but never
    shuffled when the batch is small. ``key_bound`` is a proven upper bound
    on the batch's distinct keys (such as its source's row count); without
    it the keys are counted.
    """
    batch_key = batch_key or key
    keys = batch.select(F.col(batch_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    n = keys.count() if key_bound is None else key_bound
    known = stored_matches(stored, keys, key, n)
    return batch.join(known.withColumnRenamed(key, batch_key), batch_key, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, key: str, batch_key_count: int | None = None) -> DataFrame:
    """Insert new keys and replace every column of known ones with the batch's values.

    No column is merged with its stored value: a null in the batch overwrites.
    Columns are bound by name.
    """
    keys = batch.select(key).distinct()
    kept = without_keys(target, keys, key, batch_key_count)
    return kept.unionByName(batch.select(*target.columns))


def upsert_keeping(target: DataFrame, batch: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """As ``upsert``, but columns in ``keep`` keep their stored value on update and are null on insert."""
    b = batch.select(key, *[c for c in target.columns if c != key and c not in keep]).withColumn("_in_batch", F.lit(True))
    t = target.alias("t")
    joined = t.join(b.alias("b"), key, "full_outer")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in keep:
            out.append(F.col(f"t.{c}").alias(c))
        else:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return joined.select(*out)


def pick_label(pairs: DataFrame, key: str, label: str, avoid: str | None = model.NULL_TEXT) -> DataFrame:
    """One label per key: any label other than ``avoid`` first, then the smallest by code point.

    Labels are compared as stored (no trimming or case folding). Aggregation
    is partial per partition, so a key held by many rows is combined
    map-side before the shuffle.
    """
    if avoid is None:
        chosen = F.min(label)
    else:
        chosen = F.coalesce(F.min(F.when(F.col(label) != F.lit(avoid), F.col(label))), F.min(label))
    return pairs.groupBy(key).agg(chosen.alias(label))


def label_pairs(df: DataFrame, key: str, label: str) -> DataFrame:
    """(key, label) rows with neither null; repeated pairs stay repeated."""
    return df.select(key, label).dropna(how="any", subset=[key, label])
