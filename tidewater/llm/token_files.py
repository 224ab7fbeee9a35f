"""Token ids of documents as ORC files that readers can prune and read stripe by stripe."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import documents
from tidewater.llm.tokens import encoder
from tidewater.session import new_work_dir

#: Token ids that are handed to the ORC writer at once, 8 MB.
BATCH_TOKENS = 2_000_000
ROWS = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes whole texts, each followed by ``end_id``, into ORC files in ascending ``doc_id`` order.

    Integer columns and ids are run-length encoded. Each file holds one range
    of ids in order, with row indexes and a Bloom filter on ``doc_id``, so a
    lookup skips other files, stripes and row groups. Null texts count as
    empty; rows with a null ``doc_id`` come first; repeated rows are all kept.
    """
    end = np.uint32(end_id).tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def table(part: int, start: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        ends = np.cumsum(sizes)
        lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(start + ends - sizes), pa.array(sizes), lists], schema=schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        ids_of = encoder(tokenizer_file).encode
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(ids_of(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= BATCH_TOKENS:
                    yield table(part, start, doc_ids, ids)
                    start, held, doc_ids, ids = start + held, 0, [], []
        if ids:
            yield table(part, start, doc_ids, ids)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    writer = ordered.mapInArrow(encode, ROWS).write.option("compression", "zstd")
    writer.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("orc.row.index.stride", 1000).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents, each with ``start``: the number of ids in all documents before it."""
    rows = spark.read.schema(ROWS).orc(path)
    # One row per file, so this table stays small.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("part", before.alias("part_start"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document its start, number of ids and the crc32 of its ids as little-endian unsigned 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_pylist()
            crcs = [zlib.crc32(ids[a:b].data) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(crcs, pa.int64())], schema=schema)

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def written_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of a folder's documents as ORC and describes what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_tokens(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_digests(read_tokens(spark, path))
