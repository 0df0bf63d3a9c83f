"""Read and write compact files of token ids, sorted by document id.

Each token id is replaced by its corpus frequency rank, so the 256 most frequent take one byte, and
the ranks are encoded with `varbyte`. Each file is self-contained and little-endian:

    file   "TLTOKEN1", u32 number of ranks, u32 id of each rank, blocks
    block  u32 documents, u64 ids, u64 data bytes, u32 CRC-32 of the rest of the block,
           for each document (i64 doc_id, u8 doc_id is null, u32 ids), control bytes, data bytes
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.execution import get_core_count
from tidelog.llm import varbyte
from tidelog.llm.filesets import read_files, read_manifest, write_files
from tidelog.llm.text_encoder import TextEncoder
from tidelog.llm.workers import batch_by_size, map_slices, iter_rows, encode_utf8
from tidelog.storage.scratch import scratch_scope, stage

DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_MAGIC = b"TLTOKEN1"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<IQQI")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])

_ENCODE_BATCH_SIZE = 5_000
_BLOCK_BYTES = 1 << 18
_MIN_FILE_TOKENS = 1 << 20


@scratch_scope()
def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, file_tokens: int = 1 << 26
) -> None:
    """Tokenize each `text` and write the ids to the directory `path` in ascending `doc_id` order.

    Texts are encoded once and never shuffled; their token ids are staged, counted and sorted into
    files of about `file_tokens` tokens. A null or empty text produces only the EOS id, and long
    texts are never truncated. Null doc_ids sort first. Rows with the same doc_id are all written,
    ordered by a hash of their token ids. Empty input produces a directory with no token files.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = encoder.id_type
    ids = map_slices(
        lambda texts: broadcast_encoder.value.encode(texts),
        "binary",
        encode_utf8("text"),
        _ENCODE_BATCH_SIZE,
    )
    encoded = docs.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    # The row id lets range partitioning spread identical rows across files.
    tiebreakers = {
        "ids_hash": F.xxhash64("ids"),
        "row": F.monotonically_increasing_id(),
    }
    encoded = stage(encoded.withColumns(tiebreakers), compression="zstd")

    counts = _count_token_ids(encoded, id_type, encoder.id_count)
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ranked_ids = spark.sparkContext.broadcast(ids_by_frequency.astype("<u4"))
    n_tokens = int(counts.sum())
    n_files = max(
        n_tokens // file_tokens + 1,
        min(8 * get_core_count(spark), n_tokens // _MIN_FILE_TOKENS),
    )
    sort_keys = ("doc_id", *tiebreakers)
    sorted_docs = encoded.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_files(
        sorted_docs.select("doc_id", "ids"),
        path,
        ".tokens",
        lambda rows, stream: _write_file(rows, stream, ranked_ids.value, id_type),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` holds little-endian unsigned 32-bit
    integers, readable with `numpy.frombuffer`. A corrupt or truncated file raises ValueError.
    """
    # The unpartitioned window is safe because there is only one row per file.
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("units").over(preceding_files), F.lit(0))
    files = read_manifest(spark, path).withColumn("start", start)
    return read_files(files, DOCUMENT_SCHEMA, _read_file)


def _count_token_ids(
    encoded: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id. Task outputs and the result have at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for _, ids in _iter_blocks(iter_rows(batches), id_type):
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    merged_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[merged_counts["id"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


def _iter_blocks(
    rows: Iterator[dict], id_type: np.dtype
) -> Iterator[tuple[list[dict], np.ndarray]]:
    for block in batch_by_size(rows, lambda row: len(row["ids"]), _BLOCK_BYTES):
        yield block, np.frombuffer(b"".join(row["ids"] for row in block), id_type)


def _write_file(
    rows: Iterator[dict], stream: BinaryIO, ranked_ids: np.ndarray, id_type: np.dtype
) -> int:
    rank_by_id = np.zeros(ranked_ids.max() + 1, np.uint32)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))
    stream.write(_FILE_HEADER.pack(_MAGIC, len(ranked_ids)) + ranked_ids.tobytes())
    tokens_written = 0
    for block, ids in _iter_blocks(rows, id_type):
        documents = [
            (
                row["doc_id"] or 0,
                row["doc_id"] is None,
                len(row["ids"]) // id_type.itemsize,
            )
            for row in block
        ]
        control, data = varbyte.encode(rank_by_id.take(ids))
        body = np.array(documents, _DOCUMENT).tobytes() + control + data
        stream.write(
            _BLOCK_HEADER.pack(len(block), len(ids), len(data), zlib.crc32(body)) + body
        )
        tokens_written += len(ids)
    return tokens_written


def _read_file(stream: BinaryIO, file: dict) -> Iterator[dict]:
    def read_exact(size: int) -> bytes:
        content = stream.read(size)
        if len(content) < size:
            raise ValueError(f"{file['path']} is cut off")
        return content

    magic, rank_count = _FILE_HEADER.unpack(read_exact(_FILE_HEADER.size))
    if magic != _MAGIC:
        raise ValueError(f"{file['path']} is not a token file")
    ranked_ids = np.frombuffer(read_exact(4 * rank_count), "<u4")
    offset = file["start"]
    while offset < file["start"] + file["units"]:
        n_docs, n_ids, n_bytes, checksum = _BLOCK_HEADER.unpack(
            read_exact(_BLOCK_HEADER.size)
        )
        sizes = (
            n_docs * _DOCUMENT.itemsize,
            varbyte.get_control_length(n_ids),
            n_bytes,
        )
        doc_table, control, data = map(read_exact, sizes)
        if zlib.crc32(doc_table + control + data) != checksum:
            raise ValueError(f"{file['path']} has a damaged block")
        documents = np.frombuffer(doc_table, _DOCUMENT)
        ids = ranked_ids.take(varbyte.decode(control, data, n_ids))
        lengths = documents["n_tokens"].astype(np.int64)
        ends = lengths.cumsum()
        yield {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            ),
            "start": offset + ends - lengths,
            "n_tokens": lengths,
            "ids": [part.tobytes() for part in np.split(ids, ends[:-1])],
        }
        offset += n_ids
