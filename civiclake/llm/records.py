"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A corpus is a folder of shards, each named after its first `doc_id` and made of two files:

    shard=<id>/kind=records/part-*   one frame per document, by ascending id
    shard=<id>/kind=index/part-*     per frame: int64 doc_id, int64 offset, int64 token count

    frame   = uint64 length, uint32 checksum of the length, payload, uint32 checksum of the payload
    payload = int64 doc_id, uint8 bytes per token id (2 or 4), token ids

Integers are little-endian. Checksums are zlib CRC-32 values, masked by a rotation and an addition
so that they remain reliable over data with embedded checksums. Both files end in `END_MARKER`.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from civiclake.llm.arrays import to_binary_array, lengths_to_offsets, iter_text_chunks
from civiclake.llm.corpus import deduplicate_by_id, texts
from civiclake.llm.tokens import Vocabulary

END_MARKER = b"END\n"
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<qB"
# Checksum mask constant from the Snappy framing format.
_MASK_DELTA = 0xA282EAD8
_RECORDS_PER_BATCH = 512


def write_records(
    docs: DataFrame, vocabulary: Vocabulary, path: str, shard_bytes: int = 32 * 2**20
) -> None:
    """Encode every document and write the corpus to `path`, which must not exist yet.

    A null or empty text is encoded as just the EOS token. Rows with a null id are dropped and the
    rest are deduplicated by id (`corpus.deduplicate_by_id`). A shard is closed once it reaches or
    exceeds `shard_bytes`. Files are written by Spark's own writer, so any file system that Spark
    supports works, and a retried task leaves no partial output.
    """

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames, index_entries = bytearray(), []
        for chunk in iter_text_chunks(batches):
            token_ids, bounds = vocabulary.encode(chunk["text"])
            doc_spans = zip(
                chunk["doc_id"].to_pylist(), pairwise(bounds.tolist()), strict=True
            )
            for doc_id, (start, end) in doc_spans:
                index_entries.append((doc_id, len(frames), end - start))
                frames += frame_record(doc_id, token_ids[start:end])
                if len(frames) >= shard_bytes:
                    yield _build_shard_files(frames, index_entries)
                    frames, index_entries = bytearray(), []
        if index_entries:
            yield _build_shard_files(frames, index_entries)

    files = (
        deduplicate_by_id(texts(docs))
        .orderBy("doc_id")
        .mapInArrow(encode_shards, "shard bigint, kind string, content binary")
    )
    # The text writer writes each value's bytes unchanged and appends the line separator.
    files.withColumn("content", col("content").cast("string")).write.partitionBy(
        "shard", "kind"
    ).text(path, compression="none", lineSep=END_MARKER.decode())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records under `path` as `doc_id`, `n_tokens` and `ids` (packed uint32 values).

    The read fails on a checksum mismatch or a truncated file.
    """

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, content in _iter_shard_contents(batches):
            records = _iter_records(content)
            while batch := list(islice(records, _RECORDS_PER_BATCH)):
                doc_ids, token_ids = zip(*batch, strict=True)
                token_counts = np.fromiter(map(len, token_ids), np.int64)
                packed_ids = to_binary_array(
                    np.concatenate(token_ids, dtype="<u4"),
                    lengths_to_offsets(token_counts),
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "n_tokens": token_counts, "ids": packed_ids}
                )

    files = _files(spark, path, "records")
    return files.mapInArrow(
        decode_records, "doc_id bigint, n_tokens bigint, ids binary"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's `doc_id`, `shard`, byte `offset`, `n_tokens` and global token offset `start`."""

    def decode_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, content in _iter_shard_contents(batches):
            index = np.frombuffer(content, INDEX_ENTRY)
            columns = {name: index[name] for name in INDEX_ENTRY.names}
            starts = lengths_to_offsets(index["n_tokens"])[:-1]
            yield pa.record_batch(
                {"shard": np.full(len(index), shard), **columns, "start": starts}
            )

    schema = "shard bigint, doc_id bigint, offset bigint, n_tokens bigint, start bigint"
    index = _files(spark, path, "index").mapInArrow(decode_index, schema)
    # The unpartitioned window is cheap because the running sum covers only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "shard", F.sum("total").over(preceding_shards).alias("before")
    ).fillna(0)
    return index.join(shard_offsets, "shard").select(
        "doc_id",
        "shard",
        "offset",
        "n_tokens",
        (col("start") + col("before")).alias("start"),
    )


def iter_shuffled_records(
    records_file: BinaryIO, index: bytes, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a shard's records in random order for a data loader, given its open file and index."""
    offsets = np.frombuffer(_strip_end_marker(index), INDEX_ENTRY)["offset"]
    for offset in np.random.default_rng(seed).permutation(offsets).tolist():
        records_file.seek(offset)
        yield read_record(records_file)


def frame_record(doc_id: int, token_ids: np.ndarray) -> bytes:
    """Encode one document as a length-prefixed, checksummed frame."""
    payload = struct.pack(_HEAD, doc_id, token_ids.itemsize) + token_ids.tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def read_record(stream: BinaryIO) -> tuple[int, np.ndarray]:
    """Read the frame at the current stream position and return its document id and token ids."""
    (length,) = struct.unpack(
        _LENGTH, _read_and_verify(stream, struct.calcsize(_LENGTH))
    )
    payload = _read_and_verify(stream, length)
    doc_id, bytes_per_id = struct.unpack_from(_HEAD, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEAD)
    )


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) % 2**32)


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(struct.calcsize(_CHECKSUM)) != _checksum(data):
        raise ValueError(f"corrupt record before byte {stream.tell()}")
    return data


def _iter_records(content: memoryview) -> Iterator[tuple[int, np.ndarray]]:
    stream = pa.BufferReader(content)
    while stream.tell() < len(content):
        yield read_record(stream)


def _build_shard_files(
    frames: bytearray, index_entries: list[tuple[int, int, int]]
) -> pa.RecordBatch:
    contents = pa.array(
        [frames, np.array(index_entries, INDEX_ENTRY).tobytes()], pa.binary()
    )
    return pa.record_batch(
        {
            "shard": [index_entries[0][0]] * 2,
            "kind": ["records", "index"],
            "content": contents,
        }
    )


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    file_path = col("_metadata.file_path")
    pattern = rf"/shard=(-?\d+)/kind={kind}/[^/]+$"
    return (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .filter(file_path.rlike(pattern))
        .select(
            regexp_extract(file_path, pattern, 1).cast("bigint").alias("shard"),
            "content",
        )
    )


def _iter_shard_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, memoryview]]:
    for batch in batches:
        for shard, content in zip(*batch.columns, strict=True):
            yield shard.as_py(), _strip_end_marker(content.as_buffer())


def _strip_end_marker(content: bytes | pa.Buffer) -> memoryview:
    view = memoryview(content)
    if bytes(view[-len(END_MARKER) :]) != END_MARKER:
        raise ValueError("truncated shard: the end mark is missing")
    return view[: -len(END_MARKER)]
