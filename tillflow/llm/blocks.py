"""Corpus-wide lookups for every word, without shuffling the corpus.

One row per word or n-gram would shuffle many times the size of the text and cause skew on frequent
keys. Instead, documents are split into size-bounded *blocks*, which are materialized once and never
shuffled again. Each block sends only its *distinct* keys to hash-partitioned *shards*, which send
responses back. Requests and responses are exchanged as *payloads*: one row of compressed arrays
per (block, shard) pair.

There are no hot keys, because a block sends each key once regardless of its frequency. With as many
shards as blocks, each task processes about one block of data at any corpus size. For a very large
corpus, payloads shrink to single keys. These are processed in bulk without compression, so the
worst-case cost is that of one row per distinct key.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.llm.text import lengths_to_offsets
from tillflow.sources.scratch import bucket_count, materialize_bucketed, release

BLOCK_BYTES = 4 * 2**20

_BLOCK_COMPRESSION_LEVEL = 6
# Payloads below this size are not compressed. Compressed payloads are padded to at least this size.
_SMALL_PAYLOAD_BYTES = 512


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to roughly ``max_bytes``. An oversized row gets its own batch."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if len(batch) > 1 and batch.nbytes > max_bytes // 16:
            yield from split_batch(batch[: len(batch) // 2])
            yield from split_batch(batch[len(batch) // 2 :])
        elif len(batch):
            yield batch

    buffer, buffered_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return zstandard.compress(sink.getvalue(), _BLOCK_COMPRESSION_LEVEL)


def _deserialize_batch(serialized: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        zstandard.decompress(serialized.as_buffer())
    ).read_next_batch()


def _with_block_id(result: pa.Table, stored_block: pa.Table) -> pa.Table:
    return result.append_column(
        "block", pa.repeat(stored_block["block"][0], len(result))
    )


class BlockStore:
    """Rows split into size-bounded blocks, materialized in shared storage and bucketed by ``block`` ID.

    Materializing keeps each block identical across passes and after executor loss. ``prepare``
    optionally transforms a block's rows into the format that later passes need.
    """

    def __init__(
        self,
        rows: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda rows: rows,
    ):
        def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in rebatch(batches, block_bytes):
                yield pa.record_batch({"rows": [_serialize_batch(prepare(block))]})

        blocks_df = rows.mapInArrow(build_blocks, "rows binary").withColumn(
            "block", F.monotonically_increasing_id()
        )
        self._buckets = bucket_count(rows.sparkSession)
        self._stored = materialize_bucketed(blocks_df, "block")
        self.count = self._stored.count()

    def _share(self, share: tuple[int, int]) -> DataFrame:
        """Select one share of the blocks. Shares consist of whole buckets, so tasks for other buckets do no work."""
        share_index, num_shares = share
        return self._stored.filter(
            F.pmod(F.hash("block"), self._buckets) % num_shares == share_index
        )

    def map(
        self,
        func: Callable[[pa.RecordBatch], pa.Table],
        schema: str,
        share: tuple[int, int] = (0, 1),
    ) -> DataFrame:
        """Apply ``func`` to each block's rows and append the ``block`` ID to the result.

        ``share=(i, n)`` processes only the i-th of n disjoint subsets of the blocks.
        """

        def process_block(stored_block: pa.Table) -> pa.Table:
            return _with_block_id(
                func(_deserialize_batch(stored_block["rows"][0])), stored_block
            )

        return (
            self._share(share)
            .groupBy("block")
            .applyInArrow(process_block, f"{schema}, block long")
        )

    def map_with(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str | StructType,
        share: tuple[int, int] = (0, 1),
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the rows of ``responses_df`` with the same ``block`` ID."""

        def process_block(stored_block: pa.Table, responses: pa.Table) -> pa.Table:
            return _with_block_id(
                func(_deserialize_batch(stored_block["rows"][0]), responses),
                stored_block,
            )

        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        cogrouped = (
            self._share(share).groupBy("block").cogroup(responses_df.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            process_block, StructType([*fields]).add("block", "long")
        )

    def release(self) -> None:
        """Remove the stored blocks."""
        release(self._stored)


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array.

    Integers are byte-shuffled (bytes grouped by significance) so that small or sorted values compress well.
    Floats are not, since they repeat as whole values. uint64 values are hashes, so they use a fast level.
    """
    if values.dtype.kind == "f":
        return zstandard.compress(values.tobytes(), 1)
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(),
        -9 if values.dtype == np.uint64 else 1,
    )


def decompress_array(compressed: pa.Scalar, dtype: type) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a numeric array."""
    raw = np.frombuffer(zstandard.decompress(compressed.as_buffer()), np.uint8)
    if np.dtype(dtype).kind == "f":
        return raw.view(dtype)
    return (
        np.stack(raw.reshape(np.dtype(dtype).itemsize, -1), axis=1).view(dtype).ravel()
    )


def _convert_large_payloads(
    payloads: pa.Array, convert: Callable[[pa.Scalar], bytes]
) -> pa.Array:
    is_large = pc.binary_length(payloads).to_numpy() >= _SMALL_PAYLOAD_BYTES
    converted = pa.array(
        [convert(payloads[i]) for i in np.flatnonzero(is_large)], pa.binary()
    )
    return (
        converted
        if is_large.all()
        else pc.replace_with_mask(payloads, is_large, converted)
    )


def compress_payloads(raw: pa.Array, dtype: type) -> pa.Array:
    """Compress a binary column of raw numeric payloads, leaving small ones uncompressed."""
    return _convert_large_payloads(
        raw,
        lambda payload: compress_array(np.frombuffer(payload.as_buffer(), dtype)).ljust(
            _SMALL_PAYLOAD_BYTES
        ),
    )


def decompress_payloads(column: pa.ChunkedArray, dtype: type) -> pa.Array:
    """Decompress the output of ``compress_payloads`` into raw bytes."""
    return _convert_large_payloads(
        column.combine_chunks(),
        lambda payload: decompress_array(payload, dtype).tobytes(),
    )


def to_binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``values`` between consecutive offsets."""
    buffers = [
        (offsets * values.itemsize).astype(np.int32),
        np.ascontiguousarray(values),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def pack_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ``values`` as a column with one payload per slice between consecutive offsets."""
    return compress_payloads(to_binary_slices(values, offsets), values.dtype)


def unpack_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_column`` into values and offsets."""
    raw = decompress_payloads(column, dtype)
    offsets = (
        lengths_to_offsets(pc.binary_length(raw).to_numpy()) // np.dtype(dtype).itemsize
    )
    _, byte_offsets, data = raw.buffers()
    return (
        np.frombuffer(
            data, dtype, offsets[-1], np.frombuffer(byte_offsets, np.int32)[raw.offset]
        ),
        offsets,
    )


def unpack_all(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a payload column into a single concatenated array."""
    return unpack_column(column, dtype)[0]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return uint64 hashes in ascending order, along with their original indices.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low bits of its
    hash. The few hashes that differ only in those bits are re-sorted afterwards.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_indices = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[sort_indices]
    for prefix in np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    ):
        run = slice(
            np.searchsorted(sorted_hashes, prefix),
            np.searchsorted(sorted_hashes, prefix | index_mask, side="right"),
        )
        sort_indices[run] = sort_indices[run][
            np.argsort(sorted_hashes[run], kind="stable")
        ]
        sorted_hashes[run] = hashes[sort_indices[run]]
    return sorted_hashes, sort_indices


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.concatenate(
        [
            np.ones(min(len(sorted_values), 1), np.bool_),
            sorted_values[1:] != sorted_values[:-1],
        ]
    )


def shard_bounds(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard IDs and the offsets of their runs. ``shards`` must be in ascending order."""
    starts = np.flatnonzero(is_run_start(shards))
    return shards[starts].astype(np.int64), np.append(starts, len(shards))


def build_shard_payloads(shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Build one row per ``shard`` with its packed slice of each column. Inputs must be sorted by shard."""
    shard_ids, offsets = shard_bounds(shards)
    return pa.table(
        {"shard": shard_ids}
        | {name: pack_column(values, offsets) for name, values in columns.items()}
    )
