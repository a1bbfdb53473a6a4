"""Serialise integer tables as compressed shuffle packets or memory-mappable files."""

import uuid
from collections.abc import Iterable, Mapping
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

from footcast.llm.arrays import run_start_mask


def encode_packet(*columns: np.ndarray) -> bytes:
    """Compress equal-length int64 columns, one byte plane at a time.

    The first column is delta-encoded if it is non-decreasing.
    """
    table = np.array(columns, "<i8")
    use_delta = bool(np.all(table[0, 1:] >= table[0, :-1]))
    if use_delta:
        table[0, 1:] = np.diff(table[0])
    width = max(1, (int(table.view("<u8").max(initial=0)).bit_length() + 7) // 8)
    planes = (
        table.view(np.uint8).reshape(len(table), -1, 8)[:, :, :width].transpose(0, 2, 1)
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [bytes([len(table), width, use_delta])]
    for plane in planes.reshape(len(table) * width, -1):
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def decode_packet(packet: bytes) -> np.ndarray:
    """Decode a packet into a 2D array with one row per encoded column."""
    num_columns, width, use_delta = packet[:3]
    planes = np.frombuffer(zstandard.decompress(packet[3:]), np.uint8).reshape(
        num_columns, width, -1
    )
    table = np.zeros((num_columns, planes.shape[2], 8), np.uint8)
    for byte_idx in range(width):
        table[:, :, byte_idx] = planes[:, byte_idx]
    table = table.view("<i8")[:, :, 0]
    if use_delta:
        np.cumsum(table[0], out=table[0])
    return table


def decode_packets(packets: Iterable[pa.BinaryScalar]) -> np.ndarray:
    """Decode multiple packets and concatenate their corresponding columns."""
    return np.hstack([decode_packet(packet.as_py()) for packet in packets])


def shard_order(shards: np.ndarray) -> np.ndarray:
    """Return the stable sort order in which ``partition_by_shard`` emits entries."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def partition_by_shard(shards: np.ndarray, *columns: np.ndarray) -> dict:
    """Partition the columns into one ``packet`` per non-empty ``shard``."""
    order = shard_order(shards)
    shards, columns = shards[order], [column[order] for column in columns]
    starts = np.flatnonzero(run_start_mask(shards))
    packets = [
        encode_packet(*[column[start:end] for column in columns])
        for start, end in pairwise([*starts, len(shards)])
    ]
    return {
        "shard": shards[starts].astype(np.int64),
        "packet": pa.array(packets, pa.binary()),
    }


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI to a filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an uncompressed Arrow file atomically, so tasks can be retried safely."""
    filesystem, path = _resolve_uri(uri)
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(columns, names=list(arrays))
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(tmp_path, path)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load a file from ``write_arrays``: memory-mapped if local, otherwise read into memory."""
    filesystem, path = _resolve_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
