"""Write flat records to many small Snappy Avro files from executors, without a subprocess or directory per file.

Spark's built-in writer needs a partition directory for each separate output file. On a mounted file system without
Hadoop's native library, it forks ``chmod`` for every file and directory, and the driver then commits the directories
sequentially.
"""

import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from eventsluice.filesystem import Folder

TASK_COL = "_task"

_FLAT_TYPES = [
    variant
    for primitive in ("string", "int", "long")
    for variant in (primitive, ["null", primitive], [primitive, "null"])
]
# Matches Avro's default sync interval. Readers buffer one block at a time and can only split files between blocks.
_BLOCK_BYTES = 64_000


class Block(NamedTuple):
    key: tuple
    n_records: int
    content: bytes


def is_flat_schema(schema: str | None) -> bool:
    """Return whether a schema is given and all its fields are plain strings, ints or longs, optionally nullable."""
    fields = json.loads(schema)["fields"] if schema else []
    return bool(fields) and all(field["type"] in _FLAT_TYPES for field in fields)


def write_partitioned_by_key(
    df: DataFrame, folder: Folder, name: str, schema: str, key_col: str
) -> int:
    """Write each task's rows to ``<name>/_task=<task>/<key>`` in a mounted folder and return the total row count.

    ``df`` must have the fields of the flat ``schema`` and the integer column ``key_col``. Each task attempt writes to
    its own temporary directory, which is renamed to the final path only after all tasks have succeeded.
    """
    path = f"{folder.mounted_path}/{name}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_dir = f"_temporary/{uuid.uuid4().hex}"
        n_records = 0
        for (key,), blocks in encode_files(batches, schema, [key_col]):
            if not n_records:
                os.makedirs(f"{path}/{attempt_dir}")
            n_records += write_file(f"{path}/{attempt_dir}/{key}", schema, blocks)
        if n_records:
            yield pa.record_batch({"attempt": [attempt_dir], "records": [n_records]})

    tasks = (
        df.sortWithinPartitions(key_col)
        .mapInArrow(write_partition, "attempt string, records long")
        .collect()
    )
    folder.move_all(
        {
            f"{name}/{task.attempt}": f"{name}/{TASK_COL}={index:05}"
            for index, task in enumerate(tasks)
        }
    )
    return sum(task.records for task in tasks)


def encode_files(
    batches: Iterable[pa.RecordBatch], schema: str, key_cols: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[Block]]]:
    """Return the key values and encoded Avro blocks for each run of consecutive rows with the same first key."""
    fields = json.loads(schema)["fields"]
    blocks = (
        block
        for batch in batches
        if batch.num_rows
        for block in _encode_blocks(batch, fields, key_cols)
    )
    return groupby(blocks, lambda block: block.key)


def write_file(path: str, schema: str, blocks: Iterable[Block]) -> int:
    """Write the blocks to a new Avro container file and return the record count."""
    metadata = (b"avro.schema", schema.encode(), b"avro.codec", b"snappy")
    sync_marker = os.urandom(16)
    n_records = 0
    with open(path, "xb") as file:
        file.write(
            b"Obj\x01"
            + _number(2)
            + b"".join(map(_encode_bytes, metadata))
            + _number(0)
            + sync_marker
        )
        for block in blocks:
            file.write(
                _number(block.n_records) + _encode_bytes(block.content) + sync_marker
            )
            n_records += block.n_records
    return n_records


def _encode_blocks(
    batch: pa.RecordBatch, fields: list[dict], key_cols: Sequence[str]
) -> Iterator[Block]:
    records = _concat_binary(
        *(_encode_values(batch[field["name"]], field["type"]) for field in fields)
    )
    if records.null_count:
        raise ValueError("A required field is null")
    _, offsets, content = records.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(records) + 1)
    snappy = pa.Codec("snappy")
    full_block_ends = np.flatnonzero(np.diff(offsets // _BLOCK_BYTES)) + 1
    bounds = np.union1d(
        np.append(0, full_block_ends),
        pc.run_end_encode(batch[key_cols[0]]).run_ends.to_numpy(),
    )
    block_keys = zip(
        *(batch[key_col].take(bounds[:-1]).to_pylist() for key_col in key_cols)
    )
    for key, (start, end) in zip(block_keys, pairwise(bounds.tolist())):
        uncompressed = content[offsets[start] : offsets[end]]
        yield Block(
            key,
            end - start,
            snappy.compress(uncompressed, asbytes=True)
            + zlib.crc32(uncompressed).to_bytes(4),
        )


def _encode_values(values: pa.Array, avro_type: str | list[str]) -> pa.Array:
    """Encode each value as Avro binary. Nulls remain null unless ``avro_type`` is a nullable union."""
    if isinstance(avro_type, list):
        null_index = avro_type.index("null")
        return _concat_binary(
            _encode_long_scalar(1 - null_index),
            _encode_values(values, avro_type[1 - null_index]),
        ).fill_null(_encode_long_scalar(null_index))
    if avro_type == "string":
        return _concat_binary(
            _numbers(pc.binary_length(values)), values.cast(pa.large_binary())
        )
    if avro_type in ("int", "long"):
        return _numbers(values)
    raise ValueError(f"Fields of type {avro_type} can't be written")


def _numbers(values: pa.Array) -> pa.Array:
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = (signed << 1 ^ signed >> 63).view(np.uint64)
    shifted = zigzag[:, None] >> np.arange(
        0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64
    )
    is_used = shifted > 0
    is_used[:, 0] = True
    varint_bytes = (
        shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).view(np.uint8) << 7
    )
    buffers = map(
        pa.py_buffer,
        (np.append(0, is_used.sum(axis=1).cumsum()), varint_bytes[is_used]),
    )
    return pc.if_else(
        values.is_valid(),
        pa.Array.from_buffers(pa.large_binary(), len(values), [None, *buffers]),
        None,
    )


def _number(value: int) -> bytes:
    varint_bytes, remaining = bytearray(), value << 1
    while remaining > 0x7F:
        varint_bytes.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*varint_bytes, remaining])


def _encode_bytes(content: bytes) -> bytes:
    return _number(len(content)) + content


def _encode_long_scalar(value: int) -> pa.Scalar:
    return pa.scalar(_number(value), pa.large_binary())


def _concat_binary(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))
