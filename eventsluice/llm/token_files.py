"""Read and write token ids as binary files that can be memory-mapped for training.

A dataset is a folder of ``shard-<start>.tokens`` files, where ``start`` is the shard's global token offset, plus a
Parquet ``manifest`` that is written last. Spark reads and writes the shards, so any Hadoop file system is supported.
Each shard has the following little-endian layout:

- a 32-byte header: the magic bytes ``TOKENEF1``; 32-bit fields for the bytes per token id (2 if all fit, else 4), the
  token count and the byte sizes of the two Elias-Fano sequences below; and the first ``doc_id`` as a 64-bit integer
- the concatenated token ids of its documents
- the document offsets into that array, from 0 to the token count, Elias-Fano encoded
- each ``doc_id`` minus the first one, Elias-Fano encoded; documents past the end of this sequence have a null id
- a line feed
"""

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsluice.filesystem import Folder, literal_glob
from eventsluice.llm.arrays import binary_array, lengths_to_offsets, split_text_batches
from eventsluice.llm.columns import text_or_empty, text_workspace, with_exclusive_cumsum
from eventsluice.llm.elias_fano import EliasFano
from eventsluice.llm.tokenizer import BroadcastTokenizer
from eventsluice.sources.folders import BINARY_FILE_SCHEMA
from eventsluice.task_files import AnyFolder, map_files

_MAGIC = b"TOKENEF1"
_HEADER = "<8sIIIIq"
_HEADER_BYTES = 32
_END = "\n"
_MANIFEST = "manifest"
_SHARD_DOCUMENTS = 200_000
_DOCUMENTS_PER_READ = 1024
_SHARD_SIZES_SCHEMA = "n_docs long, n_ids long, n_index_bytes long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    tokens_per_shard: int = 8_000_000,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order to a new dataset at ``path``.

    A null or empty text produces only ``end_id``. Rows with the same id are all written, ordered by text, and null ids
    sort last. Empty input produces an empty manifest. ``tokens_per_shard`` is a soft limit, checked after each batch.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    staging_dir = f"pending-{uuid.uuid4().hex}"
    if folder.glob("*"):
        raise FileExistsError(f"{path} isn't empty")

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _encode_shard_parts(batches, tokenizer, end_id, tokens_per_shard):
            yield pa.record_batch({"content": [_serialize_shard(parts)]})

    def publish_shard(shard: dict, output_folder: AnyFolder) -> dict:
        name = f"shard-{shard['start']:016d}.tokens"
        output_folder.move_all({f"{staging_dir}/{shard['name']}": name})
        return {"file": name}

    id_order = F.asc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    with text_workspace(spark, "token-files") as save:
        shards = (
            texts.repartitionByRange(id_order)
            .sortWithinPartitions(id_order, "text")
            .mapInArrow(encode_shards, "content binary")
        )
        # The text writer outputs bytes unchanged, so writing one row per file produces a binary file.
        writer = shards.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(folder.path(staging_dir), compression="none", lineSep=_END)
        staged_files = _contents(spark, folder.path(staging_dir), "part-*")
        shard_sizes = save(
            staged_files.mapInArrow(
                _read_shard_sizes, f"name string, {_SHARD_SIZES_SCHEMA}"
            ),
            "sizes",
        )
        sort_keys = [
            _extract_number_from_name(r"^part-(\d+)"),
            _extract_number_from_name(r"-c(\d+)\.txt$"),
        ]
        shard_offsets = save(
            with_exclusive_cumsum(
                shard_sizes, sort_keys, F.col("n_ids"), "start", save
            ),
            "starts",
        )
        map_files(shard_offsets, [folder], publish_shard, "file string").drop(
            "name"
        ).write.parquet(folder.path(_MANIFEST))
    folder.discard_own(staging_dir)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"file string, {_SHARD_SIZES_SCHEMA}, start long").parquet(
        f"{literal_glob(path)}/{_MANIFEST}"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32 bytes)."""

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            shard = Shard(pa.BufferReader(content.as_buffer()))
            for start in range(0, shard.n_docs, _DOCUMENTS_PER_READ):
                stop = min(start + _DOCUMENTS_PER_READ, shard.n_docs)
                ids, offsets = shard.read(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": shard_start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids.astype("<u4"), offsets - offsets[0]),
                    }
                )

    shards = _contents(spark, path, "shard-*.tokens")
    if shards.count() != read_manifest(spark, path).count():
        raise FileNotFoundError(
            f"{path} doesn't hold the shards that its manifest lists"
        )
    shards = shards.select(_extract_number_from_name(r"(\d+)"), "content")
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class Shard:
    """A random-access shard reader for a local path or an open file. Only the header and index are held in memory."""

    def __init__(self, file: str | pa.NativeFile):
        self._file = pa.memory_map(file) if isinstance(file, str) else file
        header = struct.unpack(_HEADER, self._file.read_at(_HEADER_BYTES, 0))
        (
            magic,
            self._width,
            self.n_ids,
            n_bounds_bytes,
            n_doc_id_bytes,
            self._first_id,
        ) = header
        index_offset = _HEADER_BYTES + self._width * self.n_ids
        self.n_index_bytes = n_bounds_bytes + n_doc_id_bytes
        if (
            magic != _MAGIC
            or self._file.size() != index_offset + self.n_index_bytes + len(_END)
        ):
            self._file.close()
            raise ValueError(f"{file} isn't a whole token shard")
        self._bounds = EliasFano.from_bytes(
            self._file.read_at(n_bounds_bytes, index_offset)
        )
        self._doc_ids = EliasFano.from_bytes(
            self._file.read_at(n_doc_id_bytes, index_offset + n_bounds_bytes)
        )
        self.n_docs = self._bounds.count - 1

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the documents at indices ``[start, stop)`` and their token offsets in the shard."""
        offsets = self._bounds.values_at(np.arange(start, stop + 1)).astype(np.int64)
        size = int(offsets[-1] - offsets[0]) * self._width
        position = _HEADER_BYTES + int(offsets[0]) * self._width
        return (
            np.frombuffer(self._file.read_at(size, position), f"<u{self._width}"),
            offsets,
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        relative_ids = self._doc_ids.values_at(
            np.arange(start, min(stop, self._doc_ids.count))
        ).view(np.int64)
        return pa.concat_arrays(
            [
                pa.array(relative_ids + self._first_id),
                pa.nulls(stop - start - len(relative_ids), pa.int64()),
            ]
        )


def _encode_shard_parts(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    end_id: int,
    tokens_per_shard: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize batches and yield a list of (document ids, token ids, token counts per document) tuples for each shard."""
    parts, n_ids, n_docs = [], 0, 0
    for batch in split_text_batches(batches):
        ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
        parts.append(
            (
                batch["doc_id"],
                ids.astype("<u2") if ids.max() < 1 << 16 else ids,
                np.diff(offsets),
            )
        )
        n_ids = n_ids + len(ids)
        n_docs = n_docs + batch.num_rows
        if n_ids >= tokens_per_shard or n_docs >= _SHARD_DOCUMENTS:
            yield parts
            parts, n_ids, n_docs = [], 0, 0
    if parts:
        yield parts


def _serialize_shard(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> bytes:
    doc_ids, ids, lengths = zip(*parts)
    doc_ids = pa.concat_arrays(doc_ids).drop_null().to_numpy()
    ids, lengths = np.concatenate(ids), np.concatenate(lengths)
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    index = [
        EliasFano.of(values).to_bytes()
        for values in (
            lengths_to_offsets(lengths),
            (doc_ids - first_doc_id).view(np.uint64),
        )
    ]
    return b"".join(
        [
            struct.pack(
                _HEADER, _MAGIC, ids.itemsize, len(ids), *map(len, index), first_doc_id
            ),
            ids,
            *index,
        ]
    )


def _contents(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files = spark.read.load(
        literal_glob(folder), "binaryFile", BINARY_FILE_SCHEMA, pathGlobFilter=pattern
    )
    return files.filter("length > 0").select(
        F.col("_metadata.file_name").alias("name"), "content"
    )


def _read_shard_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for name, content in (row for batch in batches for row in zip(*batch.columns)):
        shard = Shard(pa.BufferReader(content.as_buffer()))
        sizes = {
            "n_docs": shard.n_docs,
            "n_ids": shard.n_ids,
            "n_index_bytes": shard.n_index_bytes,
        }
        yield pa.RecordBatch.from_pylist([{"name": name.as_py(), **sizes}])


def _extract_number_from_name(pattern: str) -> Column:
    return F.regexp_extract("name", pattern, 1).cast("long")
