"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is range-partitioned into shards by `doc_id`. Each shard has three little-endian files:

- `NAME.ids`: unsigned token ids of all documents, 16-bit if the vocabulary fits, otherwise 32-bit.
- `NAME.offsets`: unsigned 64-bit token offsets into that file, one per document plus the end.
- `NAME.docs`: signed 64-bit document ids. Documents with a null id come last and have no entry.

The Parquet table `manifest` lists each shard with its `base`: the total token count of all
preceding shards. Each task attempt writes under a unique name, and only the committed attempt is
recorded in the manifest, so readers never see partial output from a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length, xxhash64

from tillflow.llm import documents
from tillflow.llm.arrays import SLICE_BYTES, RaggedArray, find_run_bounds, slice_batches
from tillflow.llm.cluster import ship_library, store, estimate_task_count
from tillflow.llm.tokenizer import Encoder
from tillflow.relational.ordered import NUMBER_CHUNK, with_running_aggregate
from tillflow.sources.folders import Folder, temporary_folder

_SHARD_SCHEMA = (
    "shard bigint, name string, dtype string, n_docs bigint, n_tokens bigint"
)


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_output_stream(path)


def _load_array(uri: str, dtype: DTypeLike) -> np.ndarray:
    """Load a file as an array, memory-mapping local files and reading remote ones in full."""
    fs, path = FileSystem.from_uri(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def open_shard(uri: str, dtype: DTypeLike) -> tuple[pa.Array, RaggedArray]:
    """Return a shard's document ids and per-document token ids. `uri` omits the file extension."""
    tokens = RaggedArray(
        _load_array(f"{uri}.ids", dtype), _load_array(f"{uri}.offsets", "<i8")
    )
    doc_ids = pa.array(_load_array(f"{uri}.docs", "<i8"))
    null_ids = pa.nulls(len(tokens.bounds) - 1 - len(doc_ids), doc_ids.type)
    return pa.concat_arrays([doc_ids, null_ids]), tokens


def _write_shard(batches: Iterator[pa.RecordBatch], uri: str, encoder: Encoder) -> dict:
    n_docs = n_tokens = 0
    with (
        _open_output_stream(f"{uri}.ids") as ids_file,
        _open_output_stream(f"{uri}.offsets") as offsets_file,
        _open_output_stream(f"{uri}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            tokens = encoder.encode(batch["text"])
            ids_file.write(tokens.values)
            offsets_file.write((n_tokens + tokens.bounds[1:]).astype("<u8"))
            docs_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(tokens.values)
    return {"dtype": encoder.dtype.str, "n_docs": n_docs, "n_tokens": n_tokens}


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, shard_bytes: int = 32 << 20
) -> None:
    """Tokenize all documents and write them to a new or empty directory, sorted by `doc_id`.

    Each shard covers about `shard_bytes` of text, or less if that would leave cores idle. Null or
    empty text encodes to just the end token. Rows with duplicate ids are all written, ordered by a
    hash of their text, and rows with a null id come last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    uri = folder.create().uri
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    ship_library(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first := next(slices, None)) is not None:
            shard_id = TaskContext.get().partitionId()
            name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
            metadata = _write_shard(
                chain([first], slices), f"{uri}/{name}", broadcast_encoder.value
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard_id, "name": name, **metadata}]
            )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(documents.doc_id(), documents.text())
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitioned = texts.repartitionByRange(
        estimate_task_count(spark, total_bytes, shard_bytes), *sort_keys
    )
    with temporary_folder(spark) as temp_dir:
        shards = store(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _SHARD_SCHEMA
            ),
            temp_dir,
        )
        n_tokens = col("n_tokens")
        manifest = with_running_aggregate(
            shards,
            F.sum,
            n_tokens,
            "base",
            keys=[],
            order=["shard"],
            chunk=NUMBER_CHUNK,
        )
        manifest.withColumn("base", col("base") - n_tokens).write.parquet(
            f"{path}/manifest"
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is binary: little-endian unsigned 32-bit integers, regardless of the on-disk width.
    """
    uri = Folder(spark, path).uri
    ship_library(spark)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, tokens = open_shard(f"{uri}/{shard['name']}", shard["dtype"])
            for start, stop in pairwise(
                find_run_bounds(4 * tokens.bounds[:-1] // SLICE_BYTES)
            ):
                bounds = tokens.bounds[start : stop + 1]
                ids = tokens.values[bounds[0] : bounds[-1]].astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:stop],
                        "start": shard["base"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": RaggedArray(ids, bounds - bounds[0]).to_binary(),
                    }
                )

    manifest = spark.read.parquet(f"{path}/manifest")
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
    return partitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
