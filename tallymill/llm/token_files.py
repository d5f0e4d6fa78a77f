"""Store a tokenised corpus as compact binary files, in ascending ``doc_id`` order.

Token ids are replaced by their corpus frequency rank, so that most fit in one byte, and encoded with ``varbyte``. The
output directory contains:

``ranks/``
    Parquet: the ``token_id`` and ``frequency`` of each ``rank``.
``data/*.svb``
    A sequence of blocks. Each has a ``BLOCK_HEADER``, one ``DOCUMENT_DTYPE`` record per document, the control bytes of
    all its documents and then their data bytes.
``manifest/``
    Parquet: each ``file`` with its ``n_documents``, ``n_tokens`` and ``start`` (its token offset in the corpus).

Each task attempt writes its own file, and the manifest is committed last. Files not listed in the manifest are
orphans left by lost executors, and are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.llm import varbyte
from tallymill.llm.bpe import Encoder, Vocabulary
from tallymill.llm.chunks import apply_chunked_udf, iter_chunks, with_struct_fields
from tallymill.llm.ragged import RaggedArray
from tallymill.sources.filesystem import check_paths_empty, qualify_path
from tallymill.workspace import scratch_table

MAGIC = b"SVB1"
# Magic bytes, document count, control byte count, data byte count and the CRC-32 of the block body.
BLOCK_HEADER = "<4sIIII"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
BLOCK_BYTES = 1 << 18

_FILE_SCHEMA = "file string, n_documents bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, end_id: int = 0
) -> None:
    """Tokenise each text in full, append ``end_id``, and write the ids to ``path``, which must not contain data.

    ``path`` must be on storage that the executors share and that PyArrow can open. One file is written per shuffle
    partition. A null or empty text is encoded as just ``end_id``. Duplicate rows are kept, rows with the same
    ``doc_id`` are ordered by their encoded bytes, and rows with a null ``doc_id`` come first. Other columns are
    ignored. Empty input produces no data files.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2**31 - 1")
    spark = docs.sparkSession
    check_paths_empty(spark, path)
    # Until the ranks are written, the first unused id is a placeholder for an out-of-vocabulary end id.
    staged_end_id = min(end_id, len(vocabulary))
    n_ids = len(vocabulary) + 1
    dtype = np.uint16 if n_ids <= 2**16 else np.uint32

    # Ranking needs corpus-wide counts. Staging the ids is much cheaper than tokenising twice.
    tokenised = docs.select(
        col("doc_id").cast("bigint"),
        _encode_fixed_width_ids(vocabulary, staged_end_id, dtype).alias("ids"),
    )
    with scratch_table(tokenised, compression="zstd") as staged:
        frequencies = _count_token_frequencies(staged, n_ids, dtype)
        ids_by_rank = np.argsort(-frequencies, kind="stable")
        token_ids = np.where(ids_by_rank == staged_end_id, end_id, ids_by_rank)
        ranks = pa.table(
            {
                "rank": np.arange(n_ids),
                "token_id": token_ids,
                "frequency": frequencies[ids_by_rank],
            }
        )
        spark.createDataFrame(ranks[: np.count_nonzero(frequencies)]).coalesce(
            1
        ).write.parquet(f"{path}/ranks")

        encoded = with_struct_fields(
            staged,
            _varbyte_encode_ids(np.argsort(ids_by_rank).astype(np.uint32), dtype),
        ).drop("ids")
        ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "data", "control"
        )
        data_uri = _resolve_data_uri(spark, path)
        files = ordered.mapInArrow(
            lambda batches: _write_file(batches, data_uri), _FILE_SCHEMA
        )
        # The unpartitioned window only sees one row per shuffle partition.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        files.withColumn("start", start).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``start`` is the document's token offset in the corpus. Each file is streamed by one task. Corrupt files raise an
    error.
    """
    ranks = spark.read.schema("rank bigint, token_id bigint").parquet(f"{path}/ranks")
    token_ids = ranks.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<u4")
    manifest = spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )
    data_uri = _resolve_data_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(
                    f"{data_uri}/{entry['file']}",
                    entry["n_documents"],
                    entry["start"],
                    token_ids,
                )

    files = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_fixed_width_ids(vocabulary: Vocabulary, end_id: int, dtype: type) -> Column:
    encoder = Encoder(vocabulary, dtype)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(RaggedArray.of_bytes(texts))
        return RaggedArray(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        ).to_binary()

    return encoder.column(encode_chunk, "text", "binary")


def _count_token_frequencies(staged: DataFrame, n_ids: int, dtype: type) -> np.ndarray:
    """Count the occurrences of each token id. Both per-task and total results are bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                counts += np.bincount(
                    RaggedArray.of_bytes(chunk, dtype).values, minlength=n_ids
                )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = staged.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(n_ids, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _varbyte_encode_ids(rank_by_id: np.ndarray, dtype: type) -> Column:
    def encode_chunk(chunk: pa.Array) -> list:
        ids = RaggedArray.of_bytes(chunk, dtype)
        control, data = varbyte.pack(
            RaggedArray(rank_by_id.take(ids.values), ids.offsets)
        )
        return [ids.lengths, control.to_binary(), data.to_binary()]

    return apply_chunked_udf(
        encode_chunk, "ids", "n_tokens bigint, control binary, data binary"
    )


def _resolve_data_uri(spark: SparkSession, path: str) -> str:
    """Return the data directory URI for PyArrow, which uses ``s3://`` where Hadoop uses ``s3a://``."""
    return qualify_path(spark, f"{path}/data").replace("s3a://", "s3://", 1)


def _write_file(
    batches: Iterator[pa.RecordBatch], data_uri: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, directory = pyarrow.fs.FileSystem.from_uri(data_uri)
    filesystem.create_dir(directory)
    filename = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.svb"
    n_documents = n_tokens = 0
    with filesystem.open_output_stream(f"{directory}/{filename}") as file:
        for batch in chain([first_batch], batches):
            n_documents += len(batch)
            n_tokens += int(batch["n_tokens"].to_numpy().sum())
            for chunk in iter_chunks(batch["data"], BLOCK_BYTES):
                file.write(_serialise_block(batch[: len(chunk)]))
                batch = batch[len(chunk) :]
    yield pa.record_batch(
        {"file": [filename], "n_documents": [n_documents], "n_tokens": [n_tokens]}
    )


def _serialise_block(batch: pa.RecordBatch) -> bytes:
    documents = np.zeros(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["id_is_null"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = batch["n_tokens"].to_numpy()
    control = RaggedArray.of_bytes(batch["control"]).values
    data = RaggedArray.of_bytes(batch["data"]).values
    body = b"".join(part.tobytes() for part in (documents, control, data))
    return (
        struct.pack(
            BLOCK_HEADER, MAGIC, len(batch), len(control), len(data), zlib.crc32(body)
        )
        + body
    )


def _read_file(
    uri: str, n_documents: int, start: int, token_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as file:
        while n_documents > 0:
            documents, ranks = _read_block(file, uri)
            ids = RaggedArray(token_ids.take(ranks.values), ranks.offsets)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                    ),
                    "start": start + ids.offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary().cast(pa.binary()),
                }
            )
            start += len(ids.values)
            n_documents -= len(documents)


def _read_block(file: pa.NativeFile, uri: str) -> tuple[np.ndarray, RaggedArray]:
    header = file.read(struct.calcsize(BLOCK_HEADER))
    if len(header) < struct.calcsize(BLOCK_HEADER) or not header.startswith(MAGIC):
        raise ValueError(f"{uri} is damaged: a block is missing")
    _, n_documents, n_control, n_data, checksum = struct.unpack(BLOCK_HEADER, header)
    section_ends = np.cumsum([n_documents * DOCUMENT_DTYPE.itemsize, n_control, n_data])
    body = file.read(section_ends[-1])
    if zlib.crc32(body) != checksum:
        raise ValueError(f"{uri} is damaged: a block fails its checksum")
    records, control, data = np.split(np.frombuffer(body, np.uint8), section_ends[:-1])
    documents = records.view(DOCUMENT_DTYPE)
    return documents, varbyte.unpack(control, data, documents["n_tokens"])
