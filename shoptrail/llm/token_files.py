"""Compact binary storage for token ids, sorted by ascending ``doc_id``.

Ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte, then encoded with
``stream_vbyte``. Each document is padded with rank 0 to a group boundary and can be decoded independently. Layout:

- ``vocabulary.bin``: the token id for each rank, as little-endian unsigned 32-bit integers;
- ``shard-N.control`` and ``shard-N.data``: the two byte streams for one document range, numbered in ``doc_id`` order;
- ``index``: a Parquet table of each document's global token offset (``start``), ``n_tokens`` and stream offsets.

Tasks write shards through PyArrow file systems, so the directory must be accessible to all executors. Each file is
renamed to its final path only once complete, task retries write identical bytes, and the index is committed last.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    bounded_slices,
    iter_chunks,
    from_binary,
    sizes_to_offsets,
    equal_key_slices,
    span_indices,
    to_binary,
)
from shoptrail.llm.stream_vbyte import DATA_BYTES, GROUP, decode, encode
from shoptrail.llm.tokenizing import ID_TYPE, token_count
from shoptrail.operators.ranges import (
    range_offsets,
    sample_range_bounds,
    shuffle_partitions,
)
from shoptrail.sources.files import Folder
from shoptrail.sources.workspace import materialize

INDEX_SCHEMA = "doc_id long, start long, n_tokens long, shard int, control_offset long, data_offset long, data_bytes long"
VOCABULARY_FILE = "vocabulary.bin"

_TOKENS_PER_READ = 2**20


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write the output of ``tokenize`` to the new directory ``path``.

    No rows are dropped. Null ids sort first, and rows with duplicate ids are adjacent in unspecified order.
    """
    folder = Folder(tokens.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    store = _TokenFileStore(folder.uri())
    row_id = F.monotonically_increasing_id().alias("entry")
    staged = materialize(
        tokens.select("doc_id", row_id, token_count("ids").alias("n_tokens"), "ids"),
        "ids",
        "zstd",
    )

    vocabulary = _token_ids_by_frequency(staged)
    with store.create(VOCABULARY_FILE) as stream:
        stream.write(vocabulary.tobytes())

    sort_key = F.struct("doc_id", "entry")
    bounds = sample_range_bounds(staged, sort_key)
    sharded = staged.withColumn("shard", bounds.range_of(sort_key))
    with_offsets = sharded.withColumn(
        "shard_start", range_offsets(sharded, "shard", "n_tokens", bounds)
    )
    ordered = bounds.deal(
        _encode_tokens(with_offsets, vocabulary), "shard"
    ).sortWithinPartitions("shard", "doc_id", "entry")
    ordered.mapInArrow(
        lambda batches: _write_shards(store, batches), INDEX_SCHEMA
    ).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a directory of token files into rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    store = _TokenFileStore(Folder(spark, path).uri())
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    # The index is much smaller than the token data, so repartition to keep its size from limiting parallelism.
    repartitioned = index.repartitionById(shuffle_partitions(index), "shard")
    return repartitioned.sortWithinPartitions("shard", "start", "n_tokens").mapInArrow(
        lambda batches: _read_shards(store, batches),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _TokenFileStore:
    """Reads and writes the binary files in a token directory."""

    def __init__(self, uri: str):
        self._file_system, self._path = FileSystem.from_uri(uri)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        temp_path = f"{self._path}/.{name}.{uuid4().hex}"
        self._file_system.create_dir(self._path)
        with self._file_system.open_output_stream(temp_path) as stream:
            yield stream
        self._file_system.move(temp_path, f"{self._path}/{name}")

    def read(
        self, name: str, offset: int = 0, n_bytes: int | None = None
    ) -> np.ndarray:
        with self._file_system.open_input_file(f"{self._path}/{name}") as stream:
            stream.seek(offset)
            content = np.frombuffer(stream.read(n_bytes), np.uint8)
        if n_bytes is not None and len(content) < n_bytes:
            raise EOFError(f"{self._path}/{name} is shorter than its index says")
        return content


def _shard_file(shard: int, extension: str) -> str:
    return f"shard-{shard:06d}.{extension}"


def _n_groups(n_tokens: np.ndarray) -> np.ndarray:
    return -(-n_tokens // GROUP)


def _token_ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """Return distinct token ids by descending frequency. Collects at most one row per vocabulary entry to the driver."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts = np.bincount(
                from_binary(chunk["ids"], ID_TYPE)[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"token": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_tokens, "token long, n long")
        .groupBy("token")
        .sum("n")
        .collect()
    )
    return np.array(
        [token for token, n in sorted(totals, key=lambda row: (-row[1], row[0]))],
        ID_TYPE,
    )


def _encode_tokens(tokens: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replace ``ids`` with encoded ``control`` and ``data`` columns. Runs before the sort to reduce shuffle size."""
    id_to_rank = np.zeros(vocabulary.max(initial=0) + 1, ID_TYPE)
    id_to_rank[vocabulary] = np.arange(len(vocabulary))

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids"):
            ids, n_tokens = from_binary(chunk["ids"], ID_TYPE)
            group_offsets = sizes_to_offsets(_n_groups(n_tokens))
            ranks = np.zeros(GROUP * group_offsets[-1], ID_TYPE)
            ranks[span_indices(GROUP * group_offsets[:-1], n_tokens)] = id_to_rank.take(
                ids
            )
            control, data = encode(ranks)
            encoded = chunk.drop_columns("ids").append_column(
                "control", to_binary(control, group_offsets)
            )
            yield encoded.append_column(
                "data",
                to_binary(
                    data, sizes_to_offsets(DATA_BYTES.take(control))[group_offsets]
                ),
            )

    return tokens.mapInArrow(
        encode_batches,
        f"{tokens.drop('ids').schema.toDDL()}, control binary, data binary",
    )


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in equal_key_slices(batch["shard"].to_numpy())
    )
    return groupby(chunks, key=lambda chunk: chunk["shard"][0].as_py())


def _write_shards(
    store: _TokenFileStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_column(
        stream: pa.NativeFile, column: pa.BinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        content, sizes = from_binary(column, "u1")
        offsets = stream.tell() + sizes_to_offsets(sizes)[:-1]
        stream.write(content)
        return offsets, sizes

    for shard, chunks in _group_by_shard(batches):
        with store.create(_shard_file(shard, "control")) as control, store.create(
            _shard_file(shard, "data")
        ) as data:
            n_written = 0
            for chunk in chunks:
                local_offsets = n_written + sizes_to_offsets(
                    chunk["n_tokens"].to_numpy()
                )
                n_written = local_offsets[-1]
                data_offsets, data_bytes = write_column(data, chunk["data"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": chunk["shard_start"].to_numpy() + local_offsets[:-1],
                        "n_tokens": chunk["n_tokens"],
                        "shard": chunk["shard"],
                        "control_offset": write_column(control, chunk["control"])[0],
                        "data_offset": data_offsets,
                        "data_bytes": data_bytes,
                    }
                )


def _read_shards(
    store: _TokenFileStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = store.read(VOCABULARY_FILE).view(ID_TYPE)
    for shard, chunks in _group_by_shard(batches):
        for index in (
            c[rows]
            for c in chunks
            for rows in bounded_slices(c["n_tokens"].to_numpy(), _TOKENS_PER_READ)
        ):
            first_row = index[:1].to_pylist()[0]
            n_tokens = index["n_tokens"].to_numpy()
            group_offsets = sizes_to_offsets(_n_groups(n_tokens))
            control = store.read(
                _shard_file(shard, "control"),
                first_row["control_offset"],
                group_offsets[-1],
            )
            data = store.read(
                _shard_file(shard, "data"),
                first_row["data_offset"],
                index["data_bytes"].sum().as_py(),
            )
            ids = vocabulary.take(
                decode(control, data).take(
                    span_indices(GROUP * group_offsets[:-1], n_tokens)
                )
            )
            documents = index.select(["doc_id", "start", "n_tokens"])
            yield documents.append_column(
                "ids", to_binary(ids, sizes_to_offsets(n_tokens))
            )
