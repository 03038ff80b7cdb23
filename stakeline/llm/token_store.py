"""Stores token ids in raw binary shards, with an index for constant-time document lookup.

Directory layout::

    shards/*.bin    headerless little-endian token ids of 2 or 4 bytes, sorted by doc_id
    index/*.mph     index partitions: a minimal perfect hash function and one entry per slot
    keys/           the keys, as Parquet
    manifest.json   the id dtype and the lists of shards and index partitions; written last

An index partition is also little-endian: the number of level boundaries, the boundaries and the bit
arrays as 64-bit words, then one ``INDEX_ENTRY_DTYPE`` record per key. Entries store a fingerprint
instead of the key, so looking up a missing key has a false positive probability of 2^-64.

Each task attempt writes its own files, and the manifest lists only those from successful attempts.
Tasks access the store through Arrow, which supports local, HDFS, S3, GCS and Azure paths.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh3_128_digest, xxh64_intdigest

from stakeline.errors import MissingInputError, StakelineError
from stakeline.llm.encoder import BroadcastEncoder
from stakeline.llm.frames import sparing_disk, add_prefix_sums
from stakeline.llm.perfect_hash import PerfectHash
from stakeline.llm.ragged import Ragged, lengths_to_offsets, is_run_start
from stakeline.llm.tasks import (
    Columns,
    qualify_path,
    map_partitions,
    iter_key_runs,
    iter_text_slices,
    text_as_utf8,
)
from stakeline.runtime import files
from stakeline.runtime.scratch import materialize, temporary_tables
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe

SHARD_BYTES = 1 << 30
KEYS_PER_INDEX_PART = 500_000
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_KEY_SCHEMA = "doc_id long, copy long"
_SPARK_HASH_SEED = 42
_IDS_PER_READ = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A completed token store, keyed by ``doc_id`` and a zero-based ``copy`` number."""

    folder: str
    id_type: str
    shards: list[str]
    shard_starts: list[int]
    """The global token offset at which each shard starts."""
    index_parts: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open the store in ``folder`` by reading its manifest."""
        if not files.exists(spark, f"{folder}/manifest.json"):
            raise MissingInputError(f"{folder} holds no finished token store.")
        return cls(
            qualify_path(spark, folder),
            **files.read_marker(spark, f"{folder}/manifest.json"),
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return all stored keys."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.folder}/keys")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if it is missing. Does not run a Spark job."""
        key = f"{'' if doc_id is None else doc_id}#{copy}".encode()
        partition_id = (xxh64_intdigest(key, _SPARK_HASH_SEED) >> 1) % len(
            self.index_parts
        )
        _, entries = self._find(partition_id, [key])
        if not len(entries):
            return None
        return self._read_ids(
            entries["shard"][0], entries["offset"], entries["n_tokens"]
        ).values

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return the global ``start`` offset, ``n_tokens`` and ``ids`` for each key that is found.

        If ``packed``, the ids are a binary value of little-endian 32-bit integers, not an array.
        Only keys and locations are shuffled, so each task opens few index partitions and shards.
        """
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)
        requested_df = keys.select(col("doc_id").cast("long"), col("copy").cast("long"))
        requested_df = requested_df.dropna(subset="copy").withColumns(
            _key_and_partition_columns(len(self.index_parts))
        )
        locations_df = map_partitions(
            requested_df.hint("rebalance", "part").sortWithinPartitions("part"),
            lambda batches: broadcast_store.value._locate(batches),
            f"{_KEY_SCHEMA}, shard int, offset long, n_tokens long",
        )
        num_partitions = max(
            len(self.shards), keys.sparkSession.sparkContext.defaultParallelism
        )
        offset_bucket = floor(col("offset") / _IDS_PER_READ)
        return map_partitions(
            locations_df.repartition(
                num_partitions, "shard", offset_bucket
            ).sortWithinPartitions("shard", "offset"),
            lambda batches: broadcast_store.value._fetch(batches, packed),
            f"{_KEY_SCHEMA}, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
        )

    def _find(
        self, partition_id: int, keys: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` found in an index partition, and their entries."""
        if self.index_parts[partition_id] is None:
            return np.empty(0, np.int64), np.empty(0, INDEX_ENTRY_DTYPE)
        perfect_hash, entries = _read_index(
            f"{self.folder}/index/{self.index_parts[partition_id]}"
        )
        hashes = _hash_keys(keys)
        slots = perfect_hash.slots(hashes)
        matched_indices = np.flatnonzero(
            (slots >= 0) & (entries["fingerprint"][slots] == hashes[:, 0])
        )
        return matched_indices, entries[slots[matched_indices]]

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in iter_key_runs(batch["part"].to_numpy()):
                key_batch = batch[rows]
                keys = Ragged.from_binary(key_batch["key"]).to_bytes()
                matched_indices, entries = self._find(
                    key_batch["part"][0].as_py(), keys
                )
                locations = {
                    name: entries[name] for name in ("shard", "offset", "n_tokens")
                }
                yield locations | {
                    name: key_batch[name].take(matched_indices)
                    for name in ("doc_id", "copy")
                }

    def _fetch(
        self, batches: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[Columns]:
        for batch in batches:
            read_groups = (
                lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // _IDS_PER_READ
            )
            for rows in iter_key_runs(batch["shard"].to_numpy(), read_groups):
                locations = batch[rows]
                shard = locations["shard"][0].as_py()
                offsets = locations["offset"].to_numpy()
                ids = self._read_ids(shard, offsets, locations["n_tokens"].to_numpy())
                yield {
                    name: locations[name] for name in ("doc_id", "copy", "n_tokens")
                } | {
                    "start": self.shard_starts[shard] + offsets,
                    "ids": ids.to_binary() if packed else ids.to_lists(),
                }

    def _read_ids(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Read token ranges from one shard, coalescing adjacent ranges into a single request."""
        item_size = np.dtype(self.id_type).itemsize
        output_offsets = lengths_to_offsets(lengths)
        run_starts = np.flatnonzero(is_run_start(offsets - output_offsets[:-1]))
        ranges = zip(
            offsets[run_starts],
            np.diff(output_offsets[run_starts], append=output_offsets[-1]),
            strict=True,
        )
        file_system, path = _resolve_filesystem(
            f"{self.folder}/shards/{self.shards[shard]}"
        )
        with file_system.open_input_file(path) as shard_file:
            data = b"".join(
                shard_file.read_at(item_size * length, item_size * start)
                for start, length in ranges
            )
        if len(data) != item_size * output_offsets[-1]:
            raise StakelineError(f"{path} is shorter than its index says.")
        return Ragged(np.frombuffer(data, self.id_type).astype("<i4"), output_offsets)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_bytes: int = SHARD_BYTES,
    keys_per_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize each row's text, append ``eos_token_id``, and write a new store to ``folder``.

    The folder must not already contain a store. Null or empty text is stored as just the EOS token.
    Null ``doc_id`` values sort last. Rows with the same ``doc_id`` are all stored, ordered by text
    hash and distinguished by ``copy``. Shards roll over after about ``shard_bytes``, always at a
    document boundary.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/keys"):
        raise StakelineError(
            f"{folder} already holds a token store. Name a new folder."
        )
    folder = qualify_path(spark, folder)
    encoder = BroadcastEncoder(spark, tokenizer_path)
    id_type = (
        "<u2" if max(encoder.vocabulary_size - 1, eos_token_id) < 1 << 16 else "<u4"
    )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, Ragged]]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                ids = encoder.get().encode(texts)
                ids_with_eos = np.insert(
                    ids.values.astype(id_type), ids.offsets[1:], eos_token_id
                )
                yield batch["doc_id"][rows], Ragged(
                    ids_with_eos, lengths_to_offsets(ids.lengths() + 1)
                )

    sort_keys = [asc_nulls_last("doc_id"), "digest"]
    texts_df = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("digest")
    )
    texts_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    locations_df = map_partitions(
        texts_df.select("doc_id", text_as_utf8(repaired=True).alias("text")),
        lambda batches: _write_shards(encode_batches(batches), folder, shard_bytes),
        "doc_id long, file string, offset long, n_tokens int",
    )
    with temporary_tables(), sparing_disk(spark):
        layout = _write_index(
            materialize(locations_df, "placed-documents"), folder, keys_per_part
        )
    files.write_marker(spark, f"{folder}/manifest.json", {"id_type": id_type} | layout)
    return TokenStore.open(spark, folder)


def _write_shards(
    encoded_batches: Iterator[tuple[pa.Array, Ragged]], folder: str, shard_bytes: int
) -> Iterator[Columns]:
    """Write a task's shards and yield document locations. File names sort in document order."""

    def assign_shard_numbers() -> Iterator[tuple[int, pa.Array, Ragged]]:
        total_bytes = 0
        for doc_ids, ids in encoded_batches:
            yield total_bytes // shard_bytes, doc_ids, ids
            total_bytes += ids.values.nbytes

    for shard_number, shard_batches in groupby(
        assign_shard_numbers(), key=lambda item: item[0]
    ):
        file_name = f"{TaskContext.get().partitionId():07d}-{shard_number:09d}-{uuid.uuid4().hex[:12]}.bin"
        with _open_output_stream(f"{folder}/shards", file_name) as shard_file:
            for _, doc_ids, ids in shard_batches:
                offsets = shard_file.tell() // ids.values.itemsize + ids.offsets[:-1]
                shard_file.write(ids.values)
                locations = {"file": pa.repeat(file_name, len(ids)), "offset": offsets}
                yield locations | {"doc_id": doc_ids, "n_tokens": ids.lengths()}


def _write_index(locations_df: DataFrame, folder: str, keys_per_part: int) -> dict:
    """Write the keys and the index, and return the shard and index metadata for the manifest."""
    spark = locations_df.sparkSession
    shard_sizes_df = locations_df.groupBy("file").agg(
        F.sum("n_tokens").alias("ids"), count("*").alias("rows")
    )
    shards = sorted(collect_bounded(shard_sizes_df, "shards"))
    shard_lookup = [
        (shard.file, shard_id, shard_id) for shard_id, shard in enumerate(shards)
    ]
    shard_lookup = create_small_dataframe(
        spark, shard_lookup, "file string, shard int, stratum int"
    )
    shard_locations_df = locations_df.join(broadcast(shard_lookup), "file").drop("file")
    entries_df = add_prefix_sums(
        shard_locations_df, ["doc_id"], ["offset"], copy=lit(1)
    )
    entries_df = materialize(entries_df, "index-entries")
    entries_df.select("doc_id", "copy").write.parquet(f"{folder}/keys")

    def write_partition(keys: pa.Table) -> pa.Table:
        return pa.table(
            {"part": keys["part"][:1], "file": [_write_index_part(keys, folder)]}
        )

    min_partitions = math.ceil(sum(shard.rows for shard in shards) / keys_per_part)
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    by_partition = entries_df.withColumns(
        _key_and_partition_columns(num_partitions)
    ).groupBy("part")
    index_files_df = by_partition.applyInArrow(write_partition, "part int, file string")
    file_names = dict(
        collect_bounded(materialize(index_files_df, "index-parts"), "index parts")
    )
    return {
        "shards": [shard.file for shard in shards],
        "shard_starts": lengths_to_offsets(
            np.array([shard.ids for shard in shards], int)
        )[:-1].tolist(),
        "index_parts": [
            file_names.get(partition_id) for partition_id in range(num_partitions)
        ],
    }


def _write_index_part(keys: pa.Table, folder: str) -> str:
    hashes = _hash_keys(Ragged.from_binary(keys["key"].combine_chunks()).to_bytes())
    perfect_hash = PerfectHash.build(hashes)
    slots = perfect_hash.slots(hashes)
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = hashes[:, 0]
    for field in ("offset", "shard", "n_tokens"):
        entries[field][slots] = keys[field].to_numpy()
    file_name = f"{keys['part'][0].as_py():07d}-{uuid.uuid4().hex[:12]}.mph"
    with _open_output_stream(f"{folder}/index", file_name) as index_file:
        index_file.write(
            np.append(len(perfect_hash.levels), perfect_hash.levels).astype("<i8")
        )
        index_file.write(perfect_hash.words)
        index_file.write(entries.tobytes())
    return file_name


@lru_cache(maxsize=4)
def _read_index(uri: str) -> tuple[PerfectHash, np.ndarray]:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as index_file:
        (num_boundaries,) = np.frombuffer(index_file.read(8), "<i8")
        levels = np.frombuffer(index_file.read(8 * num_boundaries), "<i8")
        words = np.frombuffer(index_file.read(8 * levels[-1]), "<u8")
        return PerfectHash(levels, words), np.frombuffer(
            index_file.read(), INDEX_ENTRY_DTYPE
        )


def _key_and_partition_columns(num_partitions: int) -> dict[str, Column]:
    """Return expressions for a row's string ``key`` and its index partition, ``part``."""
    key = concat(coalesce(col("doc_id").cast("string"), lit("")), lit("#"), "copy")
    return {
        "key": key,
        "part": (shiftrightunsigned(xxhash64(key), 1) % num_partitions).cast("int"),
    }


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _open_output_stream(folder: str, file_name: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{file_name}")
