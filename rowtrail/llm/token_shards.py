"""Storage for a tokenized corpus in grammar-compressed shard files with random access.

A corpus folder contains files of consecutive shards under ``shards``, and a Parquet ``manifest`` with each shard's
file, byte offset and global token offset. A shard is little-endian and consists of ``_HEADER`` followed by the
sections in ``_section_layout`` order.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from rowtrail.llm.arrays import to_binary_array, lengths_to_offsets, chunk_text_batches
from rowtrail.llm.encoding import get_shared_encoder
from rowtrail.llm.files import create_file, open_file
from rowtrail.llm.grammar import Grammar, re_pair
from rowtrail.llm.groups import get_shuffle_partitions
from rowtrail.llm.tasks import Batches, map_batches
from rowtrail.sources.folders import Folder
from rowtrail.sources.scratch import temporary_copy

# Magic bytes, bytes per symbol, and the document, terminal, rule and symbol counts.
_HEADER = struct.Struct("<8s5Q")
_MAGIC = b"REPAIR01"
_SYMBOLS_PER_SEEK_POINT = 1024
_SHARD_SCHEMA = "task LONG, file STRING, start LONG, offset LONG, n_tokens LONG, n_docs LONG, n_rules LONG, n_bytes LONG"


def write_token_shards(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_text_bytes: int = 3 << 20,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and write the token ids in ascending ``doc_id`` order.

    Each shard holds about ``shard_text_bytes`` of whole documents and has its own Re-Pair grammar. Small shards bound
    task memory; to avoid small files, each task appends shards to a file until it reaches ``file_bytes``. Returns the
    manifest, which is written last so that a partially written corpus cannot be read.

    Null or empty text yields only the EOS token, and very long text produces an oversized shard. Null ids sort first.
    Rows with duplicate ids are all stored, contiguously and in deterministic order. Empty input produces no shards.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.exists("manifest"):
        raise FileExistsError(f"{folder.location} already holds a corpus")
    shards_dir = folder.path("shards")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def append_shard(file: pa.NativeFile, chunk: pa.RecordBatch) -> dict[str, int]:
        token_ids, offsets = get_shared_encoder(tokenizer_broadcast.value).encode(
            chunk["text"]
        )
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
        grammar, symbols = re_pair(token_ids)
        entry = {
            "offset": file.tell(),
            "n_tokens": len(token_ids),
            "n_docs": len(chunk),
            "n_rules": len(grammar.rules),
        }
        content = _serialize_shard(
            chunk["doc_id"], np.diff(offsets) + 1, grammar, symbols
        )
        return entry | {"n_bytes": sum(map(file.write, content))}

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        start = 0
        chunks = chunk_text_batches(batches, shard_text_bytes)
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"{partition_id:06}-{file_index:05}-{uuid4().hex[:12]}.repair"
            with create_file(f"{shards_dir}/{file_name}") as file:
                for chunk in chain([first_chunk], chunks):
                    entry = append_shard(file, chunk)
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "task": partition_id,
                                "file": file_name,
                                "start": start,
                                **entry,
                            }
                        ]
                    )
                    start += entry["n_tokens"]
                    if file.tell() >= file_bytes:
                        break

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with temporary_copy(
        map_batches(sorted_docs, write_partition, _SHARD_SCHEMA), "shards"
    ) as shard_entries:
        _with_global_starts(shard_entries).write.parquet(folder.path("manifest"))
    tokenizer_broadcast.destroy()
    return spark.read.parquet(folder.path("manifest"))


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read all documents as ``doc_id``, global token offset ``start``, and token ``ids`` (little-endian uint32)."""

    def read_shard(shard: ShardReader, shard_start: int) -> pa.RecordBatch:
        offsets = lengths_to_offsets(shard.doc_lengths)
        token_ids = to_binary_array(shard.read(0, offsets[-1]), offsets)
        return pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "ids": token_ids,
            }
        )

    return _map_shards(
        spark, location, lit(True), read_shard, "doc_id LONG, start LONG, ids BINARY"
    )


def read_range(spark: SparkSession, location: str, start: int, end: int) -> DataFrame:
    """Read the token ids at positions ``[start, end)``, as one row (``start``, ``ids``) per overlapping shard."""

    def read_slice(shard: ShardReader, shard_start: int) -> pa.RecordBatch:
        token_ids = shard.read(max(start - shard_start, 0), end - shard_start)
        return pa.record_batch(
            {"start": [max(start, shard_start)], "ids": [token_ids.tobytes()]}
        )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    return _map_shards(
        spark, location, overlaps_range, read_slice, "start LONG, ids BINARY"
    )


class ShardReader:
    """Reads the shard at a given file offset. The grammar is loaded eagerly and symbols are read on demand."""

    def __init__(self, file: pa.NativeFile, offset: int = 0) -> None:
        self._file = file
        self._places = {}
        end = offset + _HEADER.size
        self._require_bytes(end)
        magic, symbol_bytes, *counts = _HEADER.unpack(
            file.read_at(_HEADER.size, offset)
        )
        if magic != _MAGIC:
            raise ValueError(f"no token shard starts at offset {offset}")
        for name, dtype, count in _section_layout(f"<u{symbol_bytes}", *counts):
            self._places[name] = (end, np.dtype(dtype), count)
            end += np.dtype(dtype).itemsize * count
        self._require_bytes(end)
        rules = self._section("rules").reshape(-1, 2)
        self.grammar = Grammar(
            self._section("terminals"), rules, self._section("rule_lengths")
        )
        self.doc_ids = pa.array(
            self._section("doc_ids"), mask=self._section("lacks_id")
        )
        self.doc_lengths = self._section("doc_lengths")
        self._marks = self._section("marks")

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at shard positions ``[start, end)``, expanding only the symbols that cover them."""
        start_block, end_block = np.searchsorted(self._marks, [start, end], "right") - [
            1,
            0,
        ]
        symbols = self._section(
            "symbols",
            start_block * _SYMBOLS_PER_SEEK_POINT,
            end_block * _SYMBOLS_PER_SEEK_POINT,
        )
        token_offsets = self._marks[start_block] + lengths_to_offsets(
            self.grammar.lengths[symbols]
        )
        low = np.searchsorted(token_offsets, start, "right") - 1
        high = np.searchsorted(token_offsets, end)
        return self.grammar.expand(symbols[low:high])[
            start - token_offsets[low] : end - token_offsets[low]
        ]

    def _require_bytes(self, end: int) -> None:
        if end > self._file.size():
            raise ValueError(
                f"a token shard needs {end} bytes of a file that has {self._file.size()}"
            )

    def _section(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        offset, dtype, count = self._places[name]
        n_items = len(range(count)[start:end])
        return np.frombuffer(
            self._file.read_at(
                n_items * dtype.itemsize, offset + int(start) * dtype.itemsize
            ),
            dtype,
        )


def _section_layout(
    symbol_dtype: str, n_docs: int, n_terminals: int, n_rules: int, n_symbols: int
) -> list[tuple[str, str, int]]:
    """Return each section's name, dtype and length. ``marks`` holds the token offset of every 1024th symbol."""
    return [
        ("doc_ids", "<i8", n_docs),
        ("lacks_id", "?", n_docs),
        ("doc_lengths", "<u4", n_docs),
        ("terminals", "<u4", n_terminals),
        ("rules", symbol_dtype, 2 * n_rules),
        ("rule_lengths", "<u4", n_rules),
        ("marks", "<i8", n_symbols // _SYMBOLS_PER_SEEK_POINT + 1),
        ("symbols", symbol_dtype, n_symbols),
    ]


def _serialize_shard(
    doc_ids: pa.Array, doc_lengths: np.ndarray, grammar: Grammar, symbols: np.ndarray
) -> Iterator[bytes]:
    counts = len(doc_ids), len(grammar.terminals), len(grammar.rules), len(symbols)
    sections = {
        "doc_ids": doc_ids.fill_null(0),
        "lacks_id": doc_ids.is_null(),
        "doc_lengths": doc_lengths,
        "terminals": grammar.terminals,
        "rules": grammar.rules,
        "rule_lengths": grammar.rule_lengths,
        "marks": lengths_to_offsets(grammar.lengths[symbols])[
            ::_SYMBOLS_PER_SEEK_POINT
        ],
        "symbols": symbols,
    }
    yield _HEADER.pack(_MAGIC, symbols.itemsize, *counts)
    for name, dtype, _ in _section_layout(f"<u{symbols.itemsize}", *counts):
        yield np.asarray(sections[name]).astype(dtype).tobytes()


def _with_global_starts(shards: DataFrame) -> DataFrame:
    """Convert task-local token offsets to global offsets. The unpartitioned window has only one row per task."""
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    with_offsets = shards.join(
        task_totals.select("task", task_offset.alias("before")), "task"
    )
    return with_offsets.withColumn("start", col("before") + col("start")).drop(
        "task", "before"
    )


def _map_shards(
    spark: SparkSession,
    location: str,
    predicate: Column,
    func: Callable[[ShardReader, int], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` with the shard reader and global token offset of each manifest entry matching ``predicate``."""
    folder = Folder(spark, location)
    shards_dir = folder.path("shards")

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{shards_dir}/{entry['file']}") as file:
                yield func(ShardReader(file, entry["offset"]), entry["start"])

    manifest = (
        spark.read.parquet(folder.path("manifest"))
        .filter(predicate)
        .select("file", "offset", "start")
    )
    return map_batches(
        manifest.repartition(get_shuffle_partitions(spark), "start"),
        read_partition,
        schema,
    )
