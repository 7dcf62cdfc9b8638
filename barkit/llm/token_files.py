"""Token ids in Arrow files of equal-length rows.

Documents are laid end to end in ascending ``doc_id`` order, each closed by
an end token. Every file is an Arrow IPC file whose record batches hold
``BATCH_ROWS`` rows of two fixed-size lists: ``ids`` (2 bytes an id where the
vocabulary allows) and ``mask`` (false on the padding of a file's last row).
Row r is therefore row r % BATCH_ROWS of batch r // BATCH_ROWS, and a
memory-mapped file gives any sequence and its mask without copying.

An index table tells for each document the file, the first id and the number
of ids. A task names its file after its own attempt and the index names only
files of tasks that finished, so a lost or repeated task never shows.

A NULL or empty text is its end token alone; rows with equal ``doc_id``
follow one another in a fixed order; NULL ids come first. An empty
table writes no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkit.llm import storage, token_ids, words
from barkit.llm.ordering import before_each_part
from barkit.llm.packing import binary_rows

ROW_TOKENS = 2048
BATCH_ROWS = 1024
END_ID = 2
INDEX = "part int, file string, doc_id long, first long, n_tokens long"


class SequenceFile:
    """Writes a stream of ids as fixed-length rows."""

    def __init__(self, path: str, length: int, id_type: str):
        files, inner = pyarrow.fs.FileSystem.from_uri(path)
        self.length, self.kind = length, np.dtype(id_type)
        ids, mask = (pa.list_(pa.from_numpy_dtype(kind), length) for kind in (self.kind, np.bool_))
        self.schema = pa.schema([("ids", ids), ("mask", mask)])
        self.sink = files.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        full = self.length * BATCH_ROWS
        if self.n_waiting >= full:
            flat = np.concatenate(self.waiting)
            whole = len(flat) // full * full
            for at in range(0, whole, full):
                self._write(flat[at : at + full], full)
            self.waiting, self.n_waiting = [flat[whole:]], len(flat) - whole

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
            for values, field in zip((ids, np.arange(len(ids)) < n_real), self.schema)
        ]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of a file."""

    def __init__(self, path: str):
        files, inner = pyarrow.fs.FileSystem.from_uri(path)
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else files.open_input_file(inner))
        self.length = self.file.schema.field("ids").type.list_size
        self.batch = lru_cache(maxsize=2)(lambda i: self.file.get_batch(i))

    def row(self, r: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of one sequence."""
        batch, at = self.batch(r // BATCH_ROWS), r % BATCH_ROWS
        return batch.column("ids")[at].values.to_numpy(), batch.column("mask")[at].values

    def ids(self, first: int, n: int) -> np.ndarray:
        """Any run of ids, across rows and batches."""
        size = self.length * BATCH_ROWS
        parts = []
        for b in range(first // size, (first + n - 1) // size + 1):
            flat = self.batch(b).column("ids").flatten().to_numpy()
            parts.append(flat[max(first - b * size, 0) : first + n - b * size])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = ROW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Write the files into ``folder`` and return the stored index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = token_ids.encoder(tokenizer_path), TaskContext.get()
        file, path = None, f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            for rows, raw, offsets in words.text_slices(batch, size=words.ENCODED_BYTES):
                if file is None:
                    file = SequenceFile(path, length, encoder.id_type)
                ids, bounds = token_ids.with_end(*encoder.encode(raw, offsets), end_id)
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([task.partitionId()] * n, pa.int32()),
                        pa.array([path] * n),
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(file.n_ids + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                    ],
                    ["part", "file", "doc_id", "first", "n_tokens"],
                )
                file.add(ids)
        if file is not None:
            file.close()

    spark = docs.sparkSession
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(folder)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(where)
    text_order = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", text_order).sortWithinPartitions("doc_id", text_order)
    return storage.stored(ordered.mapInArrow(write, INDEX), "token-index")


def read_token_files(index: DataFrame) -> DataFrame:
    """(part, doc_id, first, ids) read back from the files; ids are
    little-endian unsigned 32-bit."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = lru_cache(maxsize=4)(SequenceReader)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                runs = [
                    open_file(file).ids(first, n)
                    for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens")))
                ]
                bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
                ids = binary_rows(np.concatenate(runs).astype("<u4"), bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part"), batch.column("doc_id"), batch.column("first"), ids], ["part", "doc_id", "first", "ids"]
                )

    return index.mapInArrow(read, "part int, doc_id long, first long, ids binary")


def written_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back, and tell where
    each document lies in the whole stream."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_files(storage.documents(spark, tables_dir), storage.new_folder(spark, "token-files"), path)
    before = before_each_part(index.groupBy("part").agg(F.sum("n_tokens").alias("total")))
    return read_token_files(index).join(F.broadcast(before), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"),
        (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
    )
