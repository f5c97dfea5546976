"""Token ids in Arrow files that give random access to equal-length sequences.

Documents are written in ascending order of their key. Their ids form one
stream, cut into sequences of equal length: each record batch has a fixed-size
list of ids and one of mask bits (false for the padding at a file's end), so a
memory-mapped file hands out sequence *n* without copying or decoding. A second
Arrow file beside it says where each document lies in the stream.

A task writes under names of its own attempt and reports them only when it is
done; readers use reported files alone, so a lost or repeated task leaves
nothing wrong. Defined results: a NULL or empty text is the end id alone. Rows
that share a key lie next to each other.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm.store import map_batches, saved
from heatline.llm.tokens import encoder
from heatline.sources.tables import hadoop_path

LENGTH = 2048
#: Sequences in one record batch.
BATCH = 256
FILES = "path string, first_doc bigint, n_tokens bigint"


class _Stream:
    """Cuts a stream of ids into record batches of full sequences."""

    def __init__(self, sink: pa.NativeFile, length: int, width: type):
        self.length, self.width, self.held, self.n_held = length, width, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(width), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.width))
        self.n_held += len(ids)
        if self.n_held >= self.length * BATCH:
            self._write(self.n_held // (self.length * BATCH) * self.length * BATCH)

    def _write(self, until: int) -> None:
        ids = np.concatenate([*self.held, np.zeros(0, self.width)])
        self.held, self.n_held = [ids[until:]], max(0, len(ids) - until)
        for low in range(0, until, self.length * BATCH):
            part = ids[low : min(until, low + self.length * BATCH)]
            real = np.arange(-(-len(part) // self.length) * self.length) < len(part)
            part = np.pad(part, (0, len(real) - len(part)))
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, real)]
            self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        self._write(self.n_held)
        self.writer.close()


def _whole(df: DataFrame, folder: str) -> str:
    """``folder`` with its file system: a path without one means Spark's default, which executors don't know by themselves."""
    store, path = hadoop_path(df.sparkSession, folder)
    return str(store.makeQualified(path).toString())


def write_sequences(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = LENGTH, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write all documents under ``folder``, which all executors share; returns the list of files in order.

    Columns: ``path``, ``first_doc``, ``n_tokens`` and ``start``, the number of ids in all files before.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    folder = _whole(docs, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition)
        width = np.uint16 if encode.whole.get_vocab_size() <= 1 << 16 else np.uint32
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        path = f"{root}/{uuid.uuid4().hex}"
        stream, first, start, index = None, None, 0, None
        where = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                if stream is None:
                    store.create_dir(root, recursive=True)
                    sinks = store.open_output_stream(f"{path}.arrow"), store.open_output_stream(f"{path}.docs")
                    stream, index, first = _Stream(sinks[0], length, width), ipc.new_file(sinks[1], where), part.column(0)[0].as_py()
                sizes = []
                for ids in encode.encode(part.column(1).to_pylist()):
                    stream.add(np.append(ids, np.uint32(end_id)))
                    sizes.append(len(ids) + 1)
                starts = start + np.cumsum(sizes) - sizes
                index.write_batch(pa.RecordBatch.from_arrays([part.column(0), pa.array(starts), pa.array(sizes, pa.int64())], schema=where))
                start += sum(sizes)
        if stream is not None:
            stream.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_doc": pa.array([first], pa.int64()), "n_tokens": pa.array([start], pa.int64())})

    ordered = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text")).repartitionByRange("doc").sortWithinPartitions("doc")
    files = saved(map_batches(ordered, run, FILES))  # one row per file
    before = Window.orderBy(F.asc_nulls_first("first_doc")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class Sequences:
    """Random access to the sequences of one written file; ``path`` is a file's path without its ending."""

    def __init__(self, path: str, store: fs.FileSystem | None = None):
        local = store is None or isinstance(store, fs.LocalFileSystem)
        self.reader = ipc.open_file(pa.memory_map(f"{path}.arrow") if local else store.open_input_file(f"{path}.arrow"))
        self.docs = ipc.open_file(pa.memory_map(f"{path}.docs") if local else store.open_input_file(f"{path}.docs"))
        self.length = self.reader.schema.field("ids").type.list_size

    def __getitem__(self, n: int) -> tuple[np.ndarray, pa.Array]:
        """Ids and mask of sequence ``n``; the ids are a view into the file."""
        batch = self.reader.get_batch(n // BATCH)
        ids, mask = (c.slice(n % BATCH, 1).flatten() for c in batch.columns)
        return ids.to_numpy(), mask

    def stream(self, start: int, size: int) -> np.ndarray:
        """``size`` ids of the stream from ``start``, over as many batches as they span."""
        per, parts, end = self.length * BATCH, [], start + size
        while start < end:
            ids = self.reader.get_batch(start // per).column(0).values.to_numpy()
            parts.append(ids[start % per : min(per, start % per + end - start)])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.zeros(0, np.uint16)])


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Documents read back from written files: ``doc``, ``start`` in the stream of all files, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    folder = _whole(files, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = Sequences(path, store)
                for k in range(file.docs.num_record_batches):
                    docs = file.docs.get_batch(k)
                    starts, sizes = docs.column(1).to_numpy(), docs.column(2).to_numpy()
                    ids = [file.stream(a, n).astype("<u4").tobytes() for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                    columns = [docs.column(0), pa.array(starts + before), docs.column(2), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "n_tokens", "ids"])

    # One task a file: a list of files is so small that Spark would put all of it into one partition.
    chosen = files.select("path", "start").repartition(max(1, files.count()), "start")
    return map_batches(chosen, run, "doc bigint, start bigint, n_tokens bigint, ids binary")
