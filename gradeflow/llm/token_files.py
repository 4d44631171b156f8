"""Tokenised documents in seekable zstandard files.

A file holds one zstandard frame per document with nothing but its token ids, little-endian, in two bytes each
where the vocabulary allows and in four where not.  Decompressing a whole file therefore gives one plain array of
ids.  Two skippable frames follow: the doc_ids as an Arrow stream, and the seek table of the public seekable
format with the size and checksum of every frame.  A reader fetches the seek table first and then only the frames
of the documents it wants.

Files are in ascending order of doc_id, as are the documents in them.  The Parquet table ``index`` beside them
lists the files with what they hold; a file counts only once it is listed there.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.llm.packing import WordTokenizer
from gradeflow.llm.words import text_slices

#: Text that goes into one file, and compressed bytes fetched at once when reading.
TEXT_PER_FILE = 64 << 20
READ_BYTES = 4 << 20
#: First numbers of skippable frames (one for own data, one for the seek table), and the last of a seekable file.
OWN_FRAME, SEEK_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: What follows the entries of a seek table: their number, a flag for checksums, and the mark of the format.
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Write documents as frames to an open file and close it with their doc_ids and the seek table."""

    def __init__(self, out, width: int):
        self.out, self.kind, self.entries = out, np.dtype(f"<u{width}"), []
        self.compressor = zstandard.ZstdCompressor()

    def add(self, ids: np.ndarray) -> None:
        data = ids.astype(self.kind).tobytes()
        self._write(self.compressor.compress(data), len(data), checksum(data))

    def _write(self, frame: bytes, size: int, check: int) -> None:
        self.out.write(frame)
        self.entries.append((len(frame), size, check))

    def close(self, doc_ids: pa.Array) -> None:
        stream = io.BytesIO()
        table = pa.table({"doc_id": doc_ids}).replace_schema_metadata({"width": str(self.kind.itemsize)})
        with pa.ipc.new_stream(stream, table.schema) as writer:
            writer.write_table(table)
        names = stream.getvalue()
        self._write(struct.pack("<II", OWN_FRAME, len(names)) + names, 0, checksum(names))
        entries = np.array(self.entries, ENTRY).tobytes()
        footer = FOOTER.pack(len(self.entries), 1 << 7, SEEKABLE)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(entries) + len(footer)) + entries + footer)


class FrameReader:
    """Read the doc_ids of an open file, and the ids of any of its documents."""

    def __init__(self, source, name: str):
        self.source, self.name = source, name
        size = source.size()
        count, flags, mark = FOOTER.unpack(self._fetch(size - FOOTER.size, FOOTER.size))
        if mark != SEEKABLE or flags != 1 << 7:
            raise ValueError(f"{name} has no seek table with checksums")
        table = count * ENTRY.itemsize
        self.entries = np.frombuffer(self._fetch(size - FOOTER.size - table, table), ENTRY)
        self.ends = np.cumsum(self.entries["compressed"], dtype=np.int64)
        names = self._fetch(int(self.ends[-1]) - int(self.entries["compressed"][-1]) + 8, int(self.entries["compressed"][-1]) - 8)
        self._check(names, count - 1)
        documents = pa.ipc.open_stream(names).read_all()
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.width = int(documents.schema.metadata[b"width"])
        self.lengths = self.entries["size"][:-1].astype(np.int64) // self.width

    def _fetch(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def _check(self, data: bytes, frame: int) -> None:
        if checksum(data) != self.entries["checksum"][frame]:
            raise ValueError(f"frame {frame} of {self.name} is damaged")

    def documents(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield (numbers, ids as little-endian 32-bit numbers) for runs of the wanted documents, given in order."""
        begins = self.ends[:-1] - self.entries["compressed"][:-1]
        decompressor = zstandard.ZstdDecompressor()
        while len(wanted):
            # neighbours are fetched together, up to a bounded number of bytes
            together = (wanted - wanted[0] == np.arange(len(wanted))) & (self.ends[wanted] - begins[wanted[0]] <= READ_BYTES)
            n = max(1, int(np.argmin(np.append(together, False))))
            run, wanted = wanted[:n], wanted[n:]
            start = int(begins[run[0]])
            data = self._fetch(start, int(self.ends[run[-1]]) - start)
            found = []
            for i in run.tolist():
                ids = decompressor.decompress(data[begins[i] - start : self.ends[i] - start])
                self._check(ids, i)
                found.append(np.frombuffer(ids, f"<u{self.width}").astype("<u4").tobytes())
            yield run, found


def _write_file(folder: str, definition, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, doc_ids, tokens = TaskContext.get(), None, [], 0
        files, root = FileSystem.from_uri(folder)
        name = f"tokens-{task.partitionId():06d}.zst"
        unfinished = f"{root}/_{name}.{task.taskAttemptId()}"
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(unfinished)
                    frames = FrameWriter(out, width)
                ids, begin = _tokenizer(definition.value).encode(data, offsets)
                ids[begin[1:] - 1] = end_id
                for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
                    frames.add(ids[a:b])
                doc_ids.append(batch.column(0).slice(first, end - first))
                tokens += len(ids)
        if out is not None:
            held = pa.concat_arrays(doc_ids)
            frames.close(held)
            out.close()
            files.move(unfinished, f"{root}/{name}")  # a repeated task replaces the file by the same one
            bounds = pc.min_max(held)
            columns = [pa.array([name]), pa.array([len(held)]), pa.array([tokens]), *(pa.array([bounds[x].as_py()], held.type) for x in ("min", "max"))]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "n_docs", "n_tokens", "first_id", "last_id"])

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text_per_file: int = TEXT_PER_FILE) -> None:
    """Write the token ids of every row of ``docs`` (doc_id, text), each followed by ``end_id``, to a new folder.

    A null text is empty, so its document holds the end id alone.  Rows without a doc_id come first; rows that
    repeat one are separate documents side by side.  Other columns are ignored.  ``folder`` is a path or address
    that every executor can reach.  ``tokenizer_file`` is a ``tokenizers`` definition that drops white space.
    """
    definition = Path(tokenizer_file).read_text()
    vocabulary = WordTokenizer(definition).tokenizer.get_vocab_size()
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # the hash spreads rows that share a doc_id and gives repeated tasks the same order
    order = ["doc_id", F.xxhash64("text")]
    ranges = docs.repartitionByRange(max(1, -(-size // text_per_file)), *order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    task = _write_file(folder, docs.sparkSession.sparkContext.broadcast(definition), end_id, 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4)
    ranges.mapInArrow(task, f"file string, n_docs long, n_tokens long, first_id {kind}, last_id {kind}").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, doc_ids: Sequence | None = None) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for all documents in ``folder``, or for those of a list of doc_ids.

    ``start`` counts the ids of all documents before it, ``ids`` holds the document's as little-endian 32-bit
    numbers.  With ``doc_ids``, only files whose range holds one of them are opened, and only frames of such
    documents are fetched and decompressed.  A frame that does not fit its checksum stops the job.
    """
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    listed = index.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if doc_ids is not None:
        wanted = F.lit(list(doc_ids)) if doc_ids else F.array().cast(f"array<{dict(index.dtypes)['first_id']}>")
        listed = listed.where(F.exists(wanted, lambda x: x.between(F.col("first_id"), F.col("last_id"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with files.open_input_file(f"{root}/{name}") as source:
                    reader = FrameReader(source, name)
                    starts = base + np.cumsum(reader.lengths) - reader.lengths
                    held = np.ones(len(starts), bool) if doc_ids is None else pc.is_in(reader.doc_ids, pa.array(doc_ids, reader.doc_ids.type)).to_numpy(zero_copy_only=False)
                    for run, ids in reader.documents(np.flatnonzero(held)):
                        columns = [reader.doc_ids.take(pa.array(run)), pa.array(starts[run]), pa.array(reader.lengths[run]), pa.array(ids, pa.binary())]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    spread = listed.select("file", "base").repartition(max(1, index.count()))
    return spread.mapInArrow(read, f"doc_id {dict(index.dtypes)['first_id']}, start long, n_tokens long, ids binary")
