"""Files of token ids, compressed document by document with a shared dictionary.

A file holds, in this order: the magic bytes, the SHA-256 of the dictionary, one
zstandard frame per document, the index (document ids, offsets of the frames and
one more for their end, id counts; all as little-endian 64-bit integers), and
the number of documents. A frame holds little-endian ids of two bytes if the
vocabulary allows, else of four. The dictionary lies beside the files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.segments import encoder, portions
from tidewater.session import work_dir

MAGIC = b"TWIDS001"
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_DOCS = 1000
SHORT_TEXT = 16_000
FILE_DOCS = 16_384
NO_ID = -(1 << 63)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for short documents; with too few samples to train one, the
    samples themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if len(data) >= 8 else {}


def _opened(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 1, file_docs: int = FILE_DOCS) -> DataFrame:
    """Encode every document and write the ids in ascending doc_id order.

    ``docs`` has doc_id and text (null: empty). ``folder`` (default: a new one
    under the shared checkpoint folder) must be reachable by all executors.
    Returns one row per file: ``file`` (its number in order), ``path``,
    ``docs``, ``tokens`` and ``first_token``, the ids in all files before it. Null
    ids come first; equal ids stand side by side. The dictionary is trained on
    up to 1,000 documents of at most 16,000 characters, picked by hash.

    A task that runs again writes a new file, and only files that the returned
    table names count.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "token-files")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    width = "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"

    def serialized(texts: list[str | None]) -> list[bytes]:
        return [np.append(ids, np.uint32(end_id)).astype(width).tobytes() for ids in encoder(tokenizer).ids(texts)]

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(serialized(batch["text"].to_pylist()), pa.binary())], ["ids"])

    # Hashes are ranked without their texts, so that only those of the chosen leave the scan.
    short = docs.where(F.length("text") <= SHORT_TEXT).withColumn("pick", F.xxhash64("doc_id", "text"))
    chosen = short.select("pick").orderBy("pick").limit(DICTIONARY_DOCS)
    short = short.join(F.broadcast(chosen), "pick", "left_semi").dropDuplicates(["pick"]).select("text")
    shared = train_dictionary(sorted(bytes(r[0]) for r in short.mapInArrow(samples, "ids binary").collect()))
    digest = hashlib.sha256(shared).digest()
    fs, root = _opened(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/dictionary") as f:
        f.write(shared)

    files = max(1, -(-docs.count() // file_docs))
    share = [i / files for i in range(1, files)]
    bounds = docs.agg(F.percentile_approx("doc_id", share, max(10_000, 20 * files)).alias("at")).first()["at"] if share else None
    bounds = np.array(bounds or [], np.int64)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3, **_dictionary(shared))
        for batch in batches:
            for part, texts in portions(batch):
                data = serialized(texts)
                ids = part["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
                yield pa.record_batch([part["doc_id"], pa.array(np.searchsorted(bounds, ids, "left"), pa.int32()), pa.array([len(x) // int(width[2]) for x in data], pa.int64()),
                                       pa.array([pack.compress(x) for x in data], pa.binary())], ["doc_id", "file", "n", "frame"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _opened(folder)
        out, path, number, at, index = None, "", 0, len(MAGIC) + 32, ([], [], [])
        for batch in batches:
            if len(batch) and out is None:
                number = batch["file"][0].as_py()
                path = f"{root}/{number:08d}-{uuid.uuid4().hex}.ids"
                out = fs.open_output_stream(path)
                out.write(MAGIC + digest)
            for frame in batch["frame"]:
                out.write(frame.as_buffer())
                index[1].append(at)
                at += len(frame.as_buffer())
            index[0].append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
            index[2].append(batch["n"].to_numpy())
        if out is not None:
            ids, counts = np.concatenate(index[0]), np.concatenate(index[2])
            for part in (ids, np.array([*index[1], at]), counts, np.array([len(ids)])):
                out.write(part.astype("<i8").tobytes())
            out.close()
            yield pa.record_batch([[number], [path], [len(ids)], [int(counts.sum())]], pa.schema([("file", pa.int32()), ("path", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64())]))

    encoded = docs.mapInArrow(frames, "doc_id long, file int, n long, frame binary")
    placed = encoded.repartitionById(files, F.col("file")).sortWithinPartitions("doc_id", "n", "frame")
    written = stored(placed.mapInArrow(write, "file int, path string, docs long, tokens long"), "token-file-list")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class TokenFile:
    """Random access to one file's documents; ``shared`` is the dictionary."""

    def __init__(self, uri: str, shared: bytes):
        fs, path = _opened(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        count = int(np.frombuffer(self.file.read_at(8, size - 8), "<i8")[0])
        index = np.frombuffer(self.file.read_at(8 * (3 * count + 1), size - 8 * (3 * count + 2)), "<i8")
        self.doc_ids, self.offsets, self.counts = index[:count], index[count:2 * count + 1], index[2 * count + 1:]
        if self.file.read_at(len(MAGIC) + 32, 0) != MAGIC + hashlib.sha256(shared).digest():
            raise ValueError(f"{uri} was written with another dictionary, or isn't a token file")
        self.unpack = zstandard.ZstdDecompressor(**_dictionary(shared))

    def ids(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        data = self.unpack.decompress(self.file.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k])))
        return np.frombuffer(data, f"<u{len(data) // int(self.counts[k])}").astype("<u4")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of written files: doc_id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["first_token"].to_pylist()):
                fs, at = _opened(path)
                with fs.open_input_file(at.rpartition("/")[0] + "/dictionary") as f:
                    file = TokenFile(path, f.read())
                starts = first + np.cumsum(file.counts) - file.counts
                for a in range(0, len(starts), 500):
                    rows = range(a, min(a + 500, len(starts)))
                    ids = pa.array(file.doc_ids[a:a + 500], mask=file.doc_ids[a:a + 500] == NO_ID)
                    yield pa.record_batch([ids, pa.array(starts[a:a + 500]), pa.array(file.counts[a:a + 500]), pa.array([file.ids(k).tobytes() for k in rows], pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    many = max(1, files.count())
    return files.select("path", "first_token", "file").repartitionById(many, F.col("file")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
