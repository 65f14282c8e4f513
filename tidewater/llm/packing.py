"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.segments import encoder, portions

SEQUENCE = 2048
SMALLEST_PART = 16
WORKERS_TOGETHER = 16

SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
          "sequence_id long, offset long, worker long")


def cut_lengths(n: int, size: int = SEQUENCE) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens.

    Whole sequences first, then the largest of size/2 .. size/16 that fits, again
    and again, so that such pieces fill a sequence to a few tokens. What is left
    is shorter than size/16 and wastes little wherever it lies.
    """
    out = [size] * (n // size)
    left = n % size
    while left >= size // SMALLEST_PART:
        out.append(size // -(-size // left))
        left -= out[-1]
    return out + [left] * (left > 0)


class Filler:
    """Bins for one worker: class k takes k pieces, each at most size/k long."""

    def __init__(self, size: int, first: int):
        self.size, self.next, self.open = size, first, defaultdict(list)

    def put(self, piece: tuple) -> list[tuple]:
        """The pieces of a sequence that this one completes, or none."""
        k = self.size // piece[2]
        self.open[k].append(piece)
        return self.close(self.open.pop(k)) if len(self.open[k]) == k else []

    def close(self, pieces: list[tuple]) -> list[tuple]:
        number, at, out = self.next, 0, []
        self.next += 1
        for p in pieces:
            out.append((*p[:5], number, at))
            at += p[2]
        return out

    def rest(self) -> list[tuple]:
        return [p for k in sorted(self.open) for p in self.open[k]]


def fill_up(pieces: list[tuple], filler: Filler) -> Iterator[tuple]:
    """Lay pieces end to end and cut where a sequence is full. The last one is
    split at powers of two, which need no padding."""
    total, size = sum(p[2] for p in pieces), filler.size
    ends = list(range(size, total + 1, size))
    left, at = total % size, total - total % size
    while left:
        part = 1 << (left.bit_length() - 1)
        at, left = at + part, left - part
        ends.append(at)
    at, k, held = 0, 0, []
    for doc, start, length, tokens, ids in (p[:5] for p in pieces):
        done = 0
        while done < length:
            n = min(length - done, ends[k] - at)
            held.append((doc, start + done, n, tokens, ids[4 * done:4 * (done + n)]))
            done, at = done + n, at + n
            if at == ends[k]:
                yield from filler.close(held)
                held, k = [], k + 1


def _batches(rows: Iterator[tuple], worker: int, schema: pa.Schema, many: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append((*row, *[None] * (7 - len(row)), worker))
        if len(held) == many:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


ARROW = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in (x.split()[0] for x in SCHEMA.split(", "))])


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end_id: int = 1) -> DataFrame:
    """Pack every document, with ``end_id`` after it, into sequences of ``size``.

    ``docs`` has doc_id and text; ``tokenizer`` is the text of a tokenizer's JSON
    file. Each worker cuts its documents into reciprocal-capacity classes and
    fills its own sequences, k pieces of class k in each, without knowing of the
    others. What doesn't fill a sequence is met by that of 15 other workers and
    filled in the same way; the few pieces left after that are laid end to end.

    Returns one row per piece: doc_id, ``start`` in the document, ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` there. Null and empty texts are documents of one token; repeated
    rows are packed each; other columns are ignored.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        filler = Filler(size, worker << 32)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part, texts in portions(batch):
                    for doc, found in zip(part["doc_id"].to_pylist(), encode.ids(texts)):
                        ids, start = np.append(found, np.uint32(end_id)).astype("<u4").tobytes(), 0
                        for n in cut_lengths(len(ids) // 4, size):
                            yield from filler.put((doc, start, n, len(ids) // 4, ids[4 * start:4 * (start + n)]))
                            start += n
            yield from filler.rest()

        yield from _batches(rows(), worker, ARROW)

    def together(table: pa.Table) -> pa.Table:
        group = table["worker"][0].as_py() // WORKERS_TOGETHER
        filler = Filler(size, 1 << 62 | group << 32)
        pieces = sorted(zip(*[table[c].to_pylist() for c in ARROW.names[:5]]), key=lambda p: (p[2], p[0] is None, p[0] or 0, p[1]))
        full = [row for p in pieces for row in filler.put(p)]
        return pa.Table.from_batches(_batches(iter([*full, *fill_up(filler.rest(), filler)]), 0, ARROW), ARROW)

    pieces = stored(docs.select("doc_id", "text").mapInArrow(local, SCHEMA), "packing")
    rest = pieces.where(F.col("sequence_id").isNull())
    rest = rest.groupBy(F.floor(F.col("worker") / WORKERS_TOGETHER)).applyInArrow(together, SCHEMA)
    return pieces.where(F.col("sequence_id").isNotNull()).unionByName(rest).drop("worker")
