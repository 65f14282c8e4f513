"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints that differ in few bits agree closely on at least one of several
groups of bits: with thresholds t_1 .. t_m that sum to distance - m + 1, some
group i differs in at most t_i bits. Correlated bits share a group, and dynamic
programming picks the thresholds that promise the fewest candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import components, stored
from tidewater.llm.segments import annotated

BITS = 64
DISTANCE = 3
SHINGLE = 3
CELL = 20_000
SMALL_CELL = 32
ROW_COST = 300.0  # candidates that can be compared in the time that one more row takes
_BIT = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_PLACE = np.arange(8) * 256


def fingerprint(text: str | None, words: int = SHINGLE) -> int:
    """Bit b is set if it is set in over half of the hashes of all word shingles.

    A-Z are lower-cased and words are parted by ASCII white space; a text with
    fewer words is one shingle, and one without any has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined, n = b" ".join(parts), max(1, len(parts) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[-n:].tolist())], "<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACE).ravel(), minlength=2048).reshape(8, 256) @ _BIT
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """(doc_id, bits) of each row of docs; bits is the fingerprint as a long."""
    def of(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

    return annotated(docs, "bits long", of, ["doc_id"])


def set_together(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bits i and j set."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, rows = total + bits.T @ bits, rows + len(batch)
        yield pa.record_batch([pa.array(range(BITS * BITS + 1)), pa.array([*total.astype(np.int64).ravel().tolist(), rows])], ["pair", "n"])

    found = dict(prints.select("bits").mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect())
    return found.get(BITS * BITS, 0), np.array([found.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def group_bits(count: int, together: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into groups of near equal size, the most correlated ones
    together."""
    p = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p)))
    tie = np.abs(together / max(count, 1) - np.outer(p, p)) / np.maximum(spread, 1e-9)
    left, out = set(range(BITS)), []
    for g in range(groups):
        size = len(left) // (groups - g)
        rest = sorted(left)
        own = [max(rest, key=lambda b: (tie[b, rest].sum(), -b))]
        while len(own) < size:
            own.append(max((b for b in rest if b not in own), key=lambda b: (tie[b, own].sum(), -b)))
        out.append(sorted(own))
        left -= set(own)
    return out


def thresholds(count: int, together: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The least estimated cost, and the threshold of each group that gives it.

    Threshold t puts a fingerprint under all values within t bits of its own. The
    estimate takes the chance that two agree on a group from how often each bit is
    set. A threshold of -1 leaves a group out.
    """
    count = max(count, 1)
    p = np.diag(together) / count
    cost = []
    for g in groups:
        agree, balls, here = float(np.prod(1 - 2 * p[g] * (1 - p[g]))), 0, [0.0]
        for t in range(distance + 1):
            balls += len(list(combinations(g, t)))
            here.append(ROW_COST * balls * count + (float(balls) * count) ** 2 * agree)
        cost.append(here)
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for here in cost:
        best = {total: min((c + here[t + 1], [*ts, t]) for s, (c, ts) in best.items() for t in range(-1, distance + 1) if s + t == total)
                for total in {s + t for s in best for t in range(-1, distance + 1)}}
    return best[distance - len(groups) + 1]


def _linked(ids: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members of one cell that links connect: each member
    is compared only with those that nothing has reached yet."""
    left_ids, left, out = ids, bits, []
    while len(left) > 1:
        front_ids, front, left_ids, left = left_ids[:1], left[:1], left_ids[1:], left[1:]
        while len(front) and len(left):
            some = front[:64]
            near = np.bitwise_count(some[:, None] ^ left) <= distance
            hit = near.any(0)
            out.append((front_ids[near.argmax(0)[hit]], left_ids[hit]))
            front_ids, front = np.r_[front_ids[64:], left_ids[hit]], np.r_[front[64:], left[hit]]
            left_ids, left = left_ids[~hit], left[~hit]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (ids[:0], ids[:0])


def links(prints: DataFrame, distance: int = DISTANCE, cell: int = CELL) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct ``bits`` and their ``id``. Every pair that near shares
    a cell, a group of bits with a value. In a cell, links that connect its
    members stand for all pairs. A cell of more than ``cell`` members is cut into
    blocks, and each two blocks are compared on their own.
    """
    count, together = set_together(prints)
    plans = [(thresholds(count, together, g := group_bits(count, together, m), distance), g) for m in range(1, distance + 2)]
    (_, limits), groups = min(plans, key=lambda p: p[0][0])
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))
    cells = [F.struct(F.lit(i).alias("part"), (F.col("bits").bitwiseAND(F.lit(signed(g))).bitwiseXOR(F.lit(signed(flip)))).alias("value"))
             for i, (g, t) in enumerate(zip(groups, limits)) for k in range(t + 1) for flip in combinations(g, k)]
    members = prints.select("id", "bits", F.inline(F.array(*cells)))
    if count > cell:  # else no cell can have more members than that
        large = members.groupBy("part", "value").count().where(F.col("count") > cell)
        members = members.join(large, ["part", "value"], "left").withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / cell))
    else:
        members = members.withColumn("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    two = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(F.least(b, own).alias("one"), F.greatest(b, own).alias("two")))
    key = ["part", "value", "one", "two"]
    members = members.select("id", "bits", "part", "value", F.inline(two)).repartition(*key).sortWithinPartitions(*key)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            ids, bits = rows[0], rows[1].view(np.uint64)
            starts = np.flatnonzero(np.r_[True, (rows[2:, 1:] != rows[2:, :-1]).any(0)])
            sizes = np.diff(np.r_[starts, len(ids)])
            out = [_linked(ids[a:a + n], bits[a:a + n], distance) for a, n in zip(starts[sizes > SMALL_CELL].tolist(), sizes[sizes > SMALL_CELL].tolist())]
            small = np.repeat((sizes > 1) & (sizes <= SMALL_CELL), sizes)
            ids, bits, owner = ids[small], bits[small], np.repeat(np.arange(len(sizes)), sizes)[small]
            for step in range(1, SMALL_CELL):
                near = (owner[step:] == owner[:-step]) & (np.bitwise_count(bits[step:] ^ bits[:-step]) <= distance)
                out.append((ids[:-step][near], ids[step:][near]))
                if not (owner[step:] == owner[:-step]).any():
                    break
            a, b = (np.concatenate(x) for x in zip(*out))
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        held = np.zeros((6, 0), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("id", "bits", *key)])
            held = np.concatenate([held, rows], axis=1)
            last = np.flatnonzero((held[2:] != held[2:, -1:]).any(0))
            if len(last):  # the last cell may go on in the next batch
                yield from found(held[:, :last[-1] + 1])
                held = held[:, last[-1] + 1:]
        if held.shape[1]:
            yield from found(held)

    return members.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, distance: int = DISTANCE, words: int = SHINGLE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, ``bits`` and
    ``component_id``, the smallest doc_id among all documents that links reach.

    Documents link if their fingerprints differ in at most ``distance`` bits.
    Null and empty texts have fingerprint 0 and link like others. Null ids never
    name a component; other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = components(links(distinct.where(F.col("id").isNotNull()), distance))
    named = distinct.join(roots, F.col("id") == F.col("node"), "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
