"""Mix sources to target weights by drawing fixed-length blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.llm.common import running_totals

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 256
SHARD_BLOCKS = 65_536
MOST_SHARDS = 10_000


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def spans(text: str, first, words):
    """The text cut after its word number ``first`` and then after every ``words``
    more. White space stays with the word before it, at the start with the first."""
    word = f"(?:{WORD}+{SPACE}*+)"  # possessive, so that long spans need no deep stack
    many = words.cast("string") if isinstance(words, Column) else F.lit(str(words))
    pattern = F.concat(F.lit(f"^{SPACE}*+{word}{{1,"), first.cast("string"), F.lit(f"}}+|{word}{{1,"), many, F.lit("}+"))
    return F.regexp_extract_all(F.col(text), pattern, F.lit(0))


def target_words(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what it can't give is
    dealt again among the others by weight, until all fit.
    """
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def draw_counts(quotas: list[int], shard_blocks: int, seed: int) -> list[tuple[int, int, int, int]]:
    """How many blocks each output shard takes of each source.

    Each shard's counts are a multinomial draw by what the sources have left, so
    every shard holds the mixture up to chance; the last takes the rest, which
    makes the totals exact. Returns (shard, source, first draw of that source,
    count).
    """
    left, at, out = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64), []
    shards = -(-int(left.sum()) // shard_blocks)
    for shard in range(shards):
        counts = left.copy()
        if shard < shards - 1:
            draw = np.random.default_rng([seed, shard]).multinomial(shard_blocks, left / left.sum())
            counts = np.minimum(left, draw)
        out += [(shard, int(s), int(at[s]), int(counts[s])) for s in np.flatnonzero(counts)]
        at += counts
        left -= counts
    return out


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size-1 for each seed, applied to index.

    Four rounds of a Feistel network over the next even number of bits; results
    outside the range go through it again until they fall inside.
    """
    size = size.astype(np.uint64)
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2).astype(float)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    seed = seed.astype(np.uint64)
    with np.errstate(over="ignore"):
        while len(todo):
            x, h, m, s = out[todo], half[todo], mask[todo], seed[todo]
            left, right = x >> h, x & m
            for r in range(4):
                z = (right + s + np.uint64(r * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
                z = (z ^ (z >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
                left, right = right, left ^ ((z >> np.uint64(31)) & m)
            out[todo] = (left << h) | right
            todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def source_targets(sized: DataFrame, cycle: tuple[float, ...], share: float, most: float) -> list[tuple]:
    """(source, size, target) of each source, by code point, null last. Sources
    are few: their sizes are gathered in one place."""
    found = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).toLocalIterator()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    targets = target_words([found[s] for s in names], [cycle[i % len(cycle)] for i in range(len(names))], share, most)
    return [(s, found[s], t) for s, t in zip(names, targets)]


def mix(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 17, whole: bool = False,
        texts: bool = False, longest: float = 0.05) -> DataFrame:
    """Draw a mixture of ``share`` times all words, sources weighted by ``cycle``.

    Each source's documents, in a fixed pseudorandom order, form one run of words
    that is cut into blocks. Output shards draw source counts, their slots go
    through a permutation of the source's blocks (a new one for each pass over
    the source), and blocks are joined by their number.

    ``docs`` has doc_id, text and source. Returns a row for each drawn part of a
    document, and one with null ``shard`` for each part that isn't drawn: the
    columns of docs but its text, ``size`` and ``source_size`` in words, ``target`` (that of
    the source), ``row`` (which numbers the source's documents), ``start`` and
    ``length`` in words, and ``shard``, ``slot``, ``at`` for its place in the
    output. With ``texts``, each part has its own text. With ``whole``, documents
    stay together and keep their text: each goes along with the block that holds its
    first word. Only those that hold more than ``longest`` of their source's words are
    cut into parts of that size, since the source would miss its target with them.
    Empty texts have one part of length 0, which is drawn only with ``whole``. The
    same input gives the same mixture.
    """
    spark = docs.sparkSession
    added = ["size", "source_size", "target", "row", "start", "length", "shard", "slot", "at"]
    sized = docs.drop(*added).withColumn("size", word_count())
    if not whole and not texts:
        sized = sized.drop("text")
    targets = source_targets(sized.select("source", "size"), cycle, share, most)
    blocks = [-(-size // block_words) for _, size, _ in targets]
    quotas = [min(round(b * t / size), int(most * b)) if size else 0 for b, (_, size, t) in zip(blocks, targets)]

    schema = StructType([StructField("_source", StringType()), *[StructField(c, LongType()) for c in ("number", "source_size", "blocks")], StructField("target", DoubleType())])
    named = spark.createDataFrame([(s, i, size, b, t) for i, ((s, size, t), b) in enumerate(zip(targets, blocks))], schema)
    shard_blocks = max(shard_blocks, -(-sum(quotas) // MOST_SHARDS))

    @F.pandas_udf("long")
    def block_of(index: pd.Series, size: pd.Series, source: pd.Series) -> pd.Series:
        turn = index // size
        return pd.Series(permuted((index % size).to_numpy(), size.to_numpy(), (seed * 1_000_003 + source * 8191 + turn).to_numpy()))

    counts = spark.createDataFrame(draw_counts(quotas, shard_blocks, seed), "shard long, number long, first long, n long")
    drawn = counts.withColumn("draw", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
    drawn = drawn.join(named.select("number", "blocks"), "number").select(
        "shard", F.col("number").alias("_number"), block_of("draw", "blocks", "number").alias("_block"),
        F.xxhash64(F.lit(seed), "number", "draw").alias("_mixed"), "draw")
    drawn = running_totals(drawn, "shard", ["_mixed", "_number", "draw"], {"slot": F.lit(1).cast("long")}).drop("_mixed", "draw")

    if whole:
        most_words = named.select("_source", F.greatest(F.lit(block_words), F.ceil(F.col("source_size") * longest)).alias("_most"))
        sized = sized.join(F.broadcast(most_words), F.col("source").eqNullSafe(F.col("_source")))
        cut = F.when(F.col("size") > F.col("_most"), spans("text", F.col("_most"), F.col("_most"))).otherwise(F.array("text"))
        kept = [c for c in sized.columns if c not in ("text", "_source", "_most")]
        sized = sized.select(*kept, "_most", F.posexplode(cut).alias("_nth", "text"))
        sized = sized.withColumns({"start": F.col("_nth") * F.col("_most"), "_words": F.least(F.col("size") - F.col("_nth") * F.col("_most"), F.greatest("_most", F.lit(0)))}).drop("_most", "_nth")
        # Texts stay behind until their places are known, so that they are moved only once.
        # Each goes by its document's id too, which keeps copies of one text apart.
        keys = ["_text", "_check"]
        sized = sized.withColumns({"_text": F.xxhash64("doc_id", "text"), "_check": F.xxhash64("text", "doc_id", F.lit(seed))})
        wording = sized.select(*keys, "text").dropDuplicates(keys)
        sized = sized.drop("text")
    else:
        sized = sized.withColumn("_words", F.col("size"))
    ordered = running_totals(sized, "source", ["doc_id", "size", *(["start"] if whole else [])], {"_offset": F.col("_words"), "row": F.lit(1).cast("long")})
    ordered = ordered.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "blocks")
    first = F.floor(F.col("_offset") / block_words)
    if whole:
        # An empty text at the end of its source stands behind the last block.
        last = F.greatest(F.lit(0), F.ceil(F.col("source_size") / block_words) - 1)
        parts = ordered.withColumns({"_piece": F.least(first, last).cast("long"), "length": F.col("_words")})
        parts = parts.withColumn("at", F.col("_offset") - F.col("_piece") * block_words)
    else:
        end = F.col("_offset") + F.greatest(F.col("size"), F.lit(1)) - 1
        if texts:
            cut = spans("text", block_words - F.col("_offset") % block_words, block_words)
            cut = F.posexplode(F.when(F.col("size") > 0, cut).otherwise(F.array("text"))).alias("_nth", "text")
            parts = ordered.select(*[c for c in ordered.columns if c != "text"], cut).withColumn("_piece", first + F.col("_nth")).drop("_nth")
        else:
            parts = ordered.withColumn("_piece", F.explode(F.sequence(first, F.floor(end / block_words))))
        begin = F.greatest(F.col("_offset"), F.col("_piece") * block_words)
        parts = parts.withColumns({"start": begin - F.col("_offset"), "at": begin - F.col("_piece") * block_words,
                                   "length": F.least(F.col("_offset") + F.col("size"), (F.col("_piece") + 1) * block_words) - begin})
    match = (F.col("number") == F.col("_number")) & (F.col("_piece") == F.col("_block"))
    if not whole:
        match &= F.col("size") > 0
    placed = parts.join(drawn, match, "left").drop("number", "_number", "_piece", "_block", "_offset", "_words")
    return placed.join(wording, keys).drop(*keys) if whole else placed
