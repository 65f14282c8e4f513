"""The tree of all beginnings that conversations share.

Turns with equal beginnings need to be computed and stored once. Each node of the
tree is a distinct sequence of first turns; figures on nodes come from one ROLLUP
over positional columns of turns, which groups conversations by every beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import digests, earlier, numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = 8
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of no bytes

_TURNS = ", ".join(f"t{j}" for j in range(COLUMNS))

# Conversations that agree on the earlier blocks' node and on the first columns of
# this block, for each number of columns. Columns that are grouped away are null.
NODES_SQL = f"""
SELECT block, prior_a, prior_b, {_TURNS}, {COLUMNS} - bit_count(grouping_id()) AS width,
       min(conv_id) AS conv_id, count(*) AS n_convs, sum(below) AS below, sum(leaves) AS leaves
FROM {{blocks}}
GROUP BY block, prior_a, prior_b, ROLLUP({_TURNS})"""


def _xor(a, b):
    return a.bitwiseXOR(b)


def turn_blocks(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """Conversations in rows of eight turns: conv_id, block, the turns' columns t0 to
    t7 (null behind the end), and ``prior_a``, ``prior_b``, which name the node that
    all turns before the block lead to.

    A turn's column holds two 64-bit hashes of its position, role and text, and its
    words. A node is named by its turns' hashes, combined bit by bit.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    slim = turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
                        F.regexp_count(said[1], F.lit(WORD)).cast("long").alias("words"))
    placed = numbered(slim, "conv_id", ["turn", "a", "b"])
    placed = placed.withColumns({"a": F.xxhash64("position", "a"), "b": F.xxhash64("position", "b"),
                                 "block": F.expr(f"position div {COLUMNS}"), "slot": F.expr(f"position % {COLUMNS}")})
    cells = [F.max(F.when(F.col("slot") == j, F.col(c))).alias(f"{c}{j}") for j in range(COLUMNS) for c in ("a", "b", "words")]
    blocks = placed.groupBy("conv_id", "block").agg(*cells, F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"))
    columns = [F.when(F.col(f"a{j}").isNotNull(), F.struct(F.col(f"a{j}").alias("a"), F.col(f"b{j}").alias("b"), F.col(f"words{j}").alias("words"))).alias(f"t{j}") for j in range(COLUMNS)]
    blocks = stored(blocks.select("conv_id", "block", *columns, "own_a", "own_b"), "turn-blocks")
    if others is not None:
        silent = others.select(F.col("conv_id").cast("long")).distinct().join(blocks.select(F.col("conv_id").alias("_conv")), F.col("conv_id").eqNullSafe(F.col("_conv")), "left_anti")
        zero = F.lit(0).cast("long")
        blocks = blocks.unionByName(silent.select("conv_id", zero.alias("block"), zero.alias("own_a"), zero.alias("own_b")), allowMissingColumns=True)
    return earlier(blocks, "conv_id", "block", {"prior_a": "own_a", "prior_b": "own_b"}, F.bit_xor, _xor)


def rolled_up(blocks: DataFrame) -> DataFrame:
    """One row per node, with the hashes that name it and its parent."""
    found = blocks.sparkSession.sql(NODES_SQL, blocks=blocks)
    last = F.get(F.array(*[f"t{j}" for j in range(COLUMNS)]), F.col("width").cast("int") - 1)
    found = found.withColumn("last", F.when(F.col("width") > 0, last))
    # Without columns, a further block only repeats the node before it; a null last
    # column stands for conversations that ended sooner.
    found = found.where(F.col("last").isNotNull() | (F.col("width") == 0) & (F.col("block") == 0))
    name = {}
    for c in ("a", "b"):
        whole = F.col(f"prior_{c}")
        for j in range(COLUMNS):
            whole = _xor(whole, F.coalesce(F.col(f"t{j}")[c], F.lit(0)))
        name[c] = whole
        name[f"parent_{c}"] = F.when(F.col("last").isNotNull(), _xor(whole, F.col("last")[c]))
    return found.select(*[v.alias(k) for k, v in name.items()], (F.col("block") * COLUMNS + F.col("width")).alias("depth"),
                        F.coalesce(F.col("last")["words"], F.lit(0)).alias("words"), "conv_id", "n_convs", "below", "leaves")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has conv_id, turn, role and text, a row per turn, in the order of
    ``turn`` (null first; equal ones in a fixed order). Null roles and texts count as
    empty; rows without conv_id are one conversation; other columns are ignored.
    ``conversations`` (conv_id) may name some that have no turns. Without any, there
    are no nodes.

    Returns conv_id (the smallest member's), ``depth``, ``parent_conv_id`` (the
    parent's conv_id), ``n_convs`` (conversations that begin like this), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (over the node and all below it: nodes without
    children, and words that need not be computed again for further members), and
    ``ends_sha256``, the hash of the ids of conversations that end here, ascending and
    parted by commas.

    Each node is counted for its smallest member only. What lies below a node is then
    the sum over its members, less what its smallest member has above it, so that a
    second ROLLUP gives it without walking the tree.
    """
    none = F.lit(0).cast("long")
    blocks = stored(turn_blocks(turns, conversations), "trie-blocks")
    nodes = stored(rolled_up(blocks.withColumns({"below": none, "leaves": none})).drop("below", "leaves"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["a", "b"], "left").withColumns({
        "n_children": F.coalesce("n_children", none), "saves": (F.col("n_convs") - 1) * F.col("words")})
    nodes = stored(nodes, "trie-children")

    counted = nodes.groupBy(F.col("conv_id").alias("_conv")).agg(F.sum("saves").alias("below"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    counted = stored(counted, "trie-members")
    members = blocks.join(counted, F.col("conv_id").eqNullSafe(F.col("_conv")))
    below = rolled_up(members).select("a", "b", "below", F.col("leaves").alias("n_leaves"))

    ends = blocks.groupBy("conv_id").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b")).where("conv_id is not null")
    ends = digests(ends.withColumn("id", F.col("conv_id").cast("string").cast("binary")), ["a", "b"], ["conv_id"], "id", separator=b",")

    above = earlier(nodes.where("n_convs > 1"), "conv_id", "depth", {"above": "saves"}, F.sum, lambda a, b: a + b).select("a", "b", "above")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["parent_a", "parent_b"], "left").join(below, ["a", "b"], "left").join(ends, ["a", "b"], "left").join(above, ["a", "b"], "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.when(F.col("n_convs") > 1, F.col("below") - F.col("above")).otherwise(0).alias("saved_tokens"), F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
