"""Travel groups: passengers connected through a shared ticket or cabin.

Connected components are found on the bipartite graph of passengers and
link tokens (``T:<ticket>``, ``C:<cabin>``) by hooking and pointer jumping.
Each round is a few partially aggregated joins. A token shared by very many
passengers is first split into parts that a common token ties together, so
no task gets all of its passengers. Every round is checkpointed to the shared
checkpoint folder, so plans stay short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.passengers import distinct_passengers
from tidewater.operators.relational import join_counted
from tidewater.session import cut_lineage

OFTEN = 65_536


def cabin_tokens(cabin="Cabin"):
    """Space-separated parts of the cabin text that contain a digit."""
    parts = F.split(F.col(cabin), " ")
    return F.filter(parts, lambda p: p.rlike("[0-9]"))


def link_tokens(people: DataFrame) -> DataFrame:
    """Edges (``id``, ``token``) from shared tickets and cabin tokens."""
    tickets = (people.where(F.col("Ticket").isNotNull())
                     .select(F.col("PassengerId").alias("id"),
                             F.concat(F.lit("T:"), F.col("Ticket")).alias("token")))
    cabins = (people.where(F.col("Cabin").isNotNull())
                    .select(F.col("PassengerId").alias("id"),
                            F.explode(cabin_tokens()).alias("_c"))
                    .select("id", F.concat(F.lit("C:"), F.col("_c")).alias("token")))
    return tickets.unionByName(cabins).distinct()


def shared_tokens(edges: DataFrame, often: int = OFTEN) -> DataFrame:
    """The edges (``id``, ``token``) of tokens that tie two or more nodes.

    A token of more than ``often`` nodes is split by a hash of the node into parts of
    about that many. The smallest node of each part also holds the token itself, so
    the same nodes stay connected.
    """
    counts = edges.groupBy("token").count()
    frequent = F.broadcast(counts.where(F.col("count") > often))
    shared = counts.where((F.col("count") > 1) & (F.col("count") <= often)).select("token")
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / often))
    parts = edges.join(frequent, "token").select("id", "token", F.concat_ws("#", "token", part).alias("part"))
    heads = parts.groupBy("token", "part").agg(F.min("id").alias("id"))
    return (edges.join(shared, "token", "left_semi").select("id", "token")
                 .unionByName(parts.select("id", F.concat(F.lit("part "), "part").alias("token")))
                 .unionByName(heads.select("id", "token")))


def _jump(parents: DataFrame) -> DataFrame:
    """One pointer-doubling step: every node points to its parent's parent."""
    up = parents.select(F.col("id").alias("_pid"), F.col("parent").alias("_grand"))
    return (parents.join(up, parents["parent"] == up["_pid"], "left")
                   .select("id", F.least("parent", F.coalesce("_grand", "parent")).alias("parent"),
                           "before"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest node id) for every node.

    ``nodes``: (``id``); ``edges``: (``id``, ``token``) joining nodes that
    share a token. Returns (``id``, ``label``).

    Each round hooks and shortcuts, in the manner of Shiloach and Vishkin:
    every token takes the smallest parent among its nodes; every node and
    every node's current root adopts the smallest such value it sees; then
    two pointer-doubling steps flatten the trees. Parents only decrease and
    always name a node of the same component, so the fixed point gives each
    component its smallest id, typically after a number of rounds
    logarithmic in the component diameter. Tokens of a single node link nothing
    and stay out, as do nodes without a shared token.
    """
    edges = cut_lineage(shared_tokens(edges))
    parents = cut_lineage(edges.select("id").distinct().select("id", F.col("id").alias("parent")))
    while True:
        linked = edges.join(parents, "id")
        token_min = linked.groupBy("token").agg(F.min("parent").alias("tmin"))
        offers = (linked.join(token_min, "token").groupBy("id", "parent")
                        .agg(F.min("tmin").alias("offer")))
        hooks = (offers.where(F.col("offer") < F.col("parent"))
                       .groupBy(F.col("parent").alias("id")).agg(F.min("offer").alias("hook")))
        stepped = (parents.join(offers.select("id", "offer"), "id", "left")
                          .join(hooks, "id", "left")
                          .select("id", F.least("parent", F.coalesce("offer", "parent"),
                                                F.coalesce("hook", "parent")).alias("parent"),
                                  F.col("parent").alias("before")))
        stepped = cut_lineage(_jump(_jump(stepped)))
        changed = stepped.where(F.col("parent") != F.col("before")).limit(1).count()
        parents = stepped.drop("before")
        if changed == 0:
            return nodes.select("id").join(parents, "id", "left").select("id", F.coalesce("parent", "id").alias("label"))


def ticket_cabin_groups(df: DataFrame) -> DataFrame:
    """One row per passenger: ``group_id`` (smallest PassengerId of the group)
    and ``group_size``."""
    people = distinct_passengers(df, ["Ticket", "Cabin"])
    nodes = people.select(F.col("PassengerId").alias("id"))
    labels = connected_components(nodes, link_tokens(people))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (join_counted(labels, sizes, "label", "group_size")
                  .select(F.col("id").alias("PassengerId"),
                          F.col("label").cast("bigint").alias("group_id"),
                          F.col("group_size")))
