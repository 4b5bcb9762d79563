"""The prefix tree of conversations: how many of them share their first turns, and what sharing saves.

The tree is laid out by halving, as van Emde Boas did. Sequences are cut at half depth and the prefixes
that end at the cut get names. The upper tree and the forest below the cut are then built in the same way,
all parts of one height in one pass, so the number of passes grows with the logarithm of the depth. The
halving ends at blocks of 64 turns. Afterwards totals are grafted upwards: each conversation owns the nodes
that have no smaller member, and what it owns is added to the nodes that its branch hangs below.

A name is 128 bits of SHA-256 over the content, so equal prefixes have equal names in all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from wastetrail.llm.digests import EMPTY_SHA256, joined_digests
from wastetrail.llm.shares import SHARES, per_share, share_of, shares_seen
from wastetrail.llm.turns import in_order
from wastetrail.plans.workspace import new_folder, persist

#: Turns of a block, within which prefixes are named directly.
BLOCK = 64
#: The name of the empty prefix.
ROOT = ""
#: Ids in one piece of a list of conversations; a list is put together from pieces.
PIECE = 8192


def _name(*parts: Column) -> Column:
    return F.left(F.sha2(F.concat(*parts).cast("binary"), 256), F.lit(32))


def _cut_names(spans: DataFrame, height: int) -> DataFrame:
    """Names of the prefixes that end where each span starts (``enter``) and where it ends (``leave``).

    ``spans``: conv_id, span (its number) and digest (null unless all its turns exist). 2 to the power
    of ``height`` spans hold the longest sequence.
    """
    if height == 0:
        return spans.select("conv_id", "span", F.lit(ROOT).alias("enter"), F.lit(None).cast("string").alias("leave"))
    upper = F.col("span") % 2 == 0
    pairs = (spans.groupBy("conv_id", F.floor(F.col("span") / 2).alias("pair"))
             .agg(F.max(F.when(upper, F.col("digest"))).alias("upper"), F.max(F.when(~upper, F.col("digest"))).alias("lower")))
    around = _cut_names(pairs.select("conv_id", F.col("pair").alias("span"), _name(F.col("upper"), F.col("lower")).alias("digest")),
                        height - 1)
    cut = around.withColumnRenamed("span", "pair").join(pairs, ["conv_id", "pair"]).select(
        "conv_id", "pair", "enter", _name(F.col("enter"), F.col("upper")).alias("cut"), "leave")
    return (spans.withColumn("pair", F.floor(F.col("span") / 2)).join(cut, ["conv_id", "pair"])
            .select("conv_id", "span", F.when(upper, F.col("enter")).otherwise(F.col("cut")).alias("enter"),
                    F.when(upper, F.col("cut")).otherwise(F.col("leave")).alias("leave")))


def _below(spans: DataFrame, height: int) -> DataFrame:
    """What each conversation owns below each of its spans: conv_id, span, saved_below, leaves_below."""
    if height == 0:
        return spans.select("conv_id", "span", F.lit(0).cast("long").alias("saved_below"),
                            F.lit(0).cast("long").alias("leaves_below"))
    lower = F.col("span") % 2 == 1
    pairs = spans.groupBy("conv_id", F.floor(F.col("span") / 2).alias("pair")).agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"),
        F.coalesce(F.sum(F.when(lower, F.col("saved"))), F.lit(0)).alias("lower_saved"),
        F.coalesce(F.sum(F.when(lower, F.col("leaves"))), F.lit(0)).alias("lower_leaves"))
    outer = _below(pairs.withColumnRenamed("pair", "span"), height - 1).withColumnRenamed("span", "pair").join(
        pairs.select("conv_id", "pair", "lower_saved", "lower_leaves"), ["conv_id", "pair"])
    return (spans.select("conv_id", "span", F.floor(F.col("span") / 2).alias("pair")).join(outer, ["conv_id", "pair"])
            .select("conv_id", "span", *[
                (F.col(f"{c}_below") + F.when(lower, F.lit(0)).otherwise(F.col(f"lower_{c}"))).alias(f"{c}_below")
                for c in ("saved", "leaves")]))


def _named_prefixes(turns: DataFrame, conversations: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Every prefix of every conversation: conv_id, depth, name, parent (name), weight, ends; and the height."""
    folder = new_folder(turns.sparkSession, "prefix-tree")
    rows = in_order(turns.select("conv_id", "turn", "role", "text", weight.cast("long").alias("weight")))
    blocks = persist(
        rows.select("conv_id", F.floor((F.col("position") - 1) / BLOCK).alias("span"), F.struct(
            "position", "digest", "weight", "last").alias("turn"))
        .groupBy("conv_id", "span").agg(F.array_sort(F.collect_list("turn")).alias("turns")), f"{folder}/blocks")
    longest = blocks.agg(F.max(F.element_at("turns", -1)["position"])).first()[0] or 0
    # One position more than there are turns: a sequence that fills its last span ends where another would start.
    height = (longest // BLOCK).bit_length()
    digests = F.transform("turns", lambda t: t["digest"])
    whole = F.when(F.size("turns") == BLOCK, _name(F.array_join(digests, "")))
    named = blocks.join(_cut_names(blocks.select("conv_id", "span", whole.alias("digest")), height), ["conv_id", "span"])

    def prefix(i: Column) -> Column:
        """The name of the prefix that ends with turn ``i`` of the block."""
        return (F.when(i == 0, F.col("enter")).when(i == BLOCK, F.col("leave"))
                .otherwise(_name(F.col("enter"), F.array_join(F.slice(digests, F.lit(1), i), ""))))

    nodes = named.select("conv_id", F.inline(F.transform("turns", lambda t, i: F.struct(
        t["position"].alias("depth"), prefix(i + 1).alias("name"), prefix(i).alias("parent"),
        t["weight"].alias("weight"), t["last"].alias("ends")))))
    with_turns = blocks.select("conv_id").distinct().withColumn("_long", F.lit(True))
    roots = (with_turns.join(conversations.select("conv_id").where("conv_id IS NOT NULL").distinct(), "conv_id", "full")
             .select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"),
                     F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("weight"),
                     F.col("_long").isNull().alias("ends")))
    return persist(nodes.unionByName(roots), f"{folder}/prefixes"), height


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, weight: Column | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    conv_id: the smallest conversation that starts with the sequence; it names the node together with
    depth, the number of turns. parent_conv_id: the same of the sequence without its last turn (null for
    the root). n_convs: conversations that start with it. n_children, and n_leaves of its subtree (a leaf
    has no children and counts itself). saved: what storing the subtree once saves, the sum over its nodes
    of ``weight`` (by default the length) of the last turn, for all members but one. ends_sha256: the
    SHA-256 of the ids of conversations that end here, ascending and joined by commas.

    ``turns``: conv_id, turn (its place), role and text; see ``in_order`` for nulls and ties.
    ``conversations`` (conv_id) may name conversations without turns, which end at the root. Without any
    conversation there is no node.
    """
    if conversations is None:
        conversations = turns.select("conv_id").limit(0)
    prefixes, height = _named_prefixes(turns, conversations, F.length(F.coalesce("text", F.lit(""))) if weight is None else weight)
    folder = new_folder(turns.sparkSession, "prefix-tree")
    nodes = prefixes.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.max("weight").alias("weight")).withColumn("share", share_of("name"))
    nodes = persist(nodes, f"{folder}/nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("name")).agg(
        F.count(F.lit(1)).alias("n_children"), shares_seen())
    nodes = persist(nodes.join(children, "name", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "saved": (F.col("n_convs") - 1) * F.col("weight"),
        "leaves": F.col("shares").isNull().cast("long"),
        "span": F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / BLOCK)}), f"{folder}/family")

    # What a conversation owns at and below each of its nodes: first within the block, then in later ones.
    spans = nodes.groupBy("conv_id", "span").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    downwards = Window.partitionBy("conv_id", "span").orderBy(F.desc("depth"))
    own = nodes.join(_below(spans, height), ["conv_id", "span"]).withColumns({
        f"own_{c}": F.sum(c).over(downwards) + F.col(f"{c}_below") for c in ("saved", "leaves")})

    # A conversation's branch starts at the first node it owns and hangs below all earlier ones on its way.
    branches = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("start"), F.max("span").alias("spans"), F.sum("saved").alias("saved"),
        F.sum("leaves").alias("leaves"))
    copies = branches.withColumn("share", F.explode(F.sequence(F.lit(0), F.least(F.col("spans"), F.lit(SHARES - 1)))))
    span = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / BLOCK)
    hung = (prefixes.select("conv_id", "name", "depth", (span % SHARES).alias("share"))
            .join(copies, ["conv_id", "share"]).where(F.col("depth") < F.col("start"))
            .groupBy("name").agg(F.sum("saved").alias("hung_saved"), F.sum("leaves").alias("hung_leaves")))

    pieces = (prefixes.where("ends").groupBy("name", F.floor(F.col("conv_id") / PIECE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    ends = joined_digests(pieces, "name", "piece", "ids", ",")
    parents = per_share(nodes.where("shares IS NOT NULL").select(
        F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "shares"))
    return (own.drop("shares").join(parents, ["parent", "share"], "left").join(hung, "name", "left").join(ends, "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("own_leaves") + F.coalesce("hung_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("own_saved") + F.coalesce("hung_saved", F.lit(0))).alias("saved"),
                    F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
