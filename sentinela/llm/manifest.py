"""Hash trees over a table, so that any row can be proved part of a released data set.

Every row has a leaf: the SHA-256 of its columns. Per tree (for documents, per
source) every three neighbouring nodes are hashed into one until a single
subroot is left; the subroots are hashed likewise into the root. A row's proof
lists the siblings on its way up, so that whoever knows the root can check a
row without the rest of the table.

A row's rank, written in base three, is its path: grouping the digit columns
away, lowest first, nests each run of nodes into their parent. This is done in
blocks of ``RUN ** HEIGHT`` leaves, so no row or task ever holds a whole tree.
Block roots are the leaves of the next tier. Inside a block a ``transform`` walks
down the nested structs and ``explode`` emits the proofs without a join; a join
only hands each block, never each row, the steps above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.common import write_and_read, write_in_order

#: Nodes hashed into one.
RUN = 3
#: Levels that one block nests; 3 ** 6 = 729 leaves.
HEIGHT = 6


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of the values in turn: ``-`` for null, else byte count, ``:`` and the text."""
    texts = [c.cast("string") for c in columns]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(s, F.lit("-")) for s in sized)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def table_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    tree: str = "source",
    order: str = "doc_id",
    carried: Column | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``(carried, leaf, subroot, root, proof)``.

    ``proof`` is an array of steps from the leaf to the root, each with the
    joined digests of the siblings to the ``left`` and to the ``right``.
    ``carried`` is what tells the caller the rows apart, the ``order`` column
    unless given. Leaves ascend by ``order``, nulls first and ties by digest;
    trees ascend by name in UTF-8 byte order, the null one first. Repeated rows
    keep a leaf each. An empty table gives no rows. Other columns of ``docs``,
    whatever their names, play no part.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("order"),
        record_digest([F.col(c) for c in columns]).alias("digest"),
        (F.col(order) if carried is None else carried).alias("inner"),
    )
    tiers = _tiers(_ranked(write_and_read(leaves, "manifest_leaves"), ["tree", "order", "digest"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("inner"))
    upper = _tiers(_ranked(subroots, ["inner"]))
    whole = upper[-1].select("tree", "block", F.struct(F.col("digest").alias("root")).alias("tops"), _no_steps().alias("above"))
    named = _proofs(upper, whole).select(
        F.col("inner").alias("tree"), F.lit(0).cast("long").alias("block"),
        F.struct(F.col("digest").alias("subroot"), "tops.root").alias("tops"), F.col("proof").alias("above"),
    )
    return _proofs(tiers, named).select(F.col("inner").alias("carried"), F.col("digest").alias("leaf"), "tops.*", "proof")


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``rank`` in their tree, from zero, and the tree's number of nodes ``n``."""
    placed = write_in_order(nodes, order, "manifest_order")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        "tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("start"), F.sum("rows").over(of_tree).alias("n")
    )
    return placed.join(starts, ["tree", "part"]).select("tree", (F.col("start") + F.col("place")).alias("rank"), "n", "digest", "inner")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of those blocks' roots, and so on until each tree is one block."""
    tiers = []
    while True:
        blocks = write_and_read(_rolled_up(nodes), "manifest_blocks")
        tiers.append(blocks)
        if (blocks.agg(F.max("n")).first()[0] or 0) <= RUN**HEIGHT:
            return tiers
        n = F.ceil(F.col("n") / RUN**HEIGHT)
        nodes = blocks.select("tree", F.col("block").alias("rank"), n.alias("n"), "digest", F.col("block").alias("inner"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block: its root's ``digest`` and the nested nodes below it in ``inner``."""

    def over(power: int) -> Column:
        return F.floor(F.col("rank") / F.lit(RUN**power))

    digits = [f"digit_{level}" for level in range(HEIGHT)]
    level_nodes = nodes.select(
        "tree", "n", over(HEIGHT).alias("block"), "digest", "inner",
        *((over(level) % RUN).cast("int").alias(d) for level, d in enumerate(digits)),
    ).repartition("tree", "block")  # the groupings below all keep these two, so none of them shuffles
    for level, digit in enumerate(digits):
        run = F.sort_array(F.collect_list(F.struct(digit, "digest", "inner"))).alias("inner")
        grouped = level_nodes.groupBy("tree", "n", "block", *digits[level + 1 :]).agg(run)
        joined = F.sha2(F.array_join(F.col("inner.digest"), ""), 256)
        # a node that is alone in its tree already is the subroot
        level_nodes = grouped.withColumn("digest", F.when(_hashed(level), joined).otherwise(F.col("inner")[0]["digest"]))
    return level_nodes


def _hashed(level: int) -> Column:
    """Whether the tree still has several nodes at this level, so that they are hashed into runs."""
    return F.col("n") > RUN**level


def _no_steps() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Walk from the trees' tops down to their leaves.

    ``above`` has each tree's ``tops`` and the steps ``above`` its only block in
    the last tier. Returns ``(tree, inner, digest, tops, proof)`` per leaf.
    """
    for blocks in reversed(tiers):
        leaf = F.explode(_below(F.col("inner"), HEIGHT - 1, _no_steps())).alias("leaf")
        leaves = blocks.drop("digest").join(above, ["tree", "block"]).select("tree", "tops", "above", leaf)
        proved = leaves.select("tree", "leaf.inner", "leaf.digest", "tops", F.concat("leaf.steps", "above").alias("proof"))
        # the nodes of an upper tier are the blocks of the one below
        above = proved.select("tree", F.col("inner").alias("block"), "tops", F.col("proof").alias("above"))
    return proved


def _below(run: Column, level: int, steps: Column) -> Column:
    """All leaves below a run of nodes, each with the steps from it up to the block's root."""

    def with_step(place: Column) -> Column:
        step = F.struct(
            F.array_join(F.slice(run["digest"], F.lit(1), place), "").alias("left"),
            F.array_join(F.slice(run["digest"], place + 2, F.lit(RUN)), "").alias("right"),
        )
        return F.concat(F.filter(F.array(step), lambda _: _hashed(level)), steps)

    if level:
        return F.flatten(F.transform(run, lambda node, i: _below(node["inner"], level - 1, with_step(i))))
    return F.transform(run, lambda node, i: F.struct(node["digest"].alias("digest"), node["inner"].alias("inner"), with_step(i).alias("steps")))
