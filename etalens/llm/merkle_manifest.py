"""A manifest that fixes the exact content of a table, with a proof for every row.

Each row is a leaf: the SHA-256 of its fields.  Within a group, such as a source, the leaves in
key order are hashed in runs of three until one digest remains; the groups' digests are hashed
likewise into one root.  A row with its proof, the digests that stood beside it on the way up,
gives the root again, and no other row does.

A level of the tree is one string of hexadecimal digests.  A group is cut into aligned blocks of
``BLOCK`` leaves, so no task holds a whole group: a block hashes its own levels, its last digest is
a leaf of the next height, and so on.  A parent is the hash of a fixed-width substring of its
level, and the siblings of a digest are the substrings on both sides of it.

Only Spark's own functions are used.  Null fields, groups and keys are values of their own and
come first; rows with equal keys follow each other by their digest.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etalens.llm.storage import stored

#: Digests hashed together, the levels of a block, and the leaves that it holds.
ARITY = 3
HEIGHT = 6
BLOCK = ARITY**HEIGHT
#: Characters of a digest.
WIDTH = 64

_ARRAY_OF_STEPS = "array<struct<left:binary,right:binary>>"


def field_text(value: Column) -> Column:
    """A field as it is hashed: its bytes and their number, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column) -> Column:
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way give."""
    return F.aggregate(
        steps, leaf.cast("binary"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256).cast("binary")
    ).cast("string")


def proof_digest(steps: Column) -> Column:
    """One checksum of all siblings, from the leaf's up to the root's, left to right."""
    return F.sha2(F.aggregate(steps, F.lit(b""), lambda text, s: F.concat(text, s["left"], s["right"])), 256)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the position of a row in its ``grp``, and ``size``, the number of rows there.

    Rows are dealt out by ranges of (group, order) and numbered where they lie.  A second table
    with one row for each group in each range says how many rows came before; joined by group and
    range, no group is ever in one task.
    """
    spark = leaves.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    dealt = stored(
        leaves.repartitionByRange(ranges, "grp", *order)
        .sortWithinPartitions("grp", *order)
        .select("*", F.spark_partition_id().alias("range"), row.alias("row")),
        "manifest-leaves",
    )
    parts = dealt.groupBy("grp", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp")
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = parts.select(
        F.col("grp").alias("g"), F.col("range").alias("r"), F.sum("n").over(group).alias("size"),
        (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"),
    )
    same = F.col("range").eqNullSafe(F.col("r")) & F.col("grp").eqNullSafe(F.col("g"))
    return dealt.join(shifts, same).withColumn("at", F.col("row") + F.col("shift")).drop("range", "row", "g", "r", "shift")


def _parents(level: Column) -> Column:
    """The next level: each run of three digests hashed, the last run with what is left."""
    run = ARITY * WIDTH
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda k: F.sha2(F.substring(level, k, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Hash aligned blocks of the nodes (``grp``, ``at``, ``size``, ``node``, ``rest``).

    ``levels`` holds the strings of digests from the nodes themselves to the single one that is
    left.  A group that fits in one block ends as soon as one digest remains; in a larger one every
    block, however short, rises the full height.
    """
    block, place = F.floor(F.col("at") / BLOCK), (F.col("at") % BLOCK).cast("int")
    gathered = nodes.groupBy("grp", "size", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(place.alias("place"), "node", "rest"))).alias("members")
    )
    height = sum((F.when(F.col("size") > ARITY**k, 1).otherwise(0) for k in range(HEIGHT)), F.lit(0))
    rises = F.slice(F.array(*map(F.lit, range(HEIGHT))), F.lit(1), height)
    leaves = F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary")
    levels = F.aggregate(rises, F.array(leaves), lambda all_, _: F.concat(all_, F.array(_parents(F.element_at(all_, -1)))))
    return gathered.withColumn("levels", levels)


def _tops(blocks: DataFrame) -> DataFrame:
    """The last digest of every block, as the nodes above them."""
    return blocks.select(
        "grp", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.element_at("levels", -1).cast("string").alias("node"),
    )


def _climb(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Blocks of every height; at the last, each group is a single block."""
    heights = [stored(_blocks(nodes), name)]
    while (heights[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        heights.append(stored(_blocks(_tops(heights[-1]).withColumn("rest", F.lit(0))), name))
    return heights


def _steps(levels: Column, place: Column) -> Column:
    """The siblings of a member of a block at each of its levels but the last."""
    def step(level: Column, k: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(ARITY), k)).cast("int")
        run = at - at % ARITY
        return F.struct(
            F.substring(level, run * WIDTH + 1, (at - run) * WIDTH).alias("left"),
            F.substring(level, (at + 1) * WIDTH + 1, (run + ARITY - 1 - at) * WIDTH).alias("right"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _descend(heights: Sequence[DataFrame], above: DataFrame) -> DataFrame:
    """Every node with its steps up to the root.

    ``above`` holds the steps that follow the groups' digests, as (``grp``, ``at`` = 0, ``up``, ``subroot``,
    ``root``).  Going down, each block meets the steps of its own digest, and hands them to its members.
    """
    for blocks in reversed(heights):
        known = above.select(F.col("grp").alias("g"), F.col("at").alias("a"), "up", "subroot", "root")
        members = F.transform("members", lambda m: F.struct(
            (F.col("block") * BLOCK + m["place"]).alias("at"), m["node"].alias("node"), m["rest"].alias("rest"),
            F.concat(_steps(F.col("levels"), m["place"]), F.col("up")).alias("up"),
        ))
        above = blocks.join(known, (F.col("block") == F.col("a")) & F.col("grp").eqNullSafe(F.col("g"))).select(
            "grp", "subroot", "root", F.inline(members)
        )
    return above


def merkle_manifest(rows: DataFrame, fields: Sequence[str], group: str = "source", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """The key of every row, the columns ``keep``, its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``fields`` are the columns that are hashed, in this order.  ``proof`` lists the digests on the left
    and on the right of each node from the leaf to the root, for :func:`fold` and :func:`proof_digest`.
    """
    names = [key, *keep]
    rest = F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)])
    leaves = stored(
        rows.select(F.col(f"`{group}`").alias("grp"), leaf_digest(*[F.col(f"`{c}`") for c in fields]).alias("node"), rest.alias("rest")),
        "manifest-digests",
    )
    heights = _climb(_numbered(leaves, ["rest.c0", "node"]), "manifest-blocks")

    subroots = _tops(heights[-1]).select(F.lit(0).alias("grp"), F.struct("grp", "node").alias("rest"), "node")
    over = _climb(_numbered(subroots, ["rest"]), "manifest-groups")
    root = F.element_at("levels", -1).cast("string")
    start = over[-1].select("grp", F.col("block").alias("at"), F.array().cast(_ARRAY_OF_STEPS).alias("up"), root.alias("subroot"), root.alias("root"))
    groups = _descend(over, start).select(F.col("rest.grp").alias("grp"), F.lit(0).alias("at"), "up", F.col("node").alias("subroot"), "root")

    found = _descend(heights, stored(groups, "manifest-subroots"))
    columns = [F.col(f"rest.c{k}").alias(c) for k, c in enumerate(names)]
    return found.select(*columns, F.col("node").alias("leaf"), "subroot", "root", F.col("up").alias("proof"))


def verify_rows(rows: DataFrame, fields: Sequence[str], received: Mapping[str, str], group: str = "source", key: str = "doc_id") -> DataFrame:
    """Check what arrived of each row against the manifest of the rows as they were.

    ``received`` names, for some of the ``fields``, the column that holds their value after a
    transfer.  To the columns of :func:`merkle_manifest` come ``folded_root``, the root that the
    received row gives, and ``verified``, whether it is the right one.
    """
    arrived = leaf_digest(*[F.col(f"`{received.get(c, c)}`") for c in fields])
    manifest = merkle_manifest(rows.withColumn("__arrived", arrived), fields, group, key, ["__arrived"])
    folded = manifest.withColumn("folded_root", fold(F.col("__arrived"), F.col("proof"))).drop("__arrived")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
