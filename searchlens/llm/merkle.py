"""A Merkle manifest of a dataset: every row with a proof that it belongs to the root.

Each group of rows has a tree of its own, over its rows in order; the groups'
roots, in order, are the leaves of the tree above them. A node is the SHA-256
of its children's digests, joined as lowercase hex text.

The rows of a group are cut into aligned blocks, and each block hashes its own
subtree. Above the blocks the digests are exchanged as in a butterfly network:
in each round, ``fanout`` blocks whose numbers differ in one digit swap the
digests of the subtrees they stand in, and each of them hashes the parent for
itself. After the last round every block holds the root and all digests its
proofs need from outside, so nothing has to be passed down again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from searchlens.llm.ordering import with_total_before
from searchlens.runtime import stored

#: Levels of the tree that one task hashes on its own: blocks of 4,096 rows for pairs.
BLOCK_LEVELS = 12

_PROOF = "array<struct<left string, right string>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its byte count, ``:`` and text; null as ``-``."""

    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(told, columns)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level upwards, left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), "")


def _parents(nodes: list[str], fanout: int) -> list[str]:
    runs = ("".join(nodes[i : i + fanout]) for i in range(0, len(nodes), fanout))
    return [hashlib.sha256(run.encode()).hexdigest() for run in runs]


def _levels(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """A subtree level by level, up to ``height`` or, if that is None, up to a single node."""
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        levels.append(_parents(levels[-1], fanout))
    return levels


def _beside(nodes: list[str], fanout: int) -> tuple[list[str], list[str]]:
    """For each node, the digests before and after it in its run."""
    places = [(i - i % fanout, i) for i in range(len(nodes))]
    return (
        ["".join(nodes[start:i]) for start, i in places],
        ["".join(nodes[i + 1 : start + fanout]) for start, i in places],
    )


def exchange_roots(blocks: DataFrame, most: int, fanout: int) -> DataFrame:
    """Rows of (tree, block, root, above) from rows of (tree, blocks, block, digest).

    ``blocks`` is the number of blocks in the tree, numbered from 0 and ``most``
    at most; ``above`` is the part of a proof that lies above the block. In the round of
    a digit, the blocks that agree in every other digit meet in one group
    of at most ``fanout`` rows. A tree's last group may lack blocks; stand-ins
    then take their places, so that later rounds find a partner for everyone.
    They at most multiply the blocks by ``fanout``.
    """
    state = blocks.withColumn("above", F.array().cast(_PROOF))
    span = 1
    while span < most:
        digit = F.floor(F.col("block") / span) % fanout
        met = state.groupBy(
            "tree", "blocks", F.floor(F.col("block") / (span * fanout)).alias("high"), (F.col("block") % span).alias("low")
        ).agg(F.sort_array(F.collect_list(F.struct(digit.alias("digit"), "digest", "above"))).alias("run"))
        done = F.col("blocks") <= span
        digests = F.col("run.digest")
        places = F.when(done, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(fanout - 1)))
        each = met.select("*", F.explode(places).alias("digit"))
        beside = F.struct(
            F.array_join(F.slice(digests, F.lit(1), F.col("digit")), "").alias("left"),
            F.array_join(F.slice(digests, F.col("digit") + 2, F.lit(fanout)), "").alias("right"),
        )
        own = F.get("run", F.col("digit"))["above"]
        state = each.select(
            "tree",
            "blocks",
            (F.col("high") * (span * fanout) + F.col("digit") * span + F.col("low")).alias("block"),
            F.when(done, F.get(digests, F.lit(0))).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
            F.when(done, own).otherwise(F.concat(own, F.array(beside))).alias("above"),
        )
        span *= fanout
    return state.where("block < blocks").select("tree", "block", F.col("digest").alias("root"), "above")


def prove_rows(
    df: DataFrame, leaf: str, group: str, order: str, fanout: int = 2, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Every row of ``df`` as ``row``, with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds a row's digest, such as one from :func:`record_digest`;
    ``subroot`` is the root of the row's group. Groups and the rows in them
    ascend by value, nulls first; rows with equal ``order`` follow each other by
    digest. Repeated rows are leaves of their own. A proof has one element per
    level, with the digests to the left and right of the row's own node; see
    :func:`fold_proof`. Input columns may have any name, since they stay inside
    ``row``. An empty table gives no rows.
    """
    fields = F.struct(*(F.col(f"`{name}`") for name in df.columns))
    leaves = stored(
        df.select(
            fields.alias("row"),
            F.col(f"`{group}`").alias("group"),
            F.col(f"`{order}`").alias("order"),
            F.col(f"`{leaf}`").alias("leaf"),
            F.monotonically_increasing_id().alias("id"),
        ),
        "leaves",
    )
    placed = with_total_before(leaves, ["group"], ["order", "leaf", "id"], "place")
    groups = with_total_before(leaves.groupBy("group").agg(F.count(F.lit(1)).alias("leaves")), [], ["group"], "tree")
    size = fanout**block_levels
    numbered = (
        placed.join(groups.withColumnRenamed("group", "named"), F.col("group").eqNullSafe(F.col("named")))
        .withColumn("block", F.floor(F.col("place") / size))
        .withColumn("blocks", F.ceil(F.col("leaves") / size))
    )

    def subtree(rows: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        rows = rows.sort_by("place")
        alone = rows.column("blocks")[0].as_py() == 1
        return rows, _levels(rows.column("leaf").to_pylist(), fanout, None if alone else block_levels)

    def block_root(rows: pa.Table) -> pa.Table:
        rows, levels = subtree(rows)
        first = rows.select(["tree", "blocks", "block"]).slice(0, 1)
        return first.append_column("digest", pa.array(levels[-1]))

    block_roots = stored(
        numbered.select("tree", "blocks", "block", "place", "leaf")
        .groupBy("tree", "block")
        .applyInArrow(block_root, "tree long, blocks long, block long, digest string"),
        "block-roots",
    )
    count, most = block_roots.agg(F.count_distinct("tree"), F.coalesce(F.max("blocks"), F.lit(0))).first()
    subroots = exchange_roots(block_roots, most, fanout)
    tops = subroots.where("block = 0").select(
        F.lit(0).alias("tree"), F.lit(count).alias("blocks"), F.col("tree").alias("block"), F.col("root").alias("digest")
    )
    top = exchange_roots(tops, count, fanout).select(F.col("block").alias("tree"), "root", F.col("above").alias("over"))
    upper = subroots.withColumnRenamed("root", "subroot").join(top, "tree").select(
        "tree", "block", "subroot", "root", F.concat("above", "over").alias("above")
    )

    def prove(rows: pa.Table, over: pa.Table) -> pa.Table:
        rows, levels = subtree(rows)
        n = rows.num_rows
        lefts, rights = [], []
        for height, nodes in enumerate(levels[:-1]):
            own = pa.array(np.arange(n) // fanout**height)
            left, right = _beside(nodes, fanout)
            lefts.append(pa.array(left).take(own))
            rights.append(pa.array(right).take(own))
        for run in over.column("above")[0].as_py():
            lefts.append(pa.repeat(run["left"], n))
            rights.append(pa.repeat(run["right"], n))
        # from one array per level to the levels of each row
        by_row = pa.array(np.arange(n * len(lefts)).reshape(len(lefts), n).T.ravel())
        texts = [pa.concat_arrays(a).take(by_row) if a else pa.array([], pa.string()) for a in (lefts, rights)]
        runs = pa.StructArray.from_arrays(texts, ["left", "right"])
        ends = pa.array(np.arange(n + 1, dtype=np.int32) * len(lefts))
        roots = [pa.repeat(over.column(name)[0].as_py(), n) for name in ("subroot", "root")]
        return pa.Table.from_arrays(
            [rows.column("row"), *roots, pa.ListArray.from_arrays(ends, runs)], ["row", "subroot", "root", "proof"]
        )

    texts = StructType.fromDDL(f"subroot string, root string, proof {_PROOF}")
    return (
        numbered.select("tree", "blocks", "block", "place", "leaf", "row")
        .groupBy("tree", "block")
        .cogroup(upper.groupBy("tree", "block"))
        .applyInArrow(prove, StructType([leaves.schema["row"], *texts]))
    )
