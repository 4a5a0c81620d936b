"""The category hierarchy: following parent pointers to the root.

Chains are resolved breadth-first, one parent step per round for every category
still climbing: each round is one join of the climbing rows with the category
table.  Rounds stop when every chain has reached a root, a parent id that does not
exist, or a category it already passed (a cycle), so the number of rounds is the
depth of the deepest chain plus one.  Lineage is cut with ``checkpoint()`` every few
rounds, so a deep tree does not grow one ever larger plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 8


def resolve_chains(dim_category: DataFrame) -> DataFrame:
    """One row per category with the chain its parent pointers form.

    Columns: category_id; status ``root`` (the chain ends at a category whose parent
    is NULL) or ``broken`` (it reaches a missing parent or repeats a category);
    top_id, the farthest existing category reached; steps, the parent steps taken to
    it; chain_ids, the existing categories from the category up to ``top_id``; and
    chain_names, their names from ``top_id`` down to the category.
    """
    nodes = dim_category.select(
        F.col("category_key").alias("node_id"),
        F.col("parent_category_id").alias("node_parent"),
        F.col("category_name").alias("node_name"),
    )
    state = dim_category.select(
        F.col("category_key").alias("category_id"),
        F.col("category_key").alias("top_id"),
        F.col("parent_category_id").alias("next_id"),
        F.lit(0).alias("steps"),
        F.array(F.col("category_key")).alias("chain_ids"),
        F.array(F.col("category_name")).alias("chain_names"),
        F.when(F.col("parent_category_id").isNull(), F.lit("root")).alias("status"),
    )
    done = state.filter(F.col("status").isNotNull())
    climbing = state.filter(F.col("status").isNull())
    rounds = 0
    while not climbing.isEmpty():
        rounds += 1
        step = climbing.join(nodes, climbing.next_id == nodes.node_id, "left")
        missing = F.col("node_id").isNull()
        cycle = F.array_contains("chain_ids", F.col("node_id"))
        stopped = missing | cycle
        advanced = step.select(
            "category_id",
            F.when(stopped, F.col("top_id")).otherwise(F.col("node_id")).alias("top_id"),
            F.when(stopped, F.col("next_id")).otherwise(F.col("node_parent")).alias("next_id"),
            F.when(stopped, F.col("steps")).otherwise(F.col("steps") + 1).alias("steps"),
            F.when(stopped, F.col("chain_ids")).otherwise(F.array_append("chain_ids", F.col("node_id"))).alias("chain_ids"),
            F.when(stopped, F.col("chain_names"))
            .otherwise(F.concat(F.array(F.col("node_name")), F.col("chain_names")))
            .alias("chain_names"),
            F.when(stopped, F.lit("broken")).when(F.col("node_parent").isNull(), F.lit("root")).alias("status"),
        )
        if rounds % CHECKPOINT_EVERY == 0:
            advanced = advanced.checkpoint()
        done = done.unionByName(advanced.filter(F.col("status").isNotNull()))
        climbing = advanced.filter(F.col("status").isNull())
    return done


def category_tree_paths(dim_category: DataFrame) -> DataFrame:
    """Each category's root, depth and path of names from the root (joined by ' > ').

    For a broken chain root_id and depth are NULL, and the path runs from the farthest
    existing category reached down to the category.
    """
    chains = resolve_chains(dim_category)
    ok = F.col("status") == "root"
    return chains.select(
        "category_id",
        F.when(ok, F.col("top_id")).alias("root_id"),
        F.when(ok, F.col("steps")).cast("int").alias("depth"),
        F.array_join("chain_names", " > ").alias("path"),
        (~ok).alias("broken"),
    )


def ancestor_pairs(dim_category: DataFrame) -> DataFrame:
    """(category_id, ancestor_id) for every existing category a chain reaches, itself included."""
    return resolve_chains(dim_category).select(
        "category_id", F.explode(F.array_distinct("chain_ids")).alias("ancestor_id")
    )
