"""Groups of linked rows: candidate groups from shared hash keys, exact
comparison in blocks, and connected components.

Nothing here lists the pairs inside a group. A group of any size is split into
blocks; each pair of blocks is one small task that compares its rows with
matrix products and returns one row per member.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import cut_lineage

BLOCK_ROWS = 512
# Keys held by one in so many rows are joined by a broadcast. There can be no more
# of them than this number.
FREQUENT_SHARE = 1000


def join_frequent(rows: DataFrame, holders: DataFrame, key: str) -> DataFrame:
    """`rows` joined to `holders`, which has one row for a key and says in
    `holders` how many of the rows have it.

    Rows of a frequent key stay where they are, as its row comes to them; so no
    task gets all of them. `rows` is read twice.
    """
    frequent = F.broadcast(holders.where(F.col("holders") * FREQUENT_SHARE >= rows.count()))
    others = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(holders, key))


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (a, b) with the smallest node it reaches:
    id, component_id.

    Alternates large-star and small-star steps until nothing changes: every
    step links nodes to the smallest neighbour of a node, first the larger
    neighbours, then the smaller ones.
    """
    links = cut_lineage(_directed(edges.select("a", "b")))
    before = _signature(links)
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = _directed(both.where("b > a").join(smallest, "a").select("b", "m"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select("b", "m").union(smallest)
        links = cut_lineage(_directed(small))
        after = _signature(links)
        if after == before:
            return links.union(links.select("b", "b")).distinct().toDF("id", "component_id")
        before = after


def _directed(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of different nodes with a > b."""
    a, b = (F.col(name) for name in pairs.columns)
    return pairs.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def candidate_groups(keyed: DataFrame) -> DataFrame:
    """Rows (id, keys) grouped by chains of shared keys: id, group_id, for
    the rows that share a key with another one."""
    keys = keyed.select("id", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = keys.join(first, "key").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges).withColumnRenamed("component_id", "group_id")


def _spanning_labels(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through `links`."""
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(links, columns[None, :], none).min(axis=1))
        new_columns = np.minimum(columns, np.where(links, new_rows[:, None], none).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def compare_groups(members: DataFrame, are_linked: Callable[[list, list | None], np.ndarray]) -> DataFrame:
    """Compare all rows of each group: id, n_links, label.

    `members` has id, group_id, weight (how many equal rows the row stands
    for) and value. `are_linked(left, right)` gets the values of two blocks,
    or of one and None, and returns a boolean matrix. `n_links` sums the
    weights of the linked rows; `label` is the smallest id met in one task,
    an edge towards the component.
    """
    sizes = members.groupBy("group_id").agg(F.ceil(F.count("id") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (
        members.join(sizes, "group_id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "id", "weight", "value")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        left = rows[rows["block"] == low]
        right = left if low == high else rows[rows["block"] == high]
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "n_links": [], "label": []})
        links = are_linked(list(left["value"]), None if low == high else list(right["value"]))
        if low == high:
            np.fill_diagonal(links, False)
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        reached_a, reached_b = _spanning_labels(links, a, b)
        found = pd.DataFrame({"id": a, "n_links": links @ right["weight"].to_numpy(), "label": reached_a})
        if low == high:
            found["label"] = np.minimum(reached_a, reached_b)
        else:
            other = pd.DataFrame({"id": b, "n_links": left["weight"].to_numpy() @ links, "label": reached_b})
            found = pd.concat([found, other])
        return found[found["n_links"] > 0]

    task = ["group_id", "low", "high"]
    # A fixed number of partitions: comparing takes time, not space, and few
    # bytes would otherwise be merged into one task.
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = placed.repartition(partitions, *task).groupBy(*task).applyInPandas(compare, "id long, n_links long, label long")
    return cut_lineage(found)


def linked_rows(found: DataFrame) -> DataFrame:
    """From `compare_groups`: id, n_links, component_id of all linked rows."""
    components = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    return found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(components, "id")
