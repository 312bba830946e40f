"""Connected components of a graph of links, by randomised contraction.

In every round each node moves to the neighbour (or itself) that comes first in a random
order, and the links are redrawn between the nodes that remain. The order changes
from round to round, so long chains shrink as fast as stars, and the number of rounds
grows with the logarithm of the graph. Links and nodes stay in shared tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecast.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Gives every node of ``links`` (columns ``a`` and ``b``) the smallest node that it reaches.

    Returns ``node`` and ``component``. Links from a node to itself and repeated links
    change nothing; nodes without other links have no row.
    """

    def between(a: str, b: str, df: DataFrame) -> DataFrame:
        ends = F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        return saved(df.where(F.col(a) != F.col(b)).select(*ends).distinct(), "links")

    links, moves = between("a", "b", links), []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(moves)), "to")
        pairs = [F.struct(F.col(x).alias("node"), F.col(y).alias("to")) for x, y in ("ab", "ba", "aa", "bb")]
        moves.append(saved(
            links.select(F.inline(F.array(*pairs)))
            .groupBy("node")
            .agg(F.min(F.struct(order.alias("order"), "to"))["to"].alias("to")),
            "moves",
        ))
        moved_a, moved_b = (moves[-1].select(F.col("node").alias(end), F.col("to").alias(f"to_{end}")) for end in "ab")
        links = between("to_a", "to_b", links.join(moved_a, "a").join(moved_b, "b"))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = moves.pop()
    while moves:
        later = reached.select(F.col("node").alias("to"), F.col("to").alias("end"))
        reached = saved(
            moves.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to")), "reached"
        )
    smallest = saved(reached.groupBy("to").agg(F.min("node").alias("component")), "components")
    return reached.join(smallest, "to").select("node", "component")
