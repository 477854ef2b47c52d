"""Graph views of the item-file pairs: connected clusters and a one-to-one assignment.

Both are iterative DataFrame jobs. Each round is a few joins and
aggregations over the pairs; the loop ends only when the result is complete.
Lineage is cut with `checkpoint()` in every round, written under the session's
shared checkpoint folder, so a lost executor recomputes at most one round and
the plan never grows without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivist.session import ensure_checkpoint_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller; no loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The connected components of an undirected graph: node, component (its smallest node).

    Nodes without an edge are not listed. Every round first hangs each node's
    larger neighbours on its smallest one, then each node and its smaller
    neighbours on their smallest. That halves long chains, so the number of
    rounds grows with the logarithm of the longest one, and the loop ends when
    all components are stars. Every round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    star = _oriented(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    before = None
    while True:
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _oriented(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select("b", "m")
        star = _oriented(small.toDF("a", "b").unionByName(smallest.toDF("a", "b"))).checkpoint()


def match_clusters(pairs: DataFrame) -> DataFrame:
    """Connected components of the bipartite item-file graph, labelled by their smallest url."""
    # items sort before files, so a component's smallest node is its smallest url
    node = lambda kind, name: F.struct("account_id", F.lit(kind).alias("kind"), F.col(name).alias("name"))
    found = connected_components(pairs.select(node(0, "url").alias("item"), node(1, "file_name").alias("file")), "item", "file")
    nodes = found.select("node.account_id", F.when(F.col("node.kind") == 0, "item").otherwise("file").alias("kind"),
                         "node.name", F.col("component.name").alias("label"))
    sizes = nodes.groupBy("account_id", "label").agg(
        F.count_if(F.col("kind") == "item").alias("n_items"),
        F.count_if(F.col("kind") == "file").alias("n_files"),
    )
    return nodes.join(sizes, ["account_id", "label"]).select(
        "account_id", "kind", "name", F.col("label").alias("cluster"), "n_items", "n_files"
    )


TIER_ORDER = {"id": 1, "ledger": 2, "exact": 3, "prefix": 4, "truncated": 5, "flexible": 6}


def one_to_one_assignment(pairs: DataFrame) -> DataFrame:
    """Greedy one-to-one matching in (tier, account_id, url, file_name) order, computed in parallel.

    A candidate that is the smallest remaining one at both its item and its
    file is accepted by the sequential greedy scan too, so each round accepts
    all such locally smallest candidates at once and drops the candidates
    that share an item or file with them. The smallest remaining candidate is
    always accepted, so every round makes progress; the result equals the
    sequential scan.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    tier_no = F.coalesce(*[F.when(F.col("tier") == t, F.lit(n)) for t, n in TIER_ORDER.items()])
    cand = (
        pairs.select("account_id", "url", "file_name", "tier")
        .withColumn("k", F.struct(tier_no.alias("t"), "account_id", "url", "file_name"))
        .groupBy("account_id", "url", "file_name").agg(F.min("k").alias("k"))
        .checkpoint(eager=True)
    )
    accepted = cand.limit(0)
    rounds = 0
    while not cand.isEmpty():
        rounds += 1
        by_item = cand.groupBy("account_id", "url").agg(F.min("k").alias("ik"))
        by_file = cand.groupBy("account_id", "file_name").agg(F.min("k").alias("fk"))
        won = (cand.join(by_item.hint("merge"), ["account_id", "url"]).join(by_file.hint("merge"), ["account_id", "file_name"])
               .where((F.col("k") == F.col("ik")) & (F.col("k") == F.col("fk")))
               .select("account_id", "url", "file_name", "k").checkpoint(eager=True))
        accepted = accepted.unionByName(won)
        cand = (cand.join(won.select("account_id", "url").hint("merge"), ["account_id", "url"], "left_anti")
                .join(won.select("account_id", "file_name").hint("merge"), ["account_id", "file_name"], "left_anti"))
        cand = cand.checkpoint(eager=True)
        if rounds % 8 == 0:
            accepted = accepted.checkpoint(eager=True)
    names = F.create_map(*[x for t, n in TIER_ORDER.items() for x in (F.lit(n), F.lit(t))])
    return accepted.select("account_id", "url", "file_name", names[F.col("k.t")].alias("tier"))
