"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are collapsed into one node. Nodes in the same bucket are connected to
that bucket's hub rather than pairwise, so each node has at most one candidate edge per band regardless of
cluster size. Every edge is verified on the full shingle sets, and no match within a bucket is lost (see
`star_links`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from hiremill.llm.columns import (
    DOCUMENT_KEY,
    pack_with_document_key,
    tie_breaker,
    unpack_rows,
)
from hiremill.llm.minhash import MinHash
from hiremill.llm.star_links import find_verified_edges
from hiremill.operators.components import connected_components
from hiremill.operators.joins import measured
from hiremill.operators.ranking import top_n_per_group
from hiremill.sources.workspace import materialise

SIMILARITY_PERCENT = 75


def near_duplicate_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each input row.

    Documents are connected if the Jaccard similarity of their shingle sets is at least `percent`.
    `component_id` is the lowest doc_id in the connected component, and that document is `kept`. Null or blank
    text matches nothing. Rows are clustered by text only, so ids need not be unique; `component_id` is null
    only if every id in the cluster is null. Texts are never truncated, other columns are ignored regardless of
    name, and empty input gives empty output.
    """
    return _cluster_documents(pack_with_document_key(docs), percent, minhash).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one unchanged row per `near_duplicate_groups` cluster, even if its kept document has duplicate rows."""
    rows = pack_with_document_key(docs)
    clusters = _cluster_documents(rows, percent, minhash).filter("n_shingles > 0")
    key_counts = clusters.groupBy(*DOCUMENT_KEY, "kept").count()
    duplicate_keys = measured(key_counts.filter("NOT kept OR count > 1").drop("count"))
    unique_rows = duplicate_keys.look_up(rows, DOCUMENT_KEY, DOCUMENT_KEY, "left_anti")
    if duplicate_keys.rows.filter("kept").isEmpty():
        return unpack_rows(unique_rows)
    canonical_copies = duplicate_keys.look_up(
        rows, DOCUMENT_KEY, DOCUMENT_KEY, "inner"
    ).filter("kept")
    return unpack_rows(unique_rows).union(
        unpack_rows(
            top_n_per_group(canonical_copies, DOCUMENT_KEY, [tie_breaker(rows)], 1)
        )
    )


def _cluster_documents(rows: DataFrame, percent: int, minhash: MinHash) -> DataFrame:
    sketches = rows.select(*DOCUMENT_KEY, minhash.sketch("row.text").alias("sketch"))
    sketches = materialise(sketches.select(*DOCUMENT_KEY, "sketch.*"))
    doc_sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    distinct_sets = sketches.filter("size > 0").groupBy("digest", "size")
    nodes = distinct_sets.agg(
        F.min(doc_sort_key).alias("first"),
        count("*").alias("copies"),
        any_value("buckets").alias("buckets"),
    )
    nodes = materialise(nodes.withColumn("node", monotonically_increasing_id()))

    star_edges, candidates = _build_star_graphs(nodes)
    components = connected_components(
        find_verified_edges(
            star_edges, _shingle_sets(candidates, rows, minhash), percent
        )
    )
    clustered = nodes.join(components.for_join, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    canonical_by_component = measured(
        clustered.groupBy("component").agg(F.min("first").alias("leader"))
    )
    canonical_by_digest = measured(
        canonical_by_component.look_up(clustered, ["component"], ["node"]).select(
            "digest", "leader"
        )
    )
    canonical_key = coalesce("leader", doc_sort_key)
    return canonical_by_digest.look_up(sketches, ["digest"], DOCUMENT_KEY).select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_sort_key).alias("kept"),
    )


def _build_star_graphs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialised (hub, hub_reach, node, size) edges of all shared buckets, and the nodes in them.

    A bucket's hub is the member with the highest reach, defined as the total size of its shared buckets. This
    picks the most representative text in a cluster: the original, if each copy was edited independently.
    """
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = measured(members.groupBy("bucket").count().filter("count > 1"))
    members = materialise(
        shared_buckets.look_up(members, ["bucket"], ["node"], "inner")
    )
    reach_by_node = measured(
        members.groupBy("node").agg(F.sum("count").alias("hub_reach"))
    ).for_join
    best_hub = F.max(struct("hub_reach", col("node").alias("hub"))).alias("leader")
    hubs = measured(
        members.join(reach_by_node, "node")
        .groupBy("bucket")
        .agg(best_hub)
        .select("bucket", "leader.*")
    )
    star_edges = hubs.look_up(members, ["bucket"], ["node"], "inner").select(
        "hub", "hub_reach", "node", "size"
    )
    return materialise(star_edges.distinct()), nodes.join(
        reach_by_node, "node", "left_semi"
    )


def _shingle_sets(
    candidates: DataFrame, rows: DataFrame, minhash: MinHash
) -> DataFrame:
    """Materialise (node, shingles) for the candidates only, skipping texts that share no bucket."""
    candidate_keys = measured(
        candidates.select("node", *(f"first.{name}" for name in DOCUMENT_KEY))
    )
    texts = candidate_keys.look_up(rows, DOCUMENT_KEY, DOCUMENT_KEY, "inner").select(
        "node", "row.text"
    )
    return materialise(
        texts.dropDuplicates(["node"]).select(
            "node", minhash.shingle_set("text").alias("shingles")
        )
    )
