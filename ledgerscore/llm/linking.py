"""Build verified duplicate links from hash buckets without enumerating all pairs in a bucket.

Documents are compared in small groups within tasks, and only links that merge two components are emitted.

1. Each document is assigned to a hub: the most central document it shares a bucket with. A hub's documents are
   partitioned into cells, and the hub is replicated to each cell. This connects a cluster of near-duplicates of
   any size in linear time.
2. Documents that did not connect to a multi-cell hub are assigned new hubs from among themselves. This repeats
   while each round makes enough progress.
3. Documents that share a bucket but have not yet been compared or connected are compared block by block.

The resulting connected components are those of all matching pairs that share a bucket. Only step 3 can be
superlinear, which happens when many documents are similar but fall below the match threshold, unless the caller
can filter them out first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.components import connected_components
from ledgerscore.llm.frames import join_lookup
from ledgerscore.operators.joins import broadcast_if_small, skew_aware_join
from ledgerscore.sources.workspace import materialize

SKETCH_SCHEMA = "doc_id BIGINT, text_hash BIGINT, digest BINARY, signature BINARY, buckets ARRAY<BIGINT>"

# Takes a row index and candidate indices, and returns the matching candidates. A Matcher builds one for a table.
RowPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Table], RowPredicate]

# Takes rows with ``bucket`` and ``doc_id`` plus their documents, and drops rows with no possible match in their bucket.
CandidateFilter = Callable[[DataFrame, DataFrame], DataFrame]

# Target load per cell and per block. A document's load is 1, plus 1 for every BYTES_PER_LOAD_UNIT bytes of text.
CELL_LOAD = 64
BLOCK_LOAD = 192
BYTES_PER_LOAD_UNIT = 1 << 15

# Run another round of hub assignment only if the previous one resolved at least this fraction of its documents.
WORTHWHILE_SHARE = 0.25


def assign_duplicate_clusters(
    sketches: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Add ``component_id`` to each sketch: the minimum document id in its connected component of matches.

    ``sketches`` follows ``SKETCH_SCHEMA``, where ``text_hash`` is the xxhash64 of the text. Documents with the same
    digest are treated as exact duplicates and only the first is compared; those with a null digest match nothing.
    ``texts`` has ``doc_id`` and ``text``; only texts in a shared bucket are passed downstream.
    """
    sketches = materialize(sketches)
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
    digests = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = materialize(digests.filter("copies > 1").drop("copies"))
    with_original = skew_aware_join(sketches, duplicate_digests, ["digest"], "left")
    with_original = with_original.withColumn(
        "original", F.expr("nvl2(doc_id, coalesce(original, doc_id), NULL)")
    )

    links = _find_verified_links(
        with_original.filter("doc_id = original AND digest IS NOT NULL"),
        texts,
        matcher,
        candidate_filter,
    )
    components = connected_components(links).withColumnRenamed("doc_id", "original")
    clustered = skew_aware_join(with_original, components, ["original"], "left")
    return clustered.select(
        *sketches.columns, F.coalesce("component_id", "original").alias("component_id")
    )


def signature_matrix(rows: pa.Table) -> np.ndarray:
    """Return the ``signature`` column as a byte matrix with one row per document."""
    return np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(
        len(rows), -1
    )


def _find_verified_links(
    sketches: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    candidate_filter: CandidateFilter | None,
) -> DataFrame:
    """Return ``(doc_id, root)`` links that connect all matching documents sharing a bucket."""
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        doc_buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize(join_lookup(doc_buckets, shared_buckets, ["bucket"]))
    candidates = materialize(_get_candidate_documents(sketches, members, texts))

    # Each group (``party``) is partitioned into blocks together. Only ``loose`` groups still need internal comparisons.
    round_results = [
        materialize(_compare_with_hubs(candidates, members, candidates, matcher))
    ]
    groups = (
        round_results[0]
        .filter("at_home")
        .withColumn("party", F.xxhash64("hub", "loose"))
    )
    pending = groups.filter("loose")
    pending_count = pending.count()
    previous_count = math.inf
    while BLOCK_LOAD < pending_count <= (1 - WORTHWHILE_SHARE) * previous_count:
        round_results.append(
            materialize(_compare_with_hubs(pending, members, candidates, matcher))
        )
        assigned = round_results[-1].filter("at_home")
        # Only multi-cell hubs form new groups, since many small blocks would all need pairwise comparison.
        new_groups = assigned.filter("parts > 1 AND NOT loose").withColumn(
            "party", F.xxhash64(F.lit(len(round_results)), "hub")
        )
        groups = groups.join(new_groups, "doc_id", "left_anti").unionByName(new_groups)
        pending = assigned.filter("loose")
        pending_count, previous_count = pending.count(), pending_count

    unresolved = _get_unresolved_bucket_members(groups, members)
    if candidate_filter and len(round_results) > 1:
        unresolved = materialize(
            candidate_filter(
                unresolved,
                candidates.join(unresolved.select("doc_id").distinct(), "doc_id"),
            )
        )
    links = [result.select("doc_id", "root") for result in round_results]
    return reduce(
        DataFrame.union,
        (
            links
            if unresolved.isEmpty()
            else [*links, _compare_blocks(unresolved, candidates, matcher)]
        ),
    )


def _get_candidate_documents(
    sketches: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the documents in shared buckets. A document's centrality is the sum of its bucket sizes."""
    centrality = members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    candidate_sketches = sketches.select("doc_id", "text_hash", "signature").join(
        centrality, "doc_id"
    )
    join_keys = ["doc_id", "text_hash"]
    candidates = join_lookup(
        texts.withColumn("text_hash", F.xxhash64("text")), candidate_sketches, join_keys
    ).dropDuplicates(join_keys)
    return candidates.withColumn(
        "load", F.expr(f"1 + octet_length(text) DIV {BYTES_PER_LOAD_UNIT}")
    )


def _partition_by_load(
    documents: DataFrame, key: str, target_load: int, bound: DataFrame
) -> DataFrame:
    """Hash-partition each key's documents into ``parts`` partitions of roughly ``target_load`` each."""
    partition_counts = documents.groupBy(key).agg(
        F.ceil(F.sum("load") / target_load).alias("parts")
    )
    return join_lookup(documents, partition_counts, [key], bound=bound).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts")
    )


def _compare_with_hubs(
    pending: DataFrame, members: DataFrame, candidates: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare documents within each cell. ``loose`` flags those that did not connect to their multi-cell hub."""
    pending_members = members.join(
        broadcast_if_small(pending.select("doc_id", "centrality", "load")), "doc_id"
    )
    bucket_hubs = pending_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("leader")
    )
    hub_assignments = join_lookup(
        pending_members, bucket_hubs, ["bucket"], bound=members
    ).groupBy("doc_id")
    hub_assignments = hub_assignments.agg(
        F.max("leader")["doc_id"].alias("hub"), F.max("load").alias("load")
    )
    cells = _partition_by_load(
        materialize(hub_assignments), "hub", CELL_LOAD, bound=members
    )
    cell_members = cells.selectExpr(
        "hub",
        "part",
        "parts",
        "stack(2, doc_id, true, hub, false) AS (doc_id, at_home)",
    )
    cell_members = cell_members.groupBy("hub", "part", "parts", "doc_id").agg(
        F.bool_or("at_home").alias("at_home")
    )

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("centrality", "descending"), ("doc_id", "descending")])
        ids = cell["doc_id"].to_numpy()
        roots = _merge_matches(matcher(cell), ids, np.arange(len(ids)))
        is_unresolved = (cell["parts"].to_numpy() > 1) & (
            roots != roots[ids == cell["hub"][0].as_py()][0]
        )
        metadata = cell.select(
            ["doc_id", "centrality", "load", "hub", "parts", "at_home"]
        )
        return metadata.append_column("root", pa.array(roots)).append_column(
            "loose", pa.array(is_unresolved)
        )

    schema = """doc_id BIGINT, centrality BIGINT, load BIGINT, hub BIGINT, parts BIGINT, at_home BOOLEAN,
        root BIGINT, loose BOOLEAN"""
    return (
        cell_members.join(candidates, "doc_id")
        .groupBy("hub", "part")
        .applyInArrow(compare_cell, schema)
    )


def _get_unresolved_bucket_members(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain a ``loose`` document or span multiple groups."""
    groups = broadcast_if_small(
        groups.select("doc_id", "root", "load", "party", "loose")
    )
    member_groups = members.select("bucket", "doc_id").join(groups, "doc_id")
    buckets = member_groups.groupBy("bucket").agg(
        F.expr("bool_or(loose) OR min(party) < max(party)").alias("contested")
    )
    return materialize(
        join_lookup(
            member_groups,
            buckets.filter("contested").select("bucket"),
            ["bucket"],
            bound=members,
        )
    )


def _compare_blocks(
    unresolved: DataFrame, candidates: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compare blocks that share a bucket, skipping pairs within the same fully resolved group."""
    blocks = _partition_by_load(
        unresolved.drop("bucket").distinct(), "party", BLOCK_LOAD, bound=unresolved
    )
    blocks = materialize(blocks.withColumn("block", F.xxhash64("party", "part")))
    bucket_blocks = unresolved.select("bucket", "doc_id").join(
        broadcast_if_small(blocks), "doc_id"
    )
    bucket_blocks = materialize(
        bucket_blocks.select("bucket", "party", "loose", "block").distinct()
    )

    # Join through each bucket's groups first to avoid generating block pairs within a large resolved group.
    other_blocks = bucket_blocks.selectExpr(
        "bucket", "party AS rival", "block AS rival_block"
    )
    pairs = join_lookup(
        bucket_blocks,
        other_blocks.select("bucket", "rival").distinct(),
        ["bucket"],
        bound=bucket_blocks,
    )
    pairs = skew_aware_join(
        pairs.filter("party < rival OR party = rival AND loose"),
        other_blocks,
        ["bucket", "rival"],
    )
    distinct_pairs = pairs.selectExpr(
        "least(block, rival_block) AS one", "greatest(block, rival_block) AS other"
    ).distinct()
    exploded_pairs = distinct_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    )
    pair_members = exploded_pairs.join(
        broadcast_if_small(blocks.select("block", "doc_id", "root")), "block"
    )

    def compare_block_pair(table: pa.Table) -> pa.Table:
        old_roots = table["root"].to_numpy()
        block_ids = table["block"].to_numpy()
        roots = _merge_matches(
            matcher(table),
            old_roots,
            np.arange(len(table)) if (block_ids == block_ids[0]).all() else block_ids,
        )
        links = np.unique(np.stack([old_roots, roots])[:, old_roots != roots], axis=1)
        return pa.table({"doc_id": links[0], "root": links[1]})

    pair_docs = pair_members.join(
        candidates.select("doc_id", "text", "signature"), "doc_id"
    )
    return pair_docs.groupBy("one", "other").applyInArrow(
        compare_block_pair, "doc_id BIGINT, root BIGINT"
    )


def _merge_matches(
    matches: RowPredicate, roots: np.ndarray, block_ids: np.ndarray
) -> np.ndarray:
    """Merge the components of matching rows under their minimum root. Rows sharing a root or block are not compared."""
    roots = roots.copy()
    for row in range(len(roots) - 1):
        candidates = (
            row
            + 1
            + np.flatnonzero(
                (roots[row + 1 :] != roots[row])
                & (block_ids[row + 1 :] != block_ids[row])
            )
        )
        if len(candidates) and len(matched := matches(row, candidates)):
            merged_roots = np.append(roots[matched], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots
