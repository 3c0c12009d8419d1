"""Near-duplicate detection: generate MinHash LSH candidates, filter by signature, and verify on full shingle sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.frames import select_id_and_text, join_lookup, map_text_batches
from ledgerscore.llm.linking import (
    SKETCH_SCHEMA,
    Matcher,
    RowPredicate,
    CandidateFilter,
    assign_duplicate_clusters,
    signature_matrix,
)
from ledgerscore.llm.minhash import (
    compute_band_keys,
    make_hash_family,
    min_matching_hashes,
    rows_per_band,
)
from ledgerscore.llm.words import (
    lengths_to_offsets,
    splitmix64,
    positions_in_segments,
    sort_segments,
    tokenize_whitespace,
    sum_segments,
)
from ledgerscore.operators.batches import to_point_column


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_size: int = 5,
    n_hashes: int = 192,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents linked directly or transitively by a Jaccard similarity of at least ``similarity``.

    Each document is represented by the set of its ``shingle_size``-word shingles, as 64-bit hashes. Text is split
    on ASCII whitespace, and A-Z is lowercased. A shorter text forms a single shingle. The LSH bands and signature
    filter are derived from ``false_negative_rate``, the maximum probability of missing a matching pair. Every
    match is verified on both full shingle sets, regardless of their size.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the connected
    component) and ``kept`` (whether the document has that ID). Null or blank texts never match. Neither do rows
    with a null ID, which get a null component and are not kept. Duplicate rows get the same result, and different
    texts with the same ID can merge their clusters. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = select_id_and_text(docs)
    sketches = _compute_minhash_sketches(
        texts,
        shingle_size,
        n_hashes,
        rows_per_band(similarity, n_hashes, false_negative_rate / 2),
        seed,
    )
    threshold = Fraction(similarity).limit_denominator(10**6)
    matcher = _make_jaccard_matcher(
        threshold,
        shingle_size,
        min_matching_hashes(similarity, n_hashes, false_negative_rate / 2),
    )
    return assign_duplicate_clusters(
        sketches, texts, matcher, _make_jaccard_prefilter(threshold, shingle_size)
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "coalesce(doc_id = component_id, false) AS kept",
    )


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the offsets that delimit the texts."""
    shingles, bounds = tokenize_whitespace(pc.ascii_lower(texts)).shingles(
        shingle_size, keep_short=True
    )
    distinct_mask = sort_segments(shingles, bounds)
    return shingles[distinct_mask], lengths_to_offsets(
        sum_segments(distinct_mask, bounds)
    )


def _compute_minhash_sketches(
    texts: DataFrame, shingle_size: int, n_hashes: int, band_rows: int, seed: int
) -> DataFrame:
    multipliers, offsets = make_hash_family(n_hashes, seed)

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = build_shingle_sets(batch["text"], shingle_size)
        sizes = np.diff(bounds)
        nonempty_rows = np.flatnonzero(sizes)
        values = shingles.astype(np.uint32)
        minhashes = np.zeros((len(batch), n_hashes), np.uint32)
        for i, (multiplier, offset) in enumerate(zip(multipliers, offsets)):
            minhashes[nonempty_rows, i] = np.minimum.reduceat(
                values * multiplier + offset, bounds[nonempty_rows]
            )
        digests = np.stack(
            [
                sum_segments(hashes, bounds, np.uint64)
                for hashes in (shingles, splitmix64(shingles))
            ],
            axis=1,
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": pa.array(
                    [digest.tobytes() for digest in digests], mask=sizes == 0
                ),
                # One byte per MinHash value is enough to filter candidates: equal values stay equal when truncated.
                "signature": [
                    signature.tobytes() for signature in minhashes.astype(np.uint8)
                ],
                "buckets": to_point_column(
                    compute_band_keys(minhashes, band_rows).view(np.int64)
                ),
                "n_shingles": sizes,
            }
        )

    return map_text_batches(
        texts.withColumn("text_hash", F.xxhash64("text")),
        sketch_batch,
        f"{SKETCH_SCHEMA}, n_shingles BIGINT",
    )


def _make_jaccard_matcher(
    similarity: Fraction, shingle_size: int, min_matches: int
) -> Matcher:
    def build_predicate(table: pa.Table) -> RowPredicate:
        signatures = signature_matrix(table)
        shingles, bounds = build_shingle_sets(table["text"], shingle_size)
        sizes = np.diff(bounds)
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = candidates[
                np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
                >= min_matches
            ]
            if not len(candidates):
                return candidates
            shingle_mask = np.zeros(len(unique_shingles), bool)
            shingle_mask[shingle_ids[bounds[row] : bounds[row + 1]]] = True
            offsets = lengths_to_offsets(sizes[candidates])
            intersection_sizes = sum_segments(
                shingle_mask[
                    shingle_ids[
                        np.repeat(bounds[candidates], sizes[candidates])
                        + positions_in_segments(offsets)
                    ]
                ],
                offsets,
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            return candidates[
                intersection_sizes * similarity.denominator
                >= union_sizes * similarity.numerator
            ]

        return find_matches

    return build_predicate


def _make_jaccard_prefilter(similarity: Fraction, shingle_size: int) -> CandidateFilter:
    """Build a filter that prunes candidates using an upper bound on their Jaccard similarity.

    Shingles unique to one document count toward all of its unions but none of its intersections. Counting them
    takes linear time and prunes large groups of documents that share an LSH bucket only because of a common passage.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = build_shingle_sets(batch["text"], shingle_size)
        unique_shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        doc_indices = np.searchsorted(bounds, first_indices, side="right") - 1
        columns = {
            name: batch[name].take(doc_indices) for name in ("doc_id", "text_hash")
        }
        columns |= {
            "size": np.diff(bounds)[doc_indices],
            "shingle": unique_shingles.view(np.int64),
            "owners": counts,
        }
        return pa.record_batch(columns)

    def filter_candidates(candidates: DataFrame, docs: DataFrame) -> DataFrame:
        doc_columns = ["doc_id", "text_hash", "size"]
        schema = "doc_id BIGINT, text_hash BIGINT, size BIGINT, shingle BIGINT, owners BIGINT"
        shingles = map_text_batches(
            docs.select("doc_id", "text_hash", "text"), count_doc_frequencies, schema
        ).groupBy("shingle")
        shingles = shingles.agg(
            F.sum("owners").alias("owners"),
            *(F.max(name).alias(name) for name in doc_columns),
        )
        singleton_counts = (
            shingles.filter("owners = 1").groupBy(doc_columns).count().groupBy("doc_id")
        )
        singleton_counts = singleton_counts.agg(
            F.min("count").alias("private"), F.max("size").alias("size")
        )
        with_counts = join_lookup(candidates, singleton_counts, ["doc_id"], "left")
        bucket_minima = with_counts.groupBy("bucket").agg(
            F.min(F.zeroifnull("private")).alias("fewest")
        )
        bound_condition = f"(size - private) * {similarity.denominator} >= (size + fewest) * {similarity.numerator}"
        with_minima = join_lookup(
            with_counts, bucket_minima, ["bucket"], bound=candidates
        )
        return with_minima.filter(f"private IS NULL OR {bound_condition}").select(
            candidates.columns
        )

    return filter_candidates
