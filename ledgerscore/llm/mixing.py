"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order and split into blocks. The mix is a sequence of shards
with a fixed number of blocks each, and every block is allocated to the source with the highest quotient. Each
shard therefore has an integer quota per source, and the cumulative mix is on target after every shard. A seeded
permutation selects the blocks from each source, using all of them once before repeating any.
Tokens are words delimited by ASCII whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import InputError
from ledgerscore.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from ledgerscore.llm.frames import map_text_batches, prefix_scan
from ledgerscore.llm.words import tokenize_whitespace
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.workspace import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# The block size shrinks until the average source has this many blocks, so small corpora are mixed just as accurately.
MIN_BLOCKS_PER_SOURCE = 1000


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a source mix.

    ``documents`` has ``doc_id``, ``source`` and the token counts ``size``, ``source_size``, ``target`` and ``taken``.
    ``quotas`` has ``shard``, ``source`` and ``quota`` (in blocks). ``pieces`` lists the selected spans: ``shard``,
    ``source``, ``epoch``, ``block``, ``doc_id`` and that document's token range, ``start`` to ``end`` (exclusive).
    """

    block_tokens: int
    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_source_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixPlan:
    """Plan a mix of ``budget`` times the token count of ``docs``, using each token at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (0 if missing) or a function that takes all sources,
    sorted by code point with null last, and returns their weights. Any shortfall in a source is redistributed to
    the others by weight. A source's last block may be partial. Raises ``InputError`` if there are more than
    ``max_sources`` sources.

    A null source is treated as a separate source, and null text has no tokens. Rows with a null ID are dropped,
    and duplicate IDs keep only the longest row. Other columns are ignored, and empty input produces an empty mix.
    The result depends on the seed, but not on row order or partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = materialize(_document_sizes(docs))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("tokens"), F.count("*").alias("documents")
    )
    source_stats = (
        source_totals.orderBy(F.asc_nulls_last("source"))
        .limit(max_sources + 1)
        .toArrow()
    )
    if len(source_stats) > max_sources:
        raise InputError(f"there are more than max_sources = {max_sources} sources")
    names = source_stats["source"].to_pylist()
    token_counts = source_stats["tokens"].to_numpy()
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")

    targets = allocate_capped_shares(
        budget * token_counts.sum(),
        source_weights,
        max_epochs * token_counts.astype(float),
    )
    block_tokens = int(
        np.clip(
            targets.sum() // (MIN_BLOCKS_PER_SOURCE * max(len(names), 1)),
            1,
            block_tokens,
        )
    )
    block_counts = -(-token_counts // block_tokens)
    target_blocks = targets * block_counts / np.maximum(token_counts, 1)
    rng = np.random.default_rng(seed)
    source_rows = [
        (
            source_no,
            name,
            size,
            target,
            n_blocks,
            math.isqrt(n_docs) + 1,
            *_draw_affine_permutation(n_blocks, rng),
        )
        for source_no, (name, size, target, n_blocks, n_docs) in enumerate(
            zip(
                names,
                token_counts.tolist(),
                targets.tolist(),
                block_counts.tolist(),
                source_stats["documents"].to_pylist(),
            )
        )
    ]
    schema = """source_no BIGINT, source STRING, source_size BIGINT, target DOUBLE, blocks BIGINT, lanes BIGINT,
        stride BIGINT, shift BIGINT"""
    sources = F.broadcast(create_local_df(spark, source_rows, schema))

    doc_offsets = materialize(_compute_document_offsets(doc_sizes, sources, seed))
    quotas = _compute_shard_quotas(
        spark, target_blocks, max_epochs * block_counts, shard_blocks
    ).join(sources, "source_no")
    pieces = _pieces(doc_offsets, quotas, block_tokens)
    sampled_counts = pieces.groupBy("doc_id").agg(F.expr("sum(end - start) AS taken"))
    documents = doc_offsets.join(sampled_counts, "doc_id", "left").join(
        sources, "source_no"
    )
    documents = documents.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
    )
    return MixPlan(
        block_tokens, documents, quotas.select("shard", "source", "quota"), pieces
    )


def materialize_shards(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply a plan built for ``docs``, returning its ``pieces`` with a ``text`` column, ready to be written.

    Each text spans the first to the last token of its piece and preserves the whitespace between them. A shard's
    rows are contiguous within one partition and grouped by block, with blocks from different sources interleaved.
    """

    def extract_piece_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_whitespace(batch["text"])
        pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        word_offsets = np.repeat(
            words.bounds[:-1], batch["pieces"].value_lengths().to_numpy()
        )
        starts = words.starts[word_offsets + pieces["start"].to_numpy()]
        ends = words.ends[word_offsets + pieces["end"].to_numpy() - 1]
        texts = [words.data[start:end].tobytes() for start, end in zip(starts, ends)]
        return pieces.append_column("text", pa.array(texts, pa.string()))

    pieces_by_doc = plan.pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct(*plan.pieces.columns)).alias("pieces")
    )
    joined = (
        _document_sizes(docs, kept=("source", "text"))
        .join(pieces_by_doc, "doc_id")
        .select("text", "pieces")
    )
    texts = map_text_batches(
        joined,
        extract_piece_texts,
        f"{plan.pieces.schema.toNullable().toDDL()}, text STRING",
    ).repartition("shard")
    return texts.sortWithinPartitions(
        "shard", F.xxhash64("source", "epoch", "block"), F.desc("start"), "doc_id"
    )


def _document_sizes(docs: DataFrame, kept: Sequence[str] = ("source",)) -> DataFrame:
    """Return the token count (``size``) and the ``kept`` columns of the longest row for each document ID."""

    def count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["doc_id", *kept]).append_column(
            "size", pa.array(tokenize_whitespace(batch["text"]).counts)
        )

    typed_docs = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(source AS STRING)", "CAST(text AS STRING)"
    )
    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} STRING" for name in kept), "size BIGINT"]
    )
    doc_sizes = map_text_batches(
        typed_docs.filter("doc_id IS NOT NULL"), count_tokens, schema
    )
    return (
        doc_sizes.groupBy("doc_id")
        .agg(F.max(F.struct("size", *kept)).alias("row"))
        .select("doc_id", "row.*")
    )


def _draw_affine_permutation(
    n_blocks: int, rng: np.random.Generator
) -> tuple[int, int]:
    """Draw a stride and shift such that ``(stride * n + shift) % n_blocks`` permutes the blocks without overflow."""
    stride = int(rng.integers(1 << 20, 1 << 22))
    while n_blocks and math.gcd(stride, n_blocks) > 1:
        stride += 1
    return stride, int(rng.integers(max(n_blocks, 1)))


def _compute_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's token ``offset`` within its source.

    The prefix sum runs at two levels: within and across hash buckets (``lane``). A source with n documents uses
    about sqrt(n) buckets, which limits each window partition to about sqrt(n) rows at both levels.
    """
    joined = doc_sizes.join(sources, doc_sizes["source"].eqNullSafe(sources["source"]))
    hashed = joined.select(
        "doc_id",
        "source_no",
        "size",
        "lanes",
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    bucketed = hashed.withColumn("lane", F.pmod("draw", "lanes"))
    prefix_sums = prefix_scan(
        bucketed, "source_no", "lane", ["draw", "doc_id"], sums=["size"]
    )
    return prefix_sums.selectExpr(
        "doc_id", "source_no", "size", "size_before AS offset"
    )


def _compute_shard_quotas(
    spark: SparkSession, target_blocks: np.ndarray, caps: np.ndarray, shard_blocks: int
) -> DataFrame:
    """Compute each shard's block quotas as the difference between the cumulative allocations at its end and start."""
    total_blocks = round(target_blocks.sum())

    def allocate_quotas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            before, after = (
                allocate_sainte_lague(
                    min(n * shard_blocks, total_blocks), target_blocks, caps
                )
                for n in (shard, shard + 1)
            )
            source_ids = np.flatnonzero(after > before)
            columns = {
                "source_no": source_ids,
                "first_seat": before[source_ids],
                "quota": (after - before)[source_ids],
            }
            yield pa.record_batch({"shard": np.full(len(source_ids), shard), **columns})

    shards = spark.range(-(-total_blocks // shard_blocks))
    return shards.mapInArrow(
        allocate_quotas,
        "shard BIGINT, source_no BIGINT, first_seat BIGINT, quota BIGINT",
    )


def _pieces(doc_offsets: DataFrame, quotas: DataFrame, block_tokens: int) -> DataFrame:
    sampled_blocks = quotas.withColumn(
        "seat", F.expr("explode(sequence(first_seat, first_seat + quota - 1))")
    ).selectExpr(
        "shard",
        "source",
        "source_no",
        "seat DIV blocks AS epoch",
        "(stride * (seat % blocks) + shift) % blocks AS block",
    )
    block_expr = f"explode(sequence(offset DIV {block_tokens}, (offset + size - 1) DIV {block_tokens}))"
    doc_blocks = doc_offsets.filter("size > 0").withColumn("block", F.expr(block_expr))
    return doc_blocks.join(sampled_blocks, ["source_no", "block"]).selectExpr(
        "shard",
        "source",
        "epoch",
        "block",
        "doc_id",
        f"greatest(block * {block_tokens} - offset, 0) AS start",
        f"least((block + 1) * {block_tokens} - offset, size) AS end",
    )
