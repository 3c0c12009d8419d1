"""Detect benchmark contamination in training text using word n-gram seeds and local alignment scoring."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerscore.llm.alignment import EDIT_PENALTY, MATCH_SCORE, local_alignment
from ledgerscore.llm.frames import select_id_and_text, join_lookup, map_text_batches
from ledgerscore.llm.words import to_list_array, tokenize_normalized
from ledgerscore.operators.joins import skew_aware_join
from ledgerscore.sources.workspace import materialize

# Cap the Bloom filter of benchmark seeds at 32 MiB. Beyond four million seeds its false positive rate
# rises, but the downstream join removes the extra n-grams.
MAX_FILTER_BITS = 1 << 28

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class ContaminationConfig:
    """Candidate generation settings and match thresholds for contamination detection.

    Seeds are n-grams of ``seed_words`` words. They are not filtered by corpus frequency: the few seeds that survive
    in an edited copy are the item's most frequent ones, especially when the item has leaked many times.
    A passage with at least ``min_seeds`` seeds is aligned. It matches if it reaches ``min_similarity`` of the item's
    maximum score, or the score of ``ample_words`` consecutive words. A match must also reach the score of
    ``least_words`` consecutive words, so shorter items match only when they appear in full.

    A seed that occurs more than ``stock_uses`` times in the benchmark belongs to a common phrase, such as "which of
    the following", and would join every document containing it to all of those items. Common seeds are excluded
    from the main join, but only while the words they cover are too few to form a match. A passage with a common
    seed is aligned only against items with which it shares enough other words, so this does not reduce recall.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_similarity: float = 0.5
    least_words: int = 8
    ample_words: int = 13
    stock_uses: int = 16

    def words_needed(self, length: int) -> float:
        """Return the score threshold for an item of ``length`` words, as a number of consecutive matching words."""
        return min(
            max(self.min_similarity * length, self.least_words),
            self.ample_words,
            length,
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag each row of ``docs`` that contains a match for a benchmark item (``item_id`` and ``text``).

    Returns ``doc_id``, ``contaminated``, ``n_items`` and, for the best match, ``item_id`` and ``similarity``.
    Ties go to the smallest item id. Rows with the same id get the same result. Null and empty texts, rows with
    a null id and items shorter than a seed never match. Other columns are ignored, and an empty benchmark
    flags no documents.
    """
    best_match = F.min(F.struct((-F.col("similarity")).alias("distance"), "item_id"))
    matches = find_benchmark_matches(docs, benchmark, rules).groupBy("doc_id")
    matches = matches.agg(
        F.count_distinct("item_id").alias("n_items"), best_match.alias("closest")
    )
    return join_lookup(
        select_id_and_text(docs).select("doc_id"), matches, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id",
        "-closest.distance AS similarity",
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find the best match for each benchmark item in each document, ignoring case and punctuation.

    Returns ``doc_id``, ``item_id``, ``score``, ``similarity`` (the score divided by the item's maximum score) and
    the passage's zero-based code point offsets in the document, ``start`` and ``end`` (exclusive).
    """
    items = materialize(_tokenize_benchmark(benchmark, rules.seed_words))
    seeds = items.select(
        "item_key",
        F.size("words").alias("length"),
        F.posexplode("seeds").alias("place", "seed"),
    )
    texts = (
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    hits = materialize(
        _find_seed_hits(texts, _build_bloom_filter(seeds), rules.seed_words)
    )

    item_seeds = materialize(_select_item_seeds(seeds, hits, rules))
    selected_seeds = item_seeds.selectExpr("item_key", "length", "inline(kept)")
    spans = _find_candidate_spans(join_lookup(hits, selected_seeds, ["seed"]))
    common_seed_items = item_seeds.where("size(stock) > 0").select(
        "item_key", "stock", "bar"
    )
    if not common_seed_items.isEmpty():
        spans = spans.unionByName(
            _find_common_seed_spans(
                texts, hits, items.join(common_seed_items, "item_key"), rules
            )
        )

    passages = spans.groupBy(*_DOCUMENT_KEYS, "item_key").agg(
        F.collect_set("span").alias("spans")
    )
    tasks = skew_aware_join(passages, items.drop("seeds"), ["item_key"]).groupBy(
        *_DOCUMENT_KEYS
    )
    tasks = tasks.agg(
        F.collect_list(F.struct("item_id", "words", "spans")).alias("candidates")
    )
    return _align(join_lookup(texts, tasks, _DOCUMENT_KEYS), rules)


def find_common_seed_positions(
    corpus_counts: Sequence[int],
    benchmark_counts: Sequence[int],
    rules: ContaminationConfig,
) -> set[int]:
    """Return the positions of the common seeds to exclude, given an item's seed counts in text order."""
    min_words = rules.words_needed(len(corpus_counts) + rules.seed_words - 1)
    common_positions, covered_words = set(), set()
    for pos in sorted(
        range(len(corpus_counts)),
        key=lambda pos: -corpus_counts[pos] * benchmark_counts[pos],
    ):
        next_covered = covered_words.union(range(pos, pos + rules.seed_words))
        if benchmark_counts[pos] > rules.stock_uses and len(next_covered) < min_words:
            common_positions = common_positions | {pos}
            covered_words = next_covered
    return common_positions


def select_seeds(
    seeds: Sequence[int],
    corpus_counts: Sequence[int],
    benchmark_counts: Sequence[int],
    rules: ContaminationConfig,
) -> dict[int, int]:
    """Select from an item's seeds, given in text order, and map each to the seed count a passage with it needs.

    If a window of words long enough to match on its own retains too few seeds, its rarest seed is sufficient alone.
    """
    positions = range(len(seeds))
    min_words = math.ceil(rules.words_needed(len(seeds) + rules.seed_words - 1))
    common_positions = find_common_seed_positions(
        corpus_counts, benchmark_counts, rules
    )

    def frequency_key(pos: int) -> tuple[bool, int]:
        return pos in common_positions, corpus_counts[pos]

    min_hits_by_seed = {
        seeds[pos]: rules.min_seeds for pos in positions if pos not in common_positions
    }
    width = max(min_words - rules.seed_words + 1, 1)
    for start in range(len(seeds) - width + 1):
        thresholds = [
            min_hits_by_seed[seed]
            for seed in set(seeds[start : start + width])
            if seed in min_hits_by_seed
        ]
        if len(thresholds) < min(thresholds, default=1):
            min_hits_by_seed[
                seeds[min(positions[start : start + width], key=frequency_key)]
            ] = 1
    return min_hits_by_seed


def _tokenize_benchmark(benchmark: DataFrame, seed_words: int) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalized(batch["text"])
        seeds, offsets = words.shingles(seed_words)
        return pa.record_batch(
            {
                "item_key": batch["item_key"],
                "item_id": batch["item_id"],
                "words": to_list_array(words.hashes().view(np.int64), words.bounds),
                "seeds": to_list_array(seeds.view(np.int64), offsets),
            }
        )

    items = (
        select_id_and_text(benchmark, "item_id")
        .dropna()
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "text"))
    )
    return map_text_batches(
        items,
        tokenize_batch,
        "item_key BIGINT, item_id BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>",
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets four bits of one 64-bit block."""
    num_blocks = min(
        1 << max(seeds.count(), 1 << 12).bit_length(), MAX_FILTER_BITS // 64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS INT))"
        for shift in range(40, 64, 6)
    )
    blocks = (
        seeds.groupBy(F.expr(f"seed & {num_blocks - 1} AS cell"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_blocks, np.int64)
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _find_seed_hits(
    texts: DataFrame, bloom_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Return every corpus n-gram that passes the Bloom filter, with its word ``position``."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, offsets = tokenize_normalized(batch["text"]).shingles(seed_words)
        ngrams = ngrams.view(np.int64)
        blocks = broadcast_filter.value[ngrams & (len(broadcast_filter.value) - 1)]
        indices = np.arange(len(ngrams))
        for shift in range(40, 64, 6):
            indices = indices[
                (blocks[indices] >> (ngrams[indices] >> shift & 63) & 1) == 1
            ]
        row_indices = np.searchsorted(offsets, indices, side="right") - 1
        columns = {name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS}
        return pa.record_batch(
            {
                **columns,
                "position": indices - offsets[row_indices],
                "seed": ngrams[indices],
            }
        )

    return map_text_batches(
        texts,
        scan_batch,
        "doc_id BIGINT, text_hash BIGINT, position BIGINT, seed BIGINT",
    )


def _select_item_seeds(
    seeds: DataFrame, hits: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return each item's selected seeds that occur in the corpus (``kept``), with their minimum hit counts (``needs``).

    ``stock`` holds the positions of the excluded common seeds, and ``bar`` is the minimum score for a match.
    """
    occurrences = (
        hits.selectExpr("seed", "true AS is_hit")
        .union(seeds.selectExpr("seed", "false"))
        .groupBy("seed")
    )
    counts = occurrences.agg(
        F.expr("count_if(is_hit) AS in_corpus"),
        F.expr("count_if(NOT is_hit) AS in_benchmark"),
    )
    seeds_with_counts = join_lookup(
        seeds, counts.where("in_corpus > 0"), ["seed"], "left", bound=hits
    ).fillna(0)
    sorted_seeds = F.sort_array(
        F.collect_list(F.struct("place", "seed", "in_corpus", "in_benchmark"))
    )
    items = seeds_with_counts.groupBy("item_key", "length").agg(
        sorted_seeds.alias("seeds")
    )
    schema = StructType.fromDDL(
        "item_key BIGINT, length INT, kept ARRAY<STRUCT<seed: BIGINT, needs: INT>>, stock ARRAY<INT>, bar DOUBLE"
    )
    row_type = to_arrow_type(schema)

    def select_batch_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_key, length, item_seeds, corpus_counts, benchmark_counts in zip(
                *batch.to_pydict().values()
            ):
                selected, hit_counts = select_seeds(
                    item_seeds, corpus_counts, benchmark_counts, rules
                ), dict(zip(item_seeds, corpus_counts))
                matched_seeds = [
                    (seed, min_hits)
                    for seed, min_hits in selected.items()
                    if hit_counts[seed]
                ]
                common_positions = sorted(
                    find_common_seed_positions(corpus_counts, benchmark_counts, rules)
                )
                rows.append(
                    (
                        item_key,
                        length,
                        matched_seeds,
                        common_positions,
                        MATCH_SCORE * rules.words_needed(length),
                    )
                )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    items = items.select(
        "item_key", "length", "seeds.seed", "seeds.in_corpus", "seeds.in_benchmark"
    )
    return items.mapInArrow(select_batch_seeds, schema)


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Find every word ``span`` with enough seed hits close together, per document and item.

    Windows are four item lengths wide and overlap by half, so a match of up to twice the item length fits in one.
    """
    windowed_hits = hits.withColumn(
        "zone",
        F.expr(
            "explode(array(position DIV (2 * length), position DIV (2 * length) + 1))"
        ),
    )
    windows = windowed_hits.groupBy(*_DOCUMENT_KEYS, "item_key", "zone").agg(
        F.size(F.collect_set("seed")).alias("found"),
        F.min("needs").alias("needs"),
        F.array(F.min("position"), F.max("position")).alias("span"),
    )
    return windows.where("found >= needs").select(*_DOCUMENT_KEYS, "item_key", "span")


def _find_common_seed_spans(
    texts: DataFrame, hits: DataFrame, items: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Find every common-seed ``span`` whose context could reach the score threshold, per document and item.

    Items with the same common seeds share a ``phrase`` key, and only the phrases are joined with the hits. A phrase
    is too short to match on its own, so the surrounding words determine the candidate items.
    """
    covered_sql = f"array_distinct(flatten(transform(stock, place -> sequence(place, place + {rules.seed_words - 1}))))"
    common_seeds_sql = (
        "array_sort(array_distinct(transform(stock, place -> seeds[place])))"
    )
    items = items.selectExpr(
        "item_key",
        "words",
        "bar",
        f"{covered_sql} AS covered",
        f"{common_seeds_sql} AS seeds",
    )
    items = materialize(items.withColumn("phrase", F.xxhash64("seeds")))
    phrases = items.groupBy("phrase", "seeds").agg(
        F.expr("first(transform(covered, place -> words[place])) AS phrase_words"),
        F.expr("2 * max(size(words)) AS reach"),
    )
    phrase_hits = join_lookup(
        hits, phrases.select("phrase", F.explode("seeds").alias("seed")), ["seed"]
    )
    phrase_hits = phrase_hits.groupBy(*_DOCUMENT_KEYS, "phrase").agg(
        F.collect_set("position").alias("starts")
    )
    phrase_hits = join_lookup(phrase_hits, phrases.drop("seeds"), ["phrase"]).groupBy(
        *_DOCUMENT_KEYS
    )
    phrase_hits = phrase_hits.agg(
        F.collect_list(F.struct("phrase", "starts", "phrase_words", "reach")).alias(
            "sites"
        )
    )
    contexts = materialize(
        _extract_context_windows(join_lookup(texts, phrase_hits, _DOCUMENT_KEYS))
    )

    non_phrase_words = items.select(
        "phrase", "item_key", "covered", F.posexplode("words").alias("place", "word")
    )
    non_phrase_words = non_phrase_words.where(
        "NOT array_contains(covered, place)"
    ).drop("covered")
    pairs = join_lookup(
        contexts.selectExpr(*_DOCUMENT_KEYS, "phrase", "inline(nearby)"),
        non_phrase_words,
        ["phrase", "word"],
    )
    pairs = pairs.groupBy(*_DOCUMENT_KEYS, "phrase", "item_key")
    pairs = pairs.agg(
        F.collect_set("place").alias("places"),
        F.collect_set("position").alias("positions"),
    )
    pairs = skew_aware_join(
        pairs, items.select("item_key", "covered", "bar"), ["item_key"]
    )
    pairs = pairs.where(
        _score_upper_bound("array_union(places, covered)") >= F.col("bar")
    )
    pairs = pairs.join(contexts.drop("nearby"), [*_DOCUMENT_KEYS, "phrase"])
    pairs = pairs.where(
        _score_upper_bound("array_union(positions, in_phrase)") >= F.col("bar")
    )
    return pairs.selectExpr(
        *_DOCUMENT_KEYS,
        "item_key",
        "explode(transform(starts, start -> array(start, start))) AS span",
    )


def _extract_context_windows(texts: DataFrame) -> DataFrame:
    """Extract the ``nearby`` words for each entry in ``sites``, and the positions of those also in its phrase."""

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalized(batch["text"])
        contexts = []
        hashes = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
        for doc_words, row in zip(hashes, batch.drop_columns("text").to_pylist()):
            for hit in row["sites"]:
                in_window = np.zeros(len(doc_words), bool)
                for start in hit["starts"]:
                    in_window[max(start - hit["reach"], 0) : start + hit["reach"]] = (
                        True
                    )
                positions = np.flatnonzero(in_window)
                nearby = list(zip(positions.tolist(), doc_words[positions].tolist()))
                contexts.append(
                    row
                    | hit
                    | {
                        "nearby": nearby,
                        "in_phrase": positions[
                            np.isin(doc_words[positions], hit["phrase_words"])
                        ],
                    }
                )
        return pa.RecordBatch.from_struct_array(pa.array(contexts, row_type))

    schema = """doc_id BIGINT, text_hash BIGINT, phrase BIGINT, starts ARRAY<BIGINT>, in_phrase ARRAY<BIGINT>,
        nearby ARRAY<STRUCT<position: BIGINT, word: BIGINT>>"""
    row_type = to_arrow_type(StructType.fromDDL(schema))
    return map_text_batches(texts, extract_batch, schema)


def _score_upper_bound(positions_sql: str) -> Column:
    """Return an upper bound on the alignment score when only the given word positions of one sequence can match."""
    score_sql = f"greatest(state.run - {EDIT_PENALTY} * (place - state.previous - 1), 0) + {MATCH_SCORE}"
    merge_sql = f"named_struct('previous', bigint(place), 'run', {score_sql}, 'best', greatest(state.best, {score_sql}))"
    initial_sql = "named_struct('previous', -1L, 'run', 0L, 'best', 0L)"
    return F.expr(
        f"aggregate(array_sort({positions_sql}), {initial_sql}, (state, place) -> {merge_sql}).best"
    )


def _align(tasks: DataFrame, rules: ContaminationConfig) -> DataFrame:
    def find_best_alignment(
        item_words: np.ndarray, doc_words: np.ndarray, spans: list[list[int]]
    ) -> tuple[int, int, int]:
        padding, passages = 2 * len(item_words), []
        for first, last in sorted(spans):
            if passages and first - padding <= passages[-1][1]:
                passages[-1][1] = max(passages[-1][1], last + padding)
            else:
                passages.append([max(first - padding, 0), last + padding])
        alignments = (
            (local_alignment(item_words, doc_words[start:end]), start)
            for start, end in passages
        )
        (score, start, end), offset = max(
            alignments, key=lambda alignment: alignment[0][0]
        )
        return score, offset + start, offset + end

    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalized(batch["text"])
        matches = []
        hashes = np.split(words.hashes().view(np.int64), words.bounds[1:-1])
        for row_idx, (doc_id, candidates) in enumerate(
            zip(batch["doc_id"].to_pylist(), batch["candidates"])
        ):
            for candidate in candidates:
                item_words = candidate["words"].values.to_numpy()
                score, start, end = find_best_alignment(
                    item_words, hashes[row_idx], candidate["spans"].as_py()
                )
                if score >= MATCH_SCORE * rules.words_needed(len(item_words)):
                    record = (
                        doc_id,
                        candidate["item_id"].as_py(),
                        score,
                        score / (MATCH_SCORE * len(item_words)),
                    )
                    matches.append((*record, *words.char_span(row_idx, start, end)))
        return pa.RecordBatch.from_struct_array(pa.array(matches, row_type))

    schema = "doc_id BIGINT, item_id BIGINT, score BIGINT, similarity DOUBLE, start BIGINT, end BIGINT"
    row_type = to_arrow_type(StructType.fromDDL(schema))
    return map_text_batches(
        tasks.select("doc_id", "text", "candidates"), align_batch, schema
    )
