"""Fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk over a text emits the current character, and a random bit keyed on the step and that character
decides whether it advances. All texts use the same random bits, so two walks misaligned by an insertion drift
until they resynchronize, and match from then on. A fingerprint samples eight bits at each of
``SAMPLES_PER_WALK`` steps, distributed uniformly over the whole walk regardless of its length.

Many scattered insertions and deletions keep two walks permanently misaligned. Duplicate detection therefore also
applies LSH banding to a MinHash of character n-grams, most of which are preserved wherever the edits occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerscore.llm.edit_distance import (
    to_code_points,
    hash_ngrams,
    is_within_edit_distance,
)
from ledgerscore.llm.frames import select_id_and_text, map_text_batches
from ledgerscore.llm.linking import (
    SKETCH_SCHEMA,
    RowPredicate,
    assign_duplicate_clusters,
    signature_matrix,
)
from ledgerscore.llm.minhash import (
    compute_band_keys,
    make_hash_family,
    min_matching_hashes,
    rows_per_band,
)
from ledgerscore.llm.words import splitmix64
from ledgerscore.operators.batches import to_point_column

SAMPLES_PER_WALK = 128

# The random bits repeat after this many steps.
_PERIOD = 256

# Texts of similar length are processed together in vectorized batches of about this many characters.
_CHARS_PER_BATCH = 1 << 22
_CHUNK_LENGTH = 128

_NUM_NGRAM_HASHES = 256
_NGRAMS_PER_BATCH = 1 << 10


class RandomWalk:
    """A random walk and its sampled steps, fully determined by the seed."""

    def __init__(self, seed: int) -> None:
        draws = splitmix64(
            splitmix64(
                np.arange(1, _PERIOD * 256 + SAMPLES_PER_WALK * 64 + 1, dtype=np.uint64)
            )
            + np.uint64(seed)
        )
        random_bits = (draws[: _PERIOD * 256] & np.uint64(1)).reshape(_PERIOD, 256)
        advance_steps = np.where(
            np.tile(random_bits, (2, 1)),
            np.arange(1, 2 * _PERIOD + 1)[:, None],
            2 * _PERIOD,
        )
        next_steps = (
            np.minimum.accumulate(advance_steps[::-1])[::-1][:_PERIOD] % _PERIOD
        )
        # Maps (step, symbol) to the next character's step. Steps are scaled by 256 so that step + symbol is the index.
        self._following = (256 * next_steps).astype(np.uint16).ravel()

        # Each sample is a size-one reservoir over the steps; precompute the steps at which it is replaced.
        # Walks of lengths a <= b therefore sample the same step with probability a / b.
        uniforms = ((draws[_PERIOD * 256 :] >> np.uint64(11)) + 1.0).reshape(
            64, SAMPLES_PER_WALK
        ) / 2**53
        replacement_steps = accumulate(
            uniforms,
            lambda step, u: np.floor((step + 1) / u),
            initial=np.zeros(SAMPLES_PER_WALK),
        )
        self._replacements = np.minimum(list(replacement_steps), 2**62).astype(np.int64)

    def departures(self, texts: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Return, for each text, the cumulative step count at which the walk advances past each character."""
        states = np.zeros((max(map(len, texts)) + 1, len(texts)), np.uint16)
        for col_idx, code_points in enumerate(texts):
            states[1 : len(code_points) + 1, col_idx] = (
                code_points ^ code_points >> 8
            ).astype(np.uint8)
        for previous, current in zip(states, states[1:]):
            self._following.take(previous + current, out=current, mode="clip")
        steps_per_char = np.diff((states >> 8).astype(np.uint8), axis=0).T
        return (
            np.cumsum(steps[: len(code_points)], dtype=np.int64)
            for steps, code_points in zip(steps_per_char, texts)
        )

    def samples(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return a one-byte hash of each sampled step and its character, per text. Empty texts produce zeros."""
        steps, emitted = np.zeros((2, len(texts), SAMPLES_PER_WALK), np.int64)
        for row_idx, (code_points, departures) in enumerate(
            zip(texts, self.departures(texts))
        ):
            if len(code_points):
                steps[row_idx] = (
                    self._replacements * (self._replacements < departures[-1])
                ).max(axis=0)
                emitted[row_idx] = (
                    1
                    + code_points[
                        np.searchsorted(departures, steps[row_idx], side="right")
                    ]
                )
        hash_inputs = (
            (steps << 21 | emitted) * SAMPLES_PER_WALK + np.arange(SAMPLES_PER_WALK)
        ) * (emitted > 0)
        return splitmix64(hash_inputs.view(np.uint64)).astype(np.uint8)


@dataclass(frozen=True)
class EditDedupConfig:
    """Deduplication settings. Duplicates differ by at most ``edit_share`` edits per character of the longer text.

    A fingerprint concatenates the samples of ``walks`` independent walks, and each LSH band is ``8 * band_bytes`` bits.
    The probability that two duplicates of any length are never compared is at most ``miss``.
    """

    edit_share: float = 0.01
    walks: int = 4
    band_bytes: int = 8
    seed: int = 0
    miss: float = 1e-6

    @property
    def gram_width(self) -> int:
        """The n-gram length, at most ten, chosen so that the allowed edits affect only about 10% of the n-grams."""
        return max(round(0.1 / max(self.edit_share, 0.01)), 1)

    @property
    def gram_similarity(self) -> float:
        """The minimum Jaccard similarity between the n-grams of two duplicates."""
        changed_fraction = self.gram_width * self.edit_share
        return (1 - changed_fraction) / (1 + changed_fraction)

    def make_walks(self) -> list[RandomWalk]:
        return [RandomWalk(self.seed * self.walks + i) for i in range(self.walks)]

    def allow(self, left: str, right: str) -> bool:
        return is_within_edit_distance(
            left, right, int(self.edit_share * max(len(left), len(right)))
        )


def compute_fingerprints(texts: pa.Array, walks: Sequence[RandomWalk]) -> np.ndarray:
    """Fingerprint each full text as a row of ``SAMPLES_PER_WALK`` bytes per walk. Nulls are treated as empty."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    samples = np.zeros((len(texts), len(walks) * SAMPLES_PER_WALK), np.uint8)
    remaining = np.argsort(-lengths)
    while len(remaining):
        batch_indices, remaining = np.split(
            remaining,
            [1 + _CHARS_PER_BATCH // (lengths[remaining[0]] + 8 * SAMPLES_PER_WALK)],
        )
        code_points = [
            to_code_points(text or "") for text in texts.take(batch_indices).to_pylist()
        ]
        samples[batch_indices] = np.hstack(
            [walk.samples(code_points) for walk in walks]
        )
    return samples


def compute_ngram_minhash(texts: pa.Array, config: EditDedupConfig) -> np.ndarray:
    """Compute a MinHash of each text's n-grams. Repeats count separately, so repetitive duplicates stay as similar."""
    multipliers, offsets = (
        values[:, None] for values in make_hash_family(_NUM_NGRAM_HASHES, config.seed)
    )
    minhashes = np.full(
        (len(texts), _NUM_NGRAM_HASHES), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, text in zip(minhashes, texts.to_pylist()):
        ngrams = np.sort(
            splitmix64(hash_ngrams(to_code_points(text or ""), config.gram_width))
        )
        occurrence_idx = np.arange(len(ngrams)) - np.searchsorted(ngrams, ngrams)
        occurrence_hashes = splitmix64(ngrams + occurrence_idx.view(np.uint64)).astype(
            np.uint32
        )
        for start in range(0, len(occurrence_hashes), _NGRAMS_PER_BATCH):
            hashed = multipliers * occurrence_hashes[start : start + _NGRAMS_PER_BATCH]
            hashed += offsets
            np.minimum(signature, hashed.min(axis=1), out=signature)
    return minhashes


def fingerprint_texts(
    df: DataFrame,
    compare_cols: Sequence[str] = (),
    keep_cols: Sequence[str] = ("doc_id",),
    config: EditDedupConfig = EditDedupConfig(walks=1),
) -> DataFrame:
    """Return ``keep_cols``, the hex ``fingerprint`` of each row's ``text`` and its comparison with ``compare_cols``.

    Each compared text column adds ``<name>_fingerprint``; ``near_<name>``, the fraction of matching samples, which
    estimates one minus the Hamming distance of the two walks normalized by the longer walk's length; and
    ``<name>_is_copy``, true if and only if the texts are within the edit distance that ``config`` allows.

    Null texts are treated as empty, and equal texts have equal fingerprints. Rows are processed independently, so
    null and duplicate ids pass through and there is no shuffle. Other columns are ignored.
    """
    walks = config.make_walks()

    def compare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.chunked_array(
            batch.select(["text", *compare_cols]).columns
        ).fill_null("")
        base_samples, *compare_samples = np.split(
            compute_fingerprints(texts.combine_chunks(), walks), 1 + len(compare_cols)
        )
        base_texts = batch["text"].fill_null("").to_pylist()
        columns = {"fingerprint": _to_hex(base_samples)}
        for name, samples in zip(compare_cols, compare_samples):
            is_duplicate = list(
                map(config.allow, base_texts, batch[name].fill_null("").to_pylist())
            )
            columns |= {
                f"{name}_fingerprint": _to_hex(samples),
                f"near_{name}": (base_samples == samples).mean(axis=1),
            }
            columns |= {f"{name}_is_copy": is_duplicate}
        return pa.record_batch({**{name: batch[name] for name in keep_cols}, **columns})

    comparison_fields = (
        f"{name}_fingerprint STRING, near_{name} DOUBLE, {name}_is_copy BOOLEAN"
        for name in compare_cols
    )
    schema = ", ".join(
        [df.select(*keep_cols).schema.toDDL(), "fingerprint STRING", *comparison_fields]
    )
    return map_text_batches(
        df.select(*keep_cols, "text", *compare_cols),
        compare_batch,
        schema,
        _CHARS_PER_BATCH,
    )


def cluster_by_edit_distance(
    docs: DataFrame, config: EditDedupConfig = EditDedupConfig()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs within the edit distance that ``config`` allows.

    Documents that share a fingerprint band or a MinHash band become candidate pairs, which are verified by the edit
    distance of their full texts, so there are no false positives. A link is missed with probability at most
    ``config.miss``, regardless of text length or where the edits occur.

    Returns one row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.
    Null and empty texts are never linked, and a row with a null id has no component. Duplicate rows get the same
    result. Other columns are ignored, and empty input produces an empty result.
    """
    walks = config.make_walks()
    num_samples = config.walks * SAMPLES_PER_WALK
    band_rows = rows_per_band(
        config.gram_similarity, _NUM_NGRAM_HASHES, config.miss / 2
    )
    min_matches = min_matching_hashes(
        config.gram_similarity, _NUM_NGRAM_HASHES, config.miss / 2
    )

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        samples = compute_fingerprints(batch["text"], walks)
        minhashes = compute_ngram_minhash(batch["text"], config)
        signatures = np.hstack([samples, minhashes.astype(np.uint8)])
        buckets = np.hstack(
            [
                compute_band_keys(samples, config.band_bytes),
                compute_band_keys(minhashes, band_rows),
            ]
        )
        with_signatures = batch.drop_columns("text").append_column(
            "signature", pa.array([row.tobytes() for row in signatures])
        )
        return with_signatures.append_column(
            "buckets", to_point_column(buckets.view(np.int64))
        )

    def build_matcher(table: pa.Table) -> RowPredicate:
        samples, minhashes = np.hsplit(signature_matrix(table), [num_samples])
        band_keys = compute_band_keys(samples, config.band_bytes)
        texts = table["text"].to_pylist()
        char_counts = np.array(
            [np.bincount(to_code_points(text) & 255, minlength=256) for text in texts]
        )
        max_edits = config.edit_share * char_counts.sum(axis=1)

        def find_matches(row_idx: int, candidates: np.ndarray) -> np.ndarray:
            is_similar = (minhashes[candidates] == minhashes[row_idx]).sum(
                axis=1
            ) >= min_matches
            candidates = candidates[
                is_similar | (band_keys[candidates] == band_keys[row_idx]).any(axis=1)
            ]
            # An edit changes the counts of at most two characters, by one each.
            count_diffs = np.abs(char_counts[candidates] - char_counts[row_idx]).sum(
                axis=1
            )
            candidates = candidates[
                count_diffs <= 2 * np.maximum(max_edits[candidates], max_edits[row_idx])
            ]
            return np.array(
                [idx for idx in candidates if config.allow(texts[row_idx], texts[idx])],
                int,
            )

        return find_matches

    texts = select_id_and_text(docs)
    hashed = texts.selectExpr(
        "*",
        "xxhash64(text) AS text_hash",
        "IF(text <> '', unhex(md5(text)), NULL) AS digest",
    )
    clusters = assign_duplicate_clusters(
        map_text_batches(hashed, sketch_batch, SKETCH_SCHEMA, _CHARS_PER_BATCH),
        texts,
        build_matcher,
    )
    return clusters.selectExpr(
        "doc_id",
        f"lower(hex(substring(signature, 1, {num_samples}))) AS fingerprint",
        "component_id",
    )


def _to_hex(samples: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in samples]
