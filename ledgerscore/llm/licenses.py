"""Detect license statements anywhere in a text, using MinHash LSH for retrieval and containment for verification.

Shingles are word bigrams. Each text is split into sliding windows of ``WINDOW_SIZE`` shingles with 50% overlap, and
each template is indexed by its probes: all runs of ``PROBE_SIZE`` consecutive shingles. Every occurrence of a probe
falls entirely within a window, which gives a lower bound on their Jaccard similarity. The LSH bands are sized for
that bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerscore.llm.frames import select_id_and_text
from ledgerscore.llm.license_templates import build_standard_templates
from ledgerscore.llm.minhash import compute_band_keys, make_hash_family, rows_per_band
from ledgerscore.llm.words import (
    lengths_to_offsets,
    positions_in_segments,
    tokenize_normalized,
    split_batches,
)

SHINGLE_WORDS = 2
WINDOW_SIZE = 6
STRIDE = WINDOW_SIZE // 2
PROBE_SIZE = WINDOW_SIZE - STRIDE + 1

# Every task builds its own template index, which takes about 1 kB per word.
MAX_TEMPLATE_BYTES = 1 << 20

_PREFILTER_BITS = 22
_WINDOWS_PER_BATCH = 2048


class LicenseMatch(NamedTuple):
    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.8,
    num_hashes: int = 256,
    max_miss_rate: float = 1e-6,
) -> DataFrame:
    """Scan each document's full text for ``templates``, given as (license, text) pairs of at least three words.

    A template matches when at least ``min_containment`` of its distinct shingles occur within 1.5 times its length,
    ignoring case and punctuation. If five consecutive words are intact (or all words of a shorter template), the
    false negative probability is at most ``max_miss_rate``. Among overlapping matches, the one with the highest
    count of matched minus missing shingles is kept, with ties broken by license name.

    Returns one row per input row, including null and duplicate ids: ``doc_id``, the sorted distinct ``licenses``,
    and ``matches`` in text order. Each match has ``license``, ``containment`` and the code point offsets ``start``
    and ``end`` (zero-based, end-exclusive). Null and empty texts have no matches. Other columns are ignored, and no
    shuffle is required.
    """
    templates = sorted(
        set(build_standard_templates() if templates is None else templates)
    )
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in several sets"
        )
    if (
        not templates
        or tokenize_normalized(pa.array([text for _, text in templates])).counts.min()
        < 3
    ):
        raise ValueError(
            "there must be a template, and each must have three words or more"
        )
    schema = StructType.fromDDL(
        "doc_id BIGINT, matches ARRAY<STRUCT<license: STRING, containment: DOUBLE, start: BIGINT, end: BIGINT>>"
    )
    matches_type = to_arrow_type(schema["matches"].dataType)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, num_hashes, max_miss_rate)
        for batch in split_batches(batches):
            matches = pa.array(
                index.search(batch["text"], min_containment), matches_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    doc_matches = select_id_and_text(docs).mapInArrow(scan_partition, schema)
    return doc_matches.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


class _HashLookup:
    """Sorted index for bulk hash lookups. A prefilter on the top bits rejects most misses before binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[keys.view(np.int64) >> 64 - _PREFILTER_BITS] = True

    def join(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``queries`` and into the original keys for every matching pair."""
        candidates = np.flatnonzero(
            self._sieve[queries.view(np.int64) >> 64 - _PREFILTER_BITS]
        )
        starts, ends = (
            np.searchsorted(self._keys, queries[candidates], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        return (
            np.repeat(candidates, counts),
            self._order[
                np.repeat(starts, counts)
                + positions_in_segments(lengths_to_offsets(counts))
            ],
        )


class TemplateIndex:
    """LSH index of template probes. Fewer distinct shingles mean a lower similarity bound, and so shorter bands."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        num_hashes: int,
        max_miss_rate: float,
    ) -> None:
        self._licenses = [name for name, _ in templates]
        self._family = make_hash_family(num_hashes, seed=0)
        shingles, offsets = tokenize_normalized(
            pa.array([text for _, text in templates])
        ).shingles(SHINGLE_WORDS)
        self._lengths = np.diff(offsets)
        self._sets = [
            frozenset(segment.tolist()) for segment in np.split(shingles, offsets[1:-1])
        ]
        self._vocabulary = _HashLookup(np.unique(shingles))

        template_indices, probes = _sliding_windows(offsets, PROBE_SIZE, stride=1)
        signatures = self._signatures(shingles[probes])
        sizes = np.array([len(set(probe)) for probe in shingles[probes].tolist()])
        self._tables = []
        for size in np.unique(sizes):
            band_size = rows_per_band(size / WINDOW_SIZE, num_hashes, max_miss_rate)
            keys = compute_band_keys(signatures[sizes == size], band_size)
            self._tables.append(
                (
                    band_size,
                    _HashLookup(keys.ravel()),
                    np.repeat(template_indices[sizes == size], keys.shape[1]),
                )
            )

    def search(
        self, texts: pa.Array, min_containment: float
    ) -> list[list[LicenseMatch]]:
        """Return the non-overlapping license matches in each text."""
        words = tokenize_normalized(texts)
        shingles, offsets = words.shingles(SHINGLE_WORDS)
        verified = defaultdict(set)
        for text_idx, position, template_idx in self._candidates(shingles, offsets):
            max_span = -(-3 * int(self._lengths[template_idx]) // 2)
            first = max(position - max_span, offsets[text_idx])
            passage = shingles[
                first : min(position + WINDOW_SIZE + max_span, offsets[text_idx + 1])
            ].tolist()
            num_matched, start, end = _find_best_span(
                passage, self._sets[template_idx], max_span
            )
            if num_matched >= min_containment * len(self._sets[template_idx]) - 1e-9:
                offset = int(first - offsets[text_idx])
                num_missing = len(self._sets[template_idx]) - num_matched
                verified[text_idx].add(
                    (
                        num_missing - num_matched,
                        template_idx,
                        offset + start,
                        offset + end + SHINGLE_WORDS,
                        num_matched,
                    )
                )

        matches = [[] for _ in range(len(texts))]
        for text_idx, scored_spans in verified.items():
            covered = np.zeros(words.counts[text_idx], bool)
            for _, template_idx, first, end, num_matched in sorted(scored_spans):
                if not covered[first:end].any():
                    covered[first:end] = True
                    containment = num_matched / len(self._sets[template_idx])
                    matches[text_idx].append(
                        LicenseMatch(
                            self._licenses[template_idx],
                            containment,
                            *words.char_span(text_idx, first, end),
                        )
                    )
            matches[text_idx].sort(key=lambda match: match.start)
        return matches

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, position, template index) for each window that shares an LSH band with a probe."""
        text_indices, windows = _sliding_windows(offsets, WINDOW_SIZE, STRIDE)
        # Skip hashing windows with no template shingles, since they cannot share a MinHash value with a probe.
        in_vocabulary = np.zeros(len(shingles), bool)
        in_vocabulary[self._vocabulary.join(shingles)[0]] = True
        candidate_windows = np.flatnonzero(in_vocabulary[windows].any(axis=1))
        for start in range(0, len(candidate_windows), _WINDOWS_PER_BATCH):
            batch = candidate_windows[start : start + _WINDOWS_PER_BATCH]
            signatures = self._signatures(shingles[windows[batch]])
            pairs = []
            for band_size, table, entry_templates in self._tables:
                keys = compute_band_keys(signatures, band_size)
                key_indices, entry_indices = table.join(keys.ravel())
                pairs.append(
                    batch[key_indices // keys.shape[1]] * len(self._sets)
                    + entry_templates[entry_indices]
                )
            window_indices, template_indices = np.divmod(
                np.unique(np.concatenate(pairs)), len(self._sets)
            )
            yield from zip(
                text_indices[window_indices].tolist(),
                windows[window_indices, 0].tolist(),
                template_indices.tolist(),
            )

    def _signatures(self, windows: np.ndarray) -> np.ndarray:
        multipliers, offsets = self._family
        return (windows.astype(np.uint32)[:, :, None] * multipliers + offsets).min(
            axis=1
        )


def _sliding_windows(
    offsets: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's segment index and positions. Partial windows are padded with the segment's last position."""
    lengths = np.diff(offsets)
    counts = (lengths > 0) * (1 + -(-np.maximum(lengths - width, 0) // stride))
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[segment_indices] + stride * positions_in_segments(
        lengths_to_offsets(counts)
    )
    return segment_indices, np.minimum(
        starts[:, None] + np.arange(width), offsets[segment_indices + 1, None] - 1
    )


def _find_best_span(
    passage: list[int], template: frozenset[int], max_span: int
) -> tuple[int, int, int]:
    """Find the span of at most ``max_span`` positions that contains the most distinct template shingles.

    Returns (shingle count, first position, last position), preferring the shortest span on ties.
    """
    hits = [position for position, shingle in enumerate(passage) if shingle in template]
    last_seen, left, best = {}, 0, (0, 0, 0)
    for position in hits:
        last_seen[passage[position]] = position
        while (
            hits[left] <= position - max_span
            or last_seen[passage[hits[left]]] > hits[left]
        ):
            if last_seen[passage[hits[left]]] == hits[left]:
                del last_seen[passage[hits[left]]]
            left += 1
        if (len(last_seen), hits[left] - position) > (best[0], best[1] - best[2]):
            best = (len(last_seen), hits[left], position)
    return best
