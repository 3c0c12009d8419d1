"""Remove recurring boilerplate lines, such as banners and footers, using a log-template tree.

The tree has a fixed depth: a line's token count and leading tokens determine its leaf. Within a leaf, a token
that is much rarer at its position than the line's other tokens is a variable field. A line's template is the
line with its fields replaced by ``<*>``. The tree is stored as a table of counts and leaves are never collected,
so the result does not depend on row order or leaf size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.frames import (
    annotate_texts,
    select_id_and_text,
    join_lookup,
    map_text_batches,
)
from ledgerscore.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    to_list_array,
    splitmix64,
    positions_in_segments,
    tokenize_whitespace,
    sum_segments,
)
from ledgerscore.operators.joins import skew_aware_join
from ledgerscore.sources.workspace import materialize

WILDCARD = "<*>"

# Tokens containing any of these characters are numbers, dates, addresses or paths, so they are masked up front.
FIELD_CHARACTERS = b"0123456789@/"

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LineTemplateConfig:
    """Settings for inferring line templates and detecting recurring ones.

    The first ``depth`` tokens route a line to its leaf. Tokens containing ``FIELD_CHARACTERS`` are masked as
    fields, unless they make up more than half of the line. A line can have up to ``max_fields`` additional fields,
    limited to one per three tokens and always leaving three tokens. A template is recurring if it appears in at
    least ``min_docs`` documents.
    """

    min_docs: int = 10
    depth: int = 2
    max_fields: int = 3


def drop_recurring_lines(
    docs: DataFrame,
    config: LineTemplateConfig = LineTemplateConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines with a recurring template. With ``keep_first``, keep them in the template's lowest-id document.

    Text is split on line feeds. Returns one row per input row: ``doc_id``, ``text`` (the remaining lines,
    unchanged), ``n_lines``, ``n_dropped`` and ``document`` (the input row as a struct, regardless of its column
    names). Blank lines are always kept, and null text stays null with zero lines. Duplicate ids count as one
    document. Rows with a null id are neither counted nor modified. Empty input produces an empty result.
    """
    recurring = find_recurring_lines(docs, config)
    lines_to_drop = (
        recurring.filter("doc_id <> first_doc_id") if keep_first else recurring
    )
    dropped_by_doc = lines_to_drop.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set("line_no").alias("dropped")
    )
    text = F.col("document.text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("document"))
    rows = annotate_texts(
        rows.withColumn("text_hash", F.xxhash64(text)), dropped_by_doc, _DOCUMENT_KEYS
    ).withColumn("text", text)
    filter_expr = "transform(array_except(sequence(0, size(every) - 1), dropped), line_no -> every[line_no])"
    remaining_expr = _bind_once("lines", "every", filter_expr)
    return rows.withColumn("lines", F.split("text", "\n")).selectExpr(
        "doc_id",
        f"IF(dropped IS NULL, text, array_join({remaining_expr}, '\\n')) AS text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(array_size(dropped), 0) AS n_dropped",
        "document",
    )


def find_recurring_lines(
    docs: DataFrame, config: LineTemplateConfig = LineTemplateConfig()
) -> DataFrame:
    """Find all lines with a recurring template.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the document text), ``line_no`` (zero-based), ``template``,
    ``n_docs`` (the number of documents containing the template) and ``first_doc_id`` (their minimum id).
    """
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    lines = materialize(
        _filter_candidate_lines(materialize(_compute_line_keys(texts, config)), config)
    )
    templates = materialize(
        _infer_templates(materialize(_tokenize_distinct_lines(lines, texts, config)))
    )

    occurrences = skew_aware_join(
        lines, templates.select("line_hash", "template_id"), ["line_hash"]
    )
    template_stats = occurrences.groupBy("template_id").agg(
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
    )
    template_stats = template_stats.filter(F.col("n_docs") >= config.min_docs)
    recurring = join_lookup(
        lines,
        join_lookup(templates, template_stats, ["template_id"], bound=templates),
        ["line_hash"],
    )
    return recurring.select(
        *_DOCUMENT_KEYS, "line_no", "template", "n_docs", "first_doc_id"
    )


@dataclass(frozen=True)
class _ParsedLines:
    """Tokenized lines. ``marks`` holds (token, position) hashes, and ``fields`` is each line's variable field limit."""

    words: TokenizedTexts
    masked: np.ndarray
    marks: np.ndarray
    leaves: np.ndarray
    fields: np.ndarray


def _parse_lines(lines: pa.Array, config: LineTemplateConfig) -> _ParsedLines:
    words = tokenize_whitespace(lines)
    counts = words.counts
    positions = positions_in_segments(words.bounds)
    is_field_byte = np.zeros(256, bool)
    is_field_byte[list(FIELD_CHARACTERS)] = True
    masked = np.zeros(len(positions), bool)
    masked[
        np.searchsorted(
            words.ends, np.flatnonzero(is_field_byte[words.data]), side="right"
        )
    ] = True
    masked &= np.repeat(2 * sum_segments(masked, words.bounds) <= counts, counts)

    token_hashes = splitmix64(
        np.where(masked, np.uint64(0), words.hashes())
        + (positions + 1).astype(np.uint64)
    )
    prefix_hashes = sum_segments(
        token_hashes * (positions < config.depth), words.bounds, np.uint64
    )
    field_limits = np.minimum(counts // 3, counts - 3).clip(0, config.max_fields)
    return _ParsedLines(
        words,
        masked,
        token_hashes,
        splitmix64(splitmix64(prefix_hashes) + counts.astype(np.uint64)),
        field_limits,
    )


def _compute_line_keys(texts: DataFrame, config: LineTemplateConfig) -> DataFrame:
    """Compute the line hash and stripe hashes for each non-blank line.

    A line with up to k variable fields has its tokens distributed round-robin across k + 1 stripes. At least one
    stripe then contains no fields, so its hash is the same for all lines with that template.
    """

    def compute_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        parsed = _parse_lines(lines.flatten(), config)
        counts = parsed.words.counts
        stripe_counts = parsed.fields + 1
        offsets = lengths_to_offsets(stripe_counts)
        stripe_hashes = np.repeat(parsed.leaves, stripe_counts)
        stripe_indices = np.repeat(offsets[:-1], counts) + positions_in_segments(
            parsed.words.bounds
        ) % np.repeat(stripe_counts, counts)
        np.add.at(stripe_hashes, stripe_indices, parsed.marks)
        doc_indices = pc.list_parent_indices(lines)
        return pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in _DOCUMENT_KEYS},
                "line_no": positions_in_segments(lines.offsets.to_numpy()).astype(
                    np.int32
                ),
                "line_hash": sum_segments(
                    parsed.marks, parsed.words.bounds, np.uint64
                ).view(np.int64),
                "stripes": to_list_array(stripe_hashes.view(np.int64), offsets),
            }
        ).filter(counts > 0)

    schema = "doc_id BIGINT, text_hash BIGINT, line_no INT, line_hash BIGINT, stripes ARRAY<BIGINT>"
    return map_text_batches(texts, compute_keys, schema)


def _filter_candidate_lines(lines: DataFrame, config: LineTemplateConfig) -> DataFrame:
    """Keep lines with a frequent stripe. Only these can have a recurring template, so prose is pruned early."""
    exploded = lines.withColumn("stripe", F.explode("stripes"))
    frequent_stripes = (
        exploded.groupBy("stripe")
        .count()
        .filter(F.col("count") >= config.min_docs)
        .select("stripe")
    )
    return (
        join_lookup(exploded, frequent_stripes, ["stripe"])
        .select(*_DOCUMENT_KEYS, "line_no", "line_hash")
        .distinct()
    )


def _tokenize_distinct_lines(
    lines: DataFrame, texts: DataFrame, config: LineTemplateConfig
) -> DataFrame:
    """Tokenize one occurrence of each distinct line and record its occurrence count in ``uses``."""
    distinct_lines = lines.groupBy("line_hash").agg(
        F.count("*").alias("uses"),
        F.min(F.struct(*_DOCUMENT_KEYS, "line_no")).alias("place"),
    )
    lines_by_doc = distinct_lines.groupBy("place.doc_id", "place.text_hash").agg(
        F.collect_list(F.struct("line_hash", "uses", "place.line_no")).alias("wanted")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_lines = pc.split_pattern(batch["text"], "\n")
        selected = batch["wanted"].flatten()
        doc_offsets = np.repeat(
            doc_lines.offsets.to_numpy()[:-1],
            batch["wanted"].value_lengths().to_numpy(),
        )
        parsed = _parse_lines(
            doc_lines.flatten().take(
                doc_offsets + selected.field("line_no").to_numpy()
            ),
            config,
        )
        masked_tokens = pc.if_else(parsed.masked, WILDCARD, parsed.words.strings())
        return pa.record_batch(
            {
                "line_hash": selected.field("line_hash"),
                "uses": selected.field("uses"),
                "leaf": parsed.leaves.view(np.int64),
                "fields": parsed.fields.astype(np.int32),
                "tokens": to_list_array(masked_tokens, parsed.words.bounds),
            }
        )

    schema = (
        "line_hash BIGINT, uses BIGINT, leaf BIGINT, fields INT, tokens ARRAY<STRING>"
    )
    return map_text_batches(
        join_lookup(texts, lines_by_doc, _DOCUMENT_KEYS).select("text", "wanted"),
        tokenize_batch,
        schema,
    )


def _infer_templates(distinct_lines: DataFrame) -> DataFrame:
    """Infer the template of each distinct line.

    A token's support is the number of lines in its leaf with that token at that position. A token is a field if its
    support is at most half of ``level``, the line's minimum support after excluding its ``fields`` rarest tokens.
    """
    tokens = distinct_lines.select(
        "*", F.posexplode("tokens").alias("position", "token")
    ).drop("tokens")
    tokens = tokens.withColumn("node", F.xxhash64("leaf", "position", "token"))
    tokens_with_support = join_lookup(
        tokens, tokens.groupBy("node").agg(F.sum("uses").alias("support")), ["node"]
    )
    lines = tokens_with_support.groupBy("line_hash", "fields").agg(
        F.sort_array(F.collect_list(F.struct("position", "token", "support"))).alias(
            "tokens"
        )
    )
    mask_expr = (
        f"transform(tokens, t -> IF(2 * t.support <= level, '{WILDCARD}', t.token))"
    )
    template_expr = f"array_join({_bind_once('sort_array(tokens.support)[fields]', 'level', mask_expr)}, ' ')"
    return lines.selectExpr("line_hash", f"{template_expr} AS template").withColumn(
        "template_id", F.xxhash64("template")
    )


def _bind_once(value: str, name: str, expression: str) -> str:
    """Bind ``value`` to ``name`` in a SQL expression. Inlining it in a lambda would re-evaluate it per element."""
    return f"transform(array({value}), {name} -> {expression})[0]"
