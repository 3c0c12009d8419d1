"""Test line templates with hand-written cases and a pure-Python reference. Names and addresses are synthetic."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from ledgerscore.llm import jobs
from ledgerscore.llm.line_templates import (
    LineTemplateConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from ledgerscore.operators import joins
from tests.llm.corpus import (
    make_docs_df,
    prose,
    collect_sorted_rows,
    split_words,
    words,
)


def reference_remove_recurring_lines(texts, min_docs):
    lines, blocking_keys = {}, {}
    for doc_id, text in texts.items():
        for line_no, tokens in enumerate(map(split_words, text.split("\n"))):
            masked = [
                "<*>" if re.search("[0-9@/]", token) else token for token in tokens
            ]
            tokens = tuple(masked if 2 * masked.count("<*>") <= len(tokens) else tokens)
            leaf, max_fields = (len(tokens), tokens[:2]), max(
                0, min(3, len(tokens) // 3, len(tokens) - 3)
            )
            if tokens:
                lines[doc_id, line_no] = leaf, max_fields, tokens
                blocking_keys[doc_id, line_no] = [
                    (leaf, offset, tokens[offset :: max_fields + 1])
                    for offset in range(max_fields + 1)
                ]
    key_counts = Counter(key for keys in blocking_keys.values() for key in keys)
    lines = {
        line_id: line
        for line_id, line in lines.items()
        if max(map(key_counts.get, blocking_keys[line_id])) >= min_docs
    }
    support = Counter(
        (leaf, *token)
        for leaf, _, tokens in lines.values()
        for token in enumerate(tokens)
    )
    lines_by_template = defaultdict(set)
    for line_id, (leaf, max_fields, tokens) in lines.items():
        counts = [support[(leaf, *token)] for token in enumerate(tokens)]
        lines_by_template[
            tuple(
                "<*>" if 2 * n <= sorted(counts)[max_fields] else t
                for t, n in zip(tokens, counts)
            )
        ].add(line_id)
    dropped_lines = set().union(
        *(
            line_ids
            for line_ids in lines_by_template.values()
            if len(dict(line_ids)) >= min_docs
        )
    )
    return {
        doc_id: "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in dropped_lines
        )
        for doc_id, text in texts.items()
    }


def test_sample_line_deduplication_matches_reference(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }

    results = jobs.deduplicated_lines(spark, sample_dir).collect()

    assert {
        row.doc_id: row.text for row in results
    } == reference_remove_recurring_lines(texts, 10)
    assert (
        0.02
        < sum(row.n_dropped for row in results) / sum(row.n_lines for row in results)
        < 0.1
    )


def test_masks_variable_fields_and_ignores_prose_in_same_leaf(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    texts = [
        f"Posted by {name} in {'abc'[n % 3]} on 2024-03-{n}\nPosted by {prose(5, n)}\n"
        f"{n} {n * n} 7\nMail {name}@example.org now"
        for n, name in enumerate(words(12, "names"))
    ]

    counts_df = (
        find_recurring_lines(make_docs_df(spark, texts))
        .groupBy("line_no", "template", "n_docs", "first_doc_id")
        .count()
    )

    assert sorted(counts_df.collect()) == [
        (0, "Posted by <*> in <*> on <*>", 12, 0, 12),
        (3, "Mail <*> now", 12, 0, 12),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(prose(8, i) for i in range(20_000))
    rows = [
        (1, "menu\n\nown\nmenu"),
        (2, " menu\r\n"),
        (3, f"{long_text}\nmenu"),
        (4, "menu"),
        (None, "menu\ntwice"),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, "twice\nsolo\nsolo\nsolo"),
        (7, "twice\nsolo\nsolo\nsolo"),
        (7, "x\nmenu"),
    ]
    docs_df = make_docs_df(spark, rows, ["lines", "dropped", "text_hash", "document"])

    result_df = drop_recurring_lines(docs_df, LineTemplateConfig(min_docs=2))

    assert collect_sorted_rows(result_df.drop("document")) == [
        *[
            (1, "\nown", 4, 2),
            (2, "", 2, 1),
            (3, long_text, 20_001, 1),
            (4, "", 1, 1),
            (5, None, 0, 0),
            (6, "", 1, 0),
        ],
        *[(7, "twice\nsolo\nsolo\nsolo", 4, 0)] * 2,
        *[(7, "x", 2, 1), (None, "menu\ntwice", 2, 0)],
    ]
    assert result_df.filter("length(text) > 100").count() == 1
    assert collect_sorted_rows(result_df.select("document.*")) == collect_sorted_rows(
        docs_df
    )


def test_keep_first_preserves_lines_in_first_document(spark):
    result_df = drop_recurring_lines(
        make_docs_df(spark, ["a\nb", "c\nb"]),
        LineTemplateConfig(min_docs=2),
        keep_first=True,
    )

    assert sorted(result_df.select("doc_id", "text").collect()) == [
        (0, "a\nb"),
        (1, "c"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_docs_df(spark, [])).collect() == []
