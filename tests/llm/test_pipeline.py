"""End-to-end pipeline tests on the sample corpus with added edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerscore.llm.stages import run_stages
from ledgerscore.sources.filesystem import Storage
from ledgerscore.sources.workspace import materialize
from tests.llm.corpus import split_words

CONFLICTING_COLUMNS = (
    "score",
    "document",
    "unwanted",
    "kept",
    "size",
    "count",
    "text_hash",
    "a.b",
)


def write_corpus(output_dir, template_dir, docs):
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{template_dir}/{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    table = pa.Table.from_pylist(
        docs, pq.read_schema(f"{template_dir}/documents.parquet")
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["other"] * len(docs), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    return table


@pytest.fixture(scope="module")
def tables(spark, sample_dir, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["quality"]
    }
    # Reversing the words in each line preserves quality without duplicating an existing document.
    doc_lines = [
        doc["text"].split("\n")
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 3000
    ]
    new_texts = list(
        dict.fromkeys(
            "\n".join(" ".join(line.split()[::-1]) for line in lines[1:-1])
            for lines in doc_lines
        )
    )
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    added_rows = [
        (-1, None),
        (-2, ""),
        (None, new_texts[0]),
        (-3, new_texts[1]),
        (-3, new_texts[1]),
        (-4, f"{new_texts[2]} {benchmark_text}"),
    ]
    added_rows += [
        (-6, new_texts[3]),
        (-5, f"{new_texts[3]} more"),
        (-7, "\n".join(new_texts[4:])),
    ]
    input_table = write_corpus(
        data_dir,
        sample_dir,
        docs + [{"doc_id": doc_id, "text": text} for doc_id, text in added_rows],
    )

    result = corpus_pipeline.run(spark, str(data_dir), data_dir / "out")

    stage_outputs = [
        pq.read_table(path) for path in sorted((data_dir / "out").iterdir())
    ]
    assert result.count() == len(stage_outputs[-1])
    return [table.to_pylist() for table in (input_table, *stage_outputs)]


def test_each_stage_removes_expected_documents(tables):
    remaining_ids = [
        sorted(row["doc_id"] for row in rows if row["doc_id"] < 0)
        for rows in tables[1:]
    ]

    assert (
        remaining_ids
        == [[-7, -6, -5, -4, -3, -3]] * 2 + [[-7, -6, -4, -3]] + [[-7, -6, -3]] * 2
    )
    assert len(tables[-1]) > 0.7 * len(tables[0])


def test_filter_stages_do_not_modify_rows(tables):
    for stage in (1, 3, 4):
        assert {tuple(row.items()) for row in tables[stage]} < {
            tuple(row.items()) for row in tables[stage - 1]
        }


def test_line_removal_changes_only_text_and_length(tables):
    before = {row["doc_id"]: row for row in tables[1]}
    changed = [row for row in tables[2] if row != before[row["doc_id"]]]

    assert len(changed) > 100
    for row in changed:
        assert row == before[row["doc_id"]] | {
            "text": row["text"],
            "n_chars": len(row["text"]),
        }
        assert set(row["text"].split("\n")) < set(
            before[row["doc_id"]]["text"].split("\n")
        )


def test_mix_uses_cleaned_texts(tables):
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in tables[4]}

    assert {row["doc_id"]: row["size"] for row in tables[5]} == sizes
    assert sum(row["taken"] for row in tables[5]) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.002
    )


def test_empty_corpus_returns_empty_mix(spark, sample_dir, tmp_path):
    write_corpus(tmp_path, sample_dir, [])

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path
):
    intermediate_files = []

    def select_ids(spark, docs, data_dir):
        ids_df = materialize(docs.select("doc_id"))
        intermediate_files.append(ids_df.inputFiles()[0])
        return ids_df

    def build_stages(expression):
        return [
            ("ids", select_ids),
            (
                "marks",
                lambda spark, docs, data_dir: docs.selectExpr(f"{expression} AS mark"),
            ),
        ]

    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            spark,
            build_stages("IF(doc_id IS NULL, 0, raise_error('made-up failure'))"),
            sample_dir,
            tmp_path,
        )
    with pytest.raises(FileExistsError):
        run_stages(spark, build_stages("doc_id"), sample_dir, tmp_path)
    result = run_stages(
        spark, build_stages("doc_id"), sample_dir, tmp_path, resume=True
    )

    assert (
        result.count() == pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
    )
    assert [Storage(spark, path).exists(path) for path in intermediate_files] == [False]
    with pytest.raises(FileExistsError, match="2-marks"):
        run_stages(
            spark,
            [("other", select_ids), build_stages("doc_id")[1]],
            sample_dir,
            tmp_path,
            resume=True,
        )
