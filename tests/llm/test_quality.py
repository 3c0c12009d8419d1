"""Tests for the quality ranker on held-out labels and synthetic low-quality text."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerscore.llm import jobs, quality
from ledgerscore.sources.tables import create_local_df, read_table
from tests.llm.corpus import make_docs_df, prose, collect_sorted_rows


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


def junk(count, seed):
    return prose(count, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return jobs.quality_scores(spark, sample_dir).toArrow().sort_by("doc_id")


def test_predicts_held_out_labels(scores, sample_dir):
    labeled = scores.join(
        pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", join_type="inner"
    ).to_pandas()
    held_out = labeled[labeled.held_out]
    positive_scores, negative_scores = (
        held_out.score[held_out.quality == label].to_numpy() for label in (1, 0)
    )

    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.99
    assert (
        labeled.score.between(0, 1).all()
        and (labeled.predicted == (labeled.score >= 0.3)).all()
    )


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, scores, sample_dir, tmp_path
):
    labels, docs = (
        read_table(spark, sample_dir, name) for name in ("labels", "documents")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({jobs.HOLDOUT_CONDITION}, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs.selectExpr("doc_id", "text", "'x' AS source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    assert jobs.quality_scores(spark, tmp_path).toArrow().sort_by("doc_id") == scores


def test_pairwise_weights_recover_latent_ranking():
    rng = np.random.default_rng(0)
    left, right = rng.random((2, 3000, 3))
    left_wins = (-np.abs(left[:, 0] - 0.5) > -np.abs(right[:, 0] - 0.5))[:, None]
    winners = np.where(left_wins, left, right)
    losers = np.where(left_wins, right, left)

    weights = quality.fit_pairwise_weights(winners[:2000], losers[:2000])

    assert (
        (
            quality.encode_piecewise_linear(winners[2000:])
            - quality.encode_piecewise_linear(losers[2000:])
        )
        @ weights
        > 0
    ).mean() > 0.97


@pytest.mark.parametrize(
    ("rejected", "cut"), [(0, 0), (2, 1.5), (3, 1.5), (6, 3), (8, 5)]
)
def test_threshold_matches_nearest_count_without_splitting_ties(rejected, cut):
    assert (
        quality.find_quantile_threshold(
            np.array([1.0, 2, 4]), np.array([2, 5, 1]), rejected
        )
        == cut
    )


def test_rejects_requested_share_with_capped_training_sample(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )

    actual = (
        quality.score_quality(docs, labels, reject_share=0.4, examples_per_label=20)
        .toArrow()
        .to_pandas()
    )

    assert actual.predicted.mean() == pytest.approx(0.6, abs=0.01)
    assert (
        actual.strength[actual.predicted == 0].max()
        < actual.strength[actual.predicted == 1].min()
    )


def test_rejection_rate_is_independent_of_training_sample_cap(spark):
    # Synthetic texts with overlapping classes: 10% are low quality, and those are only shorter on average.
    label_values = [int(doc_id % 10 > 0) for doc_id in range(4000)]
    lengths = (
        np.random.default_rng(0)
        .lognormal(3 + 0.6 * np.array(label_values), 0.5)
        .astype(int)
        + 1
    )
    docs = make_docs_df(
        spark, [prose(length, doc_id) for doc_id, length in enumerate(lengths)]
    )
    labels = make_labels_df(spark, list(enumerate(label_values)))

    scored_dfs = (
        quality.score_quality(docs, labels, examples_per_label=limit)
        for limit in (4000, 400)
    )
    rejected_full, rejected_capped = (
        df.where("predicted = 0").count() for df in scored_dfs
    )

    assert (rejected_full, rejected_capped) == pytest.approx((400, 400), abs=60)


def test_handles_edge_case_rows_and_scores_full_text(spark):
    training_texts = [
        make_text(20 + 10 * i, i) for i in range(20) for make_text in (junk, prose)
    ]
    good_text = prose(90, "good")
    junk_suffix_text = f"{prose(3000, 'start')} {junk(100_000, 'rest')}"
    edge_cases = [
        (50, None),
        (51, ""),
        (52, " \n"),
        (53, good_text),
        (53, good_text),
        (None, good_text),
        (54, junk_suffix_text),
    ]
    edge_cases.append((55, prose(200_000, "long and good")))
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (0, 0),
        (50, 1),
        (53, 0),
        (53, 1),
        (54, None),
        (None, 0),
    ]
    docs = make_docs_df(
        spark, [*enumerate(training_texts), *edge_cases], ["score", "point", "quality"]
    )

    actual = quality.score_quality(docs, make_labels_df(spark, label_rows)).where(
        "doc_id >= 50 OR doc_id IS NULL"
    )

    assert collect_sorted_rows(actual.select("doc_id", "predicted")) == [
        *[(50, 0), (51, 0), (52, 0), (53, 1), (53, 1), (54, 0), (55, 1), (None, 1)]
    ]
    assert {tuple(row[1:]) for row in actual.where("doc_id < 53").collect()} == {
        (0.0, 0, None)
    }


def test_single_class_labels_accept_all_documents_and_empty_input_returns_no_rows(
    spark,
):
    labels = make_labels_df(spark, [(0, 1)])

    assert [
        row.predicted
        for row in quality.score_quality(
            make_docs_df(spark, ["a", "B!!"]), labels
        ).collect()
    ] == [1, 1]
    assert quality.score_quality(make_docs_df(spark, []), labels).collect() == []
