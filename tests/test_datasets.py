"""Tests for random splits and samples: row contents, split ratios and seed determinism."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from rentscope.cli import main
from rentscope.clock import DEFAULT_RUN_TIME
from rentscope.operators.splits import quantile_edges, stratified_folds
from rentscope.plans.dashboard.extract import dashboard_extract
from rentscope.plans.dashboard.landing_page import landing_page_counts
from rentscope.plans.dashboard.price_page import price_colour_scale
from rentscope.plans.dashboard.word_cloud import word_frequencies
from rentscope.plans.datasets.tables import (
    baseline_dataset,
    build_rich_dataset,
    build_training_splits,
)
from rentscope.plans.images.photos import sample_listing_images
from rentscope.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    create_df,
    settings,
    stopped_before_publishing,
    write_tables,
)


def test_training_splits_are_stratified(spark, sample_tables):
    splits_df = build_training_splits(spark, sample_tables)
    assert_rows_equal(
        splits_df.drop("split"), run_reference_query(sample_tables, "training_rows")
    )
    splits_pdf = splits_df.toPandas()
    for _, bin_splits in splits_pdf.groupby("price_bin").split:
        counts = bin_splits.value_counts()
        assert abs(counts.test - 0.1 * len(bin_splits)) < 1
        assert abs(counts.val - 0.2 * (len(bin_splits) - counts.test)) < 1
    assert (
        abs(np.corrcoef(splits_pdf.record_id.rank(), splits_pdf.split == "train")[0, 1])
        < 0.1
    )


@pytest.mark.parametrize(
    ("job", "statement", "shares"),
    [
        (baseline_dataset, "baseline_rows", {"train": 0.6, "val": 0.2, "test": 0.2}),
        (
            build_rich_dataset,
            "research_rows",
            {"train": 0.72, "val": 0.18, "test": 0.1},
        ),
    ],
)
def test_unstratified_splits_match_expected_ratios(
    spark, sample_tables, job, statement, shares
):
    splits_df = job(spark, sample_tables)
    assert_rows_equal(
        splits_df.drop("split"), run_reference_query(sample_tables, statement)
    )
    counts = dict(splits_df.groupBy("split").count().collect())
    total = sum(counts.values())
    assert counts == pytest.approx(
        {name: ratio * total for name, ratio in shares.items()}, abs=2 * total**0.5
    )


@pytest.mark.parametrize(
    "job",
    [
        build_training_splits,
        baseline_dataset,
        build_rich_dataset,
        sample_listing_images,
    ],
)
def test_output_depends_on_seed_not_partitioning(spark, tiny_tables, tmp_path, job):
    for name in ("listings", "walk_scores"):
        read_table(spark, tiny_tables, name).repartition(5).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    baseline = job(spark, tiny_tables).toArrow()
    with settings(spark, {"spark.sql.shuffle.partitions": "31"}):
        assert_rows_equal(job(spark, str(tmp_path)), baseline)
    with pytest.raises(AssertionError):
        assert_rows_equal(job(spark, tiny_tables, seed=1), baseline)


def test_equal_prices_share_one_bin(spark, tmp_path):
    base_listing = {"bedrooms": 1, "bathrooms": 1, "price": {"amount": 9.0}}
    listings = [base_listing | {"record_id": key, "id": key} for key in range(20)]
    tables = write_tables(
        tmp_path, listings=listings, walk_scores=[{"score_id": 1, "id": 1}]
    )
    counts_df = (
        build_training_splits(spark, tables).groupBy("price_bin", "split").count()
    )
    assert sorted(counts_df.collect()) == [
        (0, "test", 2),
        (0, "train", 14),
        (0, "val", 4),
    ]


def test_decile_edges_on_data_points_are_exact(spark):
    values = [step / 10 for step in range(31)]
    assert (
        quantile_edges(
            create_df(spark, "x double", [(value,) for value in values]), "x", 10
        )
        == values[::3]
    )


def test_fold_sizes_are_balanced(spark):
    df = spark.range(1_003).selectExpr("id", "id % 2 AS stratum")
    fold_sizes_df = (
        stratified_folds(df, ["stratum"], ["id"], 5, seed=1).groupBy("fold").count()
    )
    assert dict(fold_sizes_df.collect()) == pytest.approx(
        dict.fromkeys(range(5), 201), abs=1
    )


def test_photo_sample_is_uniform(spark, sample_tables):
    photos_pdf = run_reference_query(sample_tables, "listing_image_urls").to_pandas()
    id_by_url = (
        photos_pdf[photos_pdf.file_name.str.contains(".jpeg", regex=False)]
        .groupby("src_url")
        .id.min()
    )
    sampled = dict(sample_listing_images(spark, sample_tables).collect())
    assert len(sampled) == 100 and sampled == id_by_url[list(sampled)].to_dict()
    assert 30 <= len(sampled.keys() & set(id_by_url.index[: len(id_by_url) // 2])) <= 70


@pytest.mark.parametrize("job", [dashboard_extract, build_training_splits])
def test_empty_input_raises_descriptive_error(spark, tmp_path, job):
    with pytest.raises(ValueError, match="walk_scores .* has no rows"):
        job(
            spark,
            write_tables(
                tmp_path, listings=[{"record_id": 1, "id": 1}], walk_scores=[]
            ),
        )


def test_cli_extract_retries_are_idempotent(spark, tiny_tables, output_dir):
    command = [
        "extract",
        "--input",
        tiny_tables,
        "--output",
        output_dir,
        "--run-time",
        "2024-07-02T04:05:06+01:00",
    ]
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        with stopped_before_publishing("dashboard"):
            main(command)
        main(command)
        main(command)
    (extract_dir,) = Path(output_dir, "dashboard").glob("2*")
    assert extract_dir.name == "2024-07-02-03-05-06"
    assert_rows_equal(
        spark.read.parquet(str(extract_dir)),
        run_reference_query(tiny_tables, "dashboard_extract"),
    )


def test_dashboard_pages_read_latest_extract(
    spark, tiny_tables, sample_tables, output_dir
):
    dashboard_extract(spark, tiny_tables, output_dir)
    dashboard_extract(
        spark, sample_tables, output_dir, DEFAULT_RUN_TIME - timedelta(days=1)
    )
    for page in (landing_page_counts, price_colour_scale, word_frequencies):
        assert_rows_equal(
            page(spark, output_dir), run_reference_query(tiny_tables, page.__name__)
        )
