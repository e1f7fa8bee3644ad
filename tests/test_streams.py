"""Tests that streaming results are unaffected by restarts, micro-batch replays and batch boundaries."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from rentscope.plans.crawl.ingest import ingest_listings
from rentscope.sources import files
from rentscope.sources.store import Store
from rentscope.sources.tables import read_table
from rentscope.streaming import landing, listings, totals
from tests.support import assert_rows_equal, run_reference_query, table, write_tables


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (listings, "stream_walk_scores"),
        (totals, "stream_daily_new_listings"),
        (totals, "stream_model_quality"),
        (totals, "stream_crawl_health"),
    ],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, tiny_tables, output_dir, module, name
):
    def fail_after_second_batch(stream_df, directory, stream_name, handler):
        def failing_handler(batch_df, label):
            handler(batch_df, label)
            if label.endswith("01"):
                raise OSError("stopped on purpose")

        return landing.each_batch(stream_df, directory, stream_name, failing_handler)

    job = getattr(module, name)
    failure_patch = patch.object(module, "each_batch", fail_after_second_batch)
    with failure_patch, pytest.raises(Exception, match="on purpose"):
        job(spark, tiny_tables, output_dir, deliveries=5)
    assert_rows_equal(
        job(spark, tiny_tables, output_dir), run_reference_query(tiny_tables, name)
    )


def test_walk_scores_use_first_record_per_id_even_if_location_is_null(spark, tmp_path):
    location_a = {"latitude": 52.0, "longitude": -1.0}
    location_b = {"latitude": 53.0, "longitude": -1.0}
    events = enumerate(
        [
            (1, None),
            (2, location_a),
            (1, location_a),
            (3, location_b),
            (2, location_b),
            (3, location_a),
        ]
    )
    rows = [
        {"record_id": record_id, "id": listing_id, "location": location}
        for record_id, (listing_id, location) in events
    ]
    scored_df = listings.stream_walk_scores(
        spark, write_tables(tmp_path, listings=rows, walk_scores=[], map_features=[])
    )
    assert sorted(scored_df.collect()) == [(2, 1, -1, 52, 0), (3, 3, -1, 53, 0)]


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path, output_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = totals.new_listings_writer(
        landing.read_landing_stream(spark, str(landing_dir), "listings"), output_dir
    ).start()
    store = Store(spark, output_dir, "new_listings", totals.NEW_LISTINGS_SCHEMA)
    try:
        for batch_id, (listing_id, day, expected_count) in enumerate(
            [(1, "2099-01-01", 1), (2, "1999-01-01", 2), (1, "2024-01-01", 2)]
        ):
            row = {"record_id": batch_id, "id": listing_id, "first_visible_date": day}
            row["listing_update"] = {"update_reason": "new"}
            table(spark, "listings", [row]).write.parquet(str(tmp_path / str(batch_id)))
            (tmp_path / str(batch_id)).rename(landing_dir / str(batch_id))
            while not store.has_batch(f"new_listings-{batch_id:08d}"):
                query.processAllAvailable()
            assert (
                totals.read_new_listing_totals(spark, output_dir)
                .groupBy()
                .sum("listing_count")
                .first()[0]
                == expected_count
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (listings, "stream_ingest_listings"),
        (listings, "stream_walk_scores"),
        (totals, "stream_daily_new_listings"),
        (totals, "stream_crawl_health"),
    ],
)
def test_paths_accessed_per_batch_stay_constant_as_batches_accumulate(
    spark, tiny_tables, output_dir, module, name
):
    accessed_paths, path_counts = set(), []
    original_read = DataFrameReader.parquet
    original_list_names = files.list_names

    def spy_read(reader, *paths):
        df = original_read(reader, *paths)
        accessed_paths.update(
            path.rpartition("/")[0] for path in df.inputFiles() if output_dir in path
        )
        return df

    def spy_list_names(session, directory):
        names = original_list_names(session, directory)
        accessed_paths.update(f"{directory}/{entry}" for entry in names)
        return names

    def spy_each_batch(stream_df, directory, stream_name, handler):
        def counting_handler(batch_df, label):
            accessed_paths.clear()
            handler(batch_df, label)
            path_counts.append(len(accessed_paths))

        return landing.each_batch(stream_df, directory, stream_name, counting_handler)

    with (
        patch.object(DataFrameReader, "parquet", spy_read),
        patch.object(files, "list_names", spy_list_names),
        patch.object(module, "each_batch", spy_each_batch),
    ):
        getattr(module, name)(spark, tiny_tables, output_dir, deliveries=4)
    assert path_counts[1] == path_counts[2] == path_counts[3] > 0


def test_restarted_stream_skips_listings_ingested_by_batch_job(
    spark, tiny_tables, output_dir
):
    replay = landing.TableReplay(
        spark, tiny_tables, "crawl_responses", f"{output_dir}/streams/ingest"
    )
    writer = listings.ingest_writer(replay.stream, tiny_tables, output_dir)
    landing.start(spark, writer.trigger(availableNow=True)).awaitTermination()
    ingested_count = ingest_listings(spark, tiny_tables, output_dir).count()
    assert (
        ingested_count
        and listings.stream_ingest_listings(
            spark, tiny_tables, output_dir, deliveries=1
        ).count()
        == 0
    )
    count_before, count_after = (
        read_table(spark, directory, "listings").count()
        for directory in (tiny_tables, output_dir)
    )
    assert count_after == count_before + ingested_count
