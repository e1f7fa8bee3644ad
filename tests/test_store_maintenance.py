"""Tests for listing edits, checked against a sequential implementation, and bulk loads of synthetic JSON files."""

import json
import random
import re
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock, patch

import pytest

from rentscope.operators.edits import EDITABLE_FIELDS, apply_edits, find_listing
from rentscope.operators.listings import first_records
from rentscope.plans.dashboard.extract import dashboard_extract
from rentscope.plans.datasets.tables import build_training_splits
from rentscope.plans.store.maintenance import (
    apply_listing_edits,
    compact_stores,
    find_listings_by_id,
    load_documents,
)
from rentscope.plans.store.refresh import daily_store_refresh
from rentscope.sources.store import Store
from rentscope.sources.tables import STREAMED_EDITS_DIR, read_table
from rentscope.streaming.listings import stream_ingest_listings, stream_listing_edits
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    stopped_before_publishing,
    table,
    write_tables,
)

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def apply_edits_sequentially(listings, edits):
    listings_by_id = {}
    for row in sorted(listings, key=lambda row: row["record_id"]):
        listings_by_id.setdefault(
            row["id"],
            {name: (row | (row["price"] or {})).get(name) for name in EDITABLE_FIELDS},
        )
    deduplicated_edits = {edit["edit_id"]: edit for edit in edits}.values()
    for edit in sorted(
        deduplicated_edits, key=lambda row: (row["edited_at"], row["edit_id"])
    ):
        values = {name: edit[name] for name in EDITABLE_FIELDS}
        if edit["op"] == "insert":
            listings_by_id.setdefault(edit["id"], values)
        elif edit["op"] == "update" and edit["id"] in listings_by_id:
            listings_by_id[edit["id"]] |= {
                name: value for name, value in values.items() if value is not None
            }
        elif edit["op"] == "delete":
            listings_by_id.pop(edit["id"], None)
    return sorted(
        (listing_id, *values.values()) for listing_id, values in listings_by_id.items()
    )


@pytest.fixture
def history(spark, tmp_path):
    """Return the input directory and expected rows for edits with late arrivals, timestamp ties and duplicates.

    The edits target a small set of ids and are skewed, with a third of them on a single hot key.
    """
    rng = random.Random(3)

    def randomly_null(value):
        return rng.choice([value, None])

    listings = [
        {
            "record_id": i,
            "id": rng.randrange(60),
            "bedrooms": i,
            "price": randomly_null({"amount": 1.0}),
        }
        for i in rng.sample(range(70), 70)
    ]
    edits = [
        {
            "edit_id": i,
            "id": rng.randrange(80) if i % 3 else 1,
            "op": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            "edited_at": START_TIME + timedelta(hours=rng.randrange(20)),
        }
        | dict(zip(EDITABLE_FIELDS, map(randomly_null, (i, -i, i / 2, str(i)))))
        for i in range(500)
    ]
    edits += rng.choices(edits, k=80)
    return write_tables(
        tmp_path / "in", listings=listings, listing_edits=edits
    ), apply_edits_sequentially(listings, edits)


def test_batch_edits_match_sequential_result_after_restart(spark, history, output_dir):
    input_dir, expected = history
    with stopped_before_publishing("listings.parquet"):
        apply_listing_edits(spark, input_dir, output_dir)
    assert (
        sorted(apply_listing_edits(spark, input_dir, output_dir).collect()) == expected
    )
    rejected_pdf = spark.read.parquet(f"{output_dir}/rejected_edits.parquet").toPandas()
    assert set(rejected_pdf.op) == {"DELETE"} and rejected_pdf.edit_id.is_unique


@pytest.mark.parametrize("deliveries", [2, 5])
def test_streamed_edits_match_sequential_result_regardless_of_batch_boundaries(
    spark, history, output_dir, deliveries
):
    input_dir, expected = history
    with stopped_before_publishing(f"{STREAMED_EDITS_DIR}.parquet", "edits-00000001"):
        stream_listing_edits(spark, input_dir, output_dir, deliveries)
    assert (
        sorted(stream_listing_edits(spark, input_dir, output_dir, deliveries).collect())
        == expected
    )
    invalid_edits_df = (
        read_table(spark, input_dir, "listing_edits").where("op = 'DELETE'").distinct()
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/rejected_edits.parquet").select(
            *invalid_edits_df.columns
        ),
        invalid_edits_df,
    )


def test_streaming_and_batch_edits_produce_identical_documents(
    spark, tiny_tables, tmp_path
):
    stream_listing_edits(spark, tiny_tables, f"{tmp_path}/streamed")
    apply_listing_edits(spark, tiny_tables, f"{tmp_path}/merged")
    streamed_df, merged_df = (
        read_table(spark, f"{tmp_path}/{name}", "listings")
        for name in ("streamed", "merged")
    )
    assert_rows_equal(first_records(streamed_df), merged_df)


@pytest.fixture
def one_day(tmp_path):
    """Write the input tables for a single day.

    Ids 1 to 3 are already stored, and 4 and 5 are crawled. Edits then update 1, delete 2, 3 and 5, and insert 3 and 6.
    """
    base_listing = {
        "bedrooms": 1,
        "bathrooms": 1,
        "location": {"latitude": 52.0, "longitude": -1.0},
    }
    base_listing["price"] = {"amount": 600.0}
    base_response = {"crawl_id": 1, "status": 200, "fetched_at": START_TIME}
    search_results = [base_listing | {"id": key} for key in (4, 5)]
    search_response = {
        "response_id": 0,
        "kind": "search",
        "body": json.dumps({"properties": search_results}),
    }
    base_detail = {
        "kind": "detail",
        "body": '<div class="full-description"><div>crawled</div></div>',
    }
    detail_responses = (
        base_detail
        | {"response_id": key, "url": f"https://lettings.example/properties/{key}"}
        for key in (4, 5)
    )
    operations = [
        (1, "update"),
        (2, "delete"),
        (3, "delete"),
        (5, "delete"),
        (3, "insert"),
        (6, "insert"),
        (7, "upsert"),
    ]
    base_edit = {
        "edited_at": START_TIME,
        "bedrooms": 1,
        "bathrooms": 1,
        "amount": 700.0,
    }
    shop = {
        "feature_id": 1,
        "region_file": "r",
        "shop": "supermarket",
        "geom_type": "Point",
        "coords": [(-1.0, 52.0)],
    }
    return write_tables(
        tmp_path / "in",
        listings=[
            base_listing | {"record_id": key, "id": key, "summary": "stored"}
            for key in (1, 2, 3)
        ],
        walk_scores=[
            {"score_id": key, "id": key, "scores": {"walk_score": 50.5}}
            for key in (1, 2, 3)
        ],
        crawl_responses=[
            base_response | response
            for response in (search_response, *detail_responses)
        ],
        listing_edits=[
            base_edit | {"edit_id": edit_id, "id": key, "op": op}
            for edit_id, (key, op) in enumerate(operations)
        ],
        map_features=[shop],
    )


@pytest.mark.parametrize("edit", [apply_listing_edits, stream_listing_edits])
def test_edits_and_streamed_listings_propagate_to_downstream_jobs(
    spark, one_day, output_dir, edit
):
    stream_ingest_listings(spark, one_day, output_dir, deliveries=2)
    edit(spark, one_day, output_dir)
    expected = [(1, 700, 50), (3, 700, 50), (4, 600, 20), (6, 700, None)]
    extract_df, splits_df = (
        job(spark, output_dir) for job in (dashboard_extract, build_training_splits)
    )
    assert sorted(extract_df.select("id", "price", "walk_score").collect()) == expected
    assert_rows_equal(
        *(
            df.select("record_id", "price", "walk_score")
            for df in (extract_df, splits_df)
        )
    )

    assert "walk_scores" in dict(
        compact_stores(spark, output_dir, min_batches=2).collect()
    )
    assert [
        len(Store(spark, output_dir, name).batches())
        for name in ("listings", "walk_scores")
    ] == [1, 1]
    assert_rows_equal(dashboard_extract(spark, output_dir), extract_df)


@pytest.mark.parametrize("stage", ["listings.parquet/generation=00000001", "dashboard"])
def test_daily_refresh_resumes_after_failure(spark, one_day, output_dir, stage):
    with stopped_before_publishing(stage):
        daily_store_refresh(spark, one_day, output_dir)
    refreshed_df = daily_store_refresh(spark, one_day, output_dir)
    assert sorted(
        refreshed_df.select(
            "id", "origin", "price", "listing_text", "walk_score"
        ).collect()
    ) == [
        (1, "stored", 700, " , stored", 50),
        (3, "inserted", 700, None, 50),
        (4, "crawled", 600, " , crawled", 20),
        (6, "inserted", 700, None, None),
    ]
    stored_tables = (
        read_table(spark, output_dir, name).collect()
        for name in ("listings", "walk_scores")
    )
    assert [sorted(row.id for row in rows) for rows in stored_tables] == [
        [1, 3, 4, 6],
        [1, 2, 3, 4],
    ]


def test_daily_refresh_does_not_rescan_tables_for_stats_known_at_write_time(
    spark, one_day
):
    df_class = type(spark.range(0))
    with (
        settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "10000",
            },
        ),
        patch.object(
            df_class, "first", autospec=True, side_effect=df_class.first
        ) as first_spy,
        patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
    ):
        refreshed_rows = (
            daily_store_refresh(spark, one_day)
            .select("id", "origin", "walk_score")
            .collect()
        )
        plans = [get_executed_plan(call.args[0]) for call in first_spy.call_args_list]
    assert sorted(refreshed_rows) == [
        (1, "stored", 50),
        (3, "inserted", 50),
        (4, "crawled", 20),
        (6, "inserted", None),
    ]
    assert [
        "GreaterThanOrEqual(record_id,5)" in plan
        for plan in plans
        if "generation=" in plan
    ] == [True]
    count_spy.assert_not_called()


@pytest.mark.parametrize(
    ("left", "wanted"), [([3, 9], 10), ([3, 3, None], 4), ([-5], -4), ([0], 1), ([], 1)]
)
def test_inserted_record_ids_continue_from_max_remaining_key(
    spark, tmp_path, output_dir, left, wanted
):
    store = Store(spark, output_dir, "listings")
    store.append(table(spark, "listings", [{"record_id": 9, "id": 9}]), "loaded")
    store.replace_once(
        table(spark, "listings", [{"record_id": key, "id": key} for key in left]), "cut"
    )
    input_dir = write_tables(
        tmp_path / "in",
        listing_edits=[
            {"edit_id": 0, "id": 77, "op": "insert", "edited_at": START_TIME}
        ],
    )
    apply_listing_edits(spark, input_dir, output_dir)
    assert find_listing(store.read(), 77).first().record_id == wanted


def test_lookup_accepts_arbitrary_dataframe_of_ids(spark, one_day):
    ids_df = table(spark, "listings", [{"id": key} for key in (1, 1, 2, 3, 99)])
    actual_df = find_listings_by_id(spark, one_day, ids=ids_df).select(
        "id", "found", "amount", "summary"
    )
    expected = [
        (1, True, 700, "stored"),
        (2, False, None, None),
        (3, True, 700, None),
        (99, False, None, None),
    ]
    assert sorted(actual_df.collect()) == expected


def test_update_preserves_other_fields_and_reinsert_resets_them(spark):
    base_listing = {"summary": "old", "price": {"amount": 1.0, "currency_code": "GBP"}}
    listings_df = table(
        spark,
        "listings",
        [base_listing | {"record_id": key, "id": key} for key in (1, 2)],
    )
    operations = enumerate([(1, "update"), (2, "delete"), (2, "insert")])
    edits = [
        {
            "edit_id": edit_id,
            "id": key,
            "op": op,
            "edited_at": START_TIME,
            "amount": 5.0,
        }
        for edit_id, (key, op) in operations
    ]
    merged_df = apply_edits(
        listings_df, table(spark, "listing_edits", edits), first_record_id=3
    )
    updated, inserted = (find_listing(merged_df, key).first() for key in (1, 2))
    assert (updated.record_id, updated.summary) == (1, "old")
    assert (updated.price.amount, updated.price.currency_code) == (5, "GBP")
    assert (inserted.record_id, inserted.summary, inserted.price.currency_code) == (
        5,
        None,
        None,
    )


def test_load_rejects_duplicates_and_quarantines_malformed_files(
    spark, tmp_path, output_dir
):
    documents_dir = tmp_path / "documents"
    documents_dir.mkdir()
    first_document = {
        "record_id": 1,
        "id": 7,
        "summary": " é\n",
        "feature_list": [],
        "property_images": {"images": [None, {}]},
    }
    (documents_dir / "one.json").write_text(json.dumps(first_document, indent=2))
    (documents_dir / "many.json").write_text(
        json.dumps([{"record_id": 2, "id": 7}, {"record_id": 3, "id": 8}], indent=2)
    )
    (documents_dir / "cut.json").write_text(
        '[\n{"record_id": 4, "id": 9},\n{"record_id": 5,'
    )
    (documents_dir / "text.json").write_text("not JSON")

    for _ in range(2):
        loaded_df = load_documents(spark, str(documents_dir), output_dir)
        actual_df = loaded_df.select(
            "id", "record_id", "summary", "feature_list", "image_count", "refused"
        )
        assert sorted(actual_df.collect()) == [
            (7, 1, " é\n", [], 2, 1),
            (8, 3, None, None, 0, 0),
        ]
    unreadable_files = spark.read.parquet(
        f"{output_dir}/unreadable_files.parquet"
    ).collect()
    assert sorted(row.file_path.rpartition("/")[2] for row in unreadable_files) == [
        "cut.json",
        "text.json",
    ]


def test_malformed_document_does_not_affect_others_in_same_file(
    spark, tmp_path, output_dir
):
    documents = [
        {"record_id": key, "id": key, "bedrooms": bedrooms}
        for key, bedrooms in enumerate([1, "two", 3])
    ]
    (tmp_path / "documents").mkdir()
    (tmp_path / "documents/mixed.json").write_text(
        json.dumps([*documents, 5, None], indent=2)
    )
    loaded_df = load_documents(spark, f"{tmp_path}/documents", output_dir)
    assert sorted(loaded_df.select("id", "bedrooms").collect()) == [(0, 1), (2, 3)]
    assert spark.read.parquet(f"{output_dir}/unreadable_files.parquet").count() == 1


@pytest.mark.parametrize(("broadcast_limit", "compared"), [("10m", 2), ("-1", 20)])
def test_deduplication_compares_only_duplicate_ids_when_broadcast_is_enabled(
    spark, tmp_path, monkeypatch, broadcast_limit, compared
):
    (tmp_path / "many.json").write_text(
        json.dumps([{"record_id": key, "id": key % 19} for key in range(20)], indent=2)
    )
    spy = Mock(wraps=first_records)
    monkeypatch.setattr("rentscope.plans.store.maintenance.first_records", spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        loaded_df = load_documents(spark, str(tmp_path)).select(
            "id", "record_id", "refused"
        )
        assert sorted(loaded_df.collect()) == [
            (key, key, int(key == 0)) for key in range(19)
        ]
    assert spy.call_args.args[0].count() == compared


def write_documents(directory, **keys_by_file):
    """Write one JSON file per list of (id, record_id) pairs and return the directory path."""
    directory.mkdir()
    for file_name, keys in keys_by_file.items():
        documents = [
            {"id": listing_id, "record_id": record_id, "bedrooms": record_id}
            for listing_id, record_id in keys
        ]
        (directory / file_name).write_text(json.dumps(documents, indent=2))
    return str(directory)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_load_deduplicates_documents_and_keeps_existing_records(
    spark, tmp_path, output_dir, broadcast_limit
):
    first_load_dir = write_documents(
        tmp_path / "early",
        a=[(1, 12), (1, 11), (2, 20), (2, 20), (3, 30), (4, 30)],
        b=[(1, 11), (1, 12), (1, 12), (None, 50), (None, 51), (3, None)],
    )
    second_load_dir = write_documents(
        tmp_path / "late", c=[(1, 10), (1, 11), (3, 29), (5, 61), (5, 60)]
    )

    def load(directory):
        loaded_df = load_documents(spark, directory, output_dir)
        return sorted(
            loaded_df.select("id", "record_id", "bedrooms", "refused").collect()
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            load(first_load_dir)
            == load(first_load_dir)
            == [(1, 11, 11, 3), (2, 20, 20, 0), (3, 30, 30, 0), (4, 30, 30, 0)]
        )
        assert load(second_load_dir) == [
            (1, 11, 11, 4),
            (2, 20, 20, 0),
            (3, 30, 30, 1),
            (4, 30, 30, 0),
            (5, 60, 60, 1),
        ]
    rejected_rows = spark.read.parquet(
        f"{output_dir}/refused_documents.parquet"
    ).collect()
    expected = [("a", 12), ("b", 12), ("b", 12), ("c", 10), ("c", 29), ("c", 61)]
    assert (
        sorted(
            (row.file_path.rpartition("/")[2], row.record_id) for row in rejected_rows
        )
        == expected
    )


def test_load_without_valid_documents_produces_empty_store(spark, tmp_path):
    assert (
        load_documents(
            spark, write_documents(tmp_path / "documents", a=[], b=[(None, None)])
        ).collect()
        == []
    )


def test_initial_load_scans_full_documents_once_and_finds_rejects_without_reading_store(
    spark, tmp_path
):
    documents_dir = write_documents(
        tmp_path / "documents", a=[(i % 19, i) for i in range(20)]
    )
    with patch.object(
        Store, "append", autospec=True, side_effect=Store.append
    ) as append_spy:
        load_documents(spark, documents_dir)
    appended_dfs = {
        call.args[0].path.rpartition("/")[2]: call.args[1]
        for call in append_spy.call_args_list
    }
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_executed_plan(appended_dfs["listings.parquet"].select("summary"))
    assert len(re.findall("ReadSchema: .*summary", plan)) == 1
    assert not any(
        "listings.parquet" in path
        for path in appended_dfs["refused_documents.parquet"].inputFiles()
    )
