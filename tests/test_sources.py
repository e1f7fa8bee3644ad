"""Tests for stores, scratch space and file formats, using synthetic edge-case strings and malformed files."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rentscope import scratch
from rentscope.plans.dashboard.word_cloud import category_corpus
from rentscope.plans.geography.pois import build_poi_table, load_pois
from rentscope.session import run_concurrently
from rentscope.sources import files
from rentscope.sources.csv_files import (
    read_outcode_csv,
    read_parts,
    write_outcode_csv,
    write_parts,
)
from rentscope.sources.geojson import (
    to_geojson_polygon,
    publish_collections,
    read_collections,
)
from rentscope.sources.store import Store
from rentscope.sources.tables import read_parquet
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    create_df,
    settings,
    stopped_before_publishing,
    table,
    write_tables,
)

ENTRIES_SCHEMA = "key int, text string"
EDGE_CASE_TEXTS = [None, "", " a ", 'say "hi"', '"', "a,b", "a\nb", "a\r\nb\r", "\n"]
EDGE_CASE_TEXTS += ["back\\slash\\", "#x", "null", "é🙂\t ", "a\0b"]
EDGE_CASE_NAMES = [
    "north",
    "two words",
    "a/b",
    "_hidden",
    ".dot",
    "50%25",
    "a+b*",
    "Größe",
    "007",
    "k=v:1",
    "",
]


def test_store_appends_are_idempotent_by_label_and_key(spark, output_dir):
    store = Store(spark, output_dir, "entries", ENTRIES_SCHEMA)
    assert store.read().count() == 0
    store.append_once(create_df(spark, ENTRIES_SCHEMA, [(1, "a")]), "first")
    assert store.append_once(
        create_df(spark, ENTRIES_SCHEMA, [(9, "z")]), "first"
    ).collect() == [(1, "a")]
    assert store.append_new(
        create_df(spark, ENTRIES_SCHEMA, [(1, "b"), (2, "b")]), ["key"], "1-second"
    ).collect() == [(2, "b")]
    assert store.read("1-second").collect() == [(2, "b")]
    store.append(create_df(spark, "key int", [(1,)]), "again")
    assert set(store.read().collect()) == {(1, "a"), (2, "b"), (1, None)}


def test_store_replace_is_atomic_and_retains_previous_labels(spark, output_dir):
    store = Store(spark, output_dir, "entries", ENTRIES_SCHEMA)
    old_df, new_df = (
        create_df(spark, ENTRIES_SCHEMA, [(1, text)]) for text in ("old", "new")
    )
    store.append_micro_batch(old_df, "feed-0")
    with stopped_before_publishing("generation=00000001"):
        store.replace_once(new_df, "merged")
    snapshot_df = store.read()
    for df in (new_df, old_df):
        assert store.replace_once(df, "merged").collect() == [(1, "new")]
    assert (
        store.append_micro_batch(new_df, "feed-0").collect()
        == snapshot_df.collect()
        == [(1, "old")]
    )
    assert store.read().collect() == [(1, "new")]
    assert store.read_labelled(replaced_by="merged").collect() == [(1, "old", "feed-0")]


def test_surrogate_keys_are_consecutive_and_never_reused(spark, output_dir):
    def open_store():
        return Store(spark, output_dir, "listings")

    open_store().append(
        table(spark, "listings", [{"record_id": 99, "id": 0}]), "loaded"
    )
    for count in (30, 0, 20):
        open_store().append(
            spark.range(0, 100, numPartitions=7).where(col("id") >= 100 - count), "new"
        )
    assert sorted(row.record_id for row in open_store().read().collect()) == list(
        range(99, 150)
    )
    open_store().replace_once(table(spark, "listings", []), "emptied")
    assert open_store().append(spark.range(1), "new").first().record_id == 150


@pytest.mark.parametrize(
    ("keys", "wanted"), [([], 1), ([None], 1), ([-5], 1), ([7, None, 7, 3], 8)]
)
def test_next_surrogate_key_handles_empty_batches_and_irregular_keys(
    spark, output_dir, keys, wanted
):
    Store(spark, output_dir, "listings").append(
        table(spark, "listings", [{"record_id": key} for key in keys]), "old"
    )
    assert (
        Store(spark, output_dir, "listings")
        .append(spark.range(1), "new")
        .first()
        .record_id
        == wanted
    )


def test_interrupted_append_is_not_visible_to_readers(spark, output_dir):
    store = Store(spark, output_dir, "entries", ENTRIES_SCHEMA)
    store.append(create_df(spark, ENTRIES_SCHEMA, [(1, "a")]), "first")
    with stopped_before_publishing("second"):
        store.append(create_df(spark, ENTRIES_SCHEMA, [(2, "b")]), "second")
    assert store.read().count() == spark.read.parquet(store.path).count() == 1


def test_store_rejects_plain_table_as_destination(spark, tiny_tables):
    with pytest.raises(ValueError, match="plain table"):
        Store.copy_of(spark, tiny_tables, tiny_tables, "listings")


def test_failed_write_raises_and_publishes_nothing(spark, output_dir):
    failing_df = spark.range(3).select(
        raise_error(lit("no room")).cast("int").alias("x")
    )
    with pytest.raises(Exception, match="no room"):
        files.publish_atomically(
            spark, f"{output_dir}/result", failing_df.write.parquet
        )
    assert files.list_names(spark, output_dir) == []


def test_parquet_columns_are_matched_by_name(spark, tmp_path):
    create_df(spark, "text string, key int", [("a", 1)]).write.parquet(
        str(tmp_path / "a")
    )
    create_df(spark, "key int, other int", [(2, 0)]).write.parquet(str(tmp_path / "b"))
    assert sorted(
        read_parquet(spark, ENTRIES_SCHEMA, str(tmp_path / "*")).collect()
    ) == [(1, "a"), (2, None)]


def test_scratch_space_uses_checkpoint_dir(spark, tmp_path):
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path
        for path in scratch.materialise(spark.range(3)).inputFiles()
    )
    with pytest.raises(FileExistsError):
        files.make_temp_dir(spark, str(tmp_path))


def test_scratch_scope_cleans_up_only_its_own_dirs(spark, tmp_path):
    outer_dir = scratch.create_scratch_dir(spark)
    with scratch.short_lived(spark):
        scoped_dirs = run_concurrently(
            spark,
            lambda: scratch.create_scratch_dir(spark),
            lambda: scratch.create_scratch_dir(spark),
        )
        assert all(files.exists(spark, path) for path in scoped_dirs)
    files.remove_temp_dir(spark, str(tmp_path))
    assert [
        files.exists(spark, path) for path in (*scoped_dirs, outer_dir, str(tmp_path))
    ] == [False, False, True, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_values(spark, output_dir):
    schema = "key int, text string, number double"
    df = create_df(
        spark,
        schema,
        [
            (key, text, key / 7 if key else None)
            for key, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    df = df.withColumn("split", when(col("key") < 5, "train").otherwise("test"))
    write_parts(df, output_dir)
    assert files.list_names(spark, output_dir) == ["test.csv", "train.csv", "val.csv"]
    assert_rows_equal(read_parts(spark, output_dir, schema), df)


def test_outcode_csv_round_trip(spark, output_dir):
    assert read_outcode_csv(spark, output_dir).count() == 0
    outcodes_df = create_df(
        spark,
        "outcode string, site_code string",
        [("outcode", "site_code"), (" a1", "007"), ("", "")],
    )
    write_outcode_csv(outcodes_df, output_dir)
    assert_rows_equal(read_outcode_csv(spark, output_dir), outcodes_df)


def test_geojson_is_valid_and_round_trips(spark, output_dir):
    ring = [(0.1, 1 / 3), None, (1.0, float("inf")), (2.0, 1e-9)]
    rows = [
        (name, text, [None, [], ring] if text else None)
        for name in EDGE_CASE_NAMES
        for text in EDGE_CASE_TEXTS
    ]
    shapes_df = create_df(
        spark,
        "collection string, name string, rings array<array<struct<lon: double, lat: double>>>",
        rows,
    )
    features_df = shapes_df.select(
        "collection", "name", to_geojson_polygon(col("rings")).alias("geometry")
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        assert_rows_equal(publish_collections(features_df, output_dir), features_df)
    assert_rows_equal(
        read_collections(spark, output_dir, "name string", feature_per_line=False),
        features_df,
    )

    collection = json.loads(Path(output_dir, "north.geojson").read_text())
    assert collection["type"] == "FeatureCollection" and len(
        collection["features"]
    ) == len(EDGE_CASE_TEXTS)
    geometry = {"type": "Polygon", "coordinates": [[[0.1, 1 / 3], [2.0, 1e-9]]]}
    assert {
        "type": "Feature",
        "properties": {"name": " a "},
        "geometry": geometry,
    } in collection["features"]


def test_region_names_round_trip_as_directory_names(spark, tmp_path, output_dir):
    cafe = {
        "feature_id": 1,
        "amenity": "cafe",
        "shop": " ",
        "geom_type": "Point",
        "coords": [(1.0, 2.0)],
    }
    input_dir = write_tables(
        tmp_path / "in",
        map_features=[cafe | {"region_file": name} for name in EDGE_CASE_NAMES],
    )
    pois_df = build_poi_table(spark, input_dir, output_dir)
    assert sorted(row.region_file for row in pois_df.collect()) == sorted(
        EDGE_CASE_NAMES
    )
    assert_rows_equal(load_pois(spark, output_dir), load_pois(spark, input_dir))


def test_corpus_part_files_concatenate_in_record_order(spark, tiny_tables, output_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        char_counts = dict(
            category_corpus(spark, tiny_tables, output_dir)
            .select("price_category", "char_count")
            .collect()
        )
    listings_pdf = (
        run_reference_query(tiny_tables, "cleaned_listings")
        .to_pandas()
        .sort_values("record_id")
    )
    for category, texts in listings_pdf.groupby("price_category").listing_text:
        part_files = sorted(
            Path(
                output_dir, "corpus/2024-07-01-00-00-00", f"price_category={category}"
            ).glob("part-*")
        )
        corpus = b"".join(part_file.read_bytes() for part_file in part_files).decode()
        assert (
            corpus == " ".join(texts.dropna()) and len(corpus) == char_counts[category]
        )
