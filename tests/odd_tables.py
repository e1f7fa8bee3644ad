"""Edge-case variants of the sample tables, with nulls at every nesting level, duplicates, hot keys and shuffled rows."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import write_tables

NON_NULLABLE_COLUMNS = {
    "listings": {"record_id", "id"},
    "walk_scores": {"score_id", "id", "processing_timestamp"},
    "listing_edits": {"edit_id", "id", "op", "edited_at"},
    "crawl_responses": {"response_id", "crawl_id", "kind", "url", "fetched_at"},
    "outcodes": {"outcode", "site_code"},
    "map_features": {"feature_id", "region_file", "geom_type"},
    "boundaries": {"id", "region_file"},
    "rent_predictions": {"run_at", "side", "row_no"},
    "api_requests": {"request_id", "received_at", "endpoint"},
    "model_metrics": {"metric_category", "metric_name", "created_at"},
    "crawl_runs": {
        "crawl_id",
        "item_scraped_count",
        "log_count_debug",
        "log_count_info",
        "log_count_error",
    },
    "model_runs": {"run_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    "listing_edits",
    "crawl_responses",
    "outcodes",
    "map_features",
    "api_requests",
    "model_metrics",
}
TABLES_KEYED_BY_LISTING = {"listings", "walk_scores", "listing_edits"}
HOT_KEY_ID = 7


def write_edge_case_tables(
    source_dir: str, output_dir: Path, seed: int = 1, null_fraction: float = 0.04
) -> str:
    rng = random.Random(seed)

    def inject_nulls(value):
        if rng.random() < null_fraction:
            return None
        if isinstance(value, dict):
            return {name: inject_nulls(field) for name, field in value.items()}
        return (
            [inject_nulls(element) for element in value]
            if isinstance(value, list)
            else value
        )

    tables = {}
    for name, required_columns in NON_NULLABLE_COLUMNS.items():
        rows = [
            {
                column: value if column in required_columns else inject_nulls(value)
                for column, value in row.items()
            }
            for row in pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        ]
        if name in TABLES_KEYED_BY_LISTING:
            for row in rng.sample(rows, len(rows) // 3):
                row["id"] = HOT_KEY_ID
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * len(
                rows
            )
        tables[name] = rng.sample(rows, len(rows))
    return write_tables(output_dir, **tables)
