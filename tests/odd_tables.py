"""Copy the input tables, injecting every data quality issue that their constraints allow.

The corrupted values are synthetic test data. To simulate skew, a third of the rows in each table
listed in `SKEWED_COLUMNS` also share one hot key.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from listinglab.sources.schemas import TABLE_SCHEMAS
from tests.support import INF, NAN, write_source

CORRUPTION_RATE = 0.03

# Key columns for each table. Their values are either unique or shared only by exact duplicate rows.
UNIQUE_KEYS = {
    "raw_listings": ("id",),
    "listing_features": ("id",),
    "prediction_logs": ("id",),
    "model_runs": ("run_id",),
}
DUPLICATE_ROW_KEYS = {
    "new_listings": ("row_id",),
    "feature_updates": ("update_id",),
    "entity_rows": (),
    "score_requests": ("request_id",),
    "http_requests": ("log_id",),
    "trial_predictions": ("id", "config", "fold"),
    "catalog_loads": ("load_id",),
}
NON_NULLABLE_COLUMNS = {
    "new_listings": ("received_at",),
    "listing_features": tuple(TABLE_SCHEMAS["listing_features"]),
    "feature_updates": ("received_at",),
    "score_requests": ("received_at",),
    "http_requests": ("ts", "method", "status_code"),
    "prediction_logs": tuple(TABLE_SCHEMAS["prediction_logs"]),
    "trial_predictions": ("operation_type", "split", "price_usd"),
    "model_runs": ("model_name", "operation_type", "params", "metrics", "created_at"),
}
SKEWED_COLUMNS = {
    "listing_features": "district",
    "feature_updates": "id",
    "entity_rows": "id",
    "prediction_logs": "district",
    "model_runs": "model_name",
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }
    for name, keys in {**UNIQUE_KEYS, **DUPLICATE_ROW_KEYS}.items():
        if keys and name != "catalog_loads":
            tables[name] = list(
                {tuple(map(row.get, keys)): row for row in tables[name]}.values()
            )
        rows = tables[name]
        if name in SKEWED_COLUMNS:
            for row in rows[::3]:
                row[SKEWED_COLUMNS[name]] = "hot"
        for row in rows:
            for column, data_type in TABLE_SCHEMAS[name].items():
                edge_cases = _edge_case_values(
                    row[column],
                    data_type,
                    column not in NON_NULLABLE_COLUMNS.get(name, ()),
                )
                if edge_cases and column not in keys and rng.random() < CORRUPTION_RATE:
                    row[column] = rng.choice(edge_cases)
        if name in DUPLICATE_ROW_KEYS:
            rows += rng.sample(rows, len(rows) // 20) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    raw_listings = tables["raw_listings"]
    template_row = next(row for row in raw_listings if row["l2"] == "Quelmara")
    raw_listings += [
        {**template_row, "id": f"copy-{i}"} for i in range(len(raw_listings) // 2)
    ]
    return write_source(output_dir, **tables)


def _edge_case_values(value: object, data_type: str, nullable: bool) -> list:
    edge_cases = [None] if nullable else []
    if data_type == "double":
        edge_cases += [NAN, INF, -INF, 0.0, -0.0, -1.5]
    elif data_type == "string" and value is not None:
        edge_cases += [
            "",
            " ",
            f" {value}",
            f"{value}\n",
            value.upper(),
            f"{value}é",
            f"{value}😀",
        ]
    return edge_cases
