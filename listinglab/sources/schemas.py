"""Explicit schemas for all input tables. Readers never rely on schema inference."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

RAW_LISTINGS_SCHEMA = {
    "id": "string",
    "start_date": "string",
    "end_date": "string",
    "created_on": "string",
    "lat": "double",
    "lon": "double",
    "l1": "string",
    "l2": "string",
    "l3": "string",
    "l4": "string",
    "l5": "string",
    "l6": "string",
    "rooms": "double",
    "bedrooms": "double",
    "bathrooms": "double",
    "surface_total": "double",
    "surface_covered": "double",
    "price": "double",
    "currency": "string",
    "price_period": "string",
    "title": "string",
    "description": "string",
    "property_type": "string",
    "operation_type": "string",
}

NEW_LISTINGS_SCHEMA = {
    "row_id": "bigint",
    "received_at": "timestamp_ntz",
    "id": "string",
    "created_on": "string",
    "district": "string",
    "lat": "double",
    "lon": "double",
    "surface_total": "double",
    "surface_covered": "double",
    "price": "double",
    "currency": "string",
    "property_type": "string",
    "operation_type": "string",
}

LISTING_FEATURES_SCHEMA = {
    "id": "string",
    "created_on": "timestamp_ntz",
    "district": "string",
    "surface": "double",
    "property_type": "string",
    "operation_type": "string",
    "price_usd": "double",
}

FEATURE_UPDATES_SCHEMA = {
    "update_id": "bigint",
    **LISTING_FEATURES_SCHEMA,
    "received_at": "timestamp_ntz",
}

ENTITY_ROWS_SCHEMA = {
    "id": "string",
    "event_timestamp": "timestamp_ntz",
    "price_usd": "double",
}

SCORE_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

HTTP_REQUESTS_SCHEMA = {
    "log_id": "bigint",
    "ts": "timestamp_ntz",
    "method": "string",
    "route": "string",
    "status_code": "int",
    "duration_s": "double",
}

PREDICTION_LOGS_SCHEMA = {
    "id": "bigint",
    "requested_at": "timestamp_ntz",
    "operation_type": "string",
    "district": "string",
    "surface": "double",
    "property_type": "string",
    "predicted_price_usd": "double",
    "model_version": "string",
    "latency_ms": "double",
}

TRIAL_PREDICTIONS_SCHEMA = {
    "id": "string",
    "operation_type": "string",
    "config": "string",
    "fold": "int",
    "split": "string",
    "price_usd": "double",
    "log_prediction": "double",
    "exported_log_prediction": "double",
}

CATALOG_FILE_SCHEMA = {
    "name": "string",
    "description": "string",
    "dtype": "string",
    "source_columns": "string",
    "transformation": "string",
    "feature_view": "string",
    "owner": "string",
    "created_at": "string",
    "version": "int",
}

CATALOG_LOADS_SCHEMA = {"load_id": "bigint", **CATALOG_FILE_SCHEMA}

MODEL_RUNS_SCHEMA = {
    "run_id": "string",
    "model_name": "string",
    "version": "int",
    "operation_type": "string",
    "params": "array<struct<key: string, value: string>>",
    "metrics": "array<struct<key: string, value: double>>",
    "created_at": "timestamp_ntz",
}

TREE_NODE_FIELDS = (
    "tree: int, node: int, feature: string, threshold: double, codes: array<int>, "
    "yes_node: int, no_node: int, missing_node: int, leaf: double"
)

SERVED_MODELS_SCHEMA = {
    "model_id": "bigint",
    "operation_type": "string",
    "version": "int",
    "base_score": "double",
    "districts": "array<string>",
    "property_types": "array<string>",
    "nodes": f"array<struct<{TREE_NODE_FIELDS}>>",
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "raw_listings": RAW_LISTINGS_SCHEMA,
    "new_listings": NEW_LISTINGS_SCHEMA,
    "listing_features": LISTING_FEATURES_SCHEMA,
    "feature_updates": FEATURE_UPDATES_SCHEMA,
    "entity_rows": ENTITY_ROWS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "http_requests": HTTP_REQUESTS_SCHEMA,
    "prediction_logs": PREDICTION_LOGS_SCHEMA,
    "trial_predictions": TRIAL_PREDICTIONS_SCHEMA,
    "catalog_loads": CATALOG_LOADS_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "served_models": SERVED_MODELS_SCHEMA,
}

# These columns are optional so that a table with one row per listing can serve as the feature history.
OPTIONAL_COLUMNS = {"feature_updates": ("update_id", "received_at")}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
