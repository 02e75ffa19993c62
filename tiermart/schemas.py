"""Schemas of the source datasets. Timestamps are UTC, stored without a time zone."""

from collections.abc import Mapping

ORDER_FIELDS = {
    "event_id": "bigint",
    "order_id": "string",
    "customer_id": "string",
    "product_id": "string",
    "warehouse_id": "string",
    "order_date": "string",
    "delivery_date": "string",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "currency": "string",
    "discount": "decimal(5,2)",
    "order_status": "string",
    "order_note": "string",
    "order_updated_at": "timestamp_ntz",
}

STOCK_FIELDS = {
    "product_id": "string",
    "warehouse_id": "string",
    "snapshot_date": "date",
    "stock_on_hand": "int",
    "reorder_threshold": "int",
    "units_received": "int",
    "units_dispatched": "int",
}

CUSTOMER_VERSION_FIELDS = {
    "customer_sk": "bigint",
    "customer_id": "string",
    "customer_name": "string",
    "email": "string",
    "city": "string",
    "loyalty_tier": "string",
    "start_date": "date",
    "end_date": "date",
    "is_current": "boolean",
}

DATASETS = {
    "order_events": {**ORDER_FIELDS, "landed_at": "timestamp_ntz"},
    "order_api_pages": {
        "response_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "inventory_snapshots": {
        "record_id": "bigint",
        **STOCK_FIELDS,
        "landed_at": "timestamp_ntz",
    },
    "inventory_drop_files": {
        "file_id": "bigint",
        "file_name": "string",
        "dropped_at": "timestamp_ntz",
        "file_text": "string",
    },
    "crm_customers": {
        "record_id": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "loyalty_tier": "string",
        "updated_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
    },
    "customer_dim_stored": CUSTOMER_VERSION_FIELDS,
    "product_catalogue": {
        "record_id": "bigint",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "unit_price_standard": "decimal(10,2)",
        "is_active": "boolean",
        "landed_at": "timestamp_ntz",
    },
    "warehouse_sites": {
        "record_id": "bigint",
        "warehouse_id": "string",
        "warehouse_name": "string",
        "city": "string",
        "region": "string",
        "country": "string",
        "is_active": "boolean",
    },
    "fx_rates": {
        "currency": "string",
        "rate_date": "date",
        "rate_to_usd": "decimal(12,6)",
    },
    "source_control": {
        "control_id": "bigint",
        "source_system": "string",
        "source_type": "string",
        "source_dataset": "string",
        "watermark_column": "string",
        "last_watermark_value": "string",
        "load_frequency": "string",
        "execution_order": "int",
        "is_active": "boolean",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
}


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats spaces and dots literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def get_dataset_schema(dataset: str) -> str:
    """Return the DDL schema string for a dataset in `DATASETS`."""
    if dataset not in DATASETS:
        raise LookupError(f"no columns are declared for the dataset {dataset!r}")
    return to_ddl(DATASETS[dataset])
