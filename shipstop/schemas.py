"""Schemas for the input tables and published outputs."""

# Maps the warehouse report's column headers, in report order, to table column names.
REPORT_COLUMNS = {
    "Sales order no.": "sales_order_no",
    "Requested delivery date": "requested_delivery_date",
    "Item_Name": "item_name",
    "Item code": "item_code",
}
REPORT_TITLES = tuple(REPORT_COLUMNS)
REPORT_FIELDS = tuple(REPORT_COLUMNS.values())
DUE_TITLE = "Requested delivery date"

# Accepted header rows. The report service uses two spellings for the item name column.
REPORT_HEADERS = (
    REPORT_TITLES,
    ("Sales order no.", "Requested delivery date", "Item Name", "Item code"),
)

# Column renames applied to the report after the due timestamp is parsed.
LINE_RENAMES = {
    "Sales order no.": "order_no",
    "Requested delivery date": "requested_ts",
    "Item_Name": "item_name",
    "Item code": "sku",
}

TABLE_SCHEMAS = {
    "open_report": (
        "sales_order_no string, requested_delivery_date string, item_name string, item_code string"
    ),
    "report_responses": (
        "response_id bigint, site_id bigint, pulled_at timestamp_ntz, page_num int, "
        "page_size int, page_count int, result_code int, total_count bigint, detail string"
    ),
    "sales_order": (
        "entity_id bigint, increment_id string, created_at timestamp_ntz, status string, "
        "updated_at timestamp_ntz, store_id bigint, relation_parent_id bigint"
    ),
    "sales_order_item": "order_id bigint, sku string, qty_ordered decimal(12,4)",
    "sales_order_copy": (
        "entity_id bigint, increment_id string, created_at timestamp_ntz, status string, "
        "updated_at timestamp_ntz"
    ),
    "order_changes": (
        "change_id bigint, change_type string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, entity_id bigint, increment_id string, "
        "created_at timestamp_ntz, status string"
    ),
    "run_requests": "run_id bigint, start_date string, end_date string, submitted_at timestamp_ntz",
}

CONFLICTS_SCHEMA = (
    "order_no string, requested_ts timestamp_ntz, item_name string, sku string, "
    "requested_date date, item_qty_refunded bigint"
)
SUMMARY_SCHEMA = "csv_name string, output_length bigint"
