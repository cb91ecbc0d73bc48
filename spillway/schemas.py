"""Input table schemas and column groups shared across jobs."""

_LOG_RECORD_SCHEMA = "log_partition bigint, log_offset bigint, log_time timestamp, msg_key binary, msg_value binary"

TABLE_SCHEMAS = {
    "ingest_requests": (
        "request_id bigint, received_at timestamp, endpoint string, topic string, event_key string, "
        "broker_reachable boolean, body string"
    ),
    "delivery_reports": (
        "request_id bigint, message_id string, reported_at timestamp, topic string, error_text string, "
        "log_partition bigint, log_offset bigint"
    ),
    "buffered_clicks": "message_id string, topic string, event_key string, link string, time_ms bigint",
    "fallback_files": "file_path string, topic string, written_at timestamp, file_text string",
    "click_log": f"topic string, {_LOG_RECORD_SCHEMA}",
    "visit_baseline": (
        "visit_id string, user_id bigint, visited_page string, visit_time timestamp, device_type string, "
        "device_os string"
    ),
    "visit_change_log": _LOG_RECORD_SCHEMA,
}

# A record's position within a log topic.
POSITION_COLUMNS = ("log_partition", "log_offset")

# Keys identifying a click and the sender of a click batch.
CLICK_KEY = ("topic", "message_id")
SENDER_KEY = ("topic", "event_key")

# Primary key, value columns and grouping dimensions of the page visits CDC table.
ROW_KEY = ("visit_id", "visit_time")
ROW_VALUE_COLUMNS = ("user_id", "visited_page", "device_type", "device_os")
DEVICE_COLUMNS = ("device_type", "device_os")

# Sequence number of a portion. Portions are sub-batches that are prepared together but must be sent sequentially.
PORTION_COLUMN = "portion"
