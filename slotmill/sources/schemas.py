"""Explicit schemas for all inputs. Without schema inference, opening a table reads no data."""

IDL_FILES = "file_name string, file_text string"

PREFIX_SETTINGS = "setting_no bigint, mappings string"

PROGRAM_ACCOUNTS = "address string, owner_id string, balance bigint, executable boolean"

SIGNATURE_LISTINGS = "program_id string, signature string, slot bigint, block_time bigint, err string, confirmation_status string"

CHAIN_TRANSACTIONS = (
    "fetch_id bigint, slot bigint, block_time bigint, tx_encoding string, signatures array<string>,"
    " fee_payer string, meta struct<err: string, fee: bigint, compute_units: bigint, log_messages: array<string>>"
)

RPC_RESPONSES = "response_id bigint, response_text string"

LOG_NOTIFICATIONS = "notification_id bigint, received_at timestamp, signature string, err string, logs array<string>"

LOG_FRAMES = "frame_id bigint, received_at timestamp, frame_text string"

STORED_EVENTS = (
    "event_id string, slot bigint, signature string, program_id string, event_name string, event_data string,"
    " event_time timestamp"
)
EVENT_COLUMNS = (
    "event_id",
    "slot",
    "signature",
    "program_id",
    "event_name",
    "event_data",
    "event_time",
)
EVENT_HEADER_COLUMNS = tuple(
    column for column in EVENT_COLUMNS if column != "event_data"
)

TOPIC_MESSAGES = (
    "topic string, partition_no bigint, record_offset bigint, appended_at timestamp, record_key string,"
    " record_value string"
)

INDEXER_OPS = (
    "op_id bigint, run_id bigint, op_time timestamp, kind string, rpc_method string, failed boolean,"
    " error_text string"
)

SCHEMAS_BY_TABLE = {
    "idl_files": IDL_FILES,
    "idl_candidates": IDL_FILES,
    "prefix_settings": PREFIX_SETTINGS,
    "program_accounts": PROGRAM_ACCOUNTS,
    "signature_listings": SIGNATURE_LISTINGS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "rpc_responses": RPC_RESPONSES,
    "log_notifications": LOG_NOTIFICATIONS,
    "log_frames": LOG_FRAMES,
    "stored_events": STORED_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
    "indexer_ops": INDEXER_OPS,
}
