"""Builders for small inputs. All addresses, signatures and logs here are made up for the tests."""

import base64
import hashlib
import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from slotmill.catalog.registry import Catalog
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.sources import schemas
from tests.brute_force import event_id, event_discriminator, to_base58

NOON = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)


def address(label) -> str:
    return to_base58(hashlib.sha256(str(label).encode()).digest())


def signature(label) -> str:
    return to_base58(hashlib.sha512(str(label).encode()).digest())


ALPHA, BETA = sorted([address("alpha"), address("beta")])


def at(**offset) -> datetime:
    return NOON + timedelta(**offset)


def number(value: int, size: int) -> bytes:
    return value.to_bytes(size, "little", signed=value < 0)


def length_prefixed(content: bytes) -> bytes:
    return number(len(content), 4) + content


def make_data_line(name: str, body: bytes = b"") -> str:
    return (
        "Program data: "
        + base64.b64encode(bytes.fromhex(event_discriminator(name)) + body).decode()
    )


def tick(value: int) -> str:
    return make_data_line("Tick", number(value, 4))


def fields(**types) -> list[dict]:
    return [{"name": name, "type": field_type} for name, field_type in types.items()]


def defined(name: str) -> dict:
    return {"defined": {"name": name}}


def struct(name: str, /, **types) -> dict:
    return {"name": name, "type": {"kind": "struct", "fields": fields(**types)}}


def enum(name: str, /, **variants) -> dict:
    variant_defs = [
        {"name": variant, "fields": field_defs}
        for variant, field_defs in variants.items()
    ]
    return {"name": name, "type": {"kind": "enum", "variants": variant_defs}}


def make_idl(program: str, types=None, **events) -> str:
    event_defs = [
        {"name": name, "fields": field_defs} for name, field_defs in events.items()
    ]
    return json.dumps({"address": program, "events": event_defs, "types": types})


def make_tick_catalog() -> Catalog:
    return Catalog().register(ALPHA, "Tick", [("value", "i32")])


def make_transaction(
    fetch_id,
    label,
    logs,
    slot=100,
    time=int(NOON.timestamp()),
    err=None,
    encoding="json",
    payer=None,
):
    meta = {"err": err, "fee": 5000, "compute_units": 1, "log_messages": logs}
    return fetch_id, slot, time, encoding, [signature(label)], payer, meta


def make_listing(program, label, slot=100, time=None):
    return program, signature(label), slot, time, None, "finalized"


def make_notification(notification_id, label, logs, time=NOON, err=None):
    return notification_id, time, signature(label), err, logs


def stored(
    label, data, name="default_Tick", slot=100, time=NOON, ordinal=0, program=ALPHA
):
    event_data = data if isinstance(data, str) else json.dumps(data)
    return (
        event_id(signature(label), ordinal, name),
        slot,
        signature(label),
        program,
        name,
        event_data,
        time,
    )


def frame(spark, table: str, records):
    return create_local_dataframe(spark, records, schemas.SCHEMAS_BY_TABLE[table])


def write_dataset(
    source, output_dir, keep=tuple(schemas.SCHEMAS_BY_TABLE), **extra_rows
) -> None:
    """Copy a dataset, emptying the tables not listed in ``keep`` and adding the records in ``extra_rows``."""
    for name in schemas.SCHEMAS_BY_TABLE:
        table = pq.read_table(f"{source.folder}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in extra_rows.get(name, ())],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([extra_table, table] if name in keep else [extra_table]),
            f"{output_dir}/{name}.parquet",
        )
