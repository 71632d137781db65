"""Brute-force Python reference implementation of the jobs, for small tables. It shares no code with the library."""

import base64
import hashlib
import io
import json
import re
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta, timezone
from functools import cached_property

import pyarrow.parquet as pq

BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
RUN_TIME = datetime(2025, 4, 8, tzinfo=timezone.utc)

Definition = namedtuple("Definition", "program name fields types source")
Payload = namedtuple("Payload", "index kind body emitter depth")
Event = namedtuple(
    "Event", "id slot signature program name time data hex index ordinal"
)


class DecodeError(Exception):
    pass


def to_base58(raw):
    number, text = int.from_bytes(raw, "big"), ""
    while number:
        number, digit = divmod(number, 58)
        text = BASE58_ALPHABET[digit] + text
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + text


def base58_size(text):
    if any(char not in BASE58_ALPHABET for char in text):
        return None
    number = sum(
        BASE58_ALPHABET.index(char) * 58**exponent
        for exponent, char in enumerate(reversed(text))
    )
    return len(text) - len(text.lstrip("1")) + -(-number.bit_length() // 8)


def loads(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def dumps(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def get_member(value, key, expected_type=object):
    member = value.get(key) if isinstance(value, dict) else None
    return member if expected_type is object or type(member) is expected_type else None


def is_fallback(data):
    return (
        get_member(data, "hex", str) is not None
        and get_member(data, "decode_error", str) is not None
    )


def contains(value, pattern):
    if isinstance(pattern, dict):
        return isinstance(value, dict) and all(
            key in value and contains(value[key], pattern[key]) for key in pattern
        )
    if isinstance(pattern, list):
        return isinstance(value, list) and all(
            any(contains(item, expected) for item in value) for expected in pattern
        )
    return value == pattern and isinstance(value, bool) == isinstance(pattern, bool)


def event_discriminator(name):
    return hashlib.sha256(b"event:" + name.encode()).hexdigest()[:16]


def event_id(signature, ordinal, name):
    return hashlib.sha256(f"{signature}_{ordinal}_{name}".encode()).hexdigest()


def block_time(seconds):
    try:
        return EPOCH + timedelta(seconds=seconds)
    except (TypeError, OverflowError):
        return None


def time_text(time):
    unit = (
        "microseconds"
        if time.microsecond % 1000
        else "milliseconds" if time.microsecond else "seconds"
    )
    return time.isoformat(timespec=unit)


def read_value(stream, idl_type, types, legacy):
    def read_bytes(size, error_message):
        chunk = stream.read(size)
        if len(chunk) < size:
            raise DecodeError(error_message)
        return chunk

    def read_length(type_name):
        return int.from_bytes(
            read_bytes(4, f"Not enough data for {type_name} length"), "little"
        )

    def read_nested(nested_type):
        return read_value(stream, nested_type, types, legacy)

    def read_struct(fields):
        return {
            get_member(f, "name"): read_nested(
                get_member(f, "type") if get_member(f, "name", str) is not None else 0
            )
            for f in fields
        }

    if isinstance(idl_type, str):
        if idl_type == "bool":
            return read_bytes(1, "Unexpected end of data for bool") != b"\0"
        if match := re.fullmatch(r"([ui])(8|16|32|64|128)", idl_type):
            raw = read_bytes(
                int(match[2]) // 8,
                "Not enough data for " + ("i128" if idl_type == "i128" else "integer"),
            )
            number = int.from_bytes(raw, "little", signed=match[1] == "i")
            if legacy and number < 0 and idl_type != "i128":
                raise DecodeError("negative")
            return number if len(raw) <= 4 else str(number)
        if idl_type in ("pubkey", "publicKey", "Pubkey"):
            return to_base58(read_bytes(32, "Not enough data for Pubkey"))
        if idl_type in ("string", "bytes"):
            raw = read_bytes(
                read_length(idl_type), f"Not enough data for {idl_type} content"
            )
            try:
                return raw.decode() if idl_type == "string" else raw.hex()
            except UnicodeDecodeError:
                raise DecodeError("Invalid UTF-8") from None
        if match := re.fullmatch(r"option<(.*)>", idl_type):
            return read_nested({"option": match[1]})
        if match := re.fullmatch(r"vec<(.*)>", idl_type):
            return [read_nested(match[1]) for _ in range(read_length("vec"))]
        if idl_type.count(";") == 1 and (
            match := re.fullmatch(r"\[(.*); *(\d+) *\]", idl_type)
        ):
            return read_nested({"array": [match[1].strip(), int(match[2])]})
    elif list(map(type, get_member(idl_type, "array", list) or [])) == [str, int]:
        return [read_nested(idl_type["array"][0]) for _ in range(idl_type["array"][1])]
    elif get_member(idl_type, "option", str):
        return (
            read_nested(idl_type["option"])
            if read_bytes(1, "Unexpected end of data for option") != b"\0"
            else None
        )
    elif name := get_member(get_member(idl_type, "defined"), "name", str):
        type_def = get_member(
            next((entry for entry in types if get_member(entry, "name") == name), None),
            "type",
        )
        if (
            get_member(type_def, "kind") == "struct"
            and get_member(type_def, "fields", list) is not None
        ):
            return read_struct(type_def["fields"])
        if (
            get_member(type_def, "kind") == "enum"
            and get_member(type_def, "variants", list) is not None
        ):
            variants = type_def["variants"][
                read_bytes(1, "Not enough data for enum discriminant")[0] :
            ]
            if not variants:
                raise DecodeError("Invalid discriminant")
            return {"variant": variants[0]["name"]} | read_struct(
                variants[0].get("fields") or []
            )
    raise DecodeError("Unsupported type")


def decode(definition, body, legacy=False):
    """Decode an event body, returning ``(JSON text, None)`` on success or ``(None, error message)`` on failure."""
    stream = io.BytesIO(body)
    try:
        data = {
            f["name"]: read_value(stream, f["type"], definition.types, legacy)
            for f in definition.fields
        }
    except DecodeError as error:
        return None, str(error)
    return (None, "Data length mismatch") if stream.read() else (dumps(data), None)


def decode_strict_base64(text):
    try:
        raw = base64.b64decode(text, validate=True)
    except ValueError:
        return None
    return raw if base64.b64encode(raw).decode() == text else None


def parse_log(lines):
    """Parse a transaction's log lines into event payloads and program calls."""
    payloads, calls, stack = [], [], []
    for index, line in enumerate(line or "" for line in lines or []):
        if match := re.fullmatch(r"Program ([A-Za-z0-9]+) invoke \[[0-9]+\]", line):
            caller = stack[-1]["callee"] if stack else "top"
            stack.append({"caller": caller, "callee": match[1], "cost": 0, "end": None})
            calls.append(stack[-1])
        elif stack and (
            match := re.fullmatch(
                r"Program [A-Za-z0-9]+ (success|failed: .*)", line, re.DOTALL
            )
        ):
            stack.pop()["end"] = match[1][:6]
        elif stack and (
            match := re.fullmatch(
                r"Program (\w+) consumed ([0-9]{1,18}) of [0-9]{1,18} compute units",
                line,
            )
        ):
            if match[1] == stack[-1]["callee"]:
                stack[-1]["cost"] = int(match[2])
        elif (
            line.startswith("Program data: ")
            and len(raw := decode_strict_base64(line[14:].strip(WHITESPACE)) or b"")
            >= 8
        ):
            payloads.append(
                Payload(
                    index,
                    raw[:8].hex(),
                    raw[8:],
                    stack[-1]["callee"] if stack else None,
                    len(stack),
                )
            )
    return payloads, calls


def are_fields_valid(fields):
    return isinstance(fields, list) and all(
        get_member(f, "name", str) is not None and "type" in f for f in fields
    )


def load_idl(file_name, text):
    idl = loads(text)
    if (
        not file_name.endswith(".json")
        or get_member(idl, "address", str) is None
        or get_member(idl, "events", list) is None
    ):
        return None
    for key, expected_type in {
        "name": str,
        "version": str,
        "metadata": dict,
        "types": list,
    }.items():
        if idl.get(key) is not None and not isinstance(idl[key], expected_type):
            return None
    for event in idl["events"]:
        if get_member(event, "name", str) is None or not (
            event.get("fields") is None or are_fields_valid(event["fields"])
        ):
            return None
    return idl


def first_by(items, key):
    first_per_key = {}
    for item in items:
        first_per_key.setdefault(key(item), item)
    return first_per_key


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def deduplicate_by_id(events):
    return list(first_by(events, lambda event: event.id).values())


def walk_json(value, path, format_item_path):
    """Recursively yield ``(path, value)`` for every object member and array element in a JSON value."""
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for key, child in children:
        child_path = (
            format_item_path(path, key)
            if isinstance(value, list)
            else key if path is None else f"{path}.{key}"
        )
        yield child_path, child
        yield from walk_json(child, child_path, format_item_path)


class Chain:
    """The input tables in a dataset directory and the expected results derived from them."""

    def __init__(self, folder):
        self.folder = folder

    def table(self, name, order_col=None):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return sorted(rows, key=lambda row: row[order_col]) if order_col else rows

    @cached_property
    def loaded(self):
        return {
            row["file_name"]: load_idl(*row.values())
            for row in self.table("idl_files", "file_name")
        }

    @cached_property
    def idls(self):
        return {idl["address"]: idl for idl in self.loaded.values() if idl}

    @cached_property
    def definitions(self):
        definitions = []
        for program, idl in sorted(self.idls.items()):
            types = idl.get("types") or []
            for name, event in first_by(
                idl["events"], lambda event: event["name"]
            ).items():
                type_defs = [
                    get_member(entry, "type")
                    for entry in types
                    if get_member(entry, "name") == name
                ]
                structs = [
                    type_def.get("fields")
                    for type_def in type_defs
                    if get_member(type_def, "kind") == "struct"
                ]
                candidates = [
                    (event.get("fields"), "inline"),
                    *((fields, "types") for fields in structs),
                    ([], "none"),
                ]
                fields, source = next(
                    candidate
                    for candidate in candidates
                    if are_fields_valid(candidate[0])
                )
                definitions.append(Definition(program, name, fields, types, source))
        return definitions

    @cached_property
    def by_kind(self):
        return dict(
            group_by(
                self.definitions,
                lambda definition: event_discriminator(definition.name),
            )
        )

    @cached_property
    def prefixes(self):
        prefix_by_program = dict.fromkeys(self.idls, "default")
        for setting in self.table("prefix_settings", "setting_no"):
            for entry in setting["mappings"].split(","):
                program, _, prefix = (
                    part.strip(WHITESPACE) for part in entry.partition(":")
                )
                if program and prefix:
                    prefix_by_program[program] = prefix
        return prefix_by_program

    @cached_property
    def statuses(self):
        owners = {
            row["address"]: row["owner_id"] for row in self.table("program_accounts")
        }
        status_by_owner = {None: "no_account", "1" * 32: "not_a_program"}
        return {
            program: (
                status_by_owner.get(owners.get(program), "active")
                if base58_size(program) == 32
                else "invalid_id"
            )
            for program in self.prefixes
        }

    @cached_property
    def active(self):
        return sorted(
            program for program, status in self.statuses.items() if status == "active"
        )

    @cached_property
    def transactions(self):
        tx_by_signature = {}
        for row in self.table("chain_transactions", "fetch_id"):
            meta = row["meta"] or {}
            signature = (row["signatures"] or [None])[0]
            has_error_or_logs = (
                meta.get("err") is not None or meta.get("log_messages") is not None
            )
            if (
                row["tx_encoding"] == "json"
                and signature is not None
                and has_error_or_logs
                and signature not in tx_by_signature
            ):
                payloads, calls = parse_log(meta["log_messages"])
                tx_by_signature[signature] = (
                    row
                    | meta
                    | {
                        "payloads": payloads if meta["err"] is None else [],
                        "calls": calls,
                    }
                )
        return tx_by_signature

    @cached_property
    def listed(self):
        """A signature-to-slot mapping for each program, ordered by descending slot."""
        sorted_listings = sorted(
            self.table("signature_listings"),
            key=lambda row: (-row["slot"], row["signature"]),
        )
        listings_by_program = defaultdict(dict)
        for row in sorted_listings:
            listings_by_program[row["program_id"]].setdefault(
                row["signature"], row["slot"]
            )
        return listings_by_program

    @cached_property
    def stored(self):
        return [
            row | {"data": loads(row["event_data"])}
            for row in self.table("stored_events")
        ]

    @cached_property
    def transfers(self):
        return [
            (
                row["data"]["from"],
                row["data"]["to"],
                int(row["data"]["amount"]),
                row["event_time"],
                row["program_id"],
            )
            for row in self.stored
            if row["event_name"].endswith("_Transfer")
            and all(
                get_member(row["data"], key, str) is not None
                for key in ("from", "to", "amount")
            )
            and re.fullmatch("[0-9]{1,20}", row["data"]["amount"])
        ]

    @cached_property
    def notifications(self):
        return self.table("log_notifications", "notification_id")

    @cached_property
    def live(self):
        return self.live_events(self.notifications)

    def payloads(self):
        return [
            (signature, tx, payload)
            for signature, tx in self.transactions.items()
            for payload in tx["payloads"]
        ]

    def matching(self, payload):
        return [
            d
            for d in self.by_kind.get(payload.kind, [])
            if self.statuses[d.program] != "invalid_id"
        ]

    def numbered(self, signature, slot, time, matches):
        for ordinal, (payload, definition) in enumerate(matches):
            name = f"{self.prefixes[definition.program]}_{definition.name}"
            data, _ = decode(definition, payload.body)
            body_hex = None if data else payload.body.hex().upper()
            id_ = event_id(signature, ordinal, name)
            yield Event(
                id_,
                slot,
                signature,
                definition.program,
                name,
                time,
                data,
                body_hex,
                payload.index,
                ordinal,
            )

    def live_events(self, notifications):
        events = []
        for row in notifications:
            if row["err"] is None:
                matches = [
                    (payload, d)
                    for payload in parse_log(row["logs"])[0]
                    for d in self.matching(payload)
                ]
                events += self.numbered(
                    row["signature"], 0, row["received_at"], matches
                )
        return events

    def events_of(self, program, signature):
        tx = self.transactions.get(signature)
        if not tx or base58_size(signature) != 64:
            return []
        matches = [
            (payload, d)
            for payload in tx["payloads"]
            for d in self.matching(payload)
            if d.program == program
        ]
        return list(
            self.numbered(
                signature, tx["slot"], block_time(tx["block_time"]) or RUN_TIME, matches
            )
        )

    def backfill(self, limit=None, single_program=False):
        pairs = [
            (program, signature)
            for program in self.active
            for signature in list(self.listed[program])[:limit]
        ]
        if single_program:
            pairs = first_by(pairs, lambda pair: pair[1]).values()
        return deduplicate_by_id(
            event for pair in pairs for event in self.events_of(*pair)
        )

    def summary(self, limit):
        seen, rows = set(), []
        for program in self.active:
            selected = list(self.listed[program])[:limit]
            valid = [
                s for s in selected if s in self.transactions and base58_size(s) == 64
            ]
            counts = [
                len(self.events_of(program, signature))
                for signature in valid
                if signature not in seen
            ]
            skipped = len(valid) - len(counts)
            with_events = sum(map(bool, counts))
            rows.append(
                (
                    program,
                    len(selected),
                    len(selected) - len(valid),
                    skipped,
                    len(counts),
                    with_events,
                    sum(counts),
                )
            )
            seen.update(valid)
        return [
            *rows,
            ("total", *(sum(row[column] for row in rows) for column in range(1, 7))),
        ]

    def best_listing(self):
        def sort_key(row):
            time = block_time(row["block_time"])
            return row["slot"], time is not None, time or EPOCH

        return {
            row["signature"]: row
            for row in sorted(self.table("signature_listings"), key=sort_key)
        }

    def after_inserting(self, events):
        columns = (
            "event_id",
            "slot",
            "signature",
            "program_id",
            "event_name",
            "event_time",
        )
        existing = [
            (*map(row.get, columns), is_fallback(row["data"]), False)
            for row in self.stored
        ]
        return first_by(
            existing + [(*event[:6], event.data is None, True) for event in events],
            lambda row: row[0],
        ).values()

    def typed(self, program, name):
        definition = next(
            d for d in self.definitions if (d.program, d.name) == (program, name)
        )
        for signature, tx, payload in self.payloads():
            if payload.kind == event_discriminator(name) and (
                data := loads(decode(definition, payload.body)[0])
            ):
                yield (signature, payload.index), tx["slot"], data
