"""Brute-force reference results for the built-in plans. Each function is named after the plan it verifies."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from slotmill.plans.logs import (
    COUNCIL_PROGRAM,
    KEEPER_PING,
    KEEPER_PROGRAM,
    LENDING_PROGRAM,
    TOKEN_PROGRAM,
)
from slotmill.plans.reads import PAYLOAD_PATTERNS
from slotmill.plans.shared import EXCHANGE_PROGRAM, WATCHED_WALLET
from tests.brute_force import (
    WHITESPACE,
    Chain,
    Definition,
    base58_size,
    block_time,
    contains,
    decode,
    dumps,
    event_id,
    first_by,
    deduplicate_by_id,
    group_by,
    is_fallback,
    event_discriminator,
    load_idl,
    loads,
    get_member,
    parse_log,
    decode_strict_base64,
    time_text,
    walk_json,
)


def idl_file_report(chain):
    for name, idl in chain.loaded.items():
        if idl:
            status = "in_force" if chain.idls[idl["address"]] is idl else "replaced"
            yield name, status, idl["address"], len(idl["events"]), len(
                idl.get("types") or []
            )
        else:
            yield name, (
                "invalid" if name.endswith(".json") else "ignored"
            ), None, None, None


def idl_event_catalog(chain):
    for d in chain.definitions:
        names = [f["name"] for f in d.fields]
        types = [dumps(f["type"]) for f in d.fields]
        collision_count = len(chain.by_kind[event_discriminator(d.name)]) - 1
        yield d.program, d.name, f"{chain.prefixes[d.program]}_{d.name}", event_discriminator(
            d.name
        ), d.source, names, types, collision_count


def idl_type_closure(chain):
    def get_referenced_types(fields):
        named_fields = [
            f for f in fields or [] if get_member(f, "name", str) is not None
        ]
        return {
            get_member(get_member(f.get("type"), "defined"), "name", str)
            for f in named_fields
        } - {None}

    def find_type(types, name):
        return next((t for t in types if get_member(t, "name") == name), None)

    def get_dependencies(types, name):
        body = get_member(find_type(types, name), "type")
        containers = {
            "struct": [body],
            "enum": get_member(body, "variants", list) or [],
        }.get(get_member(body, "kind", str), [])
        return set().union(
            *(
                get_referenced_types(get_member(container, "fields", list))
                for container in containers
            )
        )

    def compute_depths(types, frontier):
        depths = {}
        while frontier:
            depths |= dict.fromkeys(frontier, max(depths.values(), default=0) + 1)
            frontier = set().union(
                *(get_dependencies(types, name) for name in frontier)
            ) - set(depths)
        return depths

    for d in chain.definitions:
        for name, depth in compute_depths(
            d.types, get_referenced_types(d.fields)
        ).items():
            kind = get_member(get_member(find_type(d.types, name), "type"), "kind")
            kind = (
                "missing"
                if find_type(d.types, name) is None
                else kind if kind in ("struct", "enum") else "other"
            )
            yield d.program, d.name, name, depth, kind, name in compute_depths(
                d.types, get_dependencies(d.types, name)
            )


def program_roster(chain):
    return [
        (p, prefix, p in chain.idls, chain.statuses[p])
        for p, prefix in chain.prefixes.items()
    ]


def backfill_latest(chain):
    return [event[:8] for event in chain.backfill(1000, single_program=True)]


def backfill_full_history(chain):
    return [event[:8] for event in chain.backfill()]


def backfill_resume(chain):
    return chain.after_inserting(chain.backfill())


def backfill_missed_by_feed(chain):
    notified_signatures = {row["signature"] for row in chain.notifications}
    return [
        event[:8]
        for event in chain.backfill()
        if event.signature not in notified_signatures
    ]


def backfill_run_summary(chain):
    return chain.summary(1000)


def signature_validation(chain):
    for signature, count in Counter(
        row["signature"] for row in chain.table("signature_listings")
    ).items():
        size = base58_size(signature)
        yield signature, {None: "bad_alphabet", 64: "valid"}.get(
            size, "bad_length"
        ), size, count


def pending_signatures(chain):
    processed = set(chain.transactions) | {row["signature"] for row in chain.stored}
    listings = [
        (s, slot, program)
        for program in chain.active
        for s, slot in chain.listed[program].items()
    ]
    for signature, group in group_by(listings, lambda listing: listing[0]):
        if signature not in processed and base58_size(signature) == 64:
            yield signature, max(listing[1] for listing in group), [
                listing[2] for listing in group
            ]


def ingest_rpc_responses(chain):
    def long_or_none(value):
        return value if value is not None and -(2**63) <= value < 2**63 else None

    for row in chain.table("rpc_responses"):
        response = loads(row["response_text"])
        result = get_member(response, "result", dict)
        meta = get_member(result, "meta", dict)
        transaction = get_member(result, "transaction", dict)
        err = get_member(meta, "err")
        logs = get_member(meta, "logMessages", list)
        first_signature = (get_member(transaction, "signatures", list) or [None])[0]
        signature = first_signature if isinstance(first_signature, str) else None
        error_checks = {
            "malformed": not isinstance(response, dict),
            "rpc_error": get_member(response, "error") is not None,
            "not_found": result is None,
            "no_meta": meta is None,
            "failed": err is not None,
            "no_logs": logs is None,
            "not_json": transaction is None,
            "no_signature": signature is None,
        }
        yield (
            row["response_id"],
            next((status for status, failed in error_checks.items() if failed), "ok"),
            long_or_none(get_member(result, "slot", int)),
            long_or_none(get_member(result, "blockTime", int)),
            signature,
            None if err is None else dumps(err),
            None if logs is None else len(logs),
        )


def live_index(chain):
    return [event[:8] for event in deduplicate_by_id(chain.live)]


def live_index_restart(chain):
    return chain.after_inserting(chain.live)


def live_topic_fanout(chain):
    return [
        (event.name, event.signature, event.program, event.data, time_text(event.time))
        for event in chain.live
    ]


def shared_store_first_writer(chain):
    backfill_time = datetime(2025, 4, 1, tzinfo=timezone.utc)
    writes = [
        (*event[:6], "live") for event in chain.live if event.time < backfill_time
    ]
    writes += [(*event[:6], "backfill") for event in chain.backfill()]
    writes += [
        (*event[:6], "live") for event in chain.live if event.time >= backfill_time
    ]
    return first_by(writes, lambda row: row[0]).values()


def document_store_index(chain):
    return [
        event[:8]
        for event in first_by(chain.live, lambda event: event.signature).values()
    ]


def stream_slot_enrichment(chain):
    best_listings = chain.best_listing()
    for event in deduplicate_by_id(chain.live):
        listing = best_listings.get(event.signature, {"slot": 0, "block_time": None})
        event_time = block_time(listing["block_time"]) or event.time
        yield event.id, event.signature, event.name, listing[
            "slot"
        ], event_time, event.signature in best_listings


def stream_event_rates(chain):
    counts = Counter()
    for event in chain.live:
        window_start = event.time.replace(
            minute=event.time.minute // 30 * 30, second=0, microsecond=0
        )
        counts.update(
            (window_start - timedelta(minutes=offset), event.program, event.name)
            for offset in (0, 30)
        )
    return [(*key, count, count / 3600) for key, count in counts.items()]


def topic_consume(chain):
    def parse_timestamp(text):
        try:
            match = re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)",
                text,
                re.ASCII,
            )
            return (
                datetime.fromisoformat(text).astimezone(timezone.utc) if match else None
            )
        except (ValueError, OverflowError):
            return None

    messages = first_by(
        chain.table("topic_messages"),
        lambda m: (m["topic"], m["partition_no"], m["record_offset"]),
    )
    for key, message in messages.items():
        value = loads(message["record_value"])
        *fields, timestamp = (
            get_member(value, name, str)
            for name in ("event_name", "signature", "program_id", "timestamp")
        )
        if not isinstance(value, dict):
            yield *key, "malformed", *[None] * 5
        elif None in (*fields, timestamp, get_member(value, "data", dict)):
            yield *key, "incomplete", *[None] * 5
        elif parse_timestamp(timestamp) is None:
            yield *key, "bad_time", *[None] * 5
        else:
            yield *key, "ok", *fields, dumps(value["data"]), parse_timestamp(timestamp)


def merge_live_backfill(chain):
    merged = {event.id: (*event[:8], "live") for event in deduplicate_by_id(chain.live)}
    for event in chain.backfill():
        merged[event.id] = (*event[:8], "both" if event.id in merged else "backfill")
    return merged.values()


def redecode_fallbacks(chain):
    definitions = {(d.program, d.name): d for d in chain.definitions}
    for row in chain.stored:
        if is_fallback(row["data"]):
            definition = definitions.get(
                (row["program_id"], get_member(row["data"], "event_name", str))
            )
            data = None
            if definition and re.fullmatch("([0-9a-fA-F]{2})*", row["data"]["hex"]):
                data, _ = decode(definition, bytes.fromhex(row["data"]["hex"]))
            outcome = (
                "repaired"
                if data
                else "still_failing" if definition else "no_definition"
            )
            yield row["event_id"], row["program_id"], row["event_name"], outcome, data


def rename_prefix(chain):
    stored_ids = {row["event_id"] for row in chain.stored}
    for row in chain.stored:
        if row["event_name"].startswith("cobalt_"):
            new_name = row["event_name"].replace("cobalt_", "indigo_", 1)
            matches = (
                n
                for n in range(1000)
                if event_id(row["signature"], n, row["event_name"]) == row["event_id"]
            )
            if (ordinal := next(matches, None)) is None:
                yield row["event_id"], None, None, new_name, "no_ordinal"
            else:
                new_id = event_id(row["signature"], ordinal, new_name)
                yield row["event_id"], ordinal, new_id, new_name, (
                    "already_there" if new_id in stored_ids else "renamed"
                )


def export_import_events(chain):
    for row in chain.stored:
        if isinstance(row["data"], dict):
            yield *list(row.values())[:5], dumps(row["data"]), row[
                "event_time"
            ], time_text(row["event_time"])


def external_database_sink(chain):
    for name, group in group_by(chain.stored, lambda row: row["event_name"]):
        valid_rows = [
            row
            for row in group
            if isinstance(row["data"], dict)
            and re.fullmatch("([0-9a-f]{2})+", row["event_id"])
        ]
        yield name, len(group), len(valid_rows), 0, len(group) - len(valid_rows)


def _find_double_writes(chain):
    def get_dedup_key(row):
        content = row["data"]["hex"] if is_fallback(row["data"]) else dumps(row["data"])
        return row["signature"], row["program_id"], row["event_name"], content

    for key, group in group_by(
        (row for row in chain.stored if isinstance(row["data"], dict)), get_dedup_key
    ):
        live_ids = sorted(row["event_id"] for row in group if row["slot"] == 0)
        if duplicate_count := min(len(live_ids), len(group) - len(live_ids)):
            yield key, live_ids, sorted(
                row["event_id"] for row in group if row["slot"] != 0
            ), duplicate_count


def store_double_writes(chain):
    return [
        (*key, len(live), len(backfill), n, live[:n])
        for key, live, backfill, n in _find_double_writes(chain)
    ]


def remove_double_writes(chain):
    duplicates = {
        backfill_id: live_id
        for _, live, backfill, _ in _find_double_writes(chain)
        for backfill_id, live_id in zip(backfill, live)
    }
    removed_ids = set(duplicates.values())
    return [
        (*row[:6], row[0] in duplicates)
        for row in chain.after_inserting([])
        if row[0] not in removed_ids
    ]


def unexplained_event_ids(chain):
    logs = [
        (row["signature"], row["logs"])
        for row in chain.notifications
        if row["err"] is None
    ]
    transactions = (
        row
        for row in chain.table("chain_transactions")
        if row["signatures"] and row["meta"]
    )
    logs += [
        (row["signatures"][0], row["meta"]["log_messages"]) for row in transactions
    ]
    event_counts = Counter()
    for signature, lines in logs:
        event_counts[signature] = max(
            event_counts[signature],
            sum(len(chain.by_kind.get(p.kind, [])) for p in parse_log(lines)[0]),
        )
    for signature, unmatched in group_by(chain.after_inserting([]), lambda row: row[2]):
        ordinal, search_limit = 0, max(event_counts[signature], len(unmatched)) + 1000
        unmatched, names = {(row[0], row[4]): row for row in unmatched}, {
            row[4] for row in unmatched
        }
        while unmatched and ordinal < search_limit:
            if [
                name
                for name in names
                if unmatched.pop((event_id(signature, ordinal, name), name), None)
            ]:
                search_limit = max(search_limit, ordinal + 1001)
            ordinal += 1
        yield from (
            (*row[:6], ordinal, "disproved" if event_counts[signature] else "unproven")
            for row in unmatched.values()
        )


def concurrent_store_writers(chain):
    """Map each event ID to its acceptable rows, since either writer may insert first."""
    repaired_ids = {row[0] for row in redecode_fallbacks(chain) if row[3] == "repaired"}
    writes = [(*event[:6], "live") for event in deduplicate_by_id(chain.live)]
    writes += [(*event[:6], "backfill") for event in chain.backfill()]
    allowed_rows = {
        row_id: [
            (*row[:6], row[6] if len(group) == 1 else "both", False) for row in group
        ]
        for row_id, group in group_by(writes, lambda row: row[0])
    }
    return allowed_rows | {
        row[0]: [(*row[:6], "stored", row[0] in repaired_ids)]
        for row in chain.after_inserting([])
    }


def adopt_six_column_store(chain):
    valid_definitions = [
        d for d in chain.definitions if chain.statuses[d.program] != "invalid_id"
    ]
    definitions_by_name = dict(
        group_by(valid_definitions, lambda d: f"{chain.prefixes[d.program]}_{d.name}")
    )
    for row in chain.table("stored_events"):
        candidates = sorted(
            {d.program for d in definitions_by_name.get(row["event_name"], [])}
        )
        listed = [
            program
            for program in candidates
            if row["slot"] and row["signature"] in chain.listed[program]
        ]
        if len(candidates) <= 1:
            program, outcome = (
                (candidates[0], "by_name") if candidates else (None, "unknown")
            )
        else:
            program, outcome = (
                (listed[0], "by_listing") if len(listed) == 1 else (None, "ambiguous")
            )
        yield *(row | {"program_id": program}).values(), outcome, candidates


def ingest_log_frames(chain):
    for row in chain.table("log_frames"):
        frame = loads(row["frame_text"])
        result = get_member(get_member(frame, "params"), "result")
        slot = get_member(get_member(result, "context"), "slot", int)
        value = get_member(result, "value")
        signature, err, logs = (
            get_member(value, "signature", str),
            get_member(value, "err"),
            get_member(value, "logs", list),
        )
        error_checks = {
            "malformed": not isinstance(frame, dict),
            "rpc_error": get_member(frame, "error") is not None,
            "not_notification": get_member(frame, "method") != "logsNotification",
            "no_slot": slot is None
            or not 0 <= slot < 2**63
            or re.search(r'"slot":\s*-0\b', row["frame_text"]),
            "no_signature": signature is None,
            "no_logs": logs is None or not all(isinstance(line, str) for line in logs),
        }
        if status := next(
            (name for name, failed in error_checks.items() if failed), None
        ):
            yield row["frame_id"], row["received_at"], status, *[None] * 4
        else:
            status, error_json = ("ok", None) if err is None else ("failed", dumps(err))
            yield row["frame_id"], row[
                "received_at"
            ], status, slot, signature, error_json, logs


def _load_candidate_idls(chain):
    loaded = {
        row["file_name"]: load_idl(*row.values())
        for row in chain.table("idl_candidates", "file_name")
    }
    return {name: idl for name, idl in loaded.items() if idl}


def _with_idls(chain, idls):
    new_chain = Chain(chain.folder)
    new_chain.idls, new_chain.transactions = idls, chain.transactions
    return new_chain


def reindex_after_idl_upgrade(chain):
    upgraded = _with_idls(
        chain,
        chain.idls
        | {idl["address"]: idl for idl in _load_candidate_idls(chain).values()},
    )
    before, after = (
        {event.id: event[:8] for event in version.backfill()}
        for version in (chain, upgraded)
    )
    for row_id, row in (before | after).items():
        if row_id in before and row_id in after:
            yield *row, "kept" if before[row_id] == row else "updated"
        else:
            yield *row, "added" if row_id in after else "removed"


def idl_upgrade_impact(chain):
    def decode_with_status(definition, body):
        data = definition and decode(definition, body)[0]
        return "decoded" if data else "fallback" if definition else "unmatched", data

    payloads = chain.payloads()
    for name, idl in _load_candidate_idls(chain).items():
        program = idl["address"]
        versions = (chain, _with_idls(chain, {program: idl}))
        old, new = (
            {
                event_discriminator(d.name): d
                for d in version.definitions
                if d.program == program
            }
            for version in versions
        )
        for signature, _, payload in payloads if base58_size(program) == 32 else ():
            before, after = (
                decode_with_status(version.get(payload.kind), payload.body)
                for version in (old, new)
            )
            if before != after:
                event_name = (old | new)[payload.kind].name
                yield name, signature, payload.index, program, event_name, before[
                    0
                ], after[0], before[1], after[1]


def publish_unsent_events(chain):
    def get_dedup_key(event):
        content = (
            event["data"]["hex"] if is_fallback(event["data"]) else dumps(event["data"])
        )
        return (
            *(
                get_member(event, name, str)
                for name in ("event_name", "signature", "program_id")
            ),
            content,
        )

    messages = first_by(
        chain.table("topic_messages"), lambda row: tuple(row.values())[:3]
    ).values()
    values = [loads(message["record_value"]) for message in messages]
    sent_counts = Counter(
        get_dedup_key(value)
        for value in values
        if get_member(value, "data", dict) is not None
    )
    for key, group in group_by(
        (row for row in chain.stored if isinstance(row["data"], dict)), get_dedup_key
    ):
        live_count = sum(row["slot"] == 0 for row in group)
        data = dumps(min(group, key=lambda row: row["event_id"])["data"])
        yield from [(*key[:3], data)] * (
            max(live_count, len(group) - live_count) - sent_counts[key]
        )


def program_error_causes(chain):
    def find_failed_call(lines):
        stack = []
        for line in filter(None, lines or []):
            if match := re.fullmatch(r"Program ([A-Za-z0-9]+) invoke \[[0-9]+\]", line):
                stack.append([match[1], None])
            elif stack and (
                match := re.fullmatch(
                    r"Program [A-Za-z0-9]+ failed: (.*)", line, re.DOTALL
                )
            ):
                return *stack[-1], match[1]
            elif stack and re.fullmatch(r"Program [A-Za-z0-9]+ success", line):
                stack.pop()
            elif (
                stack
                and stack[-1][1] is None
                and line.startswith("Program log: Instruction: ")
            ):
                stack[-1][1] = line.removeprefix("Program log: Instruction: ")
        return None, None, None

    for signature, tx in chain.transactions.items():
        if tx["err"] is not None:
            program, instruction, message = find_failed_call(tx["log_messages"])
            code_match = re.fullmatch(
                "custom program error: 0x([0-9a-fA-F]{1,8})", message or ""
            )
            code = code_match and int(code_match[1], 16)
            errors = get_member(chain.idls.get(program), "errors", list) or []
            names = [
                get_member(error, "name", str)
                for error in errors
                if code_match and get_member(error, "code", int) == code
            ]
            name = next((name for name in names if name is not None), None)
            yield signature, tx["slot"], program, instruction, message, code, name


def event_id_divergence(chain):
    notifications = first_by(
        (row for row in chain.notifications if row["err"] is None),
        lambda row: row["signature"],
    )
    live = {
        (e.signature, e.index, e.program, e.name): e
        for e in chain.live_events(notifications.values())
    }
    for event in chain.backfill():
        join_key = (event.signature, event.index, event.program, event.name)
        if join_key in live and live[join_key].ordinal != event.ordinal:
            yield *join_key, event.ordinal, live[join_key].ordinal, event.id, live[
                join_key
            ].id


def extract_payloads(chain):
    return [
        (s, p.index, tx["slot"], p.kind, p.body.hex()) for s, tx, p in chain.payloads()
    ]


def data_line_audit(chain):
    def classify_line(tx, index, line):
        if tx["err"] is not None:
            return "failed_transaction"
        if line[13:14] != " ":
            return "no_space"
        if (raw := decode_strict_base64(line[14:].strip(WHITESPACE))) is None or len(
            raw
        ) < 8:
            return "bad_base64" if raw is None else "too_short"
        payload = next(payload for payload in tx["payloads"] if payload.index == index)
        results = [
            decode(definition, payload.body)[0]
            for definition in chain.matching(payload)
        ]
        return (
            "decoded"
            if any(results)
            else "fallback" if results else "unknown_discriminator"
        )

    signatures_by_outcome = defaultdict(list)
    for signature, tx in chain.transactions.items():
        for index, line in enumerate(tx["log_messages"] or []):
            if line and line.startswith("Program data:"):
                signatures_by_outcome[classify_line(tx, index, line)].append(signature)
    return [
        (outcome, len(signatures), len(set(signatures)))
        for outcome, signatures in signatures_by_outcome.items()
    ]


def unknown_discriminators(chain):
    unknown = [
        (s, tx["slot"], len(p.body), p)
        for s, tx, p in chain.payloads()
        if not chain.matching(p)
    ]
    for key, group in group_by(
        unknown, lambda item: (item[3].emitter or "none", item[3].kind)
    ):
        signatures, slots, lengths, _ = zip(*group)
        yield *key, len(group), len(set(signatures)), min(slots), max(slots), min(
            lengths
        ), max(lengths)


def decode_fallbacks(chain):
    for signature, _, p in chain.payloads():
        for d in chain.matching(p):
            if reason := decode(d, p.body)[1]:
                yield signature, p.index, d.program, d.name, p.body.hex().upper(), len(
                    p.body
                ), len(d.fields), reason


def decode_legacy_signed(chain):
    for signature, _, payload in chain.payloads():
        for d in chain.matching(payload):
            data, reason = decode(d, payload.body, legacy=True)
            yield signature, payload.index, d.program, d.name, data, reason == "negative"


def decode_drift_daily(chain):
    counts = defaultdict(lambda: [0, 0, 0])
    for _, tx, payload in chain.payloads():
        if payload.emitter in chain.idls and (
            timestamp := block_time(tx["block_time"])
        ):
            emitter_defs = [
                d
                for d in chain.by_kind.get(payload.kind, [])
                if d.program == payload.emitter
            ]
            counts[payload.emitter, timestamp.date()][
                (
                    2
                    if not emitter_defs
                    else 0 if decode(emitter_defs[0], payload.body)[0] else 1
                )
            ] += 1
    return [
        (*key, *totals, sum(totals[1:]) / sum(totals)) for key, totals in counts.items()
    ]


def emitter_attribution(chain):
    for signature, _, p in chain.payloads():
        defined_by_emitter = any(
            d.program == p.emitter for d in chain.by_kind.get(p.kind, [])
        )
        other_programs = [
            d.program for d in chain.matching(p) if d.program != p.emitter
        ]
        yield signature, p.index, p.emitter, p.depth, defined_by_emitter, other_programs


def program_call_graph(chain):
    calls = [
        call | {"signature": s}
        for s, tx in chain.transactions.items()
        for call in tx["calls"]
    ]
    for edge, group in group_by(calls, lambda call: (call["caller"], call["callee"])):
        statuses = [call["end"] for call in group]
        signatures = {call["signature"] for call in group}
        yield *edge, len(group), len(signatures), statuses.count(
            "failed"
        ), statuses.count(None), sum(c["cost"] for c in group)


def decode_typed_transfers(chain):
    for event_key, slot, data in chain.typed(TOKEN_PROGRAM, "Transfer"):
        yield *event_key, slot, data["from"], data["to"], int(data["amount"])


def decode_typed_swaps(chain):
    for event_key, _, d in chain.typed(EXCHANGE_PROGRAM, "SwapExecuted"):
        amounts = int(d["base_amount"]), int(d["quote_amount"])
        pool_fields = d["fee_bps"], d["sqrt_price"], d["inventory"], d["tick"]
        yield *event_key, d["pool"], d["trader"], d["side"][
            "variant"
        ], *amounts, *pool_fields


def decode_typed_proposals(chain):
    for event_key, _, d in chain.typed(COUNCIL_PROGRAM, "ProposalCreated"):
        text_fields = d["title"], d["summary"], d["choices"], d["attachment"]
        yield *event_key, d["proposal_no"], *text_fields, d["quorum"] and int(
            d["quorum"]
        ), d["urgent"]


def decode_typed_loans(chain):
    for event_key, _, d in chain.typed(LENDING_PROGRAM, "LoanOpened"):
        terms, pledge = d["terms"], d["terms"]["pledge"]
        term_fields = (
            int(terms["principal"]),
            terms["rate_bps"],
            terms["due"] and int(terms["due"]),
        )
        schedule = map(d["schedule"].get, ("variant", "payments", "gap_days", "days"))
        yield *event_key, d["borrower"], *term_fields, pledge["vault"], int(
            pledge["amount"]
        ), *schedule, d["limits"]


def register_custom_event(chain):
    ping = Definition(
        KEEPER_PROGRAM,
        "KeeperPing",
        [{"name": n, "type": t} for n, t in KEEPER_PING],
        [],
        None,
    )
    for signature, _, p in chain.payloads():
        if p.kind == event_discriminator(ping.name):
            data, _ = decode(ping, p.body)
            name = f"{chain.prefixes.get(KEEPER_PROGRAM, 'default')}_{ping.name}"
            yield signature, p.index, name, data, None if data else p.body.hex().upper()


def typed_event_tables(chain):
    tables = defaultdict(list)
    for _, _, payload in chain.payloads():
        for d in chain.matching(payload):
            if data := decode(d, payload.body)[0]:
                tables[d.program, d.name].append(loads(data))
    for d in chain.definitions:
        for name, field_type in {f["name"]: f["type"] for f in d.fields}.items():
            if values := [row[name] for row in tables[d.program, d.name]]:
                is_integer = isinstance(field_type, str) and re.fullmatch(
                    "[ui](8|16|32|64)", field_type
                )
                aggregates = [
                    agg(map(int, values)) if is_integer else None
                    for agg in (min, max, sum)
                ]
                yield d.program, d.name, name, len(values), values.count(
                    None
                ), *aggregates


def address_mentions(chain):
    for row in chain.stored:
        members = (
            walk_json(row["data"], None, "{}.{}".format)
            if isinstance(row["data"], dict)
            else ()
        )
        if paths := sorted(path for path, value in members if value == WATCHED_WALLET):
            yield row["event_id"], row["event_name"], row["event_time"], paths


def payload_field_profile(chain):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    occurrences = defaultdict(list)
    for row in chain.stored:
        if isinstance(row["data"], dict) and not is_fallback(row["data"]):
            for path, value in walk_json(row["data"], None, "{}[]".format):
                occurrences[
                    row["event_name"], path, json_types.get(type(value), "null")
                ].append((row["event_time"], row["event_id"]))
    return [
        (*key, len(group), len(set(group)), min(group)[0], max(group)[0])
        for key, group in occurrences.items()
    ]


def metrics_snapshot(chain):
    def classify_operation(op):
        if op["kind"] != "db_insert" or not op["failed"]:
            return op["kind"]
        return (
            "duplicate"
            if re.search("UNIQUE constraint|duplicate", op["error_text"] or "")
            else "refused"
        )

    operations = first_by(chain.table("indexer_ops"), lambda op: op["op_id"]).values()
    counts = Counter(map(classify_operation, operations))
    times = [row["received_at"] for row in chain.notifications]
    elapsed_seconds = (max(times) - min(times)).total_seconds() if times else 0
    yield (
        len(chain.live),
        dumps(Counter(event.program for event in chain.live)),
        dumps(Counter(event.name for event in chain.live)),
        len(times),
        sum(row["err"] is not None for row in chain.notifications),
        counts["ws_reconnect"],
        counts["rpc_call"],
        sum(op["kind"] == "rpc_call" and bool(op["failed"]) for op in operations),
        int(elapsed_seconds),
        len(chain.live) / elapsed_seconds if elapsed_seconds else 0.0,
        counts["db_insert"],
        counts["refused"],
        counts["duplicate"],
        sum(event.data is None for event in chain.live),
    )


def insert_outcomes(chain):
    stored_ids = {row["event_id"] for row in chain.stored}
    for name, events in group_by(chain.live, lambda event: event.name):
        new_ids = [event.id for event in events if event.id not in stored_ids]
        yield name, len(events), len(set(new_ids)), len(events) - len(new_ids), len(
            new_ids
        ) - len(set(new_ids))


def components(edges):
    """Map each node to its connected component. Nodes in the same component share one set object."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        if component_by_node[source] is not component_by_node[target]:
            smaller, larger = sorted(
                (component_by_node[source], component_by_node[target]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def wallet_clusters(chain):
    return [
        (node, min(group), len(group))
        for node, group in components([t[:2] for t in chain.transfers]).items()
    ]


def compute_page_ranks(edges):
    edges = {(source, target) for source, target in edges if source != target}
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        previous_scores, scores = scores, {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            scores[target] += 0.85 * previous_scores[source] / out_degree[source]
    return [(node, scores[node], in_degree[node], out_degree[node]) for node in nodes]


def wallet_rank(chain):
    return compute_page_ranks(transfer[:2] for transfer in chain.transfers)


def trails(edges, origin):
    """Return each reachable node's earliest arrival and minimum hops, using edge-based BFS over time-ordered paths."""
    frontier, hops, depth = {edge for edge in edges if edge[0] == origin}, {}, 0
    out_edges = dict(group_by(edges, lambda edge: edge[0]))
    while frontier:
        depth += 1
        hops |= dict.fromkeys(frontier, depth)
        frontier = {
            edge
            for _, node, time in frontier
            for edge in out_edges.get(node, [])
            if edge[2] >= time
        } - set(hops)
    in_edges = group_by(
        (edge for edge in hops if edge[1] != origin), lambda edge: edge[1]
    )
    return [
        (node, min(edge[2] for edge in group), min(map(hops.get, group)))
        for node, group in in_edges
    ]


def fund_tracing(chain):
    return trails(
        [(t[0], t[1], t[3]) for t in chain.transfers if t[2] > 0], WATCHED_WALLET
    )


def store_retention(chain):
    for *row, _, is_new in chain.after_inserting(chain.backfill()):
        if is_new or row[5] >= datetime(2025, 3, 28, tzinfo=timezone.utc):
            yield row[0], "added" if is_new else "kept", *row[1:]
        else:
            yield row[0], "expired", *[None] * 5


def live_index_counters(chain):
    new_ids = {event.id for event in chain.live} - {
        row["event_id"] for row in chain.stored
    }
    yield "transactions_total", "all", len(chain.notifications)
    yield "transactions_failed", "all", sum(
        row["err"] is not None for row in chain.notifications
    )
    yield "events_total", "all", len(chain.live)
    yield "decode_failures", "all", sum(event.data is None for event in chain.live)
    yield "db_inserts", "all", len(new_ids)
    yield "duplicate_events", "all", len(chain.live) - len(new_ids)
    yield from (
        ("events_by_program", *count)
        for count in Counter(event.program for event in chain.live).items()
    )
    yield from (
        ("events_by_type", *count)
        for count in Counter(event.name for event in chain.live).items()
    )


def parsed_payload_search(chain):
    for pattern_id, pattern in enumerate(PAYLOAD_PATTERNS, 1):
        yield from (
            (pattern_id, *row.values())[:-1]
            for row in chain.stored
            if contains(row["data"], pattern)
        )


def restore_events_from_queue(chain):
    def get_dedup_key(value):
        content = (
            (value["data"]["hex"],)
            if is_fallback(value["data"])
            else dumps(value["data"])
        )
        return value["signature"], value["program_id"], value["event_name"], content

    yield from ((*row.values(), False) for row in chain.table("stored_events"))
    stored_signatures = {row["signature"] for row in chain.stored}
    restorable = []
    for row in sorted(
        chain.table("topic_messages"),
        key=lambda row: (row["appended_at"], *list(row.values())[:3]),
    ):
        value = loads(row["record_value"])
        fields = [
            get_member(value, key, str)
            for key in ("signature", "program_id", "event_name")
        ]
        if (
            None not in [*fields, get_member(value, "data", dict)]
            and base58_size(fields[0]) == 64
            and fields[0] not in stored_signatures
        ):
            restorable.append(value | {"sent": row["appended_at"]})
    for signature, events in group_by(
        first_by(restorable, get_dedup_key).values(), lambda value: value["signature"]
    ):
        for ordinal, value in enumerate(events):
            restored_id = event_id(signature, ordinal, value["event_name"])
            yield restored_id, 0, *get_dedup_key(value)[:3], dumps(
                value["data"]
            ), value["sent"], True


def compute_cost_by_instruction(chain):
    def sum_nested_costs(call):
        return sum(
            sum_nested_costs(inner) if inner["cost"] is None else inner["cost"]
            for inner in call["inner"]
        )

    calls = []
    for tx in chain.transactions.values():
        stack = []
        for line in filter(None, tx["log_messages"] or []):
            if match := re.fullmatch(r"Program ([A-Za-z0-9]+) invoke \[[0-9]+\]", line):
                calls.append({"id": match[1], "cost": None, "inner": []})
                if stack:
                    stack[-1]["inner"].append(calls[-1])
                stack.append(calls[-1])
            elif not stack:
                continue
            elif re.fullmatch(
                r"Program [A-Za-z0-9]+ (success|failed: .*)", line, re.DOTALL
            ):
                stack.pop()
            elif line.startswith("Program log: Instruction: "):
                stack[-1].setdefault("name", line[26:])
            elif match := re.fullmatch(
                r"Program (\w+) consumed ([0-9]{1,18}) of [0-9]{1,18} compute units",
                line,
            ):
                stack[-1]["cost"] = (
                    int(match[2]) if match[1] == stack[-1]["id"] else stack[-1]["cost"]
                )
    for key, group in group_by(
        calls, lambda call: (call["id"], call.get("name", "none"))
    ):
        metered = [call for call in group if call["cost"] is not None]
        self_costs = [call["cost"] - sum_nested_costs(call) for call in metered]
        yield *key, len(group), len(metered), sum(
            call["cost"] for call in metered
        ), sum(self_costs), max(self_costs, default=None)
