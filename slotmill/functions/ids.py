"""Discriminators, prefixed names and the deterministic ids that make writes idempotent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event's discriminator is the leading bytes of SHA-256(namespace + event name).
EVENT_NAMESPACE = "event:"
DISCRIMINATOR_BYTES = 8


def discriminator(definition_name: Column | str) -> Column:
    """Return the discriminator that prefixes every payload of an event, as 16 lowercase hex digits."""
    digest = F.sha2(F.concat(F.lit(EVENT_NAMESPACE), definition_name), 256)
    return F.substring(digest, 1, 2 * DISCRIMINATOR_BYTES)


def prefixed_name(prefix: Column | str, definition_name: Column | str) -> Column:
    """Return the name under which an event is stored and published."""
    return F.concat_ws("_", prefix, definition_name)


def _event_id_sql(signature: str, ordinal: str, event_name: str) -> str:
    return f"sha2(concat({signature}, '_', cast({ordinal} AS string), '_', {event_name}), 256)"


def event_id(
    signature: str = "signature",
    ordinal: str = "ordinal",
    event_name: str = "event_name",
) -> Column:
    """Return the hex SHA-256 of the signature, the event's ordinal within the transaction and its prefixed name."""
    return F.expr(_event_id_sql(signature, ordinal, event_name))


def recover_ordinal(limit: int) -> Column:
    """Recover the ordinal of a stored ``event_id`` by brute force over ``range(limit)``. Keep ``limit`` small."""
    branches = (
        f"WHEN {_event_id_sql('signature', str(i), 'event_name')} THEN {i}"
        for i in range(limit)
    )
    return F.expr(f"CASE event_id {' '.join(branches)} END")
