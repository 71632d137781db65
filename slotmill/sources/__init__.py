"""Readers for landing tables, IDL folders, raw RPC responses and streams, all with explicit schemas."""
