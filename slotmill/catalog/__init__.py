"""Indexing metadata: interface descriptions (IDLs), event layouts, programs and their event-name prefixes."""
