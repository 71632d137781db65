"""Test suite for slotmill. Tests that use full datasets read them from ``$TEST_DATA_DIR``."""
