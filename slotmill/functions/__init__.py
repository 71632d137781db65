"""Scalar functions for base58, binary decoding, event ids, JSON, log lines and UTC timestamps."""
