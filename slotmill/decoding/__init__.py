"""Decode binary event bodies into JSON text or typed columns."""
