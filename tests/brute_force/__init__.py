"""Brute-force, single-machine reference implementations, written directly from the definitions."""
