"""Streaming reconciliation of a staging feed against a fixed origin table."""
