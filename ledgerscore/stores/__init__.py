"""Incrementally updated tables with idempotent batch writes."""
