"""Incremental processing of arriving data: restartable, idempotent keyed upserts."""
