"""Table definitions, readers and idempotent writers."""
