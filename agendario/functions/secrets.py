"""Credential masking for error messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, to_column

# Parameter names whose values are masked, in order, and the maximum length of a logged message.
SECRET_NAMES = ("token", "key", "password", "apikey")
MAX_ERROR_CHARS = 300

# Whitespace in error messages, for use inside a regex character class.
ERROR_WHITESPACE_CHARS = r"\t-\r\p{Z}\x{FEFF}"


def mask_secrets(text: ColumnOrName) -> Column:
    """Replace ``name=value`` with ``name=***`` for each secret name, ignoring case.

    A value ends at ``&`` or whitespace. Bearer tokens and JSON fields are not detected.
    """
    masked = to_column(text)
    for name in SECRET_NAMES:
        masked = F.regexp_replace(
            masked, f"(?i){name}=[^&{ERROR_WHITESPACE_CHARS}]*", f"{name}=***"
        )
    return masked


def redact(text: ColumnOrName, max_chars: int = MAX_ERROR_CHARS) -> Column:
    """Mask secrets in the full text, then truncate it to ``max_chars``."""
    return F.substring(mask_secrets(text), 1, max_chars)
