"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

They run the library's operators and jobs with fixed dates, and give jobs a new output directory
under ``spark.checkpoint.dir``. Each companion ``*_sql`` module holds the equivalent queries in
DuckDB SQL, which the tests use as a reference.
"""

from datetime import UTC, datetime

# The fixed current time for these queries, and the cutoff for their models' training data.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 1, 17, tzinfo=UTC)

ADMIN_CHAT = "admin"
