"""Shared SQL fragments and expression builders for the DuckDB queries."""

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

SPACE = r"\t-\r\x{85}\p{Z}"
MONTHS = "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre"

REQUESTS = "(SELECT * FROM queries_log WHERE NOT es_comando)"
TIMED_REQUESTS = "(SELECT * FROM queries_log WHERE NOT es_comando AND ts IS NOT NULL)"
VALID_MESSAGES = f"""(
    SELECT DISTINCT * FROM chat_messages
    WHERE chat_id IS NOT NULL AND regexp_matches(text, '[^{SPACE}]')
)"""


def day(ts: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"({ts} AT TIME ZONE 'UTC')::DATE"


def week(ts: str) -> str:
    """Truncate a timestamp to the Monday of its UTC week."""
    return f"date_trunc('week', {day(ts)})::DATE"


def truncate_timestamp(unit: str, ts: str) -> str:
    """Truncate a timestamp to ``unit``, such as hour or minute, in UTC."""
    return f"(date_trunc('{unit}', {ts} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def millis_between(start: str, end: str) -> str:
    """Compute the milliseconds from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000)::BIGINT"


def percentage(part: str, total: str, decimals: int) -> str:
    """Compute a percentage, rounding half up with integer arithmetic."""
    scale = 10**decimals
    return f"((({part}) * {200 * scale} + ({total})) // nullif(2 * ({total}), 0))::DOUBLE / {scale}"


def trim_to_null(text: str) -> str:
    """Trim Unicode whitespace and convert empty strings to null."""
    return f"nullif(regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g'), '')"


def normalize_text(text: str) -> str:
    """Collapse whitespace, then trim and lowercase the text."""
    return f"lower(trim(regexp_replace({text}, '[{SPACE}]+', ' ', 'g')))"


def fold_case_and_accents(text: str) -> str:
    """Lowercase the text and strip accents."""
    return f"strip_accents(lower({text}))"


def words(text: str) -> str:
    """Tokenize the text into lowercase words without accents."""
    return rf"regexp_extract_all({fold_case_and_accents(text)}, '[\pL\pN]+')"


def citations(text: str) -> str:
    """Extract the list of Markdown link targets."""
    return rf"regexp_extract_all({text}, '\]\(([^)]+)\)', 1)"


def mask_credentials(text: str) -> str:
    """Replace token, key and password values with ``***``."""
    for name in ("token", "key", "password", "apikey"):
        text = rf"regexp_replace({text}, '{name}=[^&\t-\r\p{{Z}}\x{{FEFF}}]*', '{name}=***', 'gi')"
    return text


def month_number(month_name: str) -> str:
    """Convert a Spanish month name to its number."""
    return f"list_position(string_split('{MONTHS}', '|'), {month_name})"


def infer_year(ts: str, month: str, day_of_month: str) -> str:
    """Infer the earliest year that puts the month and day on or after ``ts`` minus 30 days."""
    start = f"({day(ts)} - 30)"
    return f"year({start}) + (({month}, {day_of_month}) < (month({start}), day({start})))::INT"
