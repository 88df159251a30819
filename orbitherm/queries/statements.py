"""Reference SQL implementations of the queries, for DuckDB over the same tables.

The statements favor simplicity and correctness over scalability. A `$name` placeholder expands
to another statement, a shared fragment in `sql/parts/`, or an entry in `_SUBSTITUTIONS`.
"""

import re
from importlib.resources import files

from orbitherm.features import layout
from orbitherm.models.windows import MAX_ROWS, holdout_positions
from orbitherm.sources.feeds import FEEDS

_SQL_DIR = files(__package__) / "sql"

_SUBSTITUTIONS = {
    "command_groups": str(layout.COMMAND_GROUPS),
    "command_pairs": str([list(pair) for pair in layout.COMMAND_PAIRS]),
    "event_keywords": str(layout.EVENT_KEYWORDS),
    "pointing_types": str(layout.POINTING_TYPES),
    "feature_names": str(list(layout.FEATURES)),
    "holdout_positions": str(
        [holdout_positions(n_rows) for n_rows in range(1, MAX_ROWS + 1)]
    ),
    # CTEs that shadow the six feed tables and filter out late-arriving rows.
    "on_time_feeds": ", ".join(
        f"{feed.table} AS (FROM main.{feed.table}"
        f" WHERE received_at <= epoch_ms({feed.time}) + INTERVAL 24 HOUR)"
        for feed in FEEDS.values()
    ),
    # SELECT lists that unpack a `counts` array into named columns.
    **{
        f"{column}_by_name": ", ".join(
            f"counts[{i}] AS {name}" for i, name in enumerate(names, 1)
        )
        for column, names in layout.ARRAY_FEATURES.items()
    },
}


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Load the named SQL statement or fragment and recursively expand its placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        return _SUBSTITUTIONS.get(match[1]) or f"(\n{render_statement(match[1])})"

    template_dir = _SQL_DIR if has_statement(name) else _SQL_DIR / "parts"
    return re.sub(
        r"\$([a-z_]+)", expand_placeholder, (template_dir / f"{name}.sql").read_text()
    )
