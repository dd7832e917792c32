"""Load the DuckDB SQL files stored alongside the queries."""

from __future__ import annotations

import re
from pathlib import Path

from lmfeed.vocabulary import installed_path

_QUERIES_DIR = Path(__file__).parent


def load_sql(path: str | Path) -> str:
    """Read the SQL at ``path`` (absolute or relative to this package) and expand its placeholders.

    ``$name`` expands to the common table expressions in ``shared/<name>.sql``, and
    ``$ranks_file`` to the path of the default vocabulary's merge ranks.
    """
    return re.sub(
        r"\$([a-z_]+)",
        _expand_placeholder,
        (_QUERIES_DIR / path).read_text(encoding="utf-8"),
    ).strip()


def _expand_placeholder(placeholder: re.Match) -> str:
    if placeholder[1] == "ranks_file":
        return installed_path("byte_bpe_50k.tiktoken").removeprefix("file:")
    return load_sql(f"shared/{placeholder[1]}.sql")
