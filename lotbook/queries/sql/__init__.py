"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each input table must be registered as a view of the same name. A `${name}` placeholder expands to the named
statement as a subquery.
"""

import re
from pathlib import Path


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the statements in this folder and `extra_folders`, keyed by file stem, with placeholders expanded."""
    folders = (Path(__file__).parent, *extra_folders)
    templates = {
        file.stem: file.read_text()
        for folder in folders
        for file in sorted(folder.glob("*.sql"))
    }

    def render(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}
