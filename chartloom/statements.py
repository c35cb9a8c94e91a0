"""Load the ``.sql`` files next to the jobs: equivalent single-node queries in the DuckDB dialect."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path
from string import Template

PACKAGE_FOLDER = Path(__file__).parent


def find_statement_files(
    folders: Sequence[Path] = (PACKAGE_FOLDER,)
) -> dict[str, Path]:
    """Return the paths of all ``.sql`` files under ``folders``, keyed by file stem."""
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def load_statement(name: str, folders: Sequence[Path] = (PACKAGE_FOLDER,)) -> str:
    """Load the statement ``name``, recursively inlining each ``$other`` reference as a subquery."""
    files = find_statement_files(folders)

    def render_sql(stem: str) -> str:
        template = Template(files[stem].read_text(encoding="utf-8"))
        return template.substitute(
            {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
        )

    return render_sql(name)
