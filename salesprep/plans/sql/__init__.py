"""Expected-result SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is an independent, brute-force statement of a job's
result over the landed tables registered as views under their table names
(``retail_lines``, ``landing_batches``, ...). The tests run both and compare.
Shared definitions (typed lines, return matches, report lines) live in their
own files and are pulled in by an ``-- include: <name>`` line.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include: "


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The full SQL of ``name`` with its includes expanded."""
    out = []
    for line in _text(name).splitlines():
        if line.startswith(_INCLUDE):
            out.append(_text(line[len(_INCLUDE):].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    shared = {"typed_lines", "return_matches", "report_lines", "removed_lines"}
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in shared)
