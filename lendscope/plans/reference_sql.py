"""DuckDB statements that state what a job returns, one ``.sql`` file per job.

They run over the same Parquet tables registered as views under their table
names, with the report date 2024-06-30 and default thresholds written in, and
serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


_PACKAGES = ("lendscope.plans", "lendscope.streaming")


def _files() -> dict[str, object]:
    out = {}
    for pkg in _PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        for p in folder.iterdir():
            if p.name.endswith(".sql"):
                out[p.name[:-4]] = p
    return out


def load(name: str) -> str:
    return _files()[name].read_text()


def available() -> list[str]:
    return sorted(_files())
