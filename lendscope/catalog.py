"""Every job of the package by name: functions ``job(spark, tables_dir, ...)``
of the ``plans`` and ``streaming`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from lendscope.plans import closes, cohorts, history, kpis, ledger, messaging, portfolio, quality, reports, signals, statements
from lendscope.streaming import balances
from lendscope.streaming import closes as streamed_closes
from lendscope.streaming import jobs as streams

_MODULES = (portfolio, kpis, cohorts, signals, quality, ledger, messaging, reports, streams, closes, streamed_closes, balances, history, statements)


def jobs() -> dict[str, Callable]:
    out = {}
    for m in _MODULES:
        for name, f in inspect.getmembers(m, inspect.isfunction):
            if f.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(f).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = f
    return out
