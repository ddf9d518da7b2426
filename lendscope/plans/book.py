"""Shared inputs of the report jobs for one folder and one report date."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import portfolio as pf
from lendscope.operators.kpis import week_start
from lendscope.operators.sales import ledger
from lendscope.policy import DEFAULT_POLICY, Policy, as_date
from lendscope.sources.snapshots import read_snapshot, write_snapshot
from lendscope.sources.tables import Tables


class Book:
    """The loan book of one folder as of one report date.

    Derived inputs are built lazily and once, so a job that needs the
    portfolio twice plans it once.  ``partner_ids`` scopes every input to
    those partners (a one-partner report equals that partner's slice of a
    full run).
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of=None,
        policy: Policy = DEFAULT_POLICY,
        partner_ids=None,
        portfolio_path: str | None = None,
    ):
        self.spark = spark
        self.t = Tables(spark, tables_dir, tuple(partner_ids) if partner_ids is not None else None)
        self.as_of: dt.date = as_date(as_of)
        self.policy = policy
        if portfolio_path:
            self.use_portfolio(portfolio_path)

    def keep_portfolio(self) -> str:
        """Write the portfolio to a snapshot and read it from there; returns its path."""
        path = write_snapshot(self.portfolio, f"portfolio/{self.as_of}")
        self.use_portfolio(path)
        return path

    def use_portfolio(self, path: str) -> None:
        """Read the portfolio from a kept snapshot instead of the sales feed."""
        self.__dict__["portfolio"] = read_snapshot(self.spark, path)

    @cached_property
    def ledger(self) -> DataFrame:
        """First-arrival sales rows dated up to the report date."""
        return ledger(self.t.daily_sales, self.as_of)

    @cached_property
    def ledger_week(self) -> DataFrame:
        """First-arrival sales rows of the report week only."""
        return ledger(self.t.daily_sales, self.as_of, week_start(self.as_of, self.policy))

    @cached_property
    def portfolio(self) -> DataFrame:
        return pf.merchant_portfolio(self.t.merchants, self.t.financings, self.ledger, self.policy)

    @cached_property
    def classified(self) -> DataFrame:
        return pf.classify(self.portfolio, self.policy)

    @cached_property
    def top(self) -> DataFrame:
        return pf.top_performers(self.portfolio, self.policy)
