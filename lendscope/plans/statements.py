"""Monthly jobs for partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.operators import messaging as msg
from lendscope.operators import statements as st
from lendscope.plans.book import Book
from lendscope.plans.messaging import digest_audit
from lendscope.policy import DEFAULT_POLICY, Policy


def partner_statements(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly account statement of each partner, from the start of the sales ledger."""
    b = Book(spark, tables_dir, as_of, policy)
    return st.partner_statements(b.t.partners, b.t.financings, b.ledger, b.as_of)


def impact_scorecard(spark: SparkSession, tables_dir: str, as_of=None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A year of monthly scorecards of the programme against its goals."""
    b = Book(spark, tables_dir, as_of, policy)
    audited = digest_audit(spark, tables_dir, as_of, policy)
    return st.impact_scorecard(
        b.t.partners, b.t.credit_applications, b.t.financings, msg.digest_status(b.t.deliveries), audited, b.as_of, policy
    )
