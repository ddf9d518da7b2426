"""lendscope: Spark jobs for revenue-based merchant lending portfolios.

Partners (delivery and payment platforms) lend to their merchants, who repay a
share of their daily sales.  The package turns the loan book, the daily sales
feed, the repayment event stream and the partner messaging log into partner
KPIs, portfolio health signals, ideal-customer profiles, lead lists, weekly
report text and idempotent ledger updates.

Every operator is a function from DataFrames to a DataFrame that handles all
partners at once for an explicit report date; the ``plans`` modules wire them
to Parquet tables and the ``streaming`` modules keep results current from
streams.
"""

__version__ = "0.1.0"
