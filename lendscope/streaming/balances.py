"""Running loan balances: keyed state per merchant, and a table that each batch updates."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lendscope.policy import DEFAULT_POLICY, LIVE_STATUSES, PAID, Policy
from lendscope.schemas import MONEY
from lendscope.sources.tables import Tables
from lendscope.streaming.jobs import sales_stream
from lendscope.streaming.store import BatchStore, latest_per_key, run_available_now, stream_root

# per merchant, the counted row of each day: its id, loan, repayment in cents and the loan's total due in cents
_COUNTED = "days array<int>, ids array<long>, loans array<string>, cents array<long>, due array<long>"
_UPDATES = "financing_id string, cents long, days int, paid_on int"

BALANCES = StructType(
    [
        StructField("financing_id", StringType(), False),
        StructField("repaid", MONEY),
        StructField("status", StringType()),
        StructField("paid_on", DateType()),
    ]
)


def updated_loans(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The balances that a merchant's new rows change.

    The lowest id of a day counts, so a replayed row changes nothing and a
    late one may replace another.  A merchant has one counted row per calendar day.
    """
    counted = {day: row for day, *row in zip(*state.get)} if state.exists else {}
    changed = set()
    for frame in frames:
        for day, *row in zip(*(frame[c].tolist() for c in ("day", "id", "financing_id", "cents", "due"))):
            held = counted.get(day)
            if held is None or row[0] < held[0]:
                counted[day] = row
                changed |= {row[1], held[1]} if held else {row[1]}
    state.update(tuple(map(list, zip(*((day, *row) for day, row in sorted(counted.items()))))))
    sums = {loan: [0, 0, None] for loan in changed}
    for day, (_, loan, cents, due) in sorted(counted.items()):
        if loan in sums:
            total = sums[loan]
            total[0], total[1] = total[0] + cents, total[1] + 1
            if total[2] is None and total[0] >= due:
                total[2] = day
    # as objects, since a merchant has few loans and column types would take longer than its sums
    yield pd.DataFrame([(loan, *total) for loan, total in sums.items()], columns=["financing_id", "cents", "days", "paid_on"], dtype=object)


def stream_balances(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    policy: Policy = DEFAULT_POLICY,
    root: str | None = None,
    source: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running repaid total per loan from the sales stream, with the PAID
    transition and the payoff date.

    Spark's state store holds each merchant's counted days.  Every batch emits
    the balances it changes, in update mode, and writes them to the table at
    ``<root>/balances``, whose latest row per loan is the result.  A loan's
    sales are those of one merchant."""
    root = stream_root(spark, "stream_balances", root)
    balances = BatchStore(f"{root}/balances", BALANCES)
    balances.create(spark)
    loans = Tables(spark, tables_dir).financings.select("financing_id", "total_repayment_amount", "status")
    due = loans.select("financing_id", (F.col("total_repayment_amount") * 100).cast("long").alias("due"))
    rows = sales_stream(spark, tables_dir, source, max_files).join(due, "financing_id", "left").select(
        "merchant_id", "id", "financing_id", F.unix_date("sale_date").alias("day"),
        (F.col("repayment_amount") * 100).cast("long").alias("cents"), F.coalesce("due", F.lit(2**62)).alias("due"),
    )
    updates = rows.groupBy("merchant_id").applyInPandasWithState(
        updated_loans, _UPDATES, _COUNTED, "update", GroupStateTimeout.NoTimeout
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        full = F.col("repaid") >= F.col("total_repayment_amount")
        status = F.when(F.col("status").isin(*LIVE_STATUSES) & full, F.lit(PAID)).otherwise(F.col("status"))
        known = batch.join(loans, "financing_id").withColumn("repaid", (F.col("cents") / 100).cast(MONEY))
        # a loan that lost its only day to another one has no balance any more
        shown = known.withColumn("status", F.when(F.col("days") > 0, status))
        balances.write(shown.withColumn("paid_on", F.date_from_unix_date("paid_on")), batch_id)

    run_available_now(updates, process, f"{root}/_checkpoint", "stream_balances", "update")
    return latest_per_key(balances.read(spark), ["financing_id"]).filter("status IS NOT NULL")
