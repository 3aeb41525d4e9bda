"""Customer measures as they stood before each transaction, for training without the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one customer are summed in slices of this length, so that a customer
# holding a large share of all rows is spread over many tasks.
SLICE_MICROS = 60_000_000
SUMS = ["n", "amounts", "distance", "squares", "n_values", "values"]


def _sums(shift: Column) -> list[Column]:
    """What the measures are made of; spread is summed around ``shift``, which keeps its digits."""
    amount, value = F.col("Amount"), F.col("Value")
    return [F.when(amount.isNotNull(), 1).otherwise(0), F.coalesce(amount, F.lit(0.0)),
            F.coalesce(amount - shift, F.lit(0.0)), F.coalesce((amount - shift) * (amount - shift), F.lit(0.0)),
            F.when(value.isNotNull(), 1).otherwise(0), F.coalesce(value, F.lit(0.0))]


def with_earlier_measures(df: DataFrame) -> DataFrame:
    """Add the six customer measures over the same customer's strictly earlier rows.

    Rows at the same time and rows without a time never count.  Without
    earlier rows the count and totals are 0 and the averages null; the spread
    is 0 where it is undefined.  A row without a customer or a time has null
    measures, except a spread of 0.  Later rows change nothing.

    Totals of earlier slices are carried over; within its slice a row adds up
    the rows before it.
    """
    at = F.unix_micros("TransactionStartTime")
    placed = F.col("CustomerId").isNotNull() & F.col("TransactionStartTime").isNotNull()
    rows = df.where(placed).withColumns({"_at": at, "_slice": F.floor(at / F.lit(SLICE_MICROS))})
    # Amounts are compared with the customer's first one, which no later row can change.
    first = F.min(F.when(F.col("Amount").isNotNull(), F.struct("_at", "Amount")))["Amount"]
    shifts = rows.groupBy("CustomerId").agg(F.coalesce(first, F.lit(0.0)).alias("_shift"))
    rows = rows.join(shifts, "CustomerId")
    rows = rows.withColumns({f"_{name}": x for name, x in zip(SUMS, _sums(F.col("_shift")))})
    slices = rows.groupBy("CustomerId", "_slice").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in SUMS])
    before = Window.partitionBy("CustomerId").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("CustomerId", "_slice", *[
        F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_carried_{name}") for name in SUMS])
    earlier = Window.partitionBy("CustomerId", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    total = {name: F.col(f"_carried_{name}") + F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)) for name in SUMS}
    summed = rows.join(carried, ["CustomerId", "_slice"]).select(*df.columns, *[x.alias(f"_{k}") for k, x in total.items()])
    n, spread = F.col("_n"), F.col("_squares") - F.col("_distance") * F.col("_distance") / F.col("_n")
    measured = summed.select(
        *df.columns, F.col("_amounts").alias("total_transaction_amount"),
        F.when(n > 0, F.col("_amounts") / n).alias("avg_transaction_amount"),
        n.cast("long").alias("transaction_count"),
        F.when(n > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1))).otherwise(0.0).alias("std_transaction_amount"),
        F.col("_values").alias("total_value"),
        F.when(F.col("_n_values") > 0, F.col("_values") / F.col("_n_values")).alias("avg_value"))
    unplaced = df.where(~placed).withColumn("std_transaction_amount", F.lit(0.0))
    return measured.unionByName(unplaced, allowMissingColumns=True)
