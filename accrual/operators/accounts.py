"""Interest of a wallet shared out to the accounts in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_interest(paid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each payout apportioned to the user's accounts by their share of that day's balance.

    ``paid`` are payouts (see interest.payouts) and ``accounts`` account days (see balances.account_days). An
    account takes part from its first day on, with the balance of its last active day; events without an
    account form one of their own. An overdrawn account gets a negative share.

    Payout dates and account days are put in one order for each account, and the last balance is carried
    forward to the payout dates, rather than joining every payout with every earlier day.
    """
    opened = accounts.groupBy("user_id", "account_id").agg(F.min("date").alias("opened"))
    asked = paid.join(opened, "user_id").where(F.col("opened") <= F.col("date")).select(
        "user_id", "account_id", "date", F.lit(None).cast(accounts.schema["balance"].dataType).alias("account_balance"),
        F.col("balance").alias("total"), "interest_amount",
    )
    known = accounts.select(
        "user_id", "account_id", "date", F.col("balance").alias("account_balance"),
        F.lit(None).cast(paid.schema["balance"].dataType).alias("total"),
        F.lit(None).cast(paid.schema["interest_amount"].dataType).alias("interest_amount"),
    )
    # On a payout date the account's own row of that day comes first.
    order = Window.partitionBy("user_id", "account_id").orderBy("date", F.col("total").isNotNull())
    filled = known.unionByName(asked).withColumn("account_balance", F.last("account_balance", ignorenulls=True).over(order))
    share = F.col("account_balance").cast("double") / F.col("total").cast("double")
    return filled.where(F.col("total").isNotNull()).select(
        "user_id", "account_id", "date", "account_balance", share.alias("share"),
        (F.col("interest_amount").cast("double") * share).alias("interest_amount"),
    )
