"""Business settings and the shared working folder."""

from __future__ import annotations

import logging
import tempfile
import uuid
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import SparkSession

log = logging.getLogger("accrual")

# Transaction types the feeds are allowed to send; anything else is rejected by validation.
KNOWN_TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER_IN", "TRANSFER_OUT", "REFUND")

# Types that move money out of a wallet and block the next day's interest.
OUTFLOW_TYPES = ("WITHDRAWAL", "TRANSFER_OUT")


@dataclass(frozen=True)
class InterestPolicy:
    """Settings of the interest rule.

    threshold: a balance must be strictly above it to earn.
    default_rate: daily rate for days without a published rate.
    outflow_types: transaction types (exact text) that block the next history row.
    """

    threshold: Decimal = Decimal("100")
    default_rate: Decimal = Decimal("0.001")
    outflow_types: tuple[str, ...] = field(default=OUTFLOW_TYPES)


DEFAULT_POLICY = InterestPolicy()


def shared_folder(spark: SparkSession) -> str:
    """Root folder for intermediate and output tables of a run.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set with
    ``SparkContext.setCheckpointDir``), which a cluster points at shared storage so
    that every executor sees the same files. Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="accrual-")
        log.warning("spark.checkpoint.dir unset on a local session; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def materialize(spark: SparkSession, df):
    """Write ``df`` to the shared checkpoint folder and return a frame that reads it.

    For a result that several branches of one query read: they then scan the
    written files instead of recomputing it, and lineage is cut there, so a
    lost executor does not reach back to the raw input.
    """
    shared_folder(spark)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
