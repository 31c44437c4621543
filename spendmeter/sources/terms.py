"""Contract terms and negotiated discounts given as literals, for pricing against one contract.

The billing tables hold many contracts keyed by account. When usage burns a single commitment, the terms can be
written down directly: ``Contract`` checks them and turns them into a one-row contracts table, ``discount_table``
turns a mapping of product group (or SKU) to rate into a rate table, and ``burn_one_contract`` assigns every usage
row to that contract's account so the multi-contract pricing applies unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmeter.functions.columns import DAYS_PER_CONTRACT_YEAR
from spendmeter.sources.schemas import CONTRACTS, DISCOUNT_RATES, SKU_DISCOUNT_RATES

SINGLE_CONTRACT_ID = 0
SINGLE_ACCOUNT_ID = 0


@dataclass(frozen=True)
class Contract:
    """Terms of one pre-paid contract: a year is 365 days and the end date is included."""

    start: dt.date
    years: int
    amount_usd: float
    expected_annual_usd: float | None = None
    contract_id: int = SINGLE_CONTRACT_ID
    account_id: int = SINGLE_ACCOUNT_ID

    def __post_init__(self):
        if self.years < 1:
            raise ValueError("a contract runs for at least one year")
        if not self.amount_usd >= 0:
            raise ValueError("the committed amount must be zero or more")

    @property
    def end(self) -> dt.date:
        return self.start + dt.timedelta(days=DAYS_PER_CONTRACT_YEAR * self.years)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The terms as a one-row contracts table."""
        row = (
            self.contract_id,
            self.account_id,
            self.start,
            int(self.years),
            float(self.amount_usd),
            None if self.expected_annual_usd is None else float(self.expected_annual_usd),
            "USD",
            dt.datetime.combine(self.start, dt.time()),
            None,
        )
        return spark.createDataFrame([row], CONTRACTS)


def discount_table(
    spark: SparkSession,
    rates: Mapping[str, Decimal | float | str],
    contract_id: int = SINGLE_CONTRACT_ID,
    by: str = "product_group",
) -> DataFrame:
    """A rate table from ``{key: fraction}``; ``by`` is ``product_group`` or ``sku_name``. Unlisted keys pay list."""
    schema = DISCOUNT_RATES if by == "product_group" else SKU_DISCOUNT_RATES
    rows = [(contract_id, key, Decimal(str(rate)).quantize(Decimal("0.0001"))) for key, rate in rates.items()]
    return spark.createDataFrame(rows, schema)


def burn_one_contract(usage: DataFrame, contract: Contract) -> DataFrame:
    """All usage rows, attributed to the contract's account, so they all burn that one contract."""
    return usage.withColumn("account_id", F.lit(contract.account_id).cast("bigint"))
