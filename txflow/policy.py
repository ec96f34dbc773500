"""Business rule configuration for the transaction feed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple


class RiskTier(NamedTuple):
    """A risk tier that assigns ``score`` to amounts strictly greater than ``above``."""

    name: str
    above: float
    score: float


# Supported currencies and their fixed exchange rates, in USD per unit.
USD_RATES = {
    "USD": 1.0,
    "EUR": 1.08,
    "GBP": 1.27,
    "JPY": 0.0067,
    "CAD": 0.74,
    "AUD": 0.65,
}

# Supported transaction types.
TRANSACTION_TYPES = ("PURCHASE", "REFUND", "TRANSFER", "WITHDRAWAL", "DEPOSIT")

# Risk tiers, highest first. Amount thresholds are in the record's original currency.
RISK_TIERS = (RiskTier("HIGH", 10_000.0, 0.7), RiskTier("MEDIUM", 1_000.0, 0.4))


@dataclass(frozen=True)
class Policy:
    """Rules for record validation, risk scoring and windowed aggregation.

    A currency is valid if and only if it has a rate, so every valid record can be converted to USD.
    """

    min_amount: float = 0.01
    max_amount: float = 1_000_000.0
    usd_rates: Mapping[str, float] = field(default_factory=USD_RATES.copy)
    transaction_types: tuple[str, ...] = TRANSACTION_TYPES
    flagged_score: float = 0.9
    risk_tiers: tuple[RiskTier, ...] = RISK_TIERS
    base_score: float = 0.1
    window: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=10)

    def __post_init__(self) -> None:
        if self.min_amount > self.max_amount:
            raise ValueError("min_amount must not exceed max_amount")
        thresholds = [tier.above for tier in self.risk_tiers]
        if not thresholds or thresholds != sorted(thresholds, reverse=True):
            raise ValueError(
                "risk_tiers must list at least one tier, highest bound first"
            )

    @property
    def high_risk_score(self) -> float:
        """The minimum risk score that qualifies a transaction for analyst review."""
        return self.risk_tiers[0].score

    @property
    def scores(self) -> list[float]:
        """All possible risk scores, in ascending order."""
        tier_scores = (tier.score for tier in self.risk_tiers)
        return sorted({self.base_score, *tier_scores, self.flagged_score})


DEFAULT_POLICY = Policy()
