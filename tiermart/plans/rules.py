"""Business rule options that affect a load's published output."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Optional business rules. Each is off by default because it changes published figures.

    repair_dates: parse dates in other known formats instead of leaving them null.
    daily_rates: convert each order at its currency's exchange rate on the order date instead of
        the flat rate. Orders with no matching rate get a null value.
    strict_history: create a new SCD2 customer version for changes to or from null, and update
        names and email addresses in place on current versions.
    """

    repair_dates: bool = False
    daily_rates: bool = False
    strict_history: bool = False


PLAIN_RULES = Rules()
