"""Run context identifying a single job execution."""

from dataclasses import dataclass
from datetime import date, datetime, time
from typing import Self

from tiermart.plans.rules import PLAIN_RULES, Rules
from tiermart.storage.pointers import Batch


@dataclass(frozen=True)
class Run:
    """A run's id, UTC start time and rules. Restarting with the same values is idempotent."""

    run_id: str
    started_at: datetime
    rules: Rules = PLAIN_RULES

    @classmethod
    def on(cls, load_date: date, run_id: str, rules: Rules = PLAIN_RULES) -> Self:
        """Create a run that starts at 00:00 on `load_date`."""
        return cls(run_id, datetime.combine(load_date, time.min), rules)

    @property
    def load_date(self) -> date:
        """The date under which the run stores its snapshots."""
        return self.started_at.date()

    @property
    def batch(self) -> Batch:
        """The idempotency key that a table records when this run writes to it."""
        return Batch(f"{self.load_date}/{self.run_id}")
