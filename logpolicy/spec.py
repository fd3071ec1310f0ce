"""Feature roles of a decision log.

A log has an id, an outcome, an action and four groups of features: shared
(context) or action-dependent, each categorical or numeric.  The spec names
them so every operator can be reused for another log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The action set and its order: action a sits at position a - 1.
ACTIONS: tuple[str, ...] = ("1", "2", "3")


@dataclass(frozen=True)
class LogSpec:
    id_col: str = "decision_id"
    outcome_col: str = "outcome"
    action_col: str = "action"
    actions: tuple[str, ...] = ACTIONS
    shared_categorical: tuple[str, ...] = ("segment",)
    shared_numeric: tuple[str, ...] = ("balance", "size_a", "size_b")
    action_categorical: tuple[str, ...] = ("ticket", "slot", "channel")
    action_numeric: tuple[str, ...] = ("price",)
    # Numeric columns printed as whole numbers rather than decimals.
    whole_numbers: tuple[str, ...] = ("size_a", "size_b")
    # Outcome text that means failure; it costs +1, anything else costs -1.
    failure_outcome: str = "0"
    # Segment column, the groups kept, and the per-group fill of ``group_fill_col``.
    segment_col: str = "segment"
    segment_fill: dict = field(default_factory=lambda: {"male": 24.0, "female": 23.0})
    group_fill_col: str = "balance"
    # Constant fills for text columns and whole-number columns.
    text_fill: dict = field(default_factory=lambda: {"outcome": "0", "action": "unknown", "ticket": "unknown", "slot": "unknown", "channel": "unknown"})
    number_fill: dict = field(default_factory=lambda: {"size_a": 0, "size_b": 0})

    @property
    def k(self) -> int:
        return len(self.actions)

    @property
    def shared(self) -> tuple[str, ...]:
        return self.shared_categorical + self.shared_numeric

    @property
    def action_features(self) -> tuple[str, ...]:
        return self.action_categorical + self.action_numeric


DEFAULT_SPEC = LogSpec()
