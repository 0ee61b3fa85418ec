"""Scoring parameters and opt-in data repairs, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RepairFlags:
    """Opt-in repairs of the default cleaning rules.

    pad_zip: keep ZIPs as five-digit text ('01001') instead of dropping leading zeros.
    null_text: keep missing text as NULL instead of the literal 'nan'.
    positive_only: treat zero or negative home values, rents and incomes as missing.
    one_row_per_zip: publish one view row per ZIP (the lookup's row) instead of one
        per rent area.
    fold_state_case: compare requested state names case-insensitively.
    """

    pad_zip: bool = False
    null_text: bool = False
    positive_only: bool = False
    one_row_per_zip: bool = False
    fold_state_case: bool = False

    @classmethod
    def all_on(cls) -> "RepairFlags":
        return cls(True, True, True, True, True)


@dataclass(frozen=True)
class ScoringOptions:
    """Index weights and percentile tier edges.

    The index is 100 / (price_weight * price_to_income + rent_weight * rent_to_income);
    a ZIP with percentile p lands in tier 1 if p <= edges[0], 2 if p <= edges[1],
    3 if p <= edges[2], 4 if p <= edges[3], else 5.
    """

    price_weight: float = 0.6
    rent_weight: float = 0.4
    tier_edges: tuple[float, float, float, float] = (0.1, 0.4, 0.6, 0.9)
    repairs: RepairFlags = field(default_factory=RepairFlags)

    def __post_init__(self) -> None:
        edges = tuple(float(e) for e in self.tier_edges)
        if len(edges) != 4:
            raise ValueError("tier_edges needs exactly four values")
        if not all(0.0 < e < 1.0 for e in edges):
            raise ValueError(f"tier edges must lie in (0, 1): {edges}")
        if not all(a < b for a, b in zip(edges, edges[1:])):
            raise ValueError(f"tier edges must increase: {edges}")
        object.__setattr__(self, "tier_edges", edges)


DEFAULT_OPTIONS = ScoringOptions()
