"""Binning of numeric values into labelled bands."""

from dataclasses import dataclass

from forecourt.functions.numbers import is_finite
from forecourt.functions.sql import first_matching_label, literal, position_in


@dataclass(frozen=True)
class Bands:
    """Contiguous ranges in ascending order; the first and last are unbounded."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    edge_goes_below: bool

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.edges) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bands need rising edges and one label more than edges.")

    def label(self, value: str) -> str:
        """Return the label of the value's band, or null if the value is not finite."""
        operator = "<=" if self.edge_goes_below else "<"
        conditions = {
            label: f"{value} {operator} {literal(edge)}"
            for label, edge in zip(self.labels, self.edges)
        }
        return f"if({is_finite(value)}, {first_matching_label(conditions, self.labels[-1])}, NULL)"

    def position(self, label: str) -> str:
        """Return the 1-based position of a band label, for use as a sort key."""
        return position_in(self.labels, label)
