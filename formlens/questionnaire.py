"""Survey schema: class labels and the question type of each answer column."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Questionnaire:
    """A survey's class labels and its answer columns, grouped by question type.

    The defaults describe the chat assistant survey. In addition to its answers, each response has a ``row_id``,
    a ``student_id`` and, unless it is awaiting classification, a ``label``.
    """

    classes: tuple[str, ...] = ("Avrel", "Bemlo", "Cindra")
    ratings: tuple[str, ...] = ("r_academic", "r_subopt", "r_reference", "r_verify")
    multi_selects: tuple[str, ...] = ("best_tasks", "subopt_tasks")
    texts: tuple[str, ...] = ("t_use", "t_subopt", "t_verify")

    def __post_init__(self) -> None:
        # All models break ties by picking the first class, so classes must be sorted alphabetically.
        if list(self.classes) != sorted(set(self.classes)):
            raise ValueError(
                f"Classes must be distinct and in alphabetical order: {self.classes}"
            )

    @classmethod
    def from_json(cls, json_text: str) -> Questionnaire:
        """Parse a JSON object that maps any subset of the field names to lists of strings."""
        return cls(
            **{name: tuple(values) for name, values in json.loads(json_text).items()}
        )

    @property
    def answers(self) -> tuple[str, ...]:
        return self.ratings + self.multi_selects + self.texts


def option_prefix(multi_select: str) -> str:
    """Return the feature name prefix for a multi-select column, e.g. ``best_`` for ``best_tasks``."""
    return multi_select.removesuffix("_tasks") + "_"
