"""DataFrame operators: sprint sessionization, aggregates and quality checks."""

from sprintlens.operators.sessionize import number_sprints, sprint_table

__all__ = ["number_sprints", "sprint_table"]
