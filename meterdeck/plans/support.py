"""Shared job helpers for logging DataFrame previews and reconciling row counts."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("meterdeck")


class CountMismatchError(RuntimeError):
    """Raised when the row count of stored output does not match its input."""


def require_equal_counts(**counts: int) -> None:
    if len(set(counts.values())) > 1:
        raise CountMismatchError(
            ", ".join(f"{name} = {count}" for name, count in counts.items())
        )


def _format_cell(value: object) -> str:
    return (
        "null"
        if value is None
        else str(round(value, 4) if isinstance(value, float) else value)
    )


def show(title: str, df: DataFrame, n: int = 100) -> None:
    """Log the first `n` rows as a table."""
    lines = [
        df.columns,
        *([_format_cell(value) for value in row] for row in df.head(n)),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    log.info(
        "%s\n%s",
        title,
        "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines),
    )
