"""Helpers for building Spark SQL fragments."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

Scalar = str | int | float | bool | date | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literals(values: Iterable[Scalar]) -> str:
    """Render values as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it is parsed as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(*columns: str, **fields: str) -> str:
    """Build a struct from columns, which keep their names, followed by named expressions."""
    all_fields = {name: quoted(name) for name in columns} | fields
    pairs = (f"{literal(name)}, {value}" for name, value in all_fields.items())
    return f"named_struct({', '.join(pairs)})"


def first_matching_label(
    conditions: Mapping[str, str], otherwise: str | None = None
) -> str:
    """Build a CASE expression giving the first label whose condition holds, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def position_in(labels: Sequence[str], value: str) -> str:
    """Return the 1-based position of a value in a fixed list of labels."""
    return f"int(array_position(array({literals(labels)}), {value}))"
