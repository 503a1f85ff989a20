"""Safe SQL text for generated expressions.

Long ``CASE`` lists (price rules, branch prefixes, code names) are built as
one SQL expression and handed to Spark once, instead of one Python-to-JVM
call per branch of the expression.  Values are quoted here, never pasted.
"""

from __future__ import annotations

from collections.abc import Sequence


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def case_when(branches: Sequence[tuple[str, str]], default: str = "NULL") -> str:
    """``CASE WHEN c1 THEN v1 ... ELSE default END`` from SQL text pieces."""
    if not branches:
        return default
    body = " ".join(f"WHEN {cond} THEN {value}" for cond, value in branches)
    return f"CASE {body} ELSE {default} END"


def in_list(column: str, values: Sequence) -> str:
    """``column IN (...)``; null never matches."""
    return f"{ident(column)} IN ({', '.join(literal(v) for v in values)})"
