"""Plain DuckDB statements of what the jobs compute, written independently of them. The tests compare the two.

A statement is named after its job and expects the input tables as views. ``{{name}}`` includes another statement.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Tell whether there is a statement of this name. Samples, estimates and learned models have none."""
    return (files(__name__) / f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """Return a statement with everything that it includes filled in."""
    text = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda include: f"\n{render_statement(include[1])}", text
    )
