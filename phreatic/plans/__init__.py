"""Complete jobs over a folder of tables. Every function takes (spark, folder).

``reference_sql(name)`` returns plain SQL that computes the same result as the job of that
name over the tables registered as views by their names; it serves as an independent
statement of what the job returns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL of a job, from ``sql/<name>.sql`` beside the job modules."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
