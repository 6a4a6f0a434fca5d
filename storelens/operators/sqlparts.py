"""DuckDB fragments shared by the reference SQL kept beside each job.

The reference SQL states in another engine what a job returns, so the tests
can check the Spark plan against it.  These fragments spell the typed-layer
rules (exact time shapes, comma lists) in DuckDB's dialect.
"""


def ts(col: str) -> str:
    """DuckDB: ``col`` as a timestamp when it is an exact, real ``yyyy-MM-dd[ HH:mm:ss]``."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') THEN try_cast({col} AS TIMESTAMP) END)"
    )


def items(col: str) -> str:
    """DuckDB: comma-split, trimmed, non-empty items of ``col`` (NULL stays NULL)."""
    return (
        f"list_filter(list_transform(string_split({col}, ','), "
        f"lambda x: trim(x, E' \\t\\n\\r\\x0B\\f')), lambda x: x <> '')"
    )
