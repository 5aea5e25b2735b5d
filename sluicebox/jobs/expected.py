"""DuckDB reference queries for testing job results, written independently of the Spark code.

Each file in ``sql/`` is one query over the archive's tables. Its ``-- uses:`` directives list the files it
depends on. ``alias=file`` includes a file under an alias. The first definition of an alias takes precedence,
which lets one SQL model of the pipeline cover both shops and both update schedules.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def expected_sql(name: str) -> str:
    """Return the query in ``sql/<name>.sql`` as a single statement, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def load_cte(reference: str) -> None:
        alias, _, file = reference.partition("=")
        if alias in ctes:
            return
        body = (files(__package__) / "sql" / f"{file or alias}.sql").read_text(
            encoding="utf-8"
        )
        for line in body.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                    load_cte(dependency)
        ctes[alias] = body

    load_cte(name)
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
