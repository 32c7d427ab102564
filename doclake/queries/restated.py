"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark results.

Each file in ``sql/`` is a single SELECT over the input tables and can reference other files by
name, like views. Files under ``partial/`` cover only the deterministic columns or rows of a query,
and files under ``shared/`` are common subqueries.
"""

import re
from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).with_name("sql")

_WHITESPACE_CODE_POINTS = [code for code in range(0x3001) if chr(code).isspace()]
_SQL_CONSTANTS = {
    "SPACES": " || ".join(f"chr({code})" for code in _WHITESPACE_CODE_POINTS),
    "SPACE": "".join(rf"\x{{{code:X}}}" for code in _WHITESPACE_CODE_POINTS),
    "BREAK": r"\x0A-\x0D\x1C-\x1E\x85\x{2028}\x{2029}",
    "TERM": r"'[\p{L}\p{N}]+'",
    "LEVELS": "['public', 'internal', 'confidential', 'restricted']",
    "ROLES": "('admin', 'compliance_officer', 'analyst', 'llm_app')",
}


def build_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Build a standalone statement for a file in ``sql_dir``, inlining its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for root in (SQL_FOLDER, sql_dir)
        for path in root.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = Template(
            sql_files[cte_name].read_text(encoding="utf-8")
        ).safe_substitute(_SQL_CONSTANTS)
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", body):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = body

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
