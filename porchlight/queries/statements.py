"""Reference DuckDB SQL for each query, used by the tests to verify the Spark results.

Each `.sql` file under this package defines a relation named after the file. It can reference other
relations and the five input tables, and can apply the parser macros below to a column.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

PARSE_NUMBER_SQL = r"""
CASE WHEN regexp_full_match(trim(VALUE, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(VALUE AS DOUBLE))
     THEN try_cast(VALUE AS DOUBLE) END"""

PARSE_DATE_SQL = r"""
list_filter(
    [try_strptime(
        regexp_extract(
            trim(VALUE, ' '),
            '^(\d\d?/\d\d?/\d{4}( \d\d?:\d\d?(:\d\d?)?)?|\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?(\.\d{1,6})?)?)$'
        ).replace('T', ' '),
        ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S',
         '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])],
    lambda moment: moment::DATE BETWEEN '1677-09-22' AND '2262-04-11'
)[1]"""

PARSE_NAME_SQL = """
translate(
    regexp_replace(trim(VALUE, ' '), ' +', ' ', 'g'),
    'abcdefghijklmnopqrstuvwxyz',
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

PARSE_FIELD_SQL = """
CASE WHEN VALUE NOT IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
    'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
) THEN VALUE END"""

_PARSER_MACROS = {
    "read_number": PARSE_NUMBER_SQL,
    "read_date": PARSE_DATE_SQL,
    "read_name": PARSE_NAME_SQL,
    "read_field": PARSE_FIELD_SQL,
}


def build_statement(name: str) -> str:
    """Build a SQL statement that selects all rows of the named relation."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the relations a `SELECT` depends on as CTEs and expand the parser macros."""
    ctes = (
        f"{name} AS (\n{_load_relations()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    )
    sql = "WITH " + ",\n".join(ctes) + f"\n{query}"
    return re.sub(
        rf"({'|'.join(_PARSER_MACROS)})\((\w+)\)",
        lambda match: _PARSER_MACROS[match[1]].replace("VALUE", match[2]),
        sql,
    )


def has_statement(name: str) -> bool:
    return name in _load_relations()


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = filter(has_statement, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql))
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_relations()[name]), name)
    ]


@cache
def _load_relations() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
