"""Compare each query with its DuckDB SQL equivalent, where one exists, on edge-case data."""

from pathlib import Path

import pytest

import tidydesk
from tests.support import assert_matches_sql
from tidydesk.catalogue import QUERIES
from tidydesk.sql_statements import load_statement

SQL_STATEMENTS = sorted(
    (file.parts[-3], file.stem)
    for file in Path(tidydesk.__file__).parent.glob("*/sql/*.sql")
    if file.stem in QUERIES
)


@pytest.mark.parametrize(("package", "name"), SQL_STATEMENTS)
def test_query_matches_duckdb_sql(spark, awkward_dir, package, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, load_statement(package, name)
    )
