"""Each report against its DuckDB reference SQL, on a regular and an odd table set.

The odd set carries NULLs, repeated rows and repeated keys.
"""

import duckdb
import pytest

from marquee.plans import duckdb_sql, jobs, reports
from tests.helpers import collect, normalised

ORACLES = sorted(n for n in dir(duckdb_sql) if n.endswith("_SQL") and n != "STAR_CTES")


def _runner(name):
    return getattr(reports, "run_" + name, None) or getattr(jobs, "run_" + name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["raw_titles", "title_updates", "landing_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield base, con
    con.close()


@pytest.mark.parametrize("constant", ORACLES)
def test_matches_reference_sql(spark, tables, constant):
    base, con = tables
    name = constant[: -len("_SQL")].lower()
    expected = normalised(con.execute(getattr(duckdb_sql, constant)).fetchall())
    got = collect(_runner(name)(spark, base))
    assert got == expected
