"""Each job with a reference SQL statement returns exactly what DuckDB computes from it."""

import duckdb
import pandas as pd
import pytest

from ticklake import jobs
from ticklake.sql import oracle_statements

TABLES = ("market_trades", "price_predictions")


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if c.endswith("_date"):
            df[c] = pd.to_datetime(df[c]).dt.strftime("%Y-%m-%d")
        elif str(df[c].dtype).startswith("datetime64"):
            col = df[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = col.astype("datetime64[us]")
    return df.sort_values(list(df.columns)).reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(oracle_statements()))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    want = _normalise(con.execute(oracle_statements()[name]).df())
    got = _normalise(getattr(jobs, name)(spark, folder).toPandas())
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_exact=False, rtol=1e-12, obj=name)
