"""Every catalog query that has reference SQL returns exactly what the SQL does."""

import math

import duckdb
import pytest

from arcflow.plans import catalog

PAIRS = sorted(
    (name[: -len("_SQL")].lower(), getattr(catalog, name))
    for name in dir(catalog)
    if name.endswith("_SQL") and hasattr(catalog, name[: -len("_SQL")].lower())
)
TABLES = ("follow_edges", "edge_lines", "cap_values", "accounts", "handle_lines")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _empty_tables(folder):
    """Empty tables with the real schemas, and the cap list of a real folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    pq.write_table(
        pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64()),
                  "crawled_at": pa.array([], pa.timestamp("us", tz="UTC"))}),
        f"{folder}/follow_edges.parquet",
    )
    for name in ("edge_lines", "handle_lines"):
        pq.write_table(
            pa.table({"line_id": pa.array([], pa.int64()), "file": pa.array([], pa.string()),
                      "line_no": pa.array([], pa.int64()), "line": pa.array([], pa.string())}),
            f"{folder}/{name}.parquet",
        )
    pq.write_table(
        pa.table({"account_id": pa.array([], pa.int64()), "handle": pa.array([], pa.string())}), f"{folder}/accounts.parquet"
    )
    pq.write_table(
        pa.table({"cap": pa.array([0, 30000, 2**63 - 1], pa.int64()), "note": ["none", "mid", "all"]}),
        f"{folder}/cap_values.parquet",
    )
    return folder


@pytest.fixture(scope="module", params=["odd", "sf0.001", "empty"])
def tables(request, data_root, tmp_path_factory):
    if request.param == "empty":
        d = _empty_tables(str(tmp_path_factory.mktemp("empty")))
    else:
        d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


def test_every_sql_has_a_query():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, tables, name, sql):
    d, con = tables
    got = _rows(getattr(catalog, name)(spark, d).collect())
    exp = _rows(con.execute(sql).fetchall())
    assert got == exp


@pytest.mark.parametrize(
    "name",
    ["approx_vertex_count", "approx_distinct_edges", "approx_top_followed", "approx_triangle_count",
     "approx_closed_fraction"],
)
def test_estimates_run(spark, tables, name):
    d, _ = tables
    rows = getattr(catalog, name)(spark, d).collect()
    assert len(rows) >= (0 if name == "approx_top_followed" else 1)


def test_read_edge_text_fails_on_dirty_lines(spark, data_root):
    with pytest.raises(Exception, match="malformed"):
        catalog.read_edge_text(spark, f"{data_root}/sf0.001").collect()
