"""Named queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``: it reads ``follow_edges``,
``edge_lines`` or ``cap_values`` from that folder, runs the operators and
returns a DataFrame.  Queries that write (listings, typed tables, jobs) write to
a fresh folder below ``spark.checkpoint.dir`` and return what they wrote.

Where a query's answer can be stated in plain SQL, a ``*_SQL`` constant beside
it gives that answer over the same tables (views named after the tables); the
tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.ids import EDGE_JOB_CAP, TRIANGLE_JOB_CAP, TWO_HOP_JOB_CAP
from arcflow.operators import accounts as A
from arcflow.operators import caps as C
from arcflow.operators import chance as R
from arcflow.operators import components as G
from arcflow.operators import edges as E
from arcflow.operators import paths as P
from arcflow.operators import sketches as S
from arcflow.operators import triangles as T
from arcflow.plans import jobs as J
from arcflow.session import fresh_output_dir
from arcflow.sources import edge_text as X
from arcflow.sources import handles as H
from arcflow.sources import paths_text as PT
from arcflow.sources import tables as TB
from arcflow.sources.tables import load_caps, table_path

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Table access


def graph(spark: SparkSession, tables_dir: str, cap=None) -> DataFrame:
    return E.cap_edges(TB.load_follow_edges(spark, table_path(tables_dir, "follow_edges")), cap)


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.load_edge_lines(spark, table_path(tables_dir, "edge_lines"))


def caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_caps(spark, table_path(tables_dir, "cap_values"))


# SQL building blocks: G is the graph, G_c the capped graph, D the simple graph.
G_SQL = "(SELECT src, dst FROM follow_edges WHERE dst IS NOT NULL)"


def _capped_sql(cap: int) -> str:
    return f"(SELECT src, dst FROM follow_edges WHERE dst IS NOT NULL AND src < {cap} AND dst < {cap})"


D_SQL = "(SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL AND src <> dst)"
G30K_SQL = _capped_sql(TRIANGLE_JOB_CAP)
G100K_SQL = _capped_sql(TWO_HOP_JOB_CAP)
G62K_SQL = _capped_sql(EDGE_JOB_CAP)

# ---------------------------------------------------------------------------
# Graph, edges and checks

LOAD_FOLLOW_EDGES_SQL = f"SELECT src, dst FROM {G_SQL}"


def load_follow_edges(spark, tables_dir):
    """The typed graph: edge rows with both ends present, repeats kept."""
    return graph(spark, tables_dir)


CAP_EDGES_SQL = f"SELECT src, dst FROM {G30K_SQL}"


def cap_edges(spark, tables_dir):
    """Induced subgraph below the triangle job's cap."""
    return graph(spark, tables_dir, TRIANGLE_JOB_CAP)


INCIDENCE_SQL = f"""
SELECT src AS vertex, dst AS neighbor, 'OUT' AS direction FROM {G_SQL}
UNION ALL SELECT dst, src, 'IN' FROM {G_SQL}"""


def incidence(spark, tables_dir):
    return E.incidence(graph(spark, tables_dir))


DEGREES_SQL = f"""
SELECT vertex, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree FROM (
  SELECT src AS vertex, 0 AS i, 1 AS o FROM {G_SQL} UNION ALL SELECT dst, 1, 0 FROM {G_SQL}
) GROUP BY vertex"""


def degrees(spark, tables_dir):
    return E.degrees(graph(spark, tables_dir))


ADJACENCY_SQL = f"""
SELECT vertex,
  coalesce(list(n ORDER BY n) FILTER (WHERE d = 'IN'), []::BIGINT[]) AS followers,
  coalesce(list(n ORDER BY n) FILTER (WHERE d = 'OUT'), []::BIGINT[]) AS following
FROM (SELECT src AS vertex, dst AS n, 'OUT' AS d FROM {G_SQL}
      UNION ALL SELECT dst, src, 'IN' FROM {G_SQL}) GROUP BY vertex"""


def adjacency(spark, tables_dir):
    return E.adjacency(graph(spark, tables_dir))


EDGE_MULTIPLICITY_SQL = f"SELECT src, dst, count(*) AS multiplicity FROM {G_SQL} GROUP BY src, dst"


def edge_multiplicity(spark, tables_dir):
    return E.edge_multiplicity(graph(spark, tables_dir))


DUPLICATE_EDGES_SQL = f"{EDGE_MULTIPLICITY_SQL} HAVING count(*) > 1"


def duplicate_edges(spark, tables_dir):
    return E.duplicate_edges(graph(spark, tables_dir))


SELF_LOOPS_SQL = "SELECT src AS vertex, count(*) AS loops FROM follow_edges WHERE src = dst GROUP BY src"


def self_loops(spark, tables_dir):
    return E.self_loops(graph(spark, tables_dir))


CLEAN_EDGES_SQL = f"SELECT src, dst FROM {D_SQL}"


def clean_edges(spark, tables_dir):
    """Write the simple graph as a Parquet table and return it."""
    out = fresh_output_dir(spark, "clean_edges")
    E.simple_edges(graph(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema("src bigint, dst bigint").parquet(out)


COUNT_EDGES_SQL = f"SELECT count(*) AS edges FROM {G62K_SQL}"


def count_edges(spark, tables_dir):
    return E.count_edges(graph(spark, tables_dir), EDGE_JOB_CAP)


COUNT_VERTICES_SQL = f"""
SELECT count(DISTINCT v) AS vertices FROM (SELECT src AS v FROM {G_SQL} UNION ALL SELECT dst FROM {G_SQL})"""


def count_vertices(spark, tables_dir):
    return E.count_vertices(graph(spark, tables_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH d AS ({DEGREES_SQL})
SELECT 'IN' AS direction, in_degree AS degree, count(*) AS vertices FROM d GROUP BY in_degree
UNION ALL SELECT 'OUT', out_degree, count(*) FROM d GROUP BY out_degree"""


def degree_distribution(spark, tables_dir):
    return E.degree_distribution(graph(spark, tables_dir))


WIDE_ID_EDGES_SQL = f"""
SELECT (SELECT count(*) FROM {G_SQL}) AS edges,
  (SELECT count(*) FROM {G_SQL} WHERE src NOT BETWEEN -2147483648 AND 2147483647
      OR dst NOT BETWEEN -2147483648 AND 2147483647) AS wide_edges,
  (SELECT count(DISTINCT v) FROM (SELECT src AS v FROM {G_SQL} UNION ALL SELECT dst FROM {G_SQL})
     WHERE v NOT BETWEEN -2147483648 AND 2147483647) AS wide_vertices"""


def wide_id_edges(spark, tables_dir):
    return E.wide_id_edges(graph(spark, tables_dir))


MUTUAL_PAIRS_SQL = f"""
SELECT a.src AS a, a.dst AS b FROM {D_SQL} a JOIN {D_SQL} r ON a.src = r.dst AND a.dst = r.src
WHERE a.src < a.dst"""


def mutual_pairs(spark, tables_dir):
    return E.mutual_pairs(graph(spark, tables_dir))


RECIPROCITY_SQL = f"""
WITH d AS {D_SQL}, r AS (SELECT count(*) AS n FROM d JOIN d b ON d.src = b.dst AND d.dst = b.src)
SELECT (SELECT count(*) FROM d) AS distinct_edges, (SELECT n FROM r) AS reciprocated_edges,
  CASE WHEN (SELECT count(*) FROM d) > 0
       THEN CAST((SELECT n FROM r) AS DOUBLE) / (SELECT count(*) FROM d) END AS reciprocity"""


def reciprocity(spark, tables_dir):
    return E.reciprocity(graph(spark, tables_dir))


DEGREE_ASSORTATIVITY_SQL = f"""
WITH d AS {D_SQL}, f AS (SELECT dst AS v, count(*) AS n FROM d GROUP BY dst),
e AS (SELECT coalesce(a.n, 0) AS x, b.n AS y FROM d LEFT JOIN f a ON d.src = a.v JOIN f b ON d.dst = b.v)
SELECT count(*) AS edges,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS assortativity FROM e"""


def degree_assortativity(spark, tables_dir):
    return E.degree_assortativity(graph(spark, tables_dir))


# ---------------------------------------------------------------------------
# Two-hop paths

TWO_HOP_BY_VERTEX_SQL = f"SELECT vertex, in_degree * out_degree AS two_hop_paths FROM ({DEGREES_SQL})"


def two_hop_by_vertex(spark, tables_dir):
    return E.two_hop_by_vertex(graph(spark, tables_dir))


COUNT_TWO_HOP_SQL = f"""
SELECT CAST(coalesce(sum(in_degree * out_degree), 0) AS BIGINT) AS two_hop_paths FROM ({DEGREES_SQL})"""


def count_two_hop(spark, tables_dir):
    return P.count_two_hop(graph(spark, tables_dir))


COUNT_TWO_HOP_CAPPED_SQL = f"SELECT count(*) AS two_hop_paths FROM {G100K_SQL} a JOIN {G100K_SQL} b ON a.dst = b.src"


def count_two_hop_capped(spark, tables_dir):
    return P.count_two_hop(graph(spark, tables_dir, TWO_HOP_JOB_CAP))


COUNT_OPEN_PATHS_SQL = f"""
WITH d AS ({DEGREES_SQL}), m AS ({EDGE_MULTIPLICITY_SQL})
SELECT CAST((SELECT coalesce(sum(in_degree * out_degree), 0) FROM d)
  - (SELECT coalesce(sum(m.multiplicity * r.multiplicity), 0) FROM m JOIN m r
     ON m.src = r.dst AND m.dst = r.src) AS BIGINT) AS open_paths"""


def count_open_paths(spark, tables_dir):
    return P.count_open_paths(graph(spark, tables_dir))


TWO_HOP_PATHS_SQL = f"SELECT a.src AS x, a.dst AS y, b.dst AS z FROM {G100K_SQL} a JOIN {G100K_SQL} b ON a.dst = b.src"


def two_hop_paths(spark, tables_dir):
    return P.two_hop_paths(graph(spark, tables_dir, TWO_HOP_JOB_CAP))


DROP_ROUND_TRIPS_SQL = f"SELECT x, y, z FROM ({TWO_HOP_PATHS_SQL}) WHERE x <> z"


def drop_round_trips(spark, tables_dir):
    return P.drop_round_trips(P.two_hop_paths(graph(spark, tables_dir, TWO_HOP_JOB_CAP)))


TOP_IN_DEGREE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, vertex) AS INTEGER) AS rank,
  vertex, in_degree, out_degree FROM ({DEGREES_SQL}) ORDER BY in_degree DESC, vertex LIMIT 100"""


def top_in_degree(spark, tables_dir):
    return P.top_in_degree(graph(spark, tables_dir))


TOP_TWO_HOP_VERTICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree * out_degree DESC, vertex) AS INTEGER) AS rank,
  vertex, in_degree, out_degree, in_degree * out_degree AS two_hop_paths
FROM ({DEGREES_SQL}) ORDER BY in_degree * out_degree DESC, vertex LIMIT 100"""


def top_two_hop_vertices(spark, tables_dir):
    return P.top_two_hop_vertices(graph(spark, tables_dir))


# ---------------------------------------------------------------------------
# Closed paths and triangles

OPEN30K_SQL = f"(SELECT a.src AS x, a.dst AS y, b.dst AS z FROM {G30K_SQL} a JOIN {G30K_SQL} b ON a.dst = b.src WHERE a.src <> b.dst)"
CLOSED_PATHS_SQL = f"""
SELECT x, y, z FROM {OPEN30K_SQL} p WHERE EXISTS (SELECT 1 FROM {G30K_SQL} e WHERE e.src = p.z AND e.dst = p.x)"""


def closed_paths(spark, tables_dir):
    return T.closed_paths(graph(spark, tables_dir, TRIANGLE_JOB_CAP))


COUNT_CLOSED_PATHS_SQL = f"SELECT count(*) AS closed_paths FROM ({CLOSED_PATHS_SQL})"


def count_closed_paths(spark, tables_dir):
    return T.count_closed_paths(graph(spark, tables_dir, TRIANGLE_JOB_CAP))


COUNT_CLOSED_PATHS_BROADCAST_SQL = COUNT_CLOSED_PATHS_SQL


def count_closed_paths_broadcast(spark, tables_dir):
    """The closed paths, with edges replicated so that no path is shuffled."""
    return T.count_closed_paths(graph(spark, tables_dir, TRIANGLE_JOB_CAP), replicated=True)


COUNT_CLOSED_PATHS_UNCAPPED_SQL = f"""
WITH m AS ({EDGE_MULTIPLICITY_SQL})
SELECT CAST(coalesce(sum(a.multiplicity * b.multiplicity), 0) AS BIGINT) AS closed_paths
FROM m a JOIN m b ON a.dst = b.src JOIN m c ON c.src = b.dst AND c.dst = a.src WHERE a.src <> b.dst"""


def count_closed_paths_uncapped(spark, tables_dir):
    return T.count_closed_paths(graph(spark, tables_dir))


ENDPOINT_COUNTS_SQL = f"""
SELECT x, z, count(*) AS paths,
  EXISTS (SELECT 1 FROM {G30K_SQL} e WHERE e.src = g.z AND e.dst = g.x) AS closed
FROM {OPEN30K_SQL} g GROUP BY x, z"""


def endpoint_counts(spark, tables_dir):
    return T.endpoint_counts(graph(spark, tables_dir, TRIANGLE_JOB_CAP))


def _triangles_sql(d: str) -> str:
    return f"""
SELECT count(*) // 3 AS triangles FROM {d} a JOIN {d} b ON a.dst = b.src
JOIN {d} t ON t.src = b.dst AND t.dst = a.src"""


COUNT_TRIANGLES_SQL = _triangles_sql(D_SQL)


def count_triangles(spark, tables_dir):
    return T.count_triangles(graph(spark, tables_dir))


COUNT_TRIANGLES_BROADCAST_SQL = COUNT_TRIANGLES_SQL


def count_triangles_broadcast(spark, tables_dir):
    """The triangles, with edges replicated so that no path is shuffled."""
    return T.count_triangles(graph(spark, tables_dir), replicated=True)


COUNT_TRIANGLES_CAPPED_SQL = _triangles_sql(
    f"(SELECT DISTINCT src, dst FROM {G30K_SQL} WHERE src <> dst)"
)


def count_triangles_capped(spark, tables_dir):
    return T.count_triangles(graph(spark, tables_dir, TRIANGLE_JOB_CAP))


LIST_TRIANGLES_SQL = f"""
SELECT a.src AS a, a.dst AS b, b.dst AS c FROM {D_SQL} a JOIN {D_SQL} b ON a.dst = b.src
JOIN {D_SQL} t ON t.src = b.dst AND t.dst = a.src WHERE a.src < a.dst AND a.src < b.dst"""


def list_triangles(spark, tables_dir):
    return T.list_triangles(graph(spark, tables_dir))


TRIANGLES_PER_VERTEX_SQL = f"""
WITH t AS ({LIST_TRIANGLES_SQL})
SELECT vertex, count(*) AS triangles FROM (SELECT a AS vertex FROM t UNION ALL SELECT b FROM t
  UNION ALL SELECT c FROM t) GROUP BY vertex"""


def triangles_per_vertex(spark, tables_dir):
    return T.triangles_per_vertex(graph(spark, tables_dir))


TRIANGLES_PER_EDGE_SQL = f"""
WITH t AS ({LIST_TRIANGLES_SQL})
SELECT src, dst, count(*) AS triangles FROM (SELECT a AS src, b AS dst FROM t
  UNION ALL SELECT b, c FROM t UNION ALL SELECT c, a FROM t) GROUP BY src, dst"""


def triangles_per_edge(spark, tables_dir):
    return T.triangles_per_edge(graph(spark, tables_dir))


CLOSED_FRACTION_SQL = f"""
WITH d AS {D_SQL},
o AS (SELECT count(*) AS n FROM d a JOIN d b ON a.dst = b.src WHERE a.src <> b.dst),
c AS (SELECT count(*) AS n FROM d a JOIN d b ON a.dst = b.src JOIN d t ON t.src = b.dst AND t.dst = a.src)
SELECT (SELECT n FROM o) AS open_paths, (SELECT n FROM c) AS closed_paths,
  CASE WHEN (SELECT n FROM o) > 0 THEN CAST((SELECT n FROM c) AS DOUBLE) / (SELECT n FROM o) END AS closed_fraction"""


def closed_fraction(spark, tables_dir):
    return T.closed_fraction(graph(spark, tables_dir))


TRIANGLE_CENSUS_SQL = """
WITH d AS (SELECT DISTINCT src, dst FROM follow_edges WHERE dst IS NOT NULL AND src <> dst),
p AS (SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, max(CAST(src < dst AS INT)) AS up,
  max(CAST(src > dst AS INT)) AS down FROM d GROUP BY 1, 2),
t AS (SELECT x.up AS ab, x.down AS ba, y.up AS bc, y.down AS cb, z.up AS ac, z.down AS ca
  FROM p x JOIN p y ON x.hi = y.lo JOIN p z ON z.lo = x.lo AND z.hi = y.hi),
k AS (SELECT CASE ab * ba + bc * cb + ac * ca
  WHEN 3 THEN '300' WHEN 2 THEN '210'
  WHEN 1 THEN CASE CASE WHEN ab * ba = 1 THEN ca + cb WHEN bc * cb = 1 THEN ab + ac ELSE ba + bc END
    WHEN 2 THEN '120D' WHEN 0 THEN '120U' ELSE '120C' END
  ELSE CASE WHEN ab = bc AND bc = ca THEN '030C' ELSE '030T' END END AS type FROM t)
SELECT v.type, count(k.type) AS triples
FROM (VALUES ('030C'), ('030T'), ('120C'), ('120D'), ('120U'), ('210'), ('300')) v(type)
LEFT JOIN k ON k.type = v.type GROUP BY v.type"""


def triangle_census(spark, tables_dir):
    """Compare the directed triangle with every other pattern of three linked accounts."""
    return T.triangle_census(graph(spark, tables_dir))


def strong_components(spark, tables_dir):
    """Sets of accounts that reach each other; every directed triangle lies inside one."""
    return G.strong_components(graph(spark, tables_dir))


def triangle_groups(spark, tables_dir):
    """Close-knit groups: directed triangles joined through shared follow edges."""
    return G.triangle_groups(graph(spark, tables_dir))


# ---------------------------------------------------------------------------
# Accounts


def account_influence(spark, tables_dir):
    """Score accounts so that a follow from an influential one weighs more."""
    return A.influence(graph(spark, tables_dir))


FOLLOW_SUGGESTIONS_SQL = f"""
WITH d AS {D_SQL}, c AS (SELECT a.src AS vertex, b.dst AS suggested, count(*) AS shared
  FROM d a JOIN d b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2),
r AS (SELECT vertex, CAST(row_number() OVER (PARTITION BY vertex ORDER BY shared DESC, suggested) AS INTEGER) AS rank,
  suggested, shared FROM c ANTI JOIN d ON d.src = c.vertex AND d.dst = c.suggested)
SELECT * FROM r WHERE rank <= 10"""


def follow_suggestions(spark, tables_dir):
    """Up to ten accounts for each account that those it follows follow."""
    return A.follow_suggestions(graph(spark, tables_dir))


def amplified_audience(spark, tables_dir):
    """How many accounts a post of each account reaches when all followers pass it on."""
    return A.amplified_audience(graph(spark, tables_dir))


def triangles_by_chance(spark, tables_dir):
    """Directed triangles, and how many a random graph with the same degrees would have."""
    return R.triangles_by_chance(graph(spark, tables_dir))


TRIANGLE_GROWTH_SQL = """
WITH d AS (SELECT src, dst, CAST(min(crawled_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM follow_edges
           WHERE dst IS NOT NULL AND src <> dst GROUP BY src, dst),
t AS (SELECT CASE WHEN x.day IS NOT NULL AND y.day IS NOT NULL AND z.day IS NOT NULL THEN greatest(x.day, y.day, z.day) END AS day
      FROM d x JOIN d y ON x.dst = y.src JOIN d z ON y.dst = z.src AND z.dst = x.src WHERE x.src < x.dst AND x.src < y.dst)
SELECT day, sum(e)::BIGINT AS new_edges, sum(t)::BIGINT AS new_triangles
FROM (SELECT day, 1 AS e, 0 AS t FROM d UNION ALL SELECT day, 0, 1 FROM t) GROUP BY day"""


def triangle_growth(spark, tables_dir):
    """Follow edges first seen on each crawl day, and the directed triangles they complete."""
    return T.triangle_growth(TB.load_dated_edges(spark, table_path(tables_dir, "follow_edges")))


# ---------------------------------------------------------------------------
# Caps and sizing

CAP_SWEEP_SQL = f"""
WITH c AS (SELECT DISTINCT cap FROM cap_values), g AS {G_SQL},
deg AS (SELECT c.cap, v, count(*) FILTER (WHERE i) AS i, count(*) FILTER (WHERE NOT i) AS o
  FROM c JOIN (SELECT dst AS v, greatest(src, dst) AS k, true AS i FROM g
               UNION ALL SELECT src, greatest(src, dst), false FROM g) e ON e.k < c.cap
  GROUP BY c.cap, v)
SELECT c.cap, (SELECT count(*) FROM g WHERE greatest(src, dst) < c.cap) AS edges,
  CAST(coalesce((SELECT sum(i * o) FROM deg WHERE deg.cap = c.cap), 0) AS BIGINT) AS two_hop_paths
FROM c"""


def cap_sweep(spark, tables_dir):
    return C.cap_sweep(graph(spark, tables_dir), caps(spark, tables_dir))


FEASIBILITY_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT cap FROM cap_values), g AS {G_SQL},
m AS (SELECT src, dst, count(*) AS n FROM g GROUP BY src, dst),
cl AS (SELECT greatest(a.src, a.dst, b.dst) AS k, a.n * b.n AS w FROM m a JOIN m b ON a.dst = b.src
       JOIN m r ON r.src = b.dst AND r.dst = a.src WHERE a.src <> b.dst),
d AS (SELECT src, dst FROM m WHERE src <> dst),
tr AS (SELECT greatest(a.src, a.dst, b.dst) AS k FROM d a JOIN d b ON a.dst = b.src
       JOIN d t ON t.src = b.dst AND t.dst = a.src WHERE a.src < a.dst AND a.src < b.dst),
s AS ({CAP_SWEEP_SQL})
SELECT s.cap, s.edges, s.two_hop_paths,
  CAST(coalesce((SELECT sum(w) FROM cl WHERE k < s.cap), 0) AS BIGINT) AS closed_paths,
  (SELECT count(*) FROM tr WHERE k < s.cap) AS triangles
FROM s"""


def feasibility_report(spark, tables_dir):
    return C.feasibility_report(graph(spark, tables_dir), caps(spark, tables_dir))


PATH_BUDGET = 10_000_000

CAP_FOR_PATH_BUDGET_SQL = f"""
WITH g AS {G_SQL},
k AS (SELECT greatest(a.src, a.dst, b.dst) AS k, count(*) AS n FROM g a JOIN g b ON a.dst = b.src GROUP BY 1),
c AS (SELECT k, sum(n) OVER (ORDER BY k) AS cum, n FROM k),
f AS (SELECT min(k) AS k FROM c WHERE cum > {PATH_BUDGET})
SELECT CAST(coalesce((SELECT k FROM f), 9223372036854775807) AS BIGINT) AS cap,
  CAST(coalesce((SELECT sum(n) FROM k WHERE k < coalesce((SELECT k FROM f), 9223372036854775807)), 0) AS BIGINT)
    AS two_hop_paths"""


def cap_for_path_budget(spark, tables_dir):
    """Largest cap whose capped graph keeps at most ten million two-hop paths."""
    return C.cap_for_path_budget(graph(spark, tables_dir), PATH_BUDGET)


# ---------------------------------------------------------------------------
# Estimates (no SQL: they are checked against their error bounds)


def approx_vertex_count(spark, tables_dir):
    return S.approx_vertex_count(graph(spark, tables_dir))


def approx_distinct_edges(spark, tables_dir):
    return S.approx_distinct_edges(graph(spark, tables_dir))


def approx_top_followed(spark, tables_dir):
    return S.approx_top_followed(graph(spark, tables_dir))


def approx_triangle_count(spark, tables_dir):
    return S.approx_triangle_count(graph(spark, tables_dir))


def approx_closed_fraction(spark, tables_dir):
    return S.approx_closed_fraction(graph(spark, tables_dir))


# ---------------------------------------------------------------------------
# Path text

WRITE_PATHS_SQL = f"SELECT concat_ws(',', x, y, z) AS value FROM {OPEN30K_SQL}"


def write_paths(spark, tables_dir):
    """Write the open paths below the triangle cap as 'x,y,z' text; return the lines."""
    out = fresh_output_dir(spark, "write_paths")
    PT.write_paths(P.open_paths(graph(spark, tables_dir, TRIANGLE_JOB_CAP)), out)
    return spark.read.schema("value string").text(out)


READ_PATHS_SQL = f"SELECT x, y, z FROM {OPEN30K_SQL}"


def read_paths(spark, tables_dir):
    """Write the open-path folder, then read it back as typed paths."""
    out = fresh_output_dir(spark, "read_paths")
    PT.write_paths(P.open_paths(graph(spark, tables_dir, TRIANGLE_JOB_CAP)), out)
    return PT.read_paths(spark, out)


WRITE_LABELLED_PATHS_SQL = f"""
SELECT concat('2HopPaths', chr(9), concat_ws(',', x, y, z)) AS value FROM ({TWO_HOP_PATHS_SQL})"""


def write_labelled_paths(spark, tables_dir):
    """Write every two-hop path below the listing cap as labelled lines."""
    out = fresh_output_dir(spark, "write_labelled_paths")
    n = PT.write_labelled_paths(P.two_hop_paths(graph(spark, tables_dir, TWO_HOP_JOB_CAP)), out)
    log.info("2HopPaths: %d lines written to %s", n, out)
    return spark.read.schema("value string").text(out)


# ---------------------------------------------------------------------------
# Raw edge text

TOKENS_SQL = r"""
(SELECT line_id, file, line_no, CAST(token_no AS INTEGER) AS token_no, token,
   CASE WHEN len(f) < 2 THEN 'too_few_fields'
        WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+'))
          THEN 'not_integer'
        WHEN TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'out_of_range'
   END AS reason,
   TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst
 FROM (SELECT *, string_split(token, ',') AS f FROM (
   SELECT line_id, file, line_no, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS token_no
   FROM (SELECT *, list_filter(string_split_regex(line, '[ \t\r\n\f]+'), lambda x: x <> '') AS toks
         FROM edge_lines))))"""

VALIDATE_EDGE_LINES_SQL = f"""
SELECT line_id, file, line_no, token_no, token, reason FROM {TOKENS_SQL} WHERE reason IS NOT NULL"""


def validate_edge_lines(spark, tables_dir):
    return X.malformed_tokens(lines(spark, tables_dir))


INGEST_EDGE_LINES_SQL = f"""
SELECT line_id, token_no, file, line_no, src, dst FROM {TOKENS_SQL} WHERE reason IS NULL"""


def ingest_edge_lines(spark, tables_dir):
    """Write the typed edge table and the quarantine; return the typed edges."""
    out = fresh_output_dir(spark, "ingest_edge_lines")
    X.ingest_edge_lines(lines(spark, tables_dir), out)
    return X.typed_edges(spark, out)


EDGES_PER_FILE_SQL = f"""
SELECT l.file, count(*) AS lines,
  count(*) FILTER (WHERE len(list_filter(string_split_regex(line, '[ \\t\\r\\n\\f]+'), lambda x: x <> '')) = 0) AS blank_lines,
  coalesce(max(t.edges), 0) AS edges, coalesce(max(t.bad), 0) AS bad_tokens
FROM edge_lines l LEFT JOIN (SELECT file, count(*) FILTER (WHERE reason IS NULL) AS edges,
  count(*) FILTER (WHERE reason IS NOT NULL) AS bad FROM {TOKENS_SQL} GROUP BY file) t ON l.file = t.file
GROUP BY l.file"""


def edges_per_file(spark, tables_dir):
    return X.edges_per_file(lines(spark, tables_dir))


def read_edge_text(spark, tables_dir):
    """Tolerant-layout strict read of every line; fails on a malformed token."""
    return X.parse_edge_text(lines(spark, tables_dir))


READ_EDGE_CSV_SQL = r"""
SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS src, CAST(split_part(line, ',', 2) AS BIGINT) AS dst
FROM edge_lines WHERE suffix(file, '.csv')"""


def read_edge_csv(spark, tables_dir):
    """Strict read of the '.csv' files; fails on any other line."""
    return X.parse_edge_csv(X.csv_lines(lines(spark, tables_dir)))


VALID_EDGES_SQL = f"(SELECT src, dst FROM {TOKENS_SQL} WHERE reason IS NULL)"

EXACT_TWO_HOP_JOB_SQL = r"""
WITH t AS (SELECT unnest(string_split_regex(line, '[ \t\r\n\f]+')) AS token FROM edge_lines),
e AS (SELECT split_part(token, ',', 1) AS src, split_part(token, ',', 2) AS dst FROM t
  WHERE rtrim(substr(token, strpos(token || ',', ',')), ',') <> ''),
i AS (SELECT dst AS v, count(*) AS n FROM e GROUP BY dst), o AS (SELECT src AS v, count(*) AS n FROM e GROUP BY src)
SELECT CAST(coalesce(sum(i.n * o.n), 0) AS BIGINT) AS two_hop_paths FROM i JOIN o ON i.v = o.v"""


def exact_two_hop_job(spark, tables_dir):
    return J.exact_two_hop_job(spark, lines(spark, tables_dir), fresh_output_dir(spark, "exact_two_hop_job"))


CAPPED_EDGES_JOB_SQL = f"SELECT count(*) AS edges FROM {VALID_EDGES_SQL} WHERE src < 62500 AND dst < 62500"


def capped_edges_job(spark, tables_dir):
    return J.capped_edges_job(spark, lines(spark, tables_dir), fresh_output_dir(spark, "capped_edges_job"))


VALID100K_SQL = f"(SELECT src, dst FROM {VALID_EDGES_SQL} WHERE src < 100000 AND dst < 100000)"
CAPPED_TWO_HOP_JOB_SQL = f"""
SELECT concat('2HopPaths', chr(9), a.src, ',', a.dst, ',', b.dst) AS value
FROM {VALID100K_SQL} a JOIN {VALID100K_SQL} b ON a.dst = b.src"""


def capped_two_hop_job(spark, tables_dir):
    _, written = J.capped_two_hop_job(
        spark, lines(spark, tables_dir), fresh_output_dir(spark, "capped_two_hop_job")
    )
    return written


VALID30K_SQL = f"(SELECT src, dst FROM {VALID_EDGES_SQL} WHERE src < 30000 AND dst < 30000)"
TRIANGLE_SHUFFLE_JOB_SQL = f"""
SELECT count(*) AS closed_paths FROM {VALID30K_SQL} a JOIN {VALID30K_SQL} b ON a.dst = b.src
WHERE a.src <> b.dst AND EXISTS (SELECT 1 FROM {VALID30K_SQL} e WHERE e.src = b.dst AND e.dst = a.src)"""


def triangle_shuffle_job(spark, tables_dir):
    return J.triangle_job(spark, lines(spark, tables_dir), fresh_output_dir(spark, "triangle_shuffle_job"))


TRIANGLE_REPLICATED_JOB_SQL = TRIANGLE_SHUFFLE_JOB_SQL


def triangle_replicated_job(spark, tables_dir):
    return J.triangle_replicated_job(
        spark, lines(spark, tables_dir), fresh_output_dir(spark, "triangle_replicated_job")
    )


TRIANGLE_JOB_RESUME_SQL = TRIANGLE_SHUFFLE_JOB_SQL


def triangle_job_resume(spark, tables_dir):
    """Run the triangle job, then start it again on the same folder: the second
    run reuses the committed stage-1 paths and must report the same count."""
    out = fresh_output_dir(spark, "triangle_job_resume")
    src = lines(spark, tables_dir)
    J.triangle_job(spark, src, out, resume=True).collect()
    return J.triangle_job(spark, src, out, resume=True)


EXACT_TRIANGLE_JOB_SQL = _triangles_sql(f"(SELECT DISTINCT src, dst FROM {VALID_EDGES_SQL} WHERE src <> dst)")


def exact_triangle_job(spark, tables_dir):
    return J.exact_triangle_job(spark, lines(spark, tables_dir), fresh_output_dir(spark, "exact_triangle_job"))


COUNT_TRIANGLES_ON_EDGE_LINES_SQL = f"""
WITH t AS (SELECT regexp_extract(file, '^(.*)/', 1) AS folder, src, dst, reason FROM {TOKENS_SQL}),
d AS (SELECT DISTINCT folder, src, dst FROM t WHERE reason IS NULL AND src <> dst),
n AS (SELECT a.folder, count(*) // 3 AS triangles FROM d a JOIN d b ON a.folder = b.folder AND a.dst = b.src
  JOIN d c ON c.folder = a.folder AND c.src = b.dst AND c.dst = a.src GROUP BY a.folder)
SELECT f.folder, (SELECT count(*) FROM t WHERE t.folder = f.folder AND reason IS NULL) AS edges,
  (SELECT count(*) FROM t WHERE t.folder = f.folder AND reason IS NOT NULL) AS bad_tokens, coalesce(n.triangles, 0) AS triangles
FROM (SELECT DISTINCT regexp_extract(file, '^(.*)/', 1) AS folder FROM edge_lines) f LEFT JOIN n ON n.folder = f.folder"""


def count_triangles_on_edge_lines(spark, tables_dir):
    """Distinct directed triangles and malformed tokens of every crawl folder."""
    return J.triangles_by_folder(
        spark, lines(spark, tables_dir), fresh_output_dir(spark, "count_triangles_on_edge_lines")
    )


RESOLVE_HANDLE_EDGES_SQL = r"""
WITH l AS (SELECT line_id, file, line FROM edge_lines UNION ALL SELECT line_id, file, line FROM handle_lines),
s AS (SELECT line_id, file, list_filter(string_split_regex(line, '[ \t\r\n\f]+'), lambda x: x <> '') AS toks FROM l),
t AS (SELECT line_id, file, CAST(unnest(range(1, len(toks) + 1)) AS INTEGER) AS token_no, string_split(unnest(toks), ',') AS f FROM s),
h AS (SELECT translate(handle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle, min(account_id) AS id
  FROM accounts WHERE handle IS NOT NULL GROUP BY 1 HAVING count(DISTINCT account_id) = 1),
e AS (SELECT t.*, CASE WHEN f[1][1] = '@' THEN a.id WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
    CASE WHEN f[2][1] = '@' THEN b.id WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM t LEFT JOIN h a ON '@' || a.handle = translate(f[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  LEFT JOIN h b ON '@' || b.handle = translate(f[2], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT line_id, file, token_no, src, dst FROM e WHERE src IS NOT NULL AND dst IS NOT NULL"""


def resolve_handle_edges(spark, tables_dir):
    """The edges of both crawls, with handles looked up in the account directory."""
    text = lines(spark, tables_dir).unionByName(X.load_edge_lines(spark, table_path(tables_dir, "handle_lines")))
    accounts = spark.read.schema("account_id bigint, handle string").parquet(table_path(tables_dir, "accounts"))
    return H.load_handle_edges(text, accounts, fresh_output_dir(spark, "resolve_handle_edges"))


MERGE_CRAWLS_SQL = f"""
SELECT src, dst, count(*) FILTER (WHERE typed) AS typed_rows, count(*) FILTER (WHERE NOT typed) AS text_tokens
FROM (SELECT src, dst, true AS typed FROM {G_SQL} UNION ALL SELECT src, dst, false FROM {VALID_EDGES_SQL})
WHERE src <> dst GROUP BY src, dst"""


def merge_crawls(spark, tables_dir):
    """Both crawls as one simple graph, with what each of them missed."""
    return J.merge_crawls(spark, graph(spark, tables_dir), lines(spark, tables_dir), fresh_output_dir(spark, "merge_crawls"))


RENUMBER_ACCOUNTS_SQL = f"""
WITH n AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM (SELECT src AS id FROM {G_SQL} UNION SELECT dst FROM {G_SQL}))
SELECT a.number AS src, b.number AS dst FROM {G_SQL} g JOIN n a ON g.src = a.id JOIN n b ON g.dst = b.id"""


def renumber_accounts(spark, tables_dir):
    """The graph as edge text with small consecutive ids, for jobs limited to 32-bit ids."""
    return J.renumber_accounts(spark, graph(spark, tables_dir), fresh_output_dir(spark, "renumber_accounts"))
