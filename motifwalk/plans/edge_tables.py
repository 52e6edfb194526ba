"""Edge-table, vertex and member queries over the ``links`` and ``members`` tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motifwalk.operators import edges as E
from motifwalk.operators import profile as P
from motifwalk.operators import vertices as V
from motifwalk.sources.change_feed import added_edges
from motifwalk.sources.members import clean_members
from motifwalk.sources.tables import read_table


def links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "links")


def members(spark: SparkSession, root: str) -> DataFrame:
    return clean_members(read_table(spark, root, "members"))


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex: edge endpoints and every id with an attribute row."""
    return V.graph_vertices(links(spark, root), read_table(spark, root, "members"))


def orient_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.orient_edges(links(spark, root).select("src", "dst", "attr", "seen_at"))


def canonical_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.canonical_edges(links(spark, root))


def map_edge_attr(spark: SparkSession, root: str) -> DataFrame:
    return E.map_edge_attr(links(spark, root).select("src", "dst"))


def reverse_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.reverse_edges(links(spark, root).select("src", "dst", "attr", "seen_at"))


def union_edges(spark: SparkSession, root: str) -> DataFrame:
    """Observed edges plus every add event of the change feed, as one bag."""
    feed = added_edges(read_table(spark, root, "link_log"))
    return E.union_edges(links(spark, root), feed, "links", "link_log")


def merge_parallel_edges(spark: SparkSession, root: str) -> DataFrame:
    return E.merge_parallel_edges(links(spark, root))


def symmetrize(spark: SparkSession, root: str) -> DataFrame:
    return E.symmetrize(links(spark, root))


def partition_edges(spark: SparkSession, root: str, num_partitions: int | None = None) -> DataFrame:
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return E.partition_edges(links(spark, root).select("src", "dst", "attr", "seen_at"), n)


def vertex_count(spark: SparkSession, root: str) -> DataFrame:
    return V.vertex_count(links(spark, root))


def out_neighbors(spark: SparkSession, root: str, directed: bool = False) -> DataFrame:
    return V.out_neighbors(links(spark, root), directed)


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return V.out_in_degrees(links(spark, root))


def join_vertices(spark: SparkSession, root: str) -> DataFrame:
    attrs = members(spark, root).select("id", "handle", "name")
    return V.join_vertices(links(spark, root), attrs).select("id", "handle", "name", "degree")


def edge_source_degree(spark: SparkSession, root: str) -> DataFrame:
    return V.edge_source_degree(links(spark, root))


def edge_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.edge_stats(links(spark, root))


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return V.degree_distribution(links(spark, root)).select(
        F.col("degree").cast("bigint"), F.col("vertices").cast("bigint")
    )


def top_hubs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return P.top_hubs(links(spark, root), members(spark, root), k)


def edge_observation_rollup(spark: SparkSession, root: str) -> DataFrame:
    return P.edge_observation_rollup(links(spark, root))


def unknown_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return P.unknown_endpoints(links(spark, root), read_table(spark, root, "members"))


def isolated_members(spark: SparkSession, root: str) -> DataFrame:
    return P.isolated_members(links(spark, root), members(spark, root))


def handle_collisions(spark: SparkSession, root: str) -> DataFrame:
    return P.handle_collisions(read_table(spark, root, "members"))


def members_clean(spark: SparkSession, root: str) -> DataFrame:
    return members(spark, root)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

GRAPH_VERTICES_SQL = """
with e as (select src as id from links union select dst from links),
     m as (select distinct id from members)
select coalesce(e.id, m.id) as id, e.id is not null as has_edges, m.id is not null as has_attributes
from e full outer join m on e.id = m.id
"""

ORIENTED_EDGES_SQL = """
select least(src, dst) as src, greatest(src, dst) as dst, attr, seen_at from links
"""

CANONICAL_EDGES_SQL = """
select least(src, dst) as src, greatest(src, dst) as dst, min(attr) as attr
from links group by 1, 2
"""

UNIT_WEIGHT_EDGES_SQL = """
select src, dst, 1.0::double as attr from links
"""

REVERSED_EDGES_SQL = """
select dst as src, src as dst, attr, seen_at from links
"""

LINKS_AND_FEED_ADDS_SQL = """
select src, dst, attr, 'links' as source from links
union all
select src, dst, attr, 'link_log' from link_log where lower(trim(op)) = 'add'
"""

MERGED_PARALLEL_EDGES_SQL = """
select src, dst, min(attr) as attr from links group by 1, 2
"""

SYMMETRIZED_EDGES_SQL = """
with c as (select least(src, dst) as a, greatest(src, dst) as b, min(attr) as attr from links group by 1, 2)
select a as src, b as dst, attr from c
union all
select b, a, attr from c where a <> b
"""

PARTITIONED_EDGES_SQL = """
select src, dst, attr, seen_at from links
"""

VERTEX_COUNT_SQL = """
select count(*) as n_vertices from (select src as id from links union select dst from links)
"""

UNDIRECTED_NEIGHBOR_LISTS_SQL = """
with v as (select src as id from links union select dst from links),
     p as (select src, dst from links union select dst, src from links),
     l as (select src as id, list_sort(list(dst)) as neighbors from p group by 1)
select v.id, coalesce(l.neighbors, []::bigint[]) as neighbors, len(coalesce(l.neighbors, []::bigint[]))::bigint as degree
from v left join l on v.id = l.id
"""

OUT_IN_DEGREES_SQL = """
with v as (select src as id from links union select dst from links),
     p as (select distinct src, dst from links),
     o as (select src as id, count(*) as n from p group by 1),
     i as (select dst as id, count(*) as n from p group by 1)
select v.id, coalesce(o.n, 0)::bigint as out_degree, coalesce(i.n, 0)::bigint as in_degree
from v left join o on v.id = o.id left join i on v.id = i.id
"""

VERTEX_ATTRIBUTES_AND_DEGREE_SQL = """
with p as (select src, dst from links union select dst, src from links),
     d as (select src as id, count(*)::bigint as degree from p group by 1),
     m as (select id, any_value(lower(trim(handle))) as handle, any_value(nullif(trim(name), '')) as name
           from members group by id)
select d.id, m.handle, m.name, d.degree from d left join m on d.id = m.id
"""

EDGE_SOURCE_DEGREE_SQL = """
with p as (select src, dst from links union select dst, src from links),
     d as (select src, count(*)::bigint as src_degree from p group by 1)
select p.src, p.dst, d.src_degree, 1.0 / d.src_degree as step_probability from p join d using (src)
"""

EDGE_PROFILE_SQL = """
with p as (select distinct src, dst from links),
     u as (select least(src, dst) a, greatest(src, dst) b, count(*) n from p where src <> dst group by 1, 2)
select
  (select count(*) from links)::bigint as rows,
  (select count(*) from p)::bigint as distinct_edges,
  (select count(*) from p where src = dst)::bigint as self_loops,
  (select count(*) from u where n = 2)::bigint as reciprocal_pairs,
  (select count(*) from u)::bigint as undirected_edges,
  (select count(*) from (select src from links union select dst from links))::bigint as vertices,
  (select max(c) from (select src, count(*) c from p group by 1))::bigint as max_out_degree,
  (select count(*) from links where attr is null)::bigint as null_attr
"""

DEGREE_HISTOGRAM_SQL = """
with p as (select src, dst from links union select dst, src from links),
     d as (select src, count(*) as degree from p group by 1)
select degree::bigint as degree, count(*)::bigint as vertices from d group by 1
"""

TOP_HUBS_SQL = """
with d as (select src as id, count(distinct dst)::bigint as out_degree from links group by 1),
     t as (select id, out_degree, row_number() over (order by out_degree desc, id) as rank from d),
     m as (select id, any_value(lower(trim(handle))) as handle from members group by id)
select t.rank::int as rank, t.id, t.out_degree, m.handle from t left join m using (id) where t.rank <= 20
"""

EDGE_OBSERVATION_ROLLUP_SQL = """
select src, dst, count(*)::bigint as observations, min(seen_at) as first_seen, max(seen_at) as last_seen,
       min(attr) as attr
from links group by 1, 2
"""

UNKNOWN_ENDPOINTS_SQL = """
with m as (select src as id from links union all select dst from links where dst <> src)
select id, count(*)::bigint as rows from m where id not in (select id from members) group by 1
"""

ISOLATED_MEMBERS_SQL = """
select id, any_value(lower(trim(handle))) as handle from members
where id not in (select src from links union select dst from links) group by id
"""

HANDLE_COLLISIONS_SQL = """
with h as (select distinct lower(trim(handle)) as handle, id from members)
select handle, count(*)::bigint as n_ids, list_sort(list(id)) as ids from h group by 1 having count(*) >= 2
"""

CLEAN_MEMBERS_SQL = """
select id, any_value(lower(trim(handle))) as handle, any_value(nullif(trim(name), '')) as name,
       any_value(joined_at) as joined_at
from members group by id
"""
