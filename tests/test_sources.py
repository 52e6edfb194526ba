import pytest
from conftest import bag, edges_df
from pyspark.sql import functions as F
from motifwalk.operators import edges as E
from motifwalk.operators.exact import exact_pattern_count
from motifwalk.operators.vertices import vertex_count

# Made-up edge-list text for the test: a comment, a duplicate, a reciprocal
# pair, a tab, a blank line, an extra field, a self-loop and a 64-bit id.
DIRTY = "# comment\n1 2\n1 2\n2 1\n2\t3\n\n3 1 99\n3 3\n5000000000 1\n"


@pytest.fixture
def dirty_file(tmp_path):
    p = tmp_path / "edges.txt"
    p.write_text(DIRTY)
    return str(p)


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)], "line_id long, file string, line_no int, line string")


def test_merges_do_not_depend_on_partitioning(spark):
    rows = [(1, 2, 3.0), (1, 2, None), (2, 1, 1.0), (3, 3, None), (4, 5, 2.0)]
    df = spark.createDataFrame(rows, "src long, dst long, attr double")
    base = bag(E.symmetrize(df).collect())
    for n in (1, 3, 7):
        assert bag(E.symmetrize(df.repartition(n)).collect()) == base
    assert bag(E.symmetrize(df).collect()) == bag([(1, 2, 1.0), (2, 1, 1.0), (3, 3, None), (4, 5, 2.0), (5, 4, 2.0)])
    assert bag(E.merge_parallel_edges(df).collect()) == bag([(1, 2, 3.0), (2, 1, 1.0), (3, 3, None), (4, 5, 2.0)])


def test_partition_edges_keeps_rows_and_colocates(spark):
    df = edges_df(spark, [(1, 2)] * 5 + [(3, 4)] * 4 + [(2, 1)])
    out = E.partition_edges(df, 4).withColumn("p", F.spark_partition_id())
    assert out.count() == 10
    assert out.groupBy("src", "dst").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
