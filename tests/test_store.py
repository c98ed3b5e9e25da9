import pytest
from pyspark.sql import functions as F

from feedlake.operators.ids import number_consecutively
from feedlake.plans import store as S
from conftest import assert_same_rows, duck_for

CASES = [
    ("append_with_ids", S.append_with_ids, S.APPEND_WITH_IDS_SQL),
    ("load_lines_into_store", S.load_lines_into_store, S.LOAD_LINES_INTO_STORE_SQL),
    ("load_new_lines_into_store", S.load_new_lines_into_store, S.LOAD_NEW_LINES_INTO_STORE_SQL),
    ("get_by_id", S.get_by_id, S.GET_BY_ID_SQL),
    ("update_by_id", S.update_by_id, S.UPDATE_BY_ID_SQL),
    ("delete_by_id", S.delete_by_id, S.DELETE_BY_ID_SQL),
    ("apply_record_requests", S.apply_record_requests, S.APPLY_RECORD_REQUESTS_SQL),
    ("find_records", S.find_records, S.FIND_RECORDS_SQL),
    ("find_equal_records", S.find_equal_records, S.FIND_EQUAL_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_jobs_match_sql(spark, data_root, scale, name, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), duck_for(tables), sql)


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = number_consecutively(df.repartition(3), ["k"], 10).select("k", "id")
    b = number_consecutively(df.repartition(11), ["k"], 10, partitions=5).select("k", "id")
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    assert [r.id for r in ra] == list(range(10, 5010))


def test_store_state_after_changes(spark, sf01):
    con = duck_for(sf01)
    name = S.open_store(spark, sf01)
    S.update_by_id(spark, sf01, store=name)
    expected_after_update = "WITH " + S._CHANGES_SQL.replace("op IN ('update', 'delete')", "op = 'update'") + """
    SELECT s.id, coalesce2.title, coalesce2.author, coalesce2.publishedAt, coalesce2.description, coalesce2.url
    FROM stored_articles s LEFT JOIN (SELECT o.id, r.title, r.author, r.publishedAt, r.description, r.url
                                      FROM outc o JOIN req r USING (request_id) WHERE o.outcome = 'applied') u
      ON s.id = u.id,
    LATERAL (SELECT CASE WHEN u.id IS NULL THEN s.title ELSE u.title END AS title,
                    CASE WHEN u.id IS NULL THEN s.author ELSE u.author END AS author,
                    CASE WHEN u.id IS NULL THEN s.publishedAt ELSE u.publishedAt END AS publishedAt,
                    CASE WHEN u.id IS NULL THEN s.description ELSE u.description END AS description,
                    CASE WHEN u.id IS NULL THEN s.url ELSE u.url END AS url) coalesce2"""
    assert_same_rows(spark.table(name), con, expected_after_update)
    before = spark.table(name).count()
    out = S.delete_by_id(spark, sf01, store=name)
    applied = out.filter("outcome = 'applied'").count()
    assert spark.table(name).count() == before - applied
    deleted = [r.id for r in out.filter("outcome = 'applied'").collect()]
    assert spark.table(name).filter(F.col("id").isin(deleted)).count() == 0


def test_reload_adds_nothing(spark, sf01):
    name = S.open_store(spark, sf01)
    first = S.load_new_lines_into_store(spark, sf01, store=name).count()
    second = S.load_new_lines_into_store(spark, sf01, store=name).count()
    assert first == second


def test_edge_ids(spark):
    from feedlake.functions.values import parse_record_id
    vals = ["7", " 7", "+7", "-3", "7.0", "1e3", "x", "", None, "99999999999999999999", "9223372036854775807"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "r string")
           .select(parse_record_id(F.col("r"))).collect()]
    assert got == [7, 7, 7, -3, None, None, None, None, None, None, 9223372036854775807]
