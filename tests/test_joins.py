import pytest
from pyspark.sql import functions as F

from jobsieve.operators import joins
from jobsieve.session import setting


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed DataFrame (one third null keys, the rest unique) and its lookup table."""
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    df = spark.range(6000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    lookup_df = (
        df.filter("id < 3000")
        .selectExpr("key", "coalesce(key, -1) AS value")
        .distinct()
    )
    return df, lookup_df


@pytest.mark.parametrize("threshold", ["10MB", "1k", "-1"])
def test_lookup_join_matches_left_join_and_avoids_skew(spark, skewed, threshold):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined = joins.lookup_join(*skewed, ["key"])
        values = dict(joined.select("id", "value").collect())
        max_partition_rows = (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert values == {
        n: -1 if n % 3 == 0 else n if n < 3000 else None for n in range(6000)
    }
    assert max_partition_rows < 1000


def test_entries_too_large_to_broadcast_are_salted(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_BYTES", 1)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_id = F.spark_partition_id()
        joined = (
            joins.lookup_join(*skewed, ["key"])
            .withColumn("task", partition_id)
            .collect()
        )
    assert {row.id: row.value for row in joined} == {
        n: -1 if n % 3 == 0 else n if n < 3000 else None for n in range(6000)
    }
    assert (
        len(joined) == 6000 and len({row.task for row in joined if row.key is None}) > 3
    )


@pytest.mark.parametrize("words, most", [(joins.SIEVE_WORDS, 4000), (100, 5500)])
def test_bloom_filter_has_no_false_negatives(skewed, monkeypatch, words, most):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df, lookup_df = skewed
    filtered = joins.apply_bloom_filter(
        df, joins.build_bloom_filter(lookup_df.select("key")), ["key"]
    )
    passed_ids = {row.id for row in filtered.collect()}
    assert (
        passed_ids >= {n for n in range(6000) if n < 3000 or n % 3 == 0}
        and len(passed_ids) <= most
    )


def test_fits_broadcast_measures_bytes_not_rows(spark):
    single_row_df = spark.range(1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        assert joins.fits_broadcast(single_row_df)
        assert not joins.fits_broadcast(spark.range(1000))
        assert not joins.fits_broadcast(
            single_row_df.selectExpr("repeat('x', 1000) AS text")
        )
        assert not joins.fits_broadcast(
            single_row_df.selectExpr("array(repeat('x', 1000)) AS texts")
        )


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 10)
    left = spark.range(160).selectExpr(
        "if(id < 100, 0, if(id < 150, 1, id)) AS key", "id AS a"
    )
    right = spark.range(160).selectExpr(
        "if(id < 80, 0, if(id < 150, 2, id)) AS key", "id AS b"
    )
    joined = joins.tiled_join(left, right, "key", "a", "b")
    assert sorted(joined.collect()) == sorted(left.join(right, "key").collect())
    partition_counts = joined.groupBy(F.spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 100 * 80 / 3


def test_tiled_join_shuffle_grows_at_most_linearly_with_input(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffle_counts = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, *args):
        shuffle_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(joins, "TILE_SIDE", 10)
    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    for size in (400, 1600):
        df = spark.range(size).selectExpr("id % 4 AS key", "id")
        joined = joins.tiled_join(
            df.toDF("key", "a"), df.toDF("key", "b"), "key", "a", "b"
        )
        assert joined.count() == size * size / 4
    assert 0 < shuffle_counts[1] <= 4 * shuffle_counts[0]


def test_tiled_join_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    df = spark.range(1000).selectExpr("id AS key", "id")
    joined = joins.tiled_join(df.toDF("key", "a"), df.toDF("key", "b"), "key", "a", "b")
    partition_counts = joined.groupBy(F.spark_partition_id()).count()
    assert tuple(partition_counts.agg(F.count("*"), F.sum("count")).first()) == (
        20,
        1000,
    )
