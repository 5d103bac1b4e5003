"""Check query plans and partition sizes to verify that the operators scale to a large cluster."""

import pytest
from pyspark.sql.functions import spark_partition_id

from boxclock.llm import queries
from boxclock.llm.joins import filter_duplicate_keys
from tests.support import settings


def test_skewed_key_is_spread_evenly_across_partitions(spark, as_on_a_cluster):
    skewed = spark.range(60_000).selectExpr("IF(id % 3 = 0, -1, id DIV 3) AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined = filter_duplicate_keys(skewed, ["key"])
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 1.2 * 3000


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.line_dedup, queries.quality_verdicts]
)
def test_plan_uses_only_builtin_functions_and_equi_joins(spark, sample, query):
    plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
