import re

import pytest

from tests.support import get_final_plan


@pytest.fixture
def tasks_by_movie(spark, settings, tmp_path):
    """Return a function that counts a report's shuffle partitions for a given number of movies."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.maxPartitionBytes": "128k",
        }
    )

    def count_shuffle_partitions(build_report, num_movies):
        path = str(tmp_path / f"days-{num_movies}")
        spark.range(4 * num_movies, numPartitions=1).selectExpr(
            "id div 4 AS movie_id",
            "date_from_unix_date(int(id % 4)) AS rating_date",
            "'A' AS title",
            "1L AS ratings_count",
            "1 + rand(1) AS rating_sum",
            *(f"rating_sum AS {name}_rating" for name in ("avg", "min", "max")),
        ).write.parquet(path)
        plan = get_final_plan(build_report(spark.read.parquet(path)))
        return int(re.search(r"hashpartitioning\(movie_id#\d+L, (\d+)\)", plan)[1])

    return count_shuffle_partitions
