import duckdb
import pyarrow as pa
import pytest

from strataline.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.common_lines, jobs_sql.COMMON_LINES_SQL),
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES_SQL),
        (jobs.spelling_variants, jobs_sql.SPELLING_VARIANTS_SQL),
    ],
    ids=["common_lines", "exact_duplicates", "spelling_variants"],
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(job(spark, small_dir).toArrow(), pa.table(connection.sql(sql)))
