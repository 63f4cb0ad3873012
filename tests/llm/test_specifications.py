import duckdb
import pytest

from kerbflow.llm import queries, specifications
from tests.llm.texts import normalize_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (
            queries.near_duplicate_components,
            specifications.NEAR_DUPLICATE_COMPONENTS_SQL,
        ),
        (queries.repeated_passage_removal, specifications.REPEATED_PASSAGE_REMOVAL_SQL),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_job_matches_reference_sql(spark, small_tables, job, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{small_tables}/documents.parquet'"
        )
        assert normalize_rows(job(spark, small_tables)) == normalize_rows(
            connection.sql(statement).fetchall()
        )
