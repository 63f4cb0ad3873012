from kerbflow.llm import __main__ as command_line
from tests.llm.texts import make_documents_df


def test_runs_job_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    make_documents_df(spark, [(1, "Released under the MIT License.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(
        [
            "license_findings",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "found")).select(
        "doc_id", "licenses"
    ).collect() == [(1, ["MIT"])]
