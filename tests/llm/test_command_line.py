from roadlens.llm.__main__ import main
from tests.llm.support import make_documents


def test_runs_named_query_and_writes_output(spark, tmp_path):
    make_documents(spark, ["Released under the MIT License."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["license_scan", "--data", str(tmp_path), "--output", f"{tmp_path}/scan"])
    assert spark.read.parquet(f"{tmp_path}/scan").first().license == "MIT"
