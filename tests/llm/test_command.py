from reeltally.llm.__main__ import main
from tests.llm.corpora import EDGE_CASE_DOCUMENTS


def test_cli_writes_job_report(spark, odd_corpus, tmp_path):
    main(["personal_data", "--data", odd_corpus, "--output", f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(EDGE_CASE_DOCUMENTS)
