import pyarrow.parquet as pq

from lakestage.llm.__main__ import main


def test_job_writes_report(spark, sample_dir, sample_rows, tmp_path):
    main(["secret_scan", f"--tables={sample_dir}", f"--output={tmp_path}/report"])
    assert len(pq.read_table(tmp_path / "report")) == len(sample_rows)
