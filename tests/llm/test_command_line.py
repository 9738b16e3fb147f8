from __future__ import annotations

from agendario.llm import __main__ as command_line
from tests.llm.support import read_parquet_rows


def test_job_writes_one_row_per_document(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    result_arg = f"--result={tmp_path}/digests.parquet"
    command_line.main(["byte-pair-digests", f"--input-dir={tiny_dir}", result_arg])
    assert len(read_parquet_rows(str(tmp_path), "digests")) == len(
        read_parquet_rows(tiny_dir, "documents")
    )
