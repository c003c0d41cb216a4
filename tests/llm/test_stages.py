import pytest

from tallymart.llm.stages import run_stages, build_stage_report
from tests.helpers import rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends documents for an ID range and returns the data directory."""

    def append_documents(start: int, stop: int) -> str:
        docs_df = spark.range(start, stop, numPartitions=1).selectExpr(
            "id AS doc_id", "7 AS version"
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
        return str(tmp_path)

    return append_documents


def make_drop_stages(calls: list[str], *doc_ids: int) -> list[tuple]:
    """Build stages that each drop one document and record their execution in ``calls``."""

    def make_stage(doc_id: int) -> tuple:
        def drop_document(spark, docs_df, data_dir):
            calls.append(f"drop_{doc_id}")
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"drop_{doc_id}", drop_document

    return [make_stage(doc_id) for doc_id in doc_ids]


def test_failed_run_resumes_after_last_completed_stage(spark, warehouse, deliver):
    input_dir, calls = deliver(0, 4), []
    stages = make_drop_stages(calls, 0, 1, 2)
    failing_stage = "drop_1", lambda spark, docs_df, _: docs_df.filter(
        "isnull(raise_error('stopped'))"
    )
    with pytest.raises(Exception, match="stopped"):
        run_stages(warehouse, [stages[0], failing_stage, stages[2]], input_dir)
    assert rows(build_stage_report(warehouse, stages), "stage", "rows") == [
        ("drop_0", 3)
    ]

    for _ in range(2):
        assert rows(run_stages(warehouse, stages, input_dir)) == [(3, 7)]
    assert calls == ["drop_0", "drop_1", "drop_2"]
    report = build_stage_report(warehouse, stages).collect()
    assert [row.rows for row in report] == [3, 2, 1]
    assert rows(spark.read.parquet(report[-1].folder)) == [(3, 7)]


def test_new_documents_invalidate_all_stages(warehouse, deliver):
    stages = make_drop_stages([], 0, 1)
    assert rows(run_stages(warehouse, stages, deliver(0, 0))) == []
    assert rows(run_stages(warehouse, stages, deliver(0, 3)), "doc_id") == [(2,)]
    assert rows(run_stages(warehouse, stages, deliver(3, 4)), "doc_id") == [(2,), (3,)]


def test_changed_stage_invalidates_itself_and_downstream_stages(warehouse, deliver):
    input_dir, calls = deliver(0, 4), []
    run_stages(warehouse, make_drop_stages([], 0, 1, 2), input_dir)
    assert rows(
        run_stages(warehouse, make_drop_stages(calls, 0, 3, 2), input_dir), "doc_id"
    ) == [(1,)]
    assert calls == ["drop_3", "drop_2"]
