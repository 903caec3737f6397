import pytest

from ledgerloom.cli import main
from ledgerloom.llm.commands import COMMANDS
from ledgerloom.llm.stages import run_stages
from tests.llm.corpora import create_documents_df, with_conflicting_columns


def add_documents(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "version")
    docs_df.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_failed_run_resumes_and_new_documents_invalidate_checkpoints(
    spark, tmp_path, out_dir
):
    stage_calls = []

    def drop_nulls(spark, docs_df, data_dir):
        stage_calls.append("nulls")
        return docs_df.filter("text IS NOT NULL")

    def drop_short(spark, docs_df, data_dir):
        stage_calls.append("short")
        if stage_calls.count("short") == 1:
            raise OSError("power cut")
        return docs_df.filter("n_chars > 3")

    def run_pipeline(rerun=False):
        stages = [("nulls", drop_nulls), ("short", drop_short)]
        return run_stages(spark, stages, str(tmp_path), out_dir, rerun)

    add_documents(spark, tmp_path, [(1, None), (2, "ab")])
    with pytest.raises(OSError):
        run_pipeline()
    resumed_results = run_pipeline()
    assert [result.rows for result in resumed_results] == [1, 0]
    assert run_pipeline() == resumed_results and stage_calls == [
        "nulls",
        "short",
        "short",
    ]

    add_documents(spark, tmp_path, [(3, "long enough")])
    recomputed_results = run_pipeline()
    output_df = spark.read.parquet(recomputed_results[-1].folder)
    assert output_df.select("doc_id", "version").collect() == [(3, "extra")]
    assert not set(run_pipeline(rerun=True)) & set(recomputed_results)


def test_command_writes_result_to_warehouse(spark, tmp_path, out_dir, warehouse):
    # Synthetic email address.
    data_dir = add_documents(
        spark, tmp_path, [(1, "write to jane@example.com"), (2, None)]
    )
    main(
        ["personal_data_spans", "--data-dir", data_dir, "--out-dir", out_dir], COMMANDS
    )
    stored_df = warehouse.dataset("personal_data_spans").read()
    assert sorted(stored_df.select("doc_id", "spans").collect()) == [
        (1, "email:9:25"),
        (2, ""),
    ]
