import pytest

from quayside.filesystem import Location
from quayside.llm import stages
from quayside.scratch import get_shared_folder
from tests.support import Stopped, collect_rows, write_parquet


@pytest.fixture
def tables(tmp_path):
    write_parquet(
        tmp_path / "tables/documents.parquet",
        "doc_id long, text string",
        [(n, "text") for n in range(6)],
    )
    return str(tmp_path / "tables")


def make_drop_stage(doc_id, on_run=lambda doc_id: None):
    def stage(spark, docs, folder):
        on_run(doc_id)
        return docs.filter(docs.doc_id != doc_id)

    return f"without_{doc_id}", stage


def test_scratch_retains_only_previous_stage_output(spark, tables):
    scratch = Location(spark, get_shared_folder(spark))
    stored_counts = []
    initial_count = len(scratch.names())
    pipeline = [
        make_drop_stage(
            doc_id, lambda _: stored_counts.append(len(scratch.names()) - initial_count)
        )
        for doc_id in range(4)
    ]
    assert collect_rows(stages.run_through(spark, pipeline, tables), "doc_id") == [
        (4,),
        (5,),
    ]
    assert stored_counts == [0, 1, 1, 1]


def test_interrupted_run_resumes_from_unfinished_stage(spark, tables, tmp_path, capsys):
    def interrupt(_):
        raise Stopped

    output = str(tmp_path / "the output")
    executed = []
    with pytest.raises(Stopped):
        stages.run_resumably(
            spark,
            [make_drop_stage(0, executed.append), make_drop_stage(1, interrupt)],
            tables,
            output,
        )
    pipeline = [
        make_drop_stage(0, executed.append),
        make_drop_stage(1, executed.append),
    ]
    *_, last_stage = stages.run_resumably(spark, pipeline, tables, output)
    stages.main(pipeline, ["--tables", tables, "--output", output])

    assert executed == [0, 1] and collect_rows(
        spark.read.parquet(last_stage.result), "doc_id"
    ) == [(2,), (3,), (4,), (5,)]
    assert "without_1: kept 4 of 5" in capsys.readouterr().out
    with pytest.raises(ValueError, match="was made from"):
        stages.run_resumably(spark, pipeline[1:], tables, output)
