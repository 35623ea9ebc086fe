import pytest
from pyspark.errors import AnalysisException

from quayside.llm.cli import main
from quayside.llm.corpus import get_tokenizer_path
from quayside.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_MODEL_FILE
from quayside.llm.token_files import read_token_files
from tests.llm.support import collect_sorted_by_id
from tests.support import write_parquet

TEXTS = ["one two three four five", "one two three four five", "42"]


@pytest.fixture
def command(spark, tmp_path):
    """Provide a helper that runs a CLI command on three documents and returns the output path."""
    rows = [(doc_id, text, "en", "host") for doc_id, text in enumerate(TEXTS)]
    write_parquet(
        tmp_path / "documents",
        "doc_id long, text string, lang string, source string",
        rows,
    )
    write_parquet(tmp_path / "items", "item_id long, text string", [(7, TEXTS[0])])
    (tmp_path / "Own-1.0.txt").write_text(TEXTS[0])
    paths = {
        "folder": tmp_path,
        "bpe": get_tokenizer_path(BYTE_BPE_FILE),
        "pieces": get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    }

    def run_command(command_line):
        args = [arg.format(**paths) for arg in command_line.split()]
        output_path = str(tmp_path / "results" / args[0])
        main(
            [*args, "--documents", str(tmp_path / "documents"), "--output", output_path]
        )
        return output_path

    return run_command


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("find-leaks --benchmark {folder}/items --drop", "text", ["42"]),
        (
            "scan-licences --more-licences {folder}",
            "licence_id",
            ["Own-1.0", "Own-1.0", None],
        ),
        ("remove-repeats --min-bytes 10", "n_removed", [23, 23, 0]),
        ("encode --tokenizer {bpe}", "n_tokens", [5, 5, 1]),
        ("find-similar --words 2", "component_id", [0, 0, 2]),
        ("judge-quality", "n_words", [5, 5, 1]),
        ("count-tokens --tokenizer {pieces}", "n_pre_tokens", [5, 5, 1]),
        ("dedup-lines --min-run 1 --drop", "doc_id", [0, 2]),
    ],
)
def test_command_writes_operator_output(spark, command, line, column, expected):
    assert [
        row[column] for row in collect_sorted_by_id(spark.read.parquet(command(line)))
    ] == expected


def test_identify_languages_uses_trained_model_and_rejects_existing_output(
    spark, command
):
    identify_cmd = f"identify-languages --model {command('learn-languages')}"
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(spark.read.parquet(command(identify_cmd)))
    ] == ["en", "en", "und"]
    with pytest.raises(AnalysisException, match="already exists"):
        command(identify_cmd)


def test_writes_token_files(spark, command):
    tokens_df = read_token_files(
        spark, command("write-tokens --tokenizer {bpe} --end-id 50256")
    )
    assert [row.start for row in collect_sorted_by_id(tokens_df)] == [0, 6, 12]
