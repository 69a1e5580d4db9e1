"""Test the command-line interface for the corpus jobs."""

import pytest
from pyspark.errors import AnalysisException

from kelvinlake.llm.cli import main
from kelvinlake.llm.jobs import JOBS
from tests.llm.support import write_corpus
from tests.support import collect_sorted_tuples


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_writes_output_and_fails_if_path_exists(spark, tmp_path):
    corpus_folder = write_corpus(
        tmp_path, pages=[(1, None, "<nav>Home</nav><p>The text.</p>")]
    )
    args = [
        "page_main_text",
        "--tables",
        corpus_folder,
        "--output",
        f"{corpus_folder}/result",
    ]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert collect_sorted_tuples(spark.read.parquet(f"{corpus_folder}/result")) == [
        (1, None, "The text.", 9)
    ]
