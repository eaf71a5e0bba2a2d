"""The command line, the job registry, and the jobs over other text tables."""

from __future__ import annotations

import pytest
from conftest import data_folder, duck_views, rows, sql_rows

from lexitally.__main__ import main
from lexitally.jobs import JOBS
from lexitally.plans import corpora, recipes


def test_registry_names_its_functions():
    assert all(fn.__name__ == name for name, fn in JOBS.items())
    assert len(JOBS) >= 60


def test_cli_lists_jobs(capsys):
    assert main(["list"]) == 0
    assert "top100_words" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job,sql",
    [
        (corpora.documents_top100_words, corpora.DOCUMENTS_TOP100_WORDS_SQL),
        (corpora.multi_corpus_top_words, corpora.MULTI_CORPUS_TOP_WORDS_SQL),
        (corpora.documents_top_words_per_language, corpora.DOCUMENTS_TOP_WORDS_PER_LANGUAGE_SQL),
        (corpora.pages_cleaned_top_words, corpora.PAGES_CLEANED_TOP_WORDS_SQL),
    ],
)
def test_other_corpora_match_sql(spark, job, sql):
    folder = data_folder("sf0.01")
    assert rows(job(spark, folder)) == sql_rows(duck_views(folder, extra=("documents", "conversations", "pages")), sql)


def test_recipe_benchmark_times_every_recipe(spark, small_folder):
    got = recipes.recipe_benchmark(spark, small_folder).collect()
    assert {(r.experiment, r.recipe) for r in got} == {
        (e, r) for e in recipes.EXPERIMENTS for r in recipes.RECIPES
    }
    assert all(r.seconds > 0 and r.corpus_bytes > 0 for r in got)


def test_cli_runs_a_job_with_settings(spark, tiny_folder, tmp_path, capsys):
    out = str(tmp_path / "runs")
    saved = str(tmp_path / "result.parquet")
    assert main(["run", "top_words_per_source", "--tables", tiny_folder, "--set", "k=1", "--save", saved]) == 0
    got = sorted((r.source, r.word, r.cnt) for r in spark.read.parquet(saved).collect())
    assert got == [("s0", "zebra", 2), ("s1", "parliament", 2)]
    assert main(["run", "reshard_corpus", "--tables", tiny_folder, "--out", out, "--set", "shard_bytes=50"]) == 0
    assert "shard" in capsys.readouterr().out


def test_cli_rejects_unknown_settings(tiny_folder):
    with pytest.raises(SystemExit):
        main(["run", "top100_words", "--tables", tiny_folder, "--set", "nope=1"])


def test_cli_explains_a_plan(tiny_folder, capsys):
    assert main(["explain", "top10_words", "--tables", tiny_folder]) == 0
    assert "Physical Plan" in capsys.readouterr().out
