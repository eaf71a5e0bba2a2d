"""Physical plans: the properties that make the jobs scale."""

from __future__ import annotations

from lexitally.operators.ranking import top_k_per_group
from lexitally.plans.words import top_words, word_counts
from lexitally.sources.tables import corpus_lines, stop_list


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_words_is_one_partial_aggregate_and_take_ordered(spark, folder):
    text = plan(top_words(corpus_lines(spark, folder), stop_list(spark, folder), 100))
    assert "TakeOrderedAndProject" in text
    assert "HashAggregate" in text and "partial_count" in text
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "Python" not in text and "SortMergeJoin" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_corpus_scan_reads_only_the_text_column(spark, folder):
    text = plan(top_words(corpus_lines(spark, folder), stop_list(spark, folder), 100))
    assert "ReadSchema: struct<text:string>" in text


def test_stop_list_filter_is_pushed_into_the_scan(spark, folder):
    text = plan(top_words(corpus_lines(spark, folder), stop_list(spark, folder), 100))
    assert "PushedFilters: [IsNotNull(list_name), EqualTo(list_name,core)" in text


def test_top_per_group_limits_before_the_shuffle(spark, folder):
    counts = word_counts(corpus_lines(spark, folder), stop_list(spark, folder), by=["source"])
    text = plan(top_k_per_group(counts, ["source"], 10))
    assert "WindowGroupLimit" in text


def test_first_appearance_moves_no_rows(spark, folder):
    from lexitally.operators.ordering import count_with_first_file
    from lexitally.plans.local_jobs import top_words_first_seen
    from lexitally.plans.words import corpus_words

    counts = plan(count_with_first_file(corpus_words(corpus_lines(spark, folder), keep=["file_id"])))
    assert "partial_min(file_id" in counts and "SortAggregate" not in counts
    assert counts.count("Exchange hashpartitioning") == 1
    # Lines are only joined with small stored tables of the words that can rank.
    text = plan(top_words_first_seen(spark, folder))
    assert "SortMergeJoin" not in text and "Window [sum" not in text


def test_per_shard_counts_move_no_rows(spark, folder):
    from lexitally.plans.shards import per_shard_word_counts, shard_summary

    for df in (per_shard_word_counts(spark, folder), shard_summary(spark, folder)):
        text = plan(df)
        assert "Window" not in text and "hashpartitioning(file_id" not in text
        assert "SortAggregate" not in text


def test_search_index_groups_words_only_where_it_stores_them(spark, folder):
    from lexitally.plans.vocabulary import search_index

    text = plan(search_index(spark.read.parquet(f"{folder}/corpus_lines.parquet")))
    assert text.count("Exchange") == 1
    assert "Aggregate" not in text[text.index("Exchange"):]
