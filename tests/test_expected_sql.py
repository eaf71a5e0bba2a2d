"""Every job that has expected-result SQL, compared with it on sf0.01 and on the odd tables.

The odd tables add NULLs, repeated rows and repeated keys.  Rows compare as multisets.
"""

from __future__ import annotations

import pytest
from conftest import data_folder, duck_views, rows, sql_rows

from lexitally.plans import (
    associations,
    corpus_quality,
    corpus_repair,
    experiments,
    groups,
    local_jobs,
    run_log,
    shards,
    stored_counts,
    tokens,
    vocabulary,
)
from lexitally.streaming import incremental, word_streams

JOBS = [
    (experiments.top100_words, experiments.TOP100_WORDS_SQL),
    (experiments.top10_words, experiments.TOP10_WORDS_SQL),
    (experiments.top100_long_words, experiments.TOP100_LONG_WORDS_SQL),
    (experiments.top100_normalized_words, experiments.TOP100_NORMALIZED_WORDS_SQL),
    (experiments.top100_normalized_long_words, experiments.TOP100_NORMALIZED_LONG_WORDS_SQL),
    (groups.per_file_word_counts, groups.PER_FILE_WORD_COUNTS_SQL),
    (groups.top_words_per_source, groups.TOP_WORDS_PER_SOURCE_SQL),
    (groups.top_words_per_file, groups.TOP_WORDS_PER_FILE_SQL),
    (groups.top_long_words_per_source, groups.TOP_LONG_WORDS_PER_SOURCE_SQL),
    (groups.combiner_truncated_top_words, groups.COMBINER_TRUNCATED_TOP_WORDS_SQL),
    (groups.file_frequency_per_word, groups.FILE_FREQUENCY_PER_WORD_SQL),
    (groups.vocabulary_size_per_source, groups.VOCABULARY_SIZE_PER_SOURCE_SQL),
    (groups.stopword_share_per_source, groups.STOPWORD_SHARE_PER_SOURCE_SQL),
    (groups.word_length_histogram, groups.WORD_LENGTH_HISTOGRAM_SQL),
    (tokens.tokenize_lines, tokens.TOKENIZE_LINES_SQL),
    (tokens.normalized_tokens, tokens.NORMALIZED_TOKENS_SQL),
    (tokens.clean_corpus_text, tokens.CLEAN_CORPUS_TEXT_SQL),
    (stored_counts.parse_count_records, stored_counts.PARSE_COUNT_RECORDS_SQL),
    (stored_counts.count_record_validation, stored_counts.COUNT_RECORD_VALIDATION_SQL),
    (stored_counts.merge_frequency_tables, stored_counts.MERGE_FREQUENCY_TABLES_SQL),
    (stored_counts.combined_corpus_and_stored_counts, stored_counts.COMBINED_CORPUS_AND_STORED_COUNTS_SQL),
    (stored_counts.rerank_counts_per_run, stored_counts.RERANK_COUNTS_PER_RUN_SQL),
    (stored_counts.rerank_stored_counts, stored_counts.RERANK_STORED_COUNTS_SQL),
    (stored_counts.orphan_count_outputs, stored_counts.ORPHAN_COUNT_OUTPUTS_SQL),
    (run_log.run_timing_summary, run_log.RUN_TIMING_SUMMARY_SQL),
    (run_log.run_throughput, run_log.RUN_THROUGHPUT_SQL),
    (run_log.fastest_recipe_per_experiment, run_log.FASTEST_RECIPE_PER_EXPERIMENT_SQL),
    (shards.reshard_corpus, shards.RESHARD_CORPUS_SQL),
    (shards.shard_summary, shards.SHARD_SUMMARY_SQL),
    (shards.per_shard_word_counts, shards.PER_SHARD_WORD_COUNTS_SQL),
    (local_jobs.capped_stopword_counts, local_jobs.CAPPED_STOPWORD_COUNTS_SQL),
    (local_jobs.top_words_first_seen, local_jobs.TOP_WORDS_FIRST_SEEN_SQL),
    (local_jobs.capped_top_words_first_seen, local_jobs.CAPPED_TOP_WORDS_FIRST_SEEN_SQL),
    (corpus_quality.corpus_file_stats, corpus_quality.CORPUS_FILE_STATS_SQL),
    (corpus_quality.duplicate_deliveries, corpus_quality.DUPLICATE_DELIVERIES_SQL),
    (corpus_quality.reregistered_files, corpus_quality.REREGISTERED_FILES_SQL),
    (corpus_quality.late_line_report, corpus_quality.LATE_LINE_REPORT_SQL),
    (corpus_quality.stopword_list_load, corpus_quality.STOPWORD_LIST_LOAD_SQL),
    (corpus_quality.unused_stopwords, corpus_quality.UNUSED_STOPWORDS_SQL),
    (word_streams.streaming_word_counts, word_streams.STREAMING_WORD_COUNTS_SQL),
    (word_streams.windowed_word_counts, word_streams.WINDOWED_WORD_COUNTS_SQL),
    (word_streams.streaming_source_volume, word_streams.STREAMING_SOURCE_VOLUME_SQL),
    (word_streams.streaming_top_words_per_day, word_streams.STREAMING_TOP_WORDS_PER_DAY_SQL),
    (word_streams.trending_words_sliding, word_streams.TRENDING_WORDS_SLIDING_SQL),
    (incremental.incremental_word_counts, incremental.INCREMENTAL_WORD_COUNTS_SQL),
    (experiments.cleaned_top_words, experiments.CLEANED_TOP_WORDS_SQL),
    (experiments.top100_words_per_stop_list, experiments.TOP100_WORDS_PER_STOP_LIST_SQL),
    (experiments.word_frequency_table, experiments.WORD_FREQUENCY_TABLE_SQL),
    (experiments.compressed_word_counts, experiments.COMPRESSED_WORD_COUNTS_SQL),
    (experiments.count_records_text_output, experiments.COUNT_RECORDS_TEXT_OUTPUT_SQL),
    (experiments.top_report_file, experiments.TOP_REPORT_FILE_SQL),
    (run_log.run_configured_jobs, run_log.RUN_CONFIGURED_JOBS_SQL),
    (run_log.run_config_checks, run_log.RUN_CONFIG_CHECKS_SQL),
    (stored_counts.audit_stored_counts, stored_counts.AUDIT_STORED_COUNTS_SQL),
    (shards.sharded_top_words_report, shards.SHARDED_TOP_WORDS_REPORT_SQL),
    (associations.collocations, associations.COLLOCATIONS_SQL),
    (associations.distinctive_words_per_source, associations.DISTINCTIVE_WORDS_PER_SOURCE_SQL),
    (corpus_repair.deduplicated_corpus, corpus_repair.DEDUPLICATED_CORPUS_SQL),
    (vocabulary.vocabulary_growth, vocabulary.VOCABULARY_GROWTH_SQL),
    (vocabulary.corpus_search_index, vocabulary.CORPUS_SEARCH_INDEX_SQL),
]
IDS = [job.__name__ for job, _ in JOBS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    folder = data_folder(request.param)
    return folder, duck_views(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_job_matches_expected_sql(spark, scale, job, sql):
    folder, con = scale
    assert rows(job(spark, folder)) == sql_rows(con, sql)
