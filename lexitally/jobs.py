"""All jobs by name, for the command line."""

from __future__ import annotations

from lexitally.plans import (
    approx,
    associations,
    corpora,
    corpus_quality,
    corpus_repair,
    experiments,
    groups,
    local_jobs,
    recipes,
    run_log,
    shards,
    stored_counts,
    text_files,
    tokens,
    vocabulary,
)
from lexitally.streaming import incremental, word_streams

_BY_MODULE = {
    experiments: (
        "top100_words", "top10_words", "top100_long_words", "top100_normalized_words",
        "top100_normalized_long_words", "cleaned_top_words", "word_frequency_table", "count_records_text_output",
        "compressed_word_counts", "partitioned_word_counts", "top_report_file", "top100_words_per_stop_list",
    ),
    groups: (
        "per_file_word_counts", "top_words_per_source", "top_words_per_file", "top_long_words_per_source",
        "combiner_truncated_top_words", "file_frequency_per_word", "vocabulary_size_per_source",
        "stopword_share_per_source", "word_length_histogram",
    ),
    tokens: ("tokenize_lines", "normalized_tokens", "clean_corpus_text"),
    stored_counts: (
        "parse_count_records", "count_record_validation", "merge_frequency_tables",
        "combined_corpus_and_stored_counts", "rerank_counts_per_run", "rerank_stored_counts",
        "orphan_count_outputs", "audit_stored_counts",
    ),
    run_log: (
        "run_configured_jobs", "run_config_checks", "run_timing_summary", "run_throughput",
        "fastest_recipe_per_experiment",
    ),
    shards: ("reshard_corpus", "shard_summary", "per_shard_word_counts", "sharded_top_words_report"),
    local_jobs: ("capped_stopword_counts", "top_words_first_seen", "capped_top_words_first_seen"),
    approx: ("approx_vocabulary_size", "approx_heavy_hitters", "approx_word_length_quantiles"),
    corpus_quality: (
        "corpus_file_stats", "duplicate_deliveries", "reregistered_files", "late_line_report",
        "stopword_list_load", "unused_stopwords", "text_file_roundtrip",
    ),
    corpora: ("documents_top100_words", "multi_corpus_top_words", "documents_top_words_per_language",
              "pages_cleaned_top_words"),
    text_files: ("text_file_ingest", "repaired_text_files", "top_words_of_text_files", "rerank_count_files",
                 "stopword_file_load"),
    associations: ("collocations", "distinctive_words_per_source"),
    corpus_repair: ("deduplicated_corpus",),
    vocabulary: ("vocabulary_growth", "corpus_search_index", "spelling_suggestions"),
    recipes: ("recipe_benchmark",),
    word_streams: (
        "streaming_word_counts", "windowed_word_counts", "streaming_top_words_per_day", "trending_words_sliding",
        "streaming_source_volume",
    ),
    incremental: ("incremental_word_counts",),
}

JOBS = {name: getattr(module, name) for module, names in _BY_MODULE.items() for name in names}
