"""DataFrame operators: each takes and returns DataFrames and composes with ``df.transform``."""

from tallyline.operators.cooccurrence import (count_stripes, fold_stripes,
                                              isolated_items, merge_stripes,
                                              neighbor_occurrences,
                                              neighbor_pairs, normalize_stripes,
                                              occurrence_stripes, pair_counts,
                                              pair_frequencies, pair_marginals,
                                              pair_report, pairs_to_stripes,
                                              split_sequences,
                                              stripe_frequencies, top_neighbors)
from tallyline.operators.logs import (hosts_without_measurements, key_sums,
                                      log_fields, log_measurements,
                                      mean_by_key, mean_of_means,
                                      mean_split_dependence, rejected_lines,
                                      rejection_summary, shard_means,
                                      with_outcome)
from tallyline.operators.manifest import arrival_rank, arrived_by, with_origin
from tallyline.operators.ordering import number_rows, sort_by_key
from tallyline.operators.sketches import (approx_distinct, approx_distinct_by,
                                          frequent_items)
from tallyline.operators.text import (merge_counts, shard_word_counts,
                                      tokenize, word_count, words)

__all__ = [
    "approx_distinct", "approx_distinct_by", "arrival_rank", "arrived_by", "count_stripes",
    "fold_stripes", "frequent_items", "hosts_without_measurements", "isolated_items",
    "key_sums", "log_fields", "log_measurements", "mean_by_key", "mean_of_means",
    "mean_split_dependence", "merge_counts", "merge_stripes", "neighbor_occurrences",
    "neighbor_pairs", "normalize_stripes", "number_rows", "occurrence_stripes",
    "pair_counts", "pair_frequencies", "pair_marginals", "pair_report", "pairs_to_stripes",
    "rejected_lines", "rejection_summary", "shard_means", "shard_word_counts",
    "sort_by_key", "split_sequences", "stripe_frequencies", "tokenize", "top_neighbors", "with_origin",
    "with_outcome", "word_count", "words",
]
