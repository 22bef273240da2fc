"""Structured Streaming jobs over line tables that arrive file by file.

Running totals live in Spark's checkpointed state store. After each micro-batch
the whole current table is published; readers open only the newest one
(:mod:`tallyline.streaming.publish`).
"""

from tallyline.streaming.jobs import (line_stream, read_error_alerts,
                                      read_host_means,
                                      read_hourly_traffic,
                                      read_pair_frequencies, read_quarantine,
                                      read_validation_counts, read_word_counts,
                                      start_error_alerts, start_host_mean,
                                      start_hourly_traffic,
                                      start_log_quarantine,
                                      start_pair_frequencies,
                                      start_validation_counts,
                                      start_word_count)

__all__ = ["line_stream", "read_error_alerts", "read_host_means", "read_hourly_traffic", "read_pair_frequencies", "read_quarantine",
           "read_validation_counts", "read_word_counts", "start_error_alerts", "start_host_mean", "start_hourly_traffic",
           "start_log_quarantine", "start_pair_frequencies", "start_validation_counts", "start_word_count"]
