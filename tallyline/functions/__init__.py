"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark's built-in
expressions, so it runs inside whole-stage code generation where Spark allows
it and never leaves the JVM.
"""

from tallyline.functions.logs import (INT32_PATTERN, first_field, has_two_fields,
                                      last_field, line_outcome, parse_int32)
from tallyline.functions.sequences import (next_occurrence_window, run_counts,
                                           run_starts, split_items,
                                           suffix_neighbors)
from tallyline.functions.text import TOKEN_PATTERN, word_tokens

__all__ = [
    "INT32_PATTERN", "TOKEN_PATTERN", "first_field", "has_two_fields", "last_field", "line_outcome",
    "next_occurrence_window", "parse_int32", "run_counts", "run_starts", "split_items",
    "suffix_neighbors", "word_tokens",
]
