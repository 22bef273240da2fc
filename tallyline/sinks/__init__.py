"""Text sinks for job results, and readers that parse them back."""

from tallyline.sinks.text import (read_key_values, read_pairs, read_stripes,
                                  write_key_values, write_pairs, write_stripes)

__all__ = ["read_key_values", "read_pairs", "read_stripes", "write_key_values",
           "write_pairs", "write_stripes"]
