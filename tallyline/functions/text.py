"""Word tokens of a text line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and
# form feed. Vertical tab and no-break space are ordinary characters, so this
# is deliberately not ``\s``.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def word_tokens(line: Column | str) -> Column:
    """The tokens of ``line`` in order, as ``array<string>``; null for a null line."""
    return F.regexp_extract_all(F.col(line) if isinstance(line, str) else line,
                                F.lit(TOKEN_PATTERN), 0)
