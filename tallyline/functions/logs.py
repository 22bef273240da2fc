"""Field access and validation for web server log lines.

A log line is split like a sequence (every single space, trailing empty
fields dropped). The first field is the client key, the last the measurement. Both
are cut out of the line directly: a space left after trimming the end means
that there are two fields or more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement is an optional sign followed by ASCII digits only. The anchors
# are \A and \z because "$" would also match before a trailing CR.
INT32_PATTERN = r"\A[+-]?[0-9]+\z"

VALID = "valid"
TOO_FEW_FIELDS = "too_few_fields"
NOT_AN_INTEGER = "not_an_integer"


def has_two_fields(line: Column) -> Column:
    """Whether a line has at least two fields; null for a null line."""
    return F.instr(F.rtrim(line), " ") > 0


def first_field(line: Column) -> Column:
    return F.substring_index(F.rtrim(line), " ", 1)


def last_field(line: Column) -> Column:
    return F.substring_index(F.rtrim(line), " ", -1)


def parse_int32(raw: Column) -> Column:
    """The value of ``raw`` as ``int`` if it is a signed 32-bit integer, else null.

    The pattern guard matters: ``try_cast`` alone would accept surrounding
    whitespace and control characters.
    """
    return F.when(raw.rlike(INT32_PATTERN), raw.try_cast("int"))


def line_outcome(line: Column) -> Column:
    """``valid``, ``too_few_fields`` (null line or under two fields) or ``not_an_integer``."""
    return (F.when(parse_int32(last_field(line)).isNotNull() & has_two_fields(line), F.lit(VALID))
            .when(has_two_fields(line), F.lit(NOT_AN_INTEGER))
            .otherwise(F.lit(TOO_FEW_FIELDS)))


MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
CLOCK_PATTERN = (r"\A[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
                 r":[0-9]{2}:[0-9]{2}:[0-9]{2}\z")


def request_time(line: Column) -> Column:
    """The clock time right after the first ``[``, such as ``07/Mar/2026:16:05:49``, else null.

    It is taken as written: a ``timestamp_ntz`` that no time zone moves.
    """
    opened = F.instr(line, "[")
    stamp = F.when(opened > 0, F.substr(line, opened + 1, F.lit(20)))
    month = ((F.instr(F.lit(MONTHS), F.substring(stamp, 4, 3)) + 2) / 3).cast("int").cast("string")
    written = F.concat(F.substring(stamp, 8, 4), F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"),
                       F.substring(stamp, 1, 2), F.lit(" "), F.substring(stamp, 13, 8))
    return F.when(stamp.rlike(CLOCK_PATTERN), written.try_cast("timestamp_ntz"))


ERROR_CLOCK_PATTERN = (r"\A\[[A-Za-z]{3} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([ 0-9][0-9])"
                       r" ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([0-9]{4})\]")


def error_time(line: Column) -> Column:
    """The time that starts an error log line, such as ``[Sun Mar  7 16:05:49 2026]``, else null.

    The weekday is not checked, and the time is taken as written.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(line, ERROR_CLOCK_PATTERN, i)

    month = ((F.instr(F.lit(MONTHS), part(1)) + 2) / 3).cast("int").cast("string")
    written = F.concat(part(4), F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"),
                       F.translate(part(2), " ", "0"), F.lit(" "), part(3))
    return F.when(line.rlike(ERROR_CLOCK_PATTERN), written.try_cast("timestamp_ntz"))


def client_of(line: Column) -> Column:
    """The text before the first space of an access log line."""
    return F.substring_index(line, " ", 1)


def hour_number(time: Column) -> Column:
    """Clock hours since the start of 1970."""
    return F.unix_date(time.cast("date")) * 24 + F.hour(time)
