"""Built-in column expressions used by the reports. None of them leaves the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace for the keyword split: space, tab, line feed, vertical tab, form feed and
# carriage return. Java's \s is exactly this set.
_NOT_LETTER_OR_SPACE = r"[^a-z\s]"
_SPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Lower-case text by Unicode rules."""
    return F.lower(_col(c))


def letters_only(c: Column | str) -> Column:
    """Delete every character that is neither an ASCII letter a-z nor whitespace.

    Deleted characters join their neighbours: ``e-mail`` becomes ``email``.
    Apply after :func:`fold_case`.
    """
    return F.regexp_replace(_col(c), _NOT_LETTER_OR_SPACE, "")


def split_words(c: Column | str) -> Column:
    """Split text on runs of whitespace; edge whitespace leaves empty pieces."""
    return F.split(_col(c), _SPACE_RUN)


def keyword_tokens(c: Column | str) -> Column:
    """The keyword tokens of a subject: folded, letters only, split, empty pieces dropped.

    A null subject gives a null array, a subject with no ASCII letter an empty one.
    """
    return F.filter(split_words(letters_only(fold_case(c))), lambda w: w != F.lit(""))


# Topic names of the configured teams in SQL, for testing against another engine.
TOPIC_FOR_TEAM_SQL = """
SELECT support_team, 'tickets_' || translate(lower(support_team), ' éè', '_ee') AS topic
FROM support_teams
"""


def topic_for_team(c: Column | str) -> Column:
    """Team label to topic name: ``tickets_`` and the label lower-cased, spaces to ``_``,
    ``é`` and ``è`` to ``e``; every other character is kept."""
    return F.concat(F.lit("tickets_"), F.translate(F.lower(_col(c)), " éè", "_ee"))


def percent(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` rounded to one decimal, null when total is 0.

    The double is rounded by its exact binary value with exact halves to even
    (1 of 16 gives 6.2, 1 of 2000 gives 0.1), which ``format_number`` does and
    ``round``/``bround`` on the double do not.
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return F.regexp_replace(F.format_number(ratio, 1), ",", "").cast("double")


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text with six fraction digits and no zone, in the session time zone."""
    return F.date_format(_col(c), ISO_MICROS)


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
