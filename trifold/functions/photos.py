"""Column expressions of the photo jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trifold.functions.text import non_empty_tokens

# Gazetteer place types: a locality keeps its own name; a neighbourhood is
# credited to the locality that follows the first comma of its name.
LOCALITY_TYPE = "7"
NEIGHBOURHOOD_TYPE = "22"


def locality_of(place_type: Column, place_name: Column) -> Column:
    """The locality a gazetteer record credits its photos to, or null.

    Type ``'7'`` keeps its name unchanged. Type ``'22'`` drops everything
    through the first comma plus one more character, so a name without a
    comma loses its first character. Other types, and empty results, give
    null. Nothing is trimmed or case-folded.
    """
    after_comma = F.substr(place_name, F.instr(place_name, ",") + 2)
    name = F.when(place_type == LOCALITY_TYPE, place_name).when(
        place_type == NEIGHBOURHOOD_TYPE, after_comma
    )
    return F.when(name != "", name)


def year_word(date_taken: Column) -> Column:
    """First four characters of ``date_taken``; null when it is shorter."""
    return F.when(F.length(date_taken) >= 4, F.substring(date_taken, 1, 4))


def four_digit_year(date_taken: Column) -> Column:
    """The year taken when the first four characters are ASCII digits."""
    return F.when(date_taken.rlike("^[0-9]{4}"), F.substring(date_taken, 1, 4))


def tags_without_year(tags: Column, date_taken: Column) -> Column:
    """Tag text with the photo's own year word removed, padded with spaces.

    The year is the first four characters of ``date_taken``; each
    space-delimited occurrence is replaced by one space, left to right
    without overlap (``'2008 2008'`` keeps one). Null when ``date_taken`` has
    fewer than four characters.
    """
    year = year_word(date_taken)
    padded = F.concat(F.lit(" "), F.coalesce(tags, F.lit("")), F.lit(" "))
    return F.replace(padded, F.concat(F.lit(" "), year, F.lit(" ")), F.lit(" "))


def clean_tags(tags: Column, date_taken: Column) -> Column:
    """Array of cleaned tag tokens of one photo record, in order.

    The own year is removed (:func:`tags_without_year`), the rest is
    lower-cased, split on white space, and empty tokens are dropped. Null
    when ``date_taken`` has fewer than four characters.
    """
    return non_empty_tokens(F.lower(tags_without_year(tags, date_taken)))


def locality_key(locality: Column) -> Column:
    """Lower-cased locality with everything but a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(locality), "[^a-z0-9]", "")


def alphabet_bucket(locality: Column) -> Column:
    """Output bucket by initial, compared without case: A-E 1, F-J 2, K-O 3, P-T 4, else 5."""
    first = F.substring(locality, 1, 1)
    return (
        F.when(first.rlike("^[A-Ea-e]$"), 1)
        .when(first.rlike("^[F-Jf-j]$"), 2)
        .when(first.rlike("^[K-Ok-o]$"), 3)
        .when(first.rlike("^[P-Tp-t]$"), 4)
        .otherwise(5)
    )


def seconds_taken(date_taken: Column) -> Column:
    """Seconds from 1970 to the time taken, on a clock without zones; null unless it is a real ``YYYY-MM-DD HH:MM:SS``."""
    exact = date_taken.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")

    def part(start: int, length: int) -> Column:
        return F.substring(date_taken, start, length).try_cast("int")

    day = F.unix_date(F.substring(date_taken, 1, 10).try_cast("date")).cast("long")
    real = exact & (part(12, 2) <= 23) & (part(15, 2) <= 59) & (part(18, 2) <= 59)
    return F.when(real, day * 86400 + part(12, 2) * 3600 + part(15, 2) * 60 + part(18, 2))


def month_taken(date_taken: Column) -> Column:
    """The month (1 to 12) of a date that begins with ``YYYY-MM``; else null."""
    return F.when(date_taken.rlike("^[0-9]{4}-(0[1-9]|1[0-2])"), F.substring(date_taken, 6, 2).try_cast("int"))
