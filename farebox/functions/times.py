"""Lenient, zone-free parsing of trip time texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around a time text.
WHITE_SPACE = " \t\n\r\f\u000b"


def parse_wallclock(text: Column) -> Column:
    """Parse a time text into TIMESTAMP_NTZ; anything else, including impossible dates, is null.

    Accepted: after stripping white space, YYYY-MM-DD, a space or the letter T,
    then HH:MM:SS with an optional fraction of a second. The value carries no
    zone, so a night when clocks change neither adds nor loses an hour. Fixed
    positions of the separators are checked with cheap string tests; Spark's
    native cast then checks the digits and rejects dates that do not exist.
    """
    t = F.btrim(text, F.lit(WHITE_SPACE))
    n = F.length(t)

    def at(pos: int) -> Column:
        return F.substring(t, pos, 1)

    # the cast alone would accept a zone after the seconds
    seconds = F.translate(F.substr(t, F.lit(18)), "0123456789", "")
    shaped = (
        (((n == 19) & (seconds == "")) | ((n >= 21) & (at(20) == ".") & (seconds == ".")))
        & (at(5) == "-")
        & (at(8) == "-")
        & at(11).isin(" ", "T")
        & (at(14) == ":")
        & (at(17) == ":")
    )
    return F.when(shaped, t).try_cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Signed, fractional minutes from start to end, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
