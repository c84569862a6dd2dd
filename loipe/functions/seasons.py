"""Season ids. A season starts on 1 July and is identified by two 2-digit years: '2526', '0001'."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from loipe.codes import FIRST_SEASON_YEAR
from loipe.functions import ColumnOrName, as_column
from loipe.functions.instants import as_utc, utc_date

_SEASON_START_MONTH = 7
_ID_FORMAT = "%02d%02d"


def season_of_year(start_year: ColumnOrName) -> Column:
    """Return the id of the season starting in `start_year`."""
    year = as_column(start_year)
    return F.when(
        year.isNotNull(), F.format_string(_ID_FORMAT, year % 100, (year + 1) % 100)
    )


def season_year(moment: ColumnOrName) -> Column:
    """Return the start year of the season containing a timestamp."""
    return F.year(F.add_months(utc_date(moment), 1 - _SEASON_START_MONTH))


def season_of_instant(moment: ColumnOrName) -> Column:
    """Return the id of the season containing a timestamp."""
    return season_of_year(season_year(moment))


def season_of_id(event_or_race_id: ColumnOrName) -> Column:
    """Extract the season id that follows the two-letter prefix of an event or race id."""
    return F.substring(event_or_race_id, 3, 4)


def current_season(as_of: datetime) -> str:
    """Return the id of the season in progress at `as_of`."""
    as_of_utc = as_utc(as_of)
    return _season_id(as_of_utc.year - (as_of_utc.month < _SEASON_START_MONTH))


def history_years(as_of: datetime) -> range:
    """Return season start years through the year of `as_of`, even if that season has not begun."""
    return range(FIRST_SEASON_YEAR, as_utc(as_of).year + 1)


def all_seasons(as_of: datetime) -> list[str]:
    """Return the season ids for `history_years`, newest first."""
    return [_season_id(year) for year in reversed(history_years(as_of))]


def _season_id(start_year: int) -> str:
    return _ID_FORMAT % (start_year % 100, (start_year + 1) % 100)
