"""Codes and tokens used by the feed and the manually entered archive."""

# Discipline codes: individual, sprint, pursuit, mass start, short individual.
INDIVIDUAL_DISCIPLINES = ("IN", "SP", "PU", "MS", "SI")
# Discipline codes: team race, relay, single relay.
TEAM_DISCIPLINES = ("TM", "RL", "SR")

# Race status codes.
PLANNED = 1
FINISHED = 11
CANCELLED = 12

# Sentinel strings that represent null in the stored tables, where every column is a string.
FEED_NULL_TOKEN = "None"
ARCHIVE_NULL_TOKEN = "nan"
NULL_TOKENS = ("", FEED_NULL_TOKEN, ARCHIVE_NULL_TOKEN)

# Start year of the earliest season on record.
FIRST_SEASON_YEAR = 1957
