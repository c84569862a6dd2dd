"""Display labels and flags used to filter races in dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from loipe.functions import ColumnOrName, as_column
from loipe.functions.text import contains_ignore_case

# Russian dashboard labels for categories and disciplines.
GENDERS = {"SM": "Мужская", "SW": "Женская", "MX": "Смешанная"}
RACE_TYPES = {
    "SP": "Спринт",
    "PU": "Преследование",
    "IN": "Индивидуальная",
    "SI": "Индивидуальная",
    "SR": "Одиночная эстафета",
    "MS": "Масс-старт",
    "TM": "Командная гонка",
}
MIXED_RELAY = "Смешанная эстафета"
RELAY = "Эстафета"

# Event title keywords that identify major games. The season mart has always used the misspelt
# keyword, so its flag is false for real championships unless the caller overrides it.
OLYMPIC_KEYWORD = "olympic"
STAGE_CHAMPIONSHIP_KEYWORD = "championships"
SEASON_CHAMPIONSHIP_KEYWORD = "shampionship"


def gender(category: ColumnOrName) -> Column:
    """Map a category code to its gender label; null for unknown codes."""
    return _lookup_label(GENDERS, category)


def race_type(discipline: ColumnOrName, category: ColumnOrName) -> Column:
    """Map a discipline code to its label, falling back to the relay label."""
    is_mixed_relay = (as_column(discipline) == "RL") & (as_column(category) == "MX")
    return F.coalesce(
        _lookup_label(RACE_TYPES, discipline),
        F.when(is_mixed_relay, MIXED_RELAY),
        F.lit(RELAY),
    )


def major_games_flags(title: ColumnOrName) -> list[Column]:
    """Derive `is_olympic_games` and `is_world_championship` from a title; null for null input."""
    return [
        contains_ignore_case(title, OLYMPIC_KEYWORD).alias("is_olympic_games"),
        contains_ignore_case(title, STAGE_CHAMPIONSHIP_KEYWORD).alias(
            "is_world_championship"
        ),
    ]


def _lookup_label(labels: Mapping[str, str], code: ColumnOrName) -> Column:
    label_map = F.create_map(
        *(F.lit(text) for text in chain.from_iterable(labels.items()))
    )
    return F.try_element_at(label_map, as_column(code))
