"""Training window layout and well-log column names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class WindowLayout:
    """Consecutive positions around an anchor at 0. Positions <= 0 are the past and positions > 0 are the future."""

    first_position: int = -299
    length: int = 600
    shortest_drawn: int = 350
    realizations: int = 10

    @property
    def positions(self) -> range:
        return range(self.first_position, self.first_position + self.length)

    @property
    def past(self) -> range:
        return range(self.first_position, 1)

    @property
    def future(self) -> range:
        return range(1, self.positions.stop)

    @property
    def shortest_window(self) -> int:
        """Minimum chunk length: the anchor plus all future positions, since only the past can be padded."""
        return len(self.future) + 1

    def index(self, position: int) -> int:
        """Return the index of a position in a window's value array."""
        return self.positions.index(position)


LAYOUT = WindowLayout()
TARGET_POSITION = 100

# Sensor columns of the facies log, and the subset used in cross-plots.
SENSORS = ("gr", "rhob", "nphi", "dtc", "ild_log10", "pe")
PLOT_SENSORS = ("gr", "rhob", "nphi", "ild_log10", "pe")

# Measurement and categorical columns of the lithology log, and the measurements whose distributions are monitored.
MEASUREMENT_COLUMNS = (
    "depth_md",
    "gr",
    "rt",
    "nphi",
    "rhob",
    "dt",
    "pe",
    "vsh",
    "dist_pilot",
)
CATEGORICAL_COLUMNS = ("basin", "mud_type")
KEY_MEASUREMENT_COLUMNS = ("gr", "rt", "nphi", "rhob", "dt", "depth_md")
# Default label column of the lithology log.
LABEL_COLUMN = "lithology"

# Identifier, target and split columns, which are never used as features.
ID_COLUMNS = ("well", "id", "wellid", "well_name", "row_id", "sample_id")
TARGET_COLUMNS = ("facies", "facies_name", "lithology")
SPLIT_COLUMNS = ("split_name", "fold")


def position_column(position: int) -> str:
    """Return the column name for a position, e.g. `pos_m7` for -7 and `pos_7` for 7."""
    return f"pos_m{-position}" if position < 0 else f"pos_{position}"


def position_columns(positions: Iterable[int]) -> list[str]:
    return [position_column(position) for position in positions]
