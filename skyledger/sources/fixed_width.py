"""Fixed-width parsing and the weather source's three record layouts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.text import strip


@dataclass(frozen=True)
class Layout:
    """A fixed-width layout mapping field names to zero-based start offsets. The first field is the key.

    Each field ends where the next one starts; the last field ends at ``end``.
    """

    starts: Mapping[str, int]
    end: int = 255

    def __post_init__(self) -> None:
        offsets = [*self.starts.values(), self.end]
        if not self.starts or offsets[0] < 0 or offsets != sorted(set(offsets)):
            raise ValueError(
                f"field positions must rise from 0 or more to the end: {offsets}"
            )

    @property
    def fields(self) -> list[str]:
        return list(self.starts)

    @property
    def key(self) -> str:
        return self.fields[0]

    def cut(self, lines_df: DataFrame) -> DataFrame:
        """Add a trimmed column for each field in ``line``. Fields past the end of the line are empty strings."""
        ends = [*list(self.starts.values())[1:], self.end]
        return lines_df.withColumns(
            {
                name: strip(f"substr(line, {start + 1}, {end - start})")
                for (name, start), end in zip(self.starts.items(), ends)
            }
        )


# Field names and start offsets of the weather source's station, inventory and country files.
STATION_LAYOUT = Layout(
    {
        "id": 0,
        "latitude": 11,
        "longitude": 20,
        "elevation": 30,
        "state": 37,
        "name": 40,
        "gsn_flag": 71,
        "hcn_crn_flag": 75,
        "wmo_id": 79,
    }
)
INVENTORY_LAYOUT = Layout(
    {
        "id": 0,
        "latitude": 11,
        "longitude": 20,
        "element": 30,
        "from_year": 35,
        "until_year": 40,
    }
)
COUNTRY_LAYOUT = Layout({"country_id": 0, "country": 3})
