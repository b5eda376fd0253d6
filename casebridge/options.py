"""Configuration flags for report conversion."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Options:
    """Overrides of the standard conversion rules, all disabled by default.

    The standard rules have seven known defects. They remain the default to keep results comparable
    with previously converted databases; reports from 2020 onward need at least ``keep_2020s_dates``.

    Attributes:
        fill_missing_only: Use curated demographics only to fill nulls instead of overwriting.
        keep_2020s_dates: Treat event years 202x as valid instead of as typos of 201x.
        repair_all_event_dates: Also use the repaired event date for observations and measurements.
        convert_day_unit: Include durations reported in days in the days of supply.
        null_negative_supply: Set negative days of supply, caused by swapped therapy dates, to null.
        ignore_route_case: Match routes to their known spellings case-insensitively (ASCII only).
        join_on_key_pair: Join drug lines on the composite key of report ID and sequence number
            instead of their concatenation, which can collide across reports.
        isolate_reports: Never propagate dates or create edges across reports, even within a case.
            This is not a correction: it makes the result independent of how reports are batched.
    """

    fill_missing_only: bool = False
    keep_2020s_dates: bool = False
    repair_all_event_dates: bool = False
    convert_day_unit: bool = False
    null_negative_supply: bool = False
    ignore_route_case: bool = False
    join_on_key_pair: bool = False
    isolate_reports: bool = False

    @property
    def line_keys(self) -> list[str]:
        """Join keys between a drug and its therapy episodes and indications."""
        if self.join_on_key_pair:
            return ["primaryid", "line_seq"]
        return ["primaryid", "line_key"] if self.isolate_reports else ["line_key"]

    @property
    def person_keys(self) -> list[str]:
        """Join keys between facts of the same patient."""
        return ["primaryid", "person_id"] if self.isolate_reports else ["person_id"]


CORRECTIONS = (
    "fill_missing_only",
    "keep_2020s_dates",
    "repair_all_event_dates",
    "convert_day_unit",
    "null_negative_supply",
    "ignore_route_case",
    "join_on_key_pair",
)

STANDARD_OPTIONS = Options()
CORRECTED_OPTIONS = Options(**dict.fromkeys(CORRECTIONS, True))
