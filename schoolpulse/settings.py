"""Report parameters and the product's fixed vocabulary."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Resellers that exist only for demos or have been retired; pickers and the overview hide them.
DEMO_RESELLERS: tuple[str, ...] = (
    "Bluefinch Demo",
    "Sandbox Reseller - Not Used",
    "Quillon Trial Dummy",
    "Retired Partner - Removed",
)

# Role values the reports count; any other spelling counts only in totals.
TEACHER_ROLE = "INSTRUCTOR"
STUDENT_ROLE = "LEARNER"

# Text shown when the roster holds no load time at all.
NO_DATA_TEXT = "No data available"


@dataclass(frozen=True)
class ReportSettings:
    """The parameters of one run of a report job.

    ``start`` and ``end`` bound the activity period (both inclusive, None is open),
    ``as_of`` is the day against which remaining session days are counted (today unless
    given), ``excluded`` lists resellers hidden from the overview, and ``reseller``,
    ``center``, ``year`` and ``month`` pick the drill-down shown in the heatmaps.

    ``search``, ``active_only``, ``sort`` (column, ascending), ``page`` (None is all pages)
    and ``page_size`` describe a grid request. ``collation`` names the Spark collation that
    names and roles match under, and ``folder`` is where jobs that write put their output.
    """

    start: date | None = None
    end: date | None = None
    as_of: date = field(default_factory=date.today)
    excluded: tuple[str, ...] = ()
    reseller: str | None = None
    center: str | None = None
    year: int = field(default_factory=lambda: date.today().year)
    month: int = field(default_factory=lambda: date.today().month)
    search: str = ""
    active_only: bool = False
    sort: tuple[tuple[str, bool], ...] = ()
    page: int | None = None
    page_size: int = 10
    collation: str | None = None
    folder: str | None = None


# The sample period and drill-down that jobs report on when they are given no settings.
STANDARD = ReportSettings(
    start=date(2023, 12, 15),
    end=date(2024, 1, 20),
    as_of=date(2024, 6, 30),
    excluded=DEMO_RESELLERS,
    reseller="Quillon Knowledge Systems",
    center="Riverside Public School",
    year=2024,
    month=2,
)
