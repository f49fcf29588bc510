"""Final row-level tables for the dashboard."""

from tidydesk.functions.dates import parse_month
from tidydesk.functions.text import title_case
from tidydesk.plans.dataset import Tables
from tidydesk.plans.schedule import with_staffing_ratios

_HELPER_COLUMNS = (
    "copy_rank",
    "recorded_date",
    "filled_columns",
    "measured_absenteeism",
    "measured_utilization",
)


def finalize(clean: Tables) -> Tables:
    """Parse months as dates, title-case team names, add the two staffing ratios and drop helper columns."""
    final = clean._replace(
        performance=clean.performance.withColumns(
            {
                "report_month": parse_month("report_month"),
                "team_name": title_case("team_name"),
            }
        ),
        schedule=with_staffing_ratios(clean.schedule),
    )
    return Tables(*(df.drop(*_HELPER_COLUMNS) for df in final))
