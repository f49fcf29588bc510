"""Business rules: category labels, placeholders, imputation ranges and benchmarks.

The generic operators do not depend on these values; the cleaning plans and reports pass them in.
"""

from dataclasses import dataclass
from datetime import date

from tidydesk.functions.text import Categories, NameFallbacks
from tidydesk.operators.impute import FillRanges

# Date range covered by the tables. Unparseable dates are imputed by sampling from this range;
# for interactions, the sampling range ends a month earlier.
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2026, 4, 30)
LAST_IMPUTED_INTERACTION_DAY = date(2026, 3, 30)

DURATIONS = ("handle_time_seconds", "hold_time_seconds", "wrap_time_seconds")
SCORES = (
    "schedule_adherence_pct",
    "resource_utilization_pct",
    "comms_audit_score",
    "nice_evaluation_score",
    "kc_quiz_score",
)

# Sentinel values that the phone system writes for a missing handle time.
MISSING_READING_SENTINEL = 9999
HANDLE_TIME_SENTINELS = (0, MISSING_READING_SENTINEL)

MAX_SCORE = 100
MIN_CSAT = 1
MAX_CSAT = 6
SATISFIED_CSAT = 4

# Canonical labels with their accepted aliases, and a default for unrecognised values.
CHANNEL = Categories({"Chat": ("chat",), "Call": ("call",)}, default="Portal")
SHIFT = Categories(
    {"Morning": ("morning",), "Afternoon": ("afternoon",), "Night": ("night",)},
    default="Evening",
)
DISPOSITION = Categories(
    {
        "Abandoned": ("abandoned",),
        "Resolved": ("resolved",),
        "Escalated": ("escalated",),
        "Transferred": ("transferred",),
        "Appreciation": ("follow-up required",),
        "Follow-Up": ("follow-up", "follow up"),
        "Voicemail": ("voicemail", "voice mail"),
    },
    default="Follow-Up",
)
INTERACTION_COUNTRY = Categories(
    {"U.S.": ("us", "usa", "u.s.", "united states"), "Canada": ("canada", "can")},
    default="Other",
)
SURVEY_COUNTRY = Categories(
    {
        "United States": ("us", "usa", "u.s.", "u.s.a", "united states"),
        "Canada": ("canada", "can", "ca"),
    },
    default="Other",
)
CALLBACK_FLAG = Categories.flag(
    yes=("yes", "y", "1", "true"), no=("no", "n", "0", "false"), default="Yes"
)
DSAT_FLAG = Categories.flag(yes=("yes",), no=(), default="No")

INTERACTION_LABELS = {
    "country": INTERACTION_COUNTRY,
    "channel": CHANNEL,
    "call_disposition": DISPOSITION,
    "callback_flag": CALLBACK_FLAG,
    "shift": SHIFT,
}
SURVEY_LABELS = {"channel": CHANNEL, "dsat_flag": DSAT_FLAG, "country": SURVEY_COUNTRY}

# Placeholders for names and business domains that are blank and cannot be looked up.
AGENT_NAME_FALLBACKS = NameFallbacks(first="Alex", last="Smith", both="James Carter")
EMPLOYEE_NAME_FALLBACKS = NameFallbacks(first="Sam", last="Brown", both="Maria Johnson")
PLACEHOLDER_AGENT = "Alex Smith"
PLACEHOLDER_TEAM = "Team Eta"
PLACEHOLDER_DOMAIN = "IT Concern"
OLD_PLACEHOLDER_MANAGER = "Avinash Maurya"
NEW_PLACEHOLDER_MANAGER = "Joseph Shankar"

# A team's band is the first of these keywords that its name contains.
TEAM_BANDS = ("ALPHA", "BETA", "GAMMA", "DELTA")


def _build_team_fill_ranges(
    *ranges: tuple[float, float], step: float = 0.01
) -> FillRanges:
    return FillRanges(ranges[-1], dict(zip(TEAM_BANDS, ranges[:-1], strict=True)), step)


# Sampling ranges for imputing missing measures: one per team band, then a default for all other teams.
PERFORMANCE_FILLS = {
    "schedule_adherence_pct": _build_team_fill_ranges(
        (85, 97), (78, 92), (68, 84), (82, 95), (75, 90)
    ),
    "resource_utilization_pct": _build_team_fill_ranges(
        (80, 93), (72, 88), (62, 80), (78, 92), (70, 85)
    ),
    "comms_audit_score": _build_team_fill_ranges(
        (80, 98), (68, 85), (55, 75), (72, 90), (60, 80)
    ),
    "nice_evaluation_score": _build_team_fill_ranges(
        (78, 96), (65, 84), (52, 74), (70, 90), (60, 80)
    ),
    "kc_quiz_score": _build_team_fill_ranges(
        (75, 95), (62, 82), (48, 70), (68, 88), (55, 75)
    ),
    "aht_seconds": _build_team_fill_ranges(
        (300, 700), (500, 1000), (800, 1800), (400, 900), (500, 1100)
    ),
    "callback_rate_pct": FillRanges((2, 12)),
    "average_hold_time_seconds": FillRanges((60, 300)),
}
SCHEDULE_FILLS = {
    "scheduled_hours": FillRanges((8, 9), step=0.5),
    "actual_hours": _build_team_fill_ranges(
        (7.5, 9), (7, 8.5), (6.5, 8), (7.2, 8.8), (7, 8.5)
    ),
    "adherence_pct": _build_team_fill_ranges(
        (85, 97), (78, 92), (68, 84), (82, 95), (75, 90)
    ),
    "shrinkage_pct": _build_team_fill_ranges(
        (8, 15), (12, 20), (18, 28), (10, 18), (12, 22)
    ),
    "agents_scheduled": FillRanges((6, 10), step=1),
    "agents_present": _build_team_fill_ranges(
        (5, 8), (4, 8), (4, 7), (4, 8), (4, 8), step=1
    ),
}
SCHEDULE_MEASURES = tuple(SCHEDULE_FILLS)


@dataclass(frozen=True)
class KpiTarget:
    """Target range for a KPI. Bounds are inclusive, unless ``under`` makes the upper bound exclusive."""

    low: float | None = None
    high: float | None = None
    under: bool = False


# Industry benchmarks.
ADHERENCE_BENCHMARK = 85
QUIZ_BENCHMARK = 80
ABANDONMENT_BENCHMARK = 5
KPI_TARGETS = {
    "resolution_rate": KpiTarget(70, 75),
    "csat_of_scale": KpiTarget(low=75),
    "dsat_rate": KpiTarget(high=15, under=True),
    "handle_minutes": KpiTarget(6, 8),
    "callback_rate": KpiTarget(high=10, under=True),
    "abandonment_rate": KpiTarget(high=ABANDONMENT_BENCHMARK),
    "adherence_pct": KpiTarget(low=ADHERENCE_BENCHMARK),
    "kc_quiz_score": KpiTarget(low=QUIZ_BENCHMARK),
    "shrinkage_pct": KpiTarget(20, 35),
    "absenteeism_rate": KpiTarget(5, 10),
}
