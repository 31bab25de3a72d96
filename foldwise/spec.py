"""Column contract of the phone-use questionnaire tables.

The raw table has an id, twelve features with gaps and a binary label. Column
order matters: feature tables, missing patterns and rank tie-breaks all follow
the order below.
"""

from __future__ import annotations

ID = "id"
LABEL = "addicted_label"

# The nine numeric raw features, in raw column order.
RAW_NUMERIC = [
    "age",
    "daily_screen_time_hours",
    "social_media_hours",
    "gaming_hours",
    "work_study_hours",
    "sleep_hours",
    "notifications_per_day",
    "app_opens_per_day",
    "weekend_screen_time",
]

# The three categorical raw features, in raw column order.
RAW_CATEGORICAL = ["gender", "stress_level", "academic_work_impact"]

RAW_COLUMNS = RAW_NUMERIC + RAW_CATEGORICAL

# The five core usage fields whose presence patterns drive masking and slices.
CORE5 = [
    "daily_screen_time_hours",
    "weekend_screen_time",
    "social_media_hours",
    "work_study_hours",
    "gaming_hours",
]
TOP3 = CORE5[:3]

# Count columns whose log(1 + x) is reported; -1 makes it undefined.
COUNT_COLUMNS = ["notifications_per_day", "app_opens_per_day"]

# Text values read as missing, matched exactly (the pandas CSV reader's default NA list).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

MISSING_TOKEN = "__MISSING__"

TRAIN_COLUMNS = [ID] + RAW_COLUMNS + [LABEL]
TEST_COLUMNS = [ID] + RAW_COLUMNS
TEMPLATE_COLUMNS = [ID, LABEL]
TEMPLATE_POSITION = "row_pos"

MISSING_FLAGS = [f"{c}_is_missing" for c in RAW_COLUMNS]

# Feature groups and their columns, in canonical order.
FEATURE_GROUPS: dict[str, list[str]] = {
    "raw": list(RAW_COLUMNS),
    "missingness": MISSING_FLAGS + ["missing_count", "missing_ratio", "missing_pattern"],
    "behavioral_totals": [
        "entertainment_hours",
        "work_minus_entertainment",
        "known_usage_hours",
        "unaccounted_screen_time",
    ],
    "behavioral_ratios": [
        "screen_to_sleep_ratio",
        "entertainment_to_screen_ratio",
        "work_to_screen_ratio",
        "weekend_to_daily_ratio",
        "notifications_per_screen_hour",
        "opens_per_screen_hour",
        "opens_per_notification",
    ],
    "behavioral_deltas": ["weekend_minus_daily", "notifications_minus_opens"],
    "log_counts": ["log_notifications", "log_app_opens"],
    "categorical_interactions": ["gender_x_stress", "gender_x_impact", "stress_x_impact"],
}
ALL_GROUPS = list(FEATURE_GROUPS)
ALL_FEATURES = [c for g in ALL_GROUPS for c in FEATURE_GROUPS[g]]

# String-valued features (everything else is numeric).
CATEGORICAL_FEATURES = RAW_CATEGORICAL + ["missing_pattern", "gender_x_stress", "gender_x_impact", "stress_x_impact"]

# The best recipe: five groups, without the high-cardinality missing pattern.
BEST_RECIPE_GROUPS = ["raw", "missingness", "behavioral_totals", "behavioral_deltas", "log_counts"]
BEST_RECIPE_EXCLUDE = ["missing_pattern"]


def feature_columns(groups=None, exclude=()) -> list[str]:
    """Columns of the chosen groups in canonical order minus `exclude`.

    `raw` is always included. An unknown group, an empty group list, an
    exclusion naming an absent column or an empty result raises ValueError.
    """
    if groups is None:
        groups = ALL_GROUPS
    groups = list(groups)
    if not groups:
        raise ValueError("no feature groups chosen")
    unknown = [g for g in groups if g not in FEATURE_GROUPS]
    if unknown:
        raise ValueError(f"unknown feature groups: {unknown}")
    chosen = set(groups) | {"raw"}
    cols = [c for g in ALL_GROUPS if g in chosen for c in FEATURE_GROUPS[g]]
    absent = [c for c in exclude if c not in cols]
    if absent:
        raise ValueError(f"excluded columns not in the chosen groups: {absent}")
    cols = [c for c in cols if c not in set(exclude)]
    if not cols:
        raise ValueError("no feature columns left")
    return cols
