"""Feature expressions: one Column per derived feature.

Every feature is a pure function of the raw columns of its own row, never of
the label, so train and test rows with equal raw values get equal features and
the whole table is built in one projection without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise import spec
from foldwise.functions.columns import (
    cat_missing,
    fill_categorical,
    is_missing,
    nan_to_null,
    num_missing,
    safe_divide,
)

DAILY = "daily_screen_time_hours"
WEEKEND = "weekend_screen_time"
SOCIAL = "social_media_hours"
GAMING = "gaming_hours"
WORK = "work_study_hours"
SLEEP = "sleep_hours"
NOTIF = "notifications_per_day"
OPENS = "app_opens_per_day"


def _num(name: str) -> Column:
    """A numeric raw column with NaN read as NULL."""
    return nan_to_null(F.col(name))


def _nan_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def missingness_columns(columns: list[str] | None = None) -> dict[str, Column]:
    cols = columns or spec.RAW_COLUMNS
    flags = {f"{c}_is_missing": is_missing(c).cast("tinyint") for c in cols}
    count = sum((is_missing(c).cast("int") for c in cols), F.lit(0))
    pattern = F.concat_ws("|", *[F.when(is_missing(c), F.lit(c)) for c in cols])
    out = dict(flags)
    out["missing_count"] = count.cast("smallint")
    out["missing_ratio"] = count.cast("double") / F.lit(float(len(cols)))
    out["missing_pattern"] = pattern
    return out


def filled_categoricals() -> dict[str, Column]:
    return {c: fill_categorical(c) for c in spec.RAW_CATEGORICAL}


def behavioral_totals() -> dict[str, Column]:
    ent = _num(SOCIAL) + _num(GAMING)
    known = _num(SOCIAL) + _num(GAMING) + _num(WORK)
    return {
        "entertainment_hours": _nan_null(ent),
        "work_minus_entertainment": _nan_null(_num(WORK) - ent),
        "known_usage_hours": _nan_null(known),
        "unaccounted_screen_time": _nan_null(_num(DAILY) - known),
    }


def behavioral_ratios() -> dict[str, Column]:
    ent = _num(SOCIAL) + _num(GAMING)
    return {
        "screen_to_sleep_ratio": safe_divide(_num(DAILY), _num(SLEEP)),
        "entertainment_to_screen_ratio": safe_divide(ent, _num(DAILY)),
        "work_to_screen_ratio": safe_divide(_num(WORK), _num(DAILY)),
        "weekend_to_daily_ratio": safe_divide(_num(WEEKEND), _num(DAILY)),
        "notifications_per_screen_hour": safe_divide(_num(NOTIF), _num(DAILY)),
        "opens_per_screen_hour": safe_divide(_num(OPENS), _num(DAILY)),
        "opens_per_notification": safe_divide(_num(OPENS), _num(NOTIF)),
    }


def behavioral_deltas() -> dict[str, Column]:
    return {
        "weekend_minus_daily": _nan_null(_num(WEEKEND) - _num(DAILY)),
        "notifications_minus_opens": _nan_null(_num(NOTIF) - _num(OPENS)),
    }


def log1p_count(name: str) -> Column:
    """ln(1 + x); NULL for a missing count or one at or below -1."""
    x = _num(name)
    return F.when(x > F.lit(-1.0), F.log1p(x))


def log_counts() -> dict[str, Column]:
    return {"log_notifications": log1p_count(NOTIF), "log_app_opens": log1p_count(OPENS)}


def categorical_interactions() -> dict[str, Column]:
    g, s, i = (fill_categorical(c) for c in spec.RAW_CATEGORICAL)
    return {
        "gender_x_stress": F.concat_ws("_", g, s),
        "gender_x_impact": F.concat_ws("_", g, i),
        "stress_x_impact": F.concat_ws("_", s, i),
    }


def raw_columns() -> dict[str, Column]:
    """Raw columns as features: NaN numerics become NULL, categoricals are filled."""
    out = {c: _num(c) for c in spec.RAW_NUMERIC}
    out.update(filled_categoricals())
    return out


def feature_expressions() -> dict[str, Column]:
    """Every feature of every group by name."""
    exprs: dict[str, Column] = {}
    exprs.update(raw_columns())
    exprs.update(missingness_columns())
    exprs.update(behavioral_totals())
    exprs.update(behavioral_ratios())
    exprs.update(behavioral_deltas())
    exprs.update(log_counts())
    exprs.update(categorical_interactions())
    return exprs


def build_features(df: DataFrame, groups=None, exclude=(), keep=("split", spec.ID, spec.LABEL)) -> DataFrame:
    """Project `df` (raw columns) onto the chosen feature groups in canonical order.

    Columns listed in `keep` that exist in `df` are carried in front. The label
    is carried, never read.
    """
    cols = spec.feature_columns(groups, exclude)
    exprs = feature_expressions()
    front = [F.col(k) for k in keep if k in df.columns]
    return df.select(*front, *[exprs[c].alias(c) for c in cols])


def presence_flags(fields=None) -> list[Column]:
    """Per field of `fields` (core5 by default): observed = not NULL and not NaN."""
    return [~num_missing(f) for f in (fields or spec.CORE5)]


__all__ = [
    "build_features",
    "feature_expressions",
    "missingness_columns",
    "behavioral_totals",
    "behavioral_ratios",
    "behavioral_deltas",
    "log_counts",
    "categorical_interactions",
    "filled_categoricals",
    "presence_flags",
    "cat_missing",
]
