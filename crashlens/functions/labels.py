"""Category repairs and labels shared by the cleaning, model and map jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value spelling repairs of contributing-factor codes (case- and blank-sensitive).
FACTOR_REPAIRS = {
    "Cell Phone (hand-held)": "Cell Phone (Hand-Held)",
    "Cell Phone (hand-Held)": "Cell Phone (Hand-Held)",
    "Cell Phone (hands-free)": "Cell Phone (Hands-Free)",
    "Drugs (illegal)": "Drugs (Illegal)",
    "Illnes": "Illness",
}

# Factor codes that carry no information, and junk codes that mark a report unusable.
UNSPECIFIED_FACTOR = "Unspecified"
JUNK_FACTORS = ("80", "1")

# Sex codes and the label of a missing sex (kept apart from the 'Unknown' of code U).
SEX_LABELS = {"M": "Male", "F": "Female", "U": "Unknown"}
MISSING_SEX_LABEL = "UNKNOWN"

# Severity classes, most severe first, and the two classes the hotspot map shows.
SEVERITIES = ("Fatal", "Major Injury", "Minor Injury", "No Injury")
SEVERE = ("Fatal", "Major Injury")
MAJOR_INJURY_MIN = 3

# Season names of the calendar quarters 1 to 4.
SEASON_NAMES = ("Winter", "Spring", "Summer", "Fall")

# Marker colour per severity.
SEVERITY_COLORS = {"Fatal": "red", "Major Injury": "blue", "Minor Injury": "green", "No Injury": "purple"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c: str | Column, mapping: dict, default: Column | None = None) -> Column:
    """Whole-value lookup in a literal map; values not in the map give ``default`` (itself if None)."""
    c = _col(c)
    literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(literal, c), c if default is None else default)


def repair_factor(c: str | Column) -> Column:
    """Repaired spelling of a contributing-factor code; other values pass unchanged."""
    return lookup(c, FACTOR_REPAIRS)


def recode_sex(c: str | Column, missing_label: str = MISSING_SEX_LABEL) -> Column:
    """``M``/``F``/``U`` to ``Male``/``Female``/``Unknown``; null to ``missing_label``; others kept."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(missing_label)).otherwise(lookup(c, SEX_LABELS))


def severity_label(injured: str | Column, killed: str | Column) -> Column:
    """First matching rule: killed > 0 Fatal; injured >= 3 Major; injured > 0 Minor; else No Injury.

    Null counts read as 0.
    """
    injured = F.coalesce(_col(injured), F.lit(0))
    killed = F.coalesce(_col(killed), F.lit(0))
    return (
        F.when(killed > 0, F.lit(SEVERITIES[0]))
        .when(injured >= MAJOR_INJURY_MIN, F.lit(SEVERITIES[1]))
        .when(injured > 0, F.lit(SEVERITIES[2]))
        .otherwise(F.lit(SEVERITIES[3]))
    )


def season_name(season: str | Column) -> Column:
    """Name of a season code 1-4; null for anything else."""
    names = F.array(*[F.lit(n) for n in SEASON_NAMES])
    return F.try_element_at(names, _col(season))


def severity_color(severity: str | Column) -> Column:
    """Marker colour of a severity; null for unknown severities."""
    literal = F.create_map(*[F.lit(x) for kv in SEVERITY_COLORS.items() for x in kv])
    return F.try_element_at(literal, _col(severity))
