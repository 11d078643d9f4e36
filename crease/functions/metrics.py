"""Cricket metrics as aggregate and post-aggregate Column expressions.

Every ball row counts as one ball, wides and no-balls included, and a
dismissal is any non-NULL ``dismissal_kind`` (the text ``NA`` included);
it is charged to the striker and credited to the bowler. Ratios are
doubles: multiply first, divide once, never round. A zero divisor gives
NULL instead of an error, so the expressions are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs off the bat that count as boundary hits.
BOUNDARY_VALUES = (4, 6)

# Dismissal kinds for which the bowler is not credited with a wicket.
NON_BOWLER_DISMISSALS = ("run out", "retired hurt", "obstructing the field")

# Extras that do not count as a legal ball.
ILLEGAL_EXTRAS = ("wides", "noballs")

NA_MARKER = "NA"


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


# Aggregates over ball rows.


def balls() -> Column:
    """Every row is a ball."""
    return F.count(F.lit(1))


def runs_off_bat() -> Column:
    return F.sum("batsman_runs")


def runs_total() -> Column:
    return F.sum("total_runs")


def dismissals() -> Column:
    """Balls with any dismissal kind, the text NA included."""
    return F.count_if(F.col("dismissal_kind").isNotNull())


def boundary_runs(values: tuple[int, ...] = BOUNDARY_VALUES) -> Column:
    """Runs off the bat from boundary hits; 0 for a group with none."""
    return F.sum(F.when(F.col("batsman_runs").isin(*values), F.col("batsman_runs")).otherwise(0))


def count_runs_of(value: int) -> Column:
    """Number of balls with exactly ``value`` runs off the bat."""
    return F.count_if(F.col("batsman_runs") == value)


def seasons_played() -> Column:
    return F.count_distinct("season")


def is_legal_ball() -> Column:
    """Wides and no-balls are not legal balls; NULL and NA extras are."""
    extras = F.col("extras")
    return extras.isNull() | ~extras.isin(*ILLEGAL_EXTRAS)


def is_bowler_wicket() -> Column:
    """A wicket row whose kind is known and credited to the bowler."""
    kind = F.col("dismissal_kind")
    return (F.col("is_wicket") == 1) & kind.isNotNull() & ~kind.isin(*NON_BOWLER_DISMISSALS)


def is_real_dismissal() -> Column:
    """A dismissal kind that is neither NULL nor the NA marker."""
    kind = F.col("dismissal_kind")
    return kind.isNotNull() & (kind != NA_MARKER)


# Ratios over aggregated columns.


def ratio(numerator: str | Column, denominator: str | Column, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as a double; NULL on a 0 divisor."""
    num = _c(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, _c(denominator).cast("double"))


def strike_rate(runs: str | Column = "total_runs", balls_faced: str | Column = "total_balls") -> Column:
    """Batting strike rate: runs per 100 balls."""
    return ratio(runs, balls_faced, 100.0)


def batting_average(runs: str | Column = "total_runs", outs: str | Column = "outs") -> Column:
    """Runs per dismissal; NULL when never out."""
    return ratio(runs, outs)


def economy_rate(conceded: str | Column, balls_bowled: str | Column) -> Column:
    """Runs conceded per six balls."""
    return ratio(conceded, balls_bowled, 6.0)


def bowling_strike_rate(balls_bowled: str | Column, wickets: str | Column) -> Column:
    """Balls per wicket; NULL when wicketless."""
    return ratio(balls_bowled, wickets)
