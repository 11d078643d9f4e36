"""Small hand-built match and ball tables for exact tests.

The names, teams and grounds are made up for the tests.
"""

from __future__ import annotations

import datetime

from crease.schemas import BALL_SCHEMA, MATCH_SCHEMA

MATCH_ROWS = [
    # match_id, match_city, match_date, match_venue
    (1, "Kolkata", datetime.date(2018, 4, 8), "Eden Gardens"),
    (2, "Kolkata", datetime.date(2019, 4, 12), "Eden Gardens"),
    (3, "NA", datetime.date(2020, 9, 19), "Stadium, North"),
    (4, None, datetime.date(2020, 10, 1), "Harbour Oval"),
]

BALL_ROWS = [
    # match_id, batsman, bowler, batsman_runs, extra_runs, total_runs, dismissal_kind, batting_team, bowling_team
    (1, "A", "B", 4, 0, 4, None, "Red", "Blue"),
    (2, "A", "B", 6, 0, 6, None, "Red", "Blue"),
    (3, "A", "C", 0, 0, 0, "caught", "Red", "Blue"),
    (99, "A", "C", 6, 1, 7, None, "Red", "Blue"),
    (1, "B", "A", 1, 0, 1, None, "Blue", "Red"),
    (2, "B", "A", 4, 0, 4, None, "Blue", "Red"),
    (3, "B", "A", 0, 4, 4, None, "Blue", "Red"),
    (1, "C", "A", 6, 0, 6, None, "Blue", "Red"),
    (2, "C", "A", 6, 0, 6, None, "Blue", "Red"),
    (2, "C", "A", 0, 0, 0, "NA", "Blue", "Red"),
    (1, "D", "B", 1, 0, 1, "run out", "Red", "Blue"),
    (2, "D", "B", 0, 1, 1, None, "Red", "Blue"),
    (3, "D", "C", 0, 0, 0, "bowled", "Red", "Blue"),
]


def match_frame(spark, rows=MATCH_ROWS):
    full = []
    for match_id, city, date, venue in rows:
        row = dict.fromkeys(MATCH_SCHEMA.fieldNames())
        row.update(match_id=match_id, match_city=city, match_date=date, match_venue=venue)
        full.append(tuple(row[c] for c in MATCH_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, MATCH_SCHEMA)


def ball_frame(spark, rows=BALL_ROWS):
    full = []
    for i, (match_id, bat, bowl, bat_runs, extra, total, kind, bat_team, bowl_team) in enumerate(rows):
        row = dict.fromkeys(BALL_SCHEMA.fieldNames())
        row.update(
            match_id=match_id,
            inning=1,
            over=i % 20,
            ball=1,
            batsman=bat,
            bowler=bowl,
            batsman_runs=bat_runs,
            extra_runs=extra,
            total_runs=total,
            is_wicket=1 if kind not in (None, "NA") else 0,
            dismissal_kind=kind,
            batting_team=bat_team,
            bowling_team=bowl_team,
        )
        full.append(tuple(row[c] for c in BALL_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, BALL_SCHEMA)


def ball_row(**values):
    """One full ball row with the given columns set and the rest NULL."""
    row = dict.fromkeys(BALL_SCHEMA.fieldNames())
    row.update(values)
    return tuple(row[c] for c in BALL_SCHEMA.fieldNames())


def match_row(**values):
    row = dict.fromkeys(MATCH_SCHEMA.fieldNames())
    row.update(values)
    return tuple(row[c] for c in MATCH_SCHEMA.fieldNames())
