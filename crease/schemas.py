"""Fixed schemas of the match, ball, feed and price tables.

Every column is nullable: raw match and ball files carry no constraints,
so repeats, orphans and gaps are all legal input. Loads always bind these
schemas instead of inferring types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("match_city", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("player_of_the_match", T.StringType()),
        T.StructField("match_venue", T.StringType()),
        T.StructField("match_neutral_venue", T.IntegerType()),
        T.StructField("team1", T.StringType()),
        T.StructField("team2", T.StringType()),
        T.StructField("toss_winner", T.StringType()),
        T.StructField("toss_decision", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("win_by_runs", T.IntegerType()),
        T.StructField("win_by_wickets", T.IntegerType()),
        T.StructField("match_tied", T.IntegerType()),
        T.StructField("result_margin", T.IntegerType()),
        T.StructField("eliminator_match", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("dl_applied", T.IntegerType()),
        T.StructField("umpire1", T.StringType()),
        T.StructField("umpire2", T.StringType()),
    ]
)

BALL_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("inning", T.IntegerType()),
        T.StructField("over", T.IntegerType()),
        T.StructField("ball", T.IntegerType()),
        T.StructField("batsman", T.StringType()),
        T.StructField("non_striker", T.StringType()),
        T.StructField("bowler", T.StringType()),
        T.StructField("batsman_runs", T.IntegerType()),
        T.StructField("extra_runs", T.IntegerType()),
        T.StructField("total_runs", T.IntegerType()),
        T.StructField("is_wicket", T.IntegerType()),
        T.StructField("dismissal_kind", T.StringType()),
        T.StructField("player_dismissed", T.StringType()),
        T.StructField("fielder", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("batting_team", T.StringType()),
        T.StructField("bowling_team", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType())]
    + list(BALL_SCHEMA.fields)
    + [
        T.StructField("revision", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("player", T.StringType()),
        T.StructField("base_price", T.DoubleType()),
        T.StructField("auction_value", T.DoubleType()),
    ]
)

MATCH_COLUMNS = MATCH_SCHEMA.fieldNames()
BALL_COLUMNS = BALL_SCHEMA.fieldNames()
FEED_COLUMNS = FEED_SCHEMA.fieldNames()

# The identity of one ball inside a match.
BALL_KEY = ["match_id", "inning", "over", "ball"]

# The four optional ball columns that raw loads may fill with the text NA.
OPTIONAL_BALL_COLUMNS = ["dismissal_kind", "player_dismissed", "fielder", "extras"]
