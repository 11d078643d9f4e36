"""Jobs for scorecards, match reports, player reports and data-quality audits.

Each takes (spark, tables_dir) and returns a DataFrame; audits that
quarantine or clean rows also store their tables under the session's
shared output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import careers, cleaning, match_reports, player_reports, profiling, quality, ratings, run_values, scorecards
from crease.session import new_output_path
from crease.sources.sinks import materialize
from crease.sources.tables import BALL_TABLE, MATCH_TABLE, read_balls, read_matches, read_prices


# Scorecards.


def innings_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.innings_totals(read_balls(spark, tables_dir))


def batting_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.batting_scorecard(read_balls(spark, tables_dir))


def bowling_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.bowling_scorecard(read_balls(spark, tables_dir))


def highest_individual_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.highest_individual_scores(read_balls(spark, tables_dir))


def batting_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.batting_milestones(read_balls(spark, tables_dir))


def batting_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.batting_consistency(read_balls(spark, tables_dir))


def rolling_batting_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.rolling_batting_form(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def partnership_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.partnership_runs(read_balls(spark, tables_dir))


# Match reports.


def team_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.team_season_summary(read_matches(spark, tables_dir))


def toss_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.toss_impact(read_matches(spark, tables_dir))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.head_to_head(read_matches(spark, tables_dir))


def venue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.venue_profile(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def player_of_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.player_of_match_counts(read_matches(spark, tables_dir))


def umpire_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.umpire_workload(read_matches(spark, tables_dir))


def close_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.close_matches(read_matches(spark, tables_dir))


def match_result_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_reports.match_result_summary(read_matches(spark, tables_dir))


# Player reports.


def fielder_dismissals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.fielder_dismissals(read_balls(spark, tables_dir))


def death_over_specialists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.death_over_specialists(read_balls(spark, tables_dir))


def powerplay_strike_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.powerplay_strike_rate(read_balls(spark, tables_dir))


def dot_ball_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.dot_ball_pressure(read_balls(spark, tables_dir))


def extras_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.extras_by_type(read_balls(spark, tables_dir))


def season_rank_batsmen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.season_rank_batsmen(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def cumulative_career_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.cumulative_career_runs(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def dismissal_mix_by_bowler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.dismissal_mix_by_bowler(read_balls(spark, tables_dir))


def recent_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.recent_form(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def batsman_vs_bowler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.batsman_vs_bowler(read_balls(spark, tables_dir))


def phase_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.phase_scoring(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def franchise_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.franchise_name_history(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def best_value_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.best_value_picks(read_balls(spark, tables_dir), read_prices(spark, tables_dir))


def bowler_phase_economy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.bowler_phase_economy(read_balls(spark, tables_dir))


def venue_par_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_reports.venue_par_scores(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


# Data quality.


def duplicate_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_match_audit(read_matches(spark, tables_dir))


def orphan_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_delivery_audit(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def run_delivery_consistency_check(
    spark: SparkSession, tables_dir: str, quarantine_path: str, clean_path: str
) -> DataFrame:
    """Store the quarantine table (broken rows with rule) and the clean table.

    The rule checks are stored once and both tables are derived from that
    stored copy, so the balls are scanned and joined a single time.
    """
    checked = materialize(
        quality.rule_checks(read_balls(spark, tables_dir), read_matches(spark, tables_dir)),
        f"{quarantine_path}-checked",
    )
    materialize(quality.clean_balls(checked), clean_path)
    return materialize(quality.quarantined_balls(checked), quarantine_path)


def delivery_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_output_path(spark, "delivery_checks")
    return run_delivery_consistency_check(spark, tables_dir, f"{base}/quarantine", f"{base}/clean")


def player_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.player_name_variants(read_balls(spark, tables_dir))


def na_marker_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = quality.na_marker_cleanup(read_balls(spark, tables_dir))
    return materialize(cleaned, new_output_path(spark, "balls_cleaned"))


# Ratings, and the clean table for all statistics.


def opposition_adjusted_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.opposition_adjusted_rates(read_balls(spark, tables_dir))


def player_form_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.player_form_index(read_balls(spark, tables_dir), read_matches(spark, tables_dir), new_output_path(spark, "player_form"))


def clean_ball_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(cleaning.clean_ball_table(read_balls(spark, tables_dir)), new_output_path(spark, "clean_balls"))


def run_value_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that batsmen add and bowlers save against what is usual in the same situation."""
    return run_values.run_value_ratings(read_balls(spark, tables_dir))


def player_team_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's unbroken spells with a team, for retention and matching bids at the auction."""
    return careers.player_team_spells(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def next_season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs and wickets to expect of every player in each season, from the seasons before it."""
    return careers.next_season_forecast(read_balls(spark, tables_dir), read_matches(spark, tables_dir))


def raw_data_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every column of the match and ball tables holds."""
    matches = profiling.profile_columns(read_matches(spark, tables_dir), MATCH_TABLE)
    return matches.unionByName(profiling.profile_columns(read_balls(spark, tables_dir), BALL_TABLE))
