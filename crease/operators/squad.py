"""The best squad that an auction purse buys.

Places and purse make this a knapsack problem. With a charge on every lakh spent, each role simply takes the
players worth most after the charge, which Spark finds as a top-k per role. The charge at which such squads
spend about the purse bounds the value of any squad, and shows which players can't be in a squad near that
bound. Few are left, and the best combination of those is found exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import metrics as M

PURSE = 8500.0
PLACES = {"batsman": 9, "bowler": 6, "all_rounder": 3}
#: Charges tried in one pass over the candidates.
CHARGES = 16
#: A squad this close to the bound is taken for the best.
ALLOWED_ERROR = 0.0005
#: The first search takes in players this close to the charged squad, as a share of the bound; later ones more.
FIRST_SLACK = ALLOWED_ERROR / 256
#: Players among whom the last step may choose.
MAX_FINALISTS = 5000


def squad_candidates(balls: DataFrame, prices: DataFrame, min_faced: int = 500, min_bowled: int = 500, min_bowled_all_round: int = 300) -> DataFrame:
    """Priced regular players with their role, price and value in runs.

    A wicket is worth the runs off the bat that all balls cost per wicket.
    """
    runs = F.sum(F.coalesce("batsman_runs", F.lit(0)))
    worth = balls.agg(F.coalesce(F.try_divide(runs, F.count_if(M.is_real_dismissal())), F.lit(0.0))).first()[0] or 0.0
    batting = balls.groupBy(F.col("batsman").alias("player")).agg(F.count("*").alias("faced"), runs.alias("runs"))
    bowling = balls.groupBy(F.col("bowler").alias("player")).agg(F.count("*").alias("bowled"), F.count_if(M.is_real_dismissal()).alias("wickets"))
    price = F.coalesce("auction_value", "base_price")
    role = (
        F.when((F.col("faced") >= min_faced) & (F.col("bowled") >= min_bowled_all_round), "all_rounder")
        .when(F.col("faced") >= min_faced, "batsman")
        .when(F.col("bowled") >= min_bowled, "bowler")
    )
    known = prices.select("player", price.alias("price")).where("price > 0").join(batting, "player", "left").join(bowling, "player", "left")
    value = F.coalesce("runs", F.lit(0)) + F.coalesce("wickets", F.lit(0)) * worth
    return known.select("player", role.alias("role"), "price", value.alias("value")).where("role is not null and value > 0")


def _charged_squads(candidates: DataFrame, charges: list[float], places: dict[str, int]) -> dict[float, list]:
    """For each charge, the players that fill the places best after it; a few rows per charge."""
    worth = F.col("value") - F.col("charge") * F.col("price")
    best = Window.partitionBy("charge", "role").orderBy(F.desc("worth"), "player")
    most = F.create_map(*[F.lit(x) for item in places.items() for x in item])
    charged = candidates.withColumn("charge", F.explode(F.array(*map(F.lit, charges)))).withColumn("worth", worth).where("worth > 0")
    # The constant bound lets every task drop all but its own best rows before they are sent.
    top = charged.withColumn("n", F.row_number().over(best)).where(F.col("n") <= max(places.values())).where(F.col("n") <= most[F.col("role")])
    squads: dict[float, list] = {charge: [] for charge in charges}
    for row in top.collect():
        squads[row["charge"]].append(row)
    return squads


def _bound(charge: float, squad: list, purse: float) -> float:
    """No squad within the purse is worth more than this."""
    return charge * purse + sum(p["worth"] for p in squad)


def _role_choices(players: list, places: int, charge: float, slack: float) -> list[tuple]:
    """(price, value, names) of the useful choices for one role that lose at most ``slack`` after the charge."""
    players = sorted(players, key=lambda p: charge * p["price"] - p["value"])
    worth = [max(0.0, p["value"] - charge * p["price"]) for p in players]
    most = sum(worth[:places])
    levels: list[list[tuple]] = [[(0.0, 0.0, ())]] + [[] for _ in range(places)]
    for at, player in enumerate(players):
        for count in range(min(places, at + 1), 0, -1):
            rest = sum(worth[at + 1 : at + 1 + places - count])
            added = [(c + player["price"], v + player["value"], (player["player"], names)) for c, v, names in levels[count - 1]]
            levels[count] = _undominated([x for x in levels[count] + added if x[1] - charge * x[0] + rest >= most - slack - 1e-9])
    return _undominated([x for level in levels for x in level if x[1] - charge * x[0] >= most - slack - 1e-9])


def _undominated(choices: list[tuple]) -> list[tuple]:
    """Choices for which no other costs no more and is worth as much."""
    kept, best = [], -1.0
    for choice in sorted(choices, key=lambda c: (c[0], -c[1])):
        if choice[1] > best:
            kept.append(choice)
            best = choice[1]
    return kept


def _best_combination(players: list, places: dict[str, int], purse: float, charge: float, slack: float) -> tuple[float, list[str]]:
    combined: list[tuple] = [(0.0, 0.0, ())]
    for role, n in places.items():
        choices = _role_choices([p for p in players if p["role"] == role], n, charge, slack)
        combined = _undominated([(c + x, v + y, (a, b)) for c, v, a in combined for x, y, b in choices if c + x <= purse])
    if not combined:
        return -1.0, []
    _, value, tree = combined[-1]
    names, stack = [], [tree]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            names.append(item)
        else:
            stack.extend(item)
    return value, names


def best_squad(candidates: DataFrame, purse: float = PURSE, places: dict[str, int] = PLACES) -> DataFrame:
    """The rows of ``candidates`` (player, role, price above 0, value above 0) that make the most valuable squad.

    No role exceeds its places and all prices together stay within the purse. The squad's value is at most
    ALLOWED_ERROR below the largest possible. Equally good squads may take each other's place.
    """
    # Of players alike in role, price and value a squad takes at most as many as a role has places.
    alike = Window.partitionBy("role", "price", "value").orderBy("player")
    candidates = candidates.where(F.col("price") <= purse).withColumn("n", F.row_number().over(alike)).where(F.col("n") <= max(places.values())).drop("n").checkpoint()
    low, high = 0.0, (candidates.agg(F.max(F.col("value") / F.col("price"))).first()[0] or 0.0)
    while True:
        charges = sorted({low + (high - low) * k / (CHARGES - 1) for k in range(CHARGES)})
        squads = _charged_squads(candidates, charges, places)
        bounds = [_bound(c, squads[c], purse) for c in charges]
        at = bounds.index(min(bounds))
        charge, bound = charges[at], bounds[at]
        low, high = charges[max(at - 1, 0)], charges[min(at + 1, len(charges) - 1)]
        # Among many players the bound only helps if the charge is exact to far less than the allowed error.
        if (high - low) * purse <= ALLOWED_ERROR * bound / 10:
            break
    # A player left out of the charged squad costs the gap to its weakest place; those too far below can't help.
    last = {role: min((p["worth"] for p in squads[charge] if p["role"] == role), default=0.0) if sum(p["role"] == role for p in squads[charge]) >= n else 0.0 for role, n in places.items()}
    weakest = F.create_map(*[F.lit(x) for item in last.items() for x in item])[F.col("role")]
    slack = FIRST_SLACK * bound
    while True:
        near = candidates.where(F.col("value") - F.lit(charge) * F.col("price") >= weakest - slack - 1e-9)
        finalists = near.limit(MAX_FINALISTS + 1).collect()
        if len(finalists) > MAX_FINALISTS:
            raise ValueError(f"more than {MAX_FINALISTS} players are nearly equal in value for price")
        value, names = _best_combination(finalists, places, purse, charge, slack)
        # Any squad worth more than bound - slack would have been among the combinations.
        if value >= bound - max(slack, ALLOWED_ERROR * bound) or slack >= bound:
            return candidates.where(F.col("player").isin(names)).select("player", "role", "price", "value")
        slack *= 4
