"""Build geolocated incidents from incident cards, category tables and geocodes.

A card has a unique `id`. A category table lists `cardid` once per accident, offender or injured
person, and a card can have several geocodes, so joining them all multiplies rows. Jobs avoid this
fan-out by carrying the listing count as a weight, and expand it last if they need row-level output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.geometry import POINT
from gridstats.functions.numbers import as_double, coordinate, is_coordinate
from gridstats.functions.times import truncate_to_day
from gridstats.operators.joins import find_skewed_keys, lookup_join, force_shuffle
from gridstats.operators.relational import summarise, union_all
from gridstats.workspace import checkpoint


def with_coordinates(
    df: DataFrame, x_col: str = "longitude", y_col: str = "latitude"
) -> DataFrame:
    """Add numeric `x` and `y` columns, each null where its source value cannot be parsed."""
    return df.selectExpr("*", f"{coordinate(x_col)} AS x", f"{coordinate(y_col)} AS y")


def make_points(
    df: DataFrame, x_col: str = "longitude", y_col: str = "latitude"
) -> DataFrame:
    """Replace two coordinate columns with numeric `x` and `y`, dropping unparseable rows."""
    return df.where(f"{is_coordinate(x_col)} AND {is_coordinate(y_col)}").selectExpr(
        f"* EXCEPT ({x_col}, {y_col})",
        f"{as_double(x_col)} AS x",
        f"{as_double(y_col)} AS y",
    )


def parse_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return `id, x, y` for every valid geocode, including duplicates."""
    return make_points(
        geocodes.where("id IS NOT NULL").select("id", "longitude", "latitude")
    )


def deduplicate_locations(points: DataFrame) -> DataFrame:
    """Deduplicate points by `id`, keeping the one with the smallest x, then y."""
    other_cols = [name for name in points.columns if name not in ("id", *POINT)]
    min_point_expr = f"min(struct({', '.join([*POINT, *other_cols])})) AS smallest"
    return summarise(force_shuffle(points, "id"), ["id"], min_point_expr).select(
        "id", "smallest.*"
    )


def count_listings(categories: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per listed `id`, with a listing count column for each category."""
    listings = union_all(
        category_df.selectExpr("cardid AS id", f"{index} AS category")
        for index, category_df in enumerate(categories.values())
    )
    count_exprs = (
        f"count_if(category = {index}) AS {name}"
        for index, name in enumerate(categories)
    )
    return summarise(listings.where("id IS NOT NULL"), ["id"], *count_exprs)


def build_weighted_points(
    cards: DataFrame,
    geocodes: DataFrame,
    categories: Mapping[str, DataFrame],
    keep_unlisted: bool = False,
) -> DataFrame:
    """Return one row per card and valid geocode: the card's columns, `x`, `y` and listing counts.

    With `keep_unlisted`, cards in no category are kept with null counts. Each table is shuffled
    once. The few skewed IDs are joined separately, so that adaptive execution can split them.
    """
    cards_with_counts = cards.join(
        count_listings(categories), "id", "left" if keep_unlisted else "inner"
    )
    points = parse_geocodes(geocodes)
    if not (skewed_ids := find_skewed_keys(geocodes, "id")):
        return points.join(cards_with_counts, "id")
    is_skewed = F.col("id").isin(skewed_ids)
    skewed_df = join_geocodes(
        points.where(is_skewed), cards_with_counts.where(is_skewed)
    )
    return points.where(~is_skewed).join(cards_with_counts, "id").union(skewed_df)


def aggregate_by_location(
    points: DataFrame, weight_cols: Sequence[str] = ("weight",)
) -> DataFrame:
    """Group points by location and sum their weights."""
    return summarise(points, POINT, *(f"sum({name}) AS {name}" for name in weight_cols))


def join_category(cards: DataFrame, category_df: DataFrame) -> DataFrame:
    """Return the category's cards, with their listing count as the `weight` for `repeat_rows`."""
    return cards.join(count_listings({"weight": category_df}), "id")


def semi_join_category(cards: DataFrame, category_df: DataFrame) -> DataFrame:
    """Return the cards that appear in the category table, without duplicating them."""
    return cards.join(
        category_df.selectExpr("cardid AS id").distinct(), "id", "left_semi"
    )


def join_geocodes(geocodes: DataFrame, cards: DataFrame) -> DataFrame:
    """Join each geocode to its card, dropping unmatched geocodes."""
    return lookup_join(geocodes, cards, ["id"])


def join_geocodes_left(geocodes: DataFrame, cards: DataFrame) -> DataFrame:
    """Left join each geocode to its card, flagging matches with `has_card`."""
    joined = lookup_join(
        geocodes, cards.selectExpr("true AS has_card", "*"), ["id"], "left"
    )
    return joined.withColumn("has_card", F.expr("has_card IS NOT NULL"))


def fill_locations(cards: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return each card's `x, y`, imputing missing ones from its address's most frequent location.

    `origin` is 'geocode', 'address' or 'none', and `support` counts the geocoded cards that agree
    on an imputed location. Address matching ignores case and whitespace; ties are broken by the
    smallest x, then y.
    """
    address_expr = (
        r"regexp_replace(lower(addresstext), r'[ \t\r\n\xA0]+', '') AS address"
    )
    locations = deduplicate_locations(parse_geocodes(geocodes))
    cards = checkpoint(
        cards.selectExpr("id", address_expr).join(locations, "id", "left")
    )
    location_counts = summarise(
        cards.where("x IS NOT NULL"), ["address", *POINT], "count(*) AS votes"
    )
    top_locations = summarise(
        location_counts, ["address"], "min(struct(-votes AS minus_votes, x, y)) AS best"
    )
    needs_imputation = "coalesce(x IS NULL AND address <> '', false)"
    imputed_df = lookup_join(
        cards.where(needs_imputation), top_locations, ["address"], "left"
    )
    return union_all([cards.where(f"NOT {needs_imputation}"), imputed_df]).selectExpr(
        "id",
        *(f"coalesce({axis}, best.{axis}) AS {axis}" for axis in POINT),
        """CASE WHEN x IS NOT NULL THEN 'geocode' WHEN best IS NOT NULL THEN 'address'
                ELSE 'none' END AS origin""",
        "-best.minus_votes AS support",
    )


def filter_address(cards: DataFrame, place: str) -> DataFrame:
    """Return the cards whose address contains `place` as a case-sensitive substring."""
    return cards.where(F.col("addresstext").contains(place))


def list_incidents(cards: DataFrame, category_df: DataFrame, place: str) -> DataFrame:
    """Return the category's cards for `place`, with `datetime` truncated to the day."""
    return semi_join_category(filter_address(cards, place), category_df).selectExpr(
        "id", "addresscode", "addresstext", f"{truncate_to_day('datetime')} AS datetime"
    )


def count_daily_incidents(
    cards: DataFrame, category_df: DataFrame, place: str
) -> DataFrame:
    """Count the category's cards for `place` per day. Undated cards are grouped into one row."""
    incidents = list_incidents(cards, category_df, place)
    return summarise(incidents, ["datetime"], "double(count(*)) AS count")
