"""Market jobs over a feed folder: growing labels, steady studios, pages of known games, expected ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators import labels, market, ml, search, similar, warehouse
from ludica.operators.features import FEATURE_COLUMNS, unit_hash
from ludica.plans import catalog as cat
from ludica.plans import jobs, models
from ludica.plans.store import stored_model, stored_table
from ludica.sources import details as det


def market_trends(spark: SparkSession, src_dir: str) -> DataFrame:
    """Share of each year's releases per genre and platform, beside the share a year earlier."""
    genres = jobs.bridge_genres(spark, src_dir).select("rawg_id", F.lit("genre").alias("label_type"), F.col("genre_name").alias("label"))
    platforms = jobs.bridge_platforms(spark, src_dir).select("rawg_id", F.lit("platform").alias("label_type"), F.col("platform_name").alias("label"))
    return market.release_shares(cat.catalog(spark, src_dir), genres.unionByName(platforms))


def studio_consistency(spark: SparkSession, src_dir: str) -> DataFrame:
    """Mean and spread of the user ratings of each developer's games."""
    games = cat.catalog(spark, src_dir)
    studios = jobs.studio_dimension(spark, src_dir, "developer")
    links = warehouse.bridge(games, jobs.games_table(spark, src_dir), studios, "developers", "studio_id", "studio_name")
    return market.rating_spread(games, links.withColumnRenamed("studio_name", "studio"), "studio")


def store_page_matches(spark: SparkSession, src_dir: str) -> DataFrame:
    """The catalog game that each stored store page most likely shows."""
    return market.match_pages(jobs.extract_store_pages(spark, src_dir), cat.catalog(spark, src_dir))


RATING_MODEL = ml.ModelSpec("rating", "forest_regression", {"numTrees": 60, "maxDepth": 8, "minInstancesPerNode": 5, "featureSubsetStrategy": "onethird"})
#: Predicted while no other game is rated: the middle of the scale.
UNKNOWN_RATING = 2.5


def predict_catalog_ratings(spark: SparkSession, src_dir: str, folds: int = 3) -> DataFrame:
    """A rating expected for every game, from a forest that never saw the game itself.

    Games are dealt into folds by id; each fold is predicted by a model of the rated games in the others.
    """

    def build() -> DataFrame:
        votes = cat.catalog(spark, src_dir).select("rawg_id", "ratings_count")
        games = models.feature_table(spark, src_dir).join(votes, "rawg_id").withColumn("is_rated", market.is_rated())
        games = games.withColumn("fold", F.floor(unit_hash("rawg_id", 7) * folds))
        return reduce(DataFrame.unionByName, [predicted(games, fold) for fold in range(folds)])

    def predicted(games: DataFrame, fold: int) -> DataFrame:
        train, asked = games.where(F.col("is_rated") & (F.col("fold") != fold)), games.where(F.col("fold") == fold)
        if train.isEmpty():
            scored = asked.withColumn("prediction", F.lit(UNKNOWN_RATING))
        else:
            scored = ml.fit(RATING_MODEL, train, "user_rating").transform(ml.assemble(asked))
        rating = F.when(F.col("is_rated"), F.col("user_rating"))
        return scored.select("rawg_id", "is_rated", rating.alias("user_rating"), F.least(F.greatest("prediction", F.lit(0.0)), F.lit(5.0)).alias("predicted_rating"))

    return stored_table(spark, cat.input_key(src_dir), "expected_ratings", build)


def rating_cube(spark: SparkSession, src_dir: str) -> DataFrame:
    """Games and mean user rating by genre, platform and release year, with all subtotals."""
    games = cat.catalog(spark, src_dir).withColumn("release_year", F.year("release_date"))
    links = {name: bridge(spark, src_dir).select("rawg_id", F.col(f"{name}_name").alias(name)) for name, bridge in (("genre", jobs.bridge_genres), ("platform", jobs.bridge_platforms))}
    return labels.rating_totals(games, links, ["release_year"])


def broad_tags(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each game linked to every tag whose name occurs inside one of its own tags."""
    games = cat.catalog(spark, src_dir)
    tags = stored_table(spark, cat.input_key(src_dir), "wh_tags", lambda: warehouse.dimension(games, "tags_list", "tag_id", "tag_name"))
    items = warehouse.list_items(games, "tags_list").select("rawg_id", F.col("label").alias("item"))
    return labels.links_to_names_within(items, tags.select(F.col("tag_name").alias("label"))).withColumnRenamed("label", "tag")


def score_new_games(spark: SparkSession, src_dir: str) -> DataFrame:
    """Ratings expected for games listed after the saved list, by a stored model of the saved games.

    The model is trained on rated games of the saved list alone. Without any, the middle of the scale is expected.
    """
    key = cat.input_key(src_dir)
    extra = cat.listed_games(spark, src_dir).select("rawg_id", "source").join(cat.catalog(spark, src_dir).select("rawg_id", "ratings_count"), "rawg_id")
    games = models.feature_table(spark, src_dir).join(extra, "rawg_id").withColumn("is_rated", market.is_rated())
    known, new = (games.where(F.col("source") == source) for source in ("snapshot", "pages"))
    rated = known.where("is_rated")
    if rated.isEmpty():
        scored = new.select("rawg_id", F.lit(UNKNOWN_RATING).alias("prediction"))
    else:
        path = stored_model(spark, key, "listed_game_rating", lambda: ml.fit_pipeline(RATING_MODEL, rated, "user_rating"))
        scored = ml.score_stored(path, new.select("rawg_id", *FEATURE_COLUMNS))
    shown = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(5.0)).alias("predicted_rating")
    return new.select("rawg_id", F.when(F.col("is_rated"), F.col("user_rating")).alias("user_rating")).join(scored, "rawg_id").select("rawg_id", "user_rating", shown)


_LABEL_LISTS = {"genre": "genres_list", "tag": "tags_list", "platform": "platforms_list", "store": "store_list", "developer": "developers", "publisher": "publishers"}


def success_factors(spark: SparkSession, src_dir: str) -> DataFrame:
    """Which labels go with better user ratings, and which of these differences are more than chance."""
    games = cat.catalog(spark, src_dir)

    def links(kind: str, column: str) -> DataFrame:
        shown = warehouse.dimension(games, column, "label_id", "label")
        return warehouse.bridge(games, jobs.games_table(spark, src_dir), shown, column, "label_id", "label").select("rawg_id", F.lit(kind).alias("label_type"), "label")

    held = stored_table(spark, cat.input_key(src_dir), "label_links", lambda: reduce(DataFrame.unionByName, [links(*of) for of in _LABEL_LISTS.items()]))
    return market.label_effects(games.where(market.is_rated()).select("rawg_id", "user_rating"), held)


def hype_vs_reception(spark: SparkSession, src_dir: str) -> DataFrame:
    """Which games were received better or worse than players' interest in them suggests."""
    return market.interest_and_reception(cat.full_catalog(spark, src_dir).where(market.is_rated()))


def similar_games(spark: SparkSession, src_dir: str) -> DataFrame:
    """The ten games most like each game in genres and tags."""
    games = cat.catalog(spark, src_dir).select("rawg_id", similar.label_set("genres_list", "tags_list").alias("labels"))
    return similar.most_similar(stored_table(spark, cat.input_key(src_dir), "games_in_orders", lambda: similar.in_orders(games)))


def search_index(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every word of the games' names and descriptions with its games and weights, stored so that ``search.look_up`` reads one word's part."""
    return stored_search_index(spark, src_dir).drop("shard")


def stored_search_index(spark: SparkSession, src_dir: str) -> DataFrame:
    """The index as written, with the column ``shard`` that ``search.look_up`` needs."""
    key, games = cat.input_key(src_dir), cat.catalog(spark, src_dir).select("rawg_id", F.col("game_name").alias("name"))
    texts = games.join(det.descriptions(det.read_detail_fetches(spark, src_dir)), "rawg_id", "left")
    counts = stored_table(spark, key, "word_counts", lambda: search.word_counts(texts))
    return stored_table(spark, key, "search_index", lambda: search.in_shards(search.weighted(counts, games.count())), ["shard"])
