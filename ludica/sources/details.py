"""Detail requests of single games: parsing payloads, rejecting bad fetches, flattening.

The log holds one row per request; a restart can write a batch twice, so rows
repeated under one ``fetch_id`` are copies. One game may account for a large
share of the rows, so per-game picks use partial aggregation (``min_by``),
which combines a hot key on the map side instead of sorting it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludica.functions import pyliteral as pl
from ludica.functions.pyliteral import starts_with
from ludica.sources.tables import spread, table_path, with_parsed

_LIST_FIELDS = ("genres", "platforms", "developers", "publishers", "tags")

# Declared schema of a details payload; lists stay element texts so a bad element is skipped alone.
DETAIL_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("released", T.StringType()),
        T.StructField("updated", T.StringType()),
        T.StructField("tba", T.BooleanType()),
        T.StructField("metacritic", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ratings_count", T.LongType()),
        T.StructField("playtime", T.DoubleType()),
        T.StructField("suggestions_count", T.LongType()),
        *[T.StructField(f, T.ArrayType(T.StringType())) for f in _LIST_FIELDS],
        T.StructField("esrb_rating", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)


def read_detail_fetches(spark: SparkSession, src_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(src_dir, "detail_fetches")))


def distinct_fetches(fetches: DataFrame) -> DataFrame:
    """One row per fetch_id (rows sharing a fetch_id are copies)."""
    return fetches.dropDuplicates(["fetch_id"])


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Adds ``p`` (parsed payload), ``is_object`` and ``ok`` (usable fetch)."""
    starts = starts_with(F.col("payload"), "{")
    parsed = F.when(starts, F.from_json(F.col("payload"), DETAIL_PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"}))
    out = with_parsed(fetches, "p", parsed)
    # A corrupt marker also flags a value of the wrong type; only then is the text re-read as a plain object.
    malformed = F.col("p._corrupt").isNotNull() & F.from_json(F.col("payload"), "map<string,string>").isNull()
    is_object = F.col("payload").isNotNull() & starts & ~F.coalesce(malformed, F.lit(False))
    out = out.withColumn("is_object", is_object)
    return out.withColumn("ok", (F.col("http_status") == 200) & F.col("is_object") & F.col("p.id").isNotNull())


def rejection_reason() -> Column:
    return (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(~F.col("is_object"), F.lit("body"))
        .when(F.col("p.id").isNull(), F.lit("no_id"))
        .when(F.col("p.id") != F.col("rawg_id"), F.lit("id_mismatch"))
    )


def quarantine_bad_fetches(fetches: DataFrame) -> DataFrame:
    """Distinct fetches that are not usable, or whose payload id differs from the request."""
    return fetch_outcomes(fetches).filter(F.col("reason").isNotNull()).select(
        "fetch_id", "rawg_id", "batch_id", "fetched_at", "http_status", "reason"
    )


def records(col: str) -> Column:
    """Element texts of a list column that are records."""
    return F.filter(F.col(col), lambda e: starts_with(e, "{"))


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Small per-fetch projection with ``ok`` and ``reason``, one row per fetch_id.

    Payloads are parsed where they lie and only the projection is shuffled, so the
    large payload text never crosses the network for deduplication.
    """
    parsed = parse_fetches(fetches).withColumn("reason", rejection_reason())
    small = parsed.select(
        "fetch_id", "rawg_id", "batch_id", "fetched_at", "http_status", "ok", "reason", F.col("p.id").alias("payload_id")
    )
    return distinct_fetches(small)


def _payload_fields() -> list[Column]:
    """Scalars and raw element lists of the parsed payload ``p``."""
    return [
        F.col("p.name").alias("name"),
        F.col("p.released").alias("released"),
        F.col("p.metacritic").alias("metacritic_score"),
        F.col("p.rating").alias("user_rating"),
        F.col("p.ratings_count").alias("ratings_count"),
        F.col("p.playtime").alias("playtime_avg_hours"),
        *[F.coalesce(F.col(f"p.{f}"), F.array().cast("array<string>")).alias(f) for f in _LIST_FIELDS],
        F.col("p.suggestions_count").alias("suggestions_count"),
        F.col("p.esrb_rating").alias("esrb_text"),
    ]


def _detail_columns() -> list[Column]:
    """The thirteen detail columns beside the game id, typed from ``_payload_fields``."""
    return [
        F.col("name"),
        F.col("released"),
        F.col("metacritic_score"),
        F.col("user_rating"),
        F.col("ratings_count"),
        F.col("playtime_avg_hours"),
        pl.element_names(records("genres")).alias("genres"),
        pl.element_names(records("platforms"), ("platform", "name")).alias("platforms"),
        pl.element_names(records("developers")).alias("developers"),
        pl.element_names(records("publishers")).alias("publishers"),
        pl.element_names(records("tags")).alias("tags"),
        F.col("suggestions_count"),
        F.from_json(pl.record_text(F.col("esrb_text"), lenient=False), "struct<name:string>").getField("name").alias("esrb_rating"),
    ]


def flatten_details(fetches: DataFrame) -> DataFrame:
    """Fourteen detail columns per payload id, from its usable fetch with the smallest fetch_id."""
    parsed = parse_fetches(fetches).filter(F.col("ok"))
    keep = F.struct(F.col("fetch_id"), *_payload_fields())
    first = parsed.groupBy(F.col("p.id").alias("rawg_id")).agg(F.min_by(keep, F.col("fetch_id")).alias("d"))
    return first.select("rawg_id", "d.*").select("rawg_id", *_detail_columns())


def descriptions(fetches: DataFrame) -> DataFrame:
    """``rawg_id`` and plain-text ``description`` per payload id, from the fetch that ``flatten_details`` takes.

    The fetches are picked by their ids alone; only the texts of those picked are shuffled.
    """
    usable = parse_fetches(fetches).where("ok").select(F.col("p.id").alias("rawg_id"), "fetch_id", "payload")
    picked = usable.groupBy("rawg_id").agg(F.min("fetch_id").alias("fetch_id"))
    text = F.from_json("payload", "description_raw string")["description_raw"]
    return usable.join(picked, ["rawg_id", "fetch_id"]).select("rawg_id", "fetch_id", text.alias("description")).dropDuplicates(["rawg_id", "fetch_id"]).drop("fetch_id")


def refreshes(fetches: DataFrame) -> DataFrame:
    """Every usable fetch with its payload id, detail columns and update time; copies are kept."""
    parsed = parse_fetches(fetches).filter(F.col("ok"))
    raw = parsed.select("fetch_id", "fetched_at", F.col("p.id").alias("rawg_id"), F.col("p.updated").alias("updated"), *_payload_fields())
    return raw.select("rawg_id", "fetch_id", "fetched_at", "updated", *_detail_columns())


def detail_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Per requested game: requests, successes, failures, first request, first success, last status."""
    return fetch_outcomes(fetches).groupBy("rawg_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("ok")).alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_failed"),
        F.min("fetched_at").alias("first_requested_at"),
        F.min(F.when(F.col("ok"), F.col("fetched_at"))).alias("first_ok_at"),
        F.max_by(F.col("http_status"), F.col("fetch_id")).cast("int").alias("last_status"),
    )


DRIFT_FIELDS = ("name", "rating", "ratings_count", "playtime", "updated")


def detail_drift(fetches: DataFrame, fields: tuple[str, ...] = DRIFT_FIELDS) -> DataFrame:
    """Per payload id: usable fetches and how many distinct values each field took across them.

    Distinct counts aggregate (id, value) pairs first, so a game refreshed very often is
    reduced map-side like any other; ``drifted`` marks games with any field changing.
    """
    ok = parse_fetches(fetches).filter(F.col("ok"))
    values = ok.select(F.col("p.id").alias("rawg_id"), "fetch_id", *[F.col(f"p.{f}").cast("string").alias(f) for f in fields])
    agg = values.groupBy("rawg_id").agg(
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
        *[F.count_distinct(F.coalesce(F.col(f), F.lit("\u0000null"))).alias(f"n_{f}_values") for f in fields],
    )
    changed = sum((F.when(F.col(f"n_{f}_values") > 1, 1).otherwise(0) for f in fields), F.lit(0))
    return agg.withColumn("drifted", changed > 0)
