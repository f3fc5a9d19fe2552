"""Streaming jobs that track adverts in the raw feed.

To limit skew, every job pre-aggregates each micro-batch by advert within each task, so a hot key such as
a promoted advert is reduced to a few rows before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    isnull,
    lag,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, BooleanType

from homeledger import schemas
from homeledger.functions.urls import url_key
from homeledger.operators import cleaning
from homeledger.operators.dedupe import aggregate_by
from homeledger.reports.feeds import extract_url_observations
from homeledger.schemas import BIGINT, DATE, INT, TEXT, schema_of
from homeledger.sources.versions import VersionedParquetStore
from homeledger.streaming.base import KeyedTable, StreamJob
from homeledger.warehouse.model import Tables

LATEST_LISTINGS = schemas.prepend_columns(schemas.CLEAN_LISTING, url_key=TEXT).add(
    "sightings", BIGINT
)
ADVERT_DAYS = schema_of(
    url_key=TEXT,
    is_stored=BooleanType(),
    earlier_days=ArrayType(DATE),
    added_days=ArrayType(DATE),
)
DAILY_VOLUME = schema_of(batch_date=DATE, adverts=BIGINT, new_adverts=BIGINT)
SPELLS = schema_of(
    url_key=TEXT, spell_start=DATE, spell_end=DATE, days_seen=INT, sightings=BIGINT
)


class LatestListings(StreamJob):
    """Maintain the latest valid record for each advert, regardless of arrival order."""

    input_schema = schemas.RAW_LISTINGS

    def __init__(self, spark: SparkSession, input_path: str, output_path: str):
        super().__init__(spark, input_path, output_path)
        self.table = KeyedTable(
            spark, f"{output_path}/listings", LATEST_LISTINGS, ["url_key"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = cleaning.get_valid_rows(stream)
        order_cols = ("listing_date", "source_url", "batch_date", "ingest_seq")
        record = struct(
            *order_cols,
            *(
                name
                for name in valid_df.columns
                if name not in (*order_cols, "url_key")
            ),
        )
        adverts = aggregate_by(
            valid_df,
            ["url_key"],
            F.max(record).alias("latest"),
            count("*").alias("sightings"),
        )
        latest = cleaning.select_clean_columns(
            adverts.select("url_key", "sightings", "latest.*"), "url_key", "sightings"
        )
        return latest.writeStream.outputMode("update").foreachBatch(self.process)

    def process(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class NewListingVolume(StreamJob):
    """Count distinct and new adverts per day. A new advert is neither in ``tables`` nor seen on an earlier day.

    Rows may arrive out of order: when late data gives an advert an earlier first-seen date, it is counted
    as new on that date instead.
    """

    input_schema = schemas.RAW_LISTINGS

    def __init__(
        self, spark: SparkSession, input_path: str, output_path: str, tables: Tables
    ):
        super().__init__(spark, input_path, output_path)
        self.tables = tables
        self.adverts = KeyedTable(
            spark, f"{output_path}/adverts", ADVERT_DAYS, ["url_key"]
        )
        self.volume = VersionedParquetStore(
            spark, f"{output_path}/volume", DAILY_VOLUME
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        existing_keys = self.tables.listings.select(
            url_key("source_url").alias("url_key")
        ).distinct()
        self.adverts.start_from(existing_keys.withColumn("is_stored", lit(True)))
        return extract_url_observations(stream).writeStream.foreachBatch(self.process)

    def process(self, observations: DataFrame, batch_id: int) -> None:
        updates = (
            aggregate_by(
                observations, ["url_key"], collect_set("batch_date").alias("days")
            )
            .join(self.adverts.read(before=batch_id), "url_key", "left")
            .withColumn(
                "earlier_days", coalesce(concat("earlier_days", "added_days"), array())
            )
            .withColumn("added_days", array_except("days", "earlier_days"))
            .filter(array_size("added_days") > 0)
        )
        upserted = self.adverts.upsert(updates, batch_id)

        first_seen_dates = upserted.filter("is_stored IS NULL").selectExpr(
            "array_min(earlier_days) AS old_debut",
            "array_min(concat(earlier_days, added_days)) AS debut",
        )
        volume_with_deltas = (
            self.volume.read(
                [version for version in self.volume.numbers() if version < batch_id][
                    -1:
                ]
            )
            .union(upserted.selectExpr("explode(added_days)", "1", "0"))
            .union(
                first_seen_dates.selectExpr("stack(2, debut, 0, 1, old_debut, 0, -1)")
            )
        )
        totals = (F.sum(name).alias(name) for name in ("adverts", "new_adverts"))
        self.volume.write(
            batch_id,
            volume_with_deltas.filter("batch_date IS NOT NULL")
            .groupBy("batch_date")
            .agg(*totals),
        )

    def result(self) -> DataFrame:
        return self.volume.read(self.volume.numbers()[-1:])


class ListingSpells(StreamJob):
    """Sessionize each advert's observations into spells (periods in the feed). Input must arrive in date order.

    A gap of more than ``max_gap_days`` between observations starts a new spell. A day may be split
    across several micro-batches.
    """

    input_schema = schemas.RAW_LISTINGS

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        output_path: str,
        max_gap_days: int = 3,
    ):
        super().__init__(spark, input_path, output_path)
        self.max_gap_days = max_gap_days
        self.table = KeyedTable(
            spark, f"{output_path}/spells", SPELLS, ["url_key", "spell_start"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return extract_url_observations(stream).writeStream.foreachBatch(self.process)

    def process(self, observations: DataFrame, batch_id: int) -> None:
        min_batch_date = observations.select(F.min("batch_date")).scalar()
        out_of_order_error = raise_error(
            "The raw feed did not arrive in batch_date order"
        )
        idle_days = datediff(min_batch_date, "spell_end")
        open_spells = self.table.read(before=batch_id).filter(
            when(idle_days < 0, out_of_order_error).otherwise(
                idle_days <= self.max_gap_days
            )
        )
        # Treat each new day as a single-day spell, then merge adjacent spells below.
        daily_spells = observations.groupBy("url_key", "batch_date").count()
        daily_spells = daily_spells.selectExpr(
            "url_key", "batch_date", "batch_date", "1", "count"
        )

        advert_window = Window.partitionBy("url_hash", "url_key").orderBy("spell_start")
        gap = col("gap")
        starts_spell = isnull(gap) | (gap > self.max_gap_days)
        spells = (
            open_spells.union(daily_spells)
            .withColumn("url_hash", xxhash64("url_key"))
            .withColumn(
                "gap", datediff("spell_start", lag("spell_end").over(advert_window))
            )
            .withColumn(
                "spell_start",
                F.max(when(starts_spell, col("spell_start"))).over(advert_window),
            )
            .groupBy("url_hash", "url_key", "spell_start")
            .agg(
                F.max("spell_end").alias("spell_end"),
                (F.sum("days_seen") - count_if(gap == 0)).alias("days_seen"),
                F.sum("sightings").alias("sightings"),
            )
        )
        self.table.upsert(spells, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
