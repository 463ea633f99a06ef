"""Bar corrections: the current revision of each bar, merged bar tables, and
what a refresh makes of each correction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oscilla import SERIES_KEYS
from oscilla.functions.prices import PRICE_COLUMNS, finite_or_null
from oscilla.functions.time import instant_lit
from oscilla.operators.rolling import position_from_end
from oscilla.plans import defaults as P
from oscilla.plans.sqlparts import DISTINCT_BARS_CTE
from oscilla.session import run_dir
from oscilla.sinks.versioned import write_version
from oscilla.sources.bars import cutoff_column, distinct_bars
from oscilla.sources.tables import read_named

KEY = ["symbol", "timeframe", "date_time"]
MERGED_COLUMNS = [*KEY, *PRICE_COLUMNS, "revision_id"]
MERGED_SCHEMA = ("symbol string, timeframe string, date_time timestamp_ntz, open double, high double, "
                 "low double, close double, revision_id bigint")


def current_revisions(revisions: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """The highest-``revision_id`` revision of every revised bar key, with its revision count.

    Copies of a revision share their ``revision_id`` and values, so they are
    collapsed inside the per-key window (distinct ids counted with a set,
    any top-ranked copy kept) rather than by a separate shuffle: the whole
    operator moves the revisions once, by bar key.
    """
    r = revisions
    if as_of is not None:
        r = r.where(F.col("revised_at") <= instant_lit(as_of))
    r = r.withColumnRenamed("bucket_start", "date_time")
    w = Window.partitionBy(*KEY).orderBy(F.col("revision_id").desc())
    counted = r.withColumn("n_revisions", F.size(F.collect_set("revision_id").over(Window.partitionBy(*KEY)))
                           .cast("long"))
    best = counted.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") == 1).drop("__pos")
    return best.select(*KEY, "revision_id", "revised_at",
                       *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS], "n_revisions")


def merge_revisions(bars: DataFrame, current: DataFrame) -> DataFrame:
    """Bars with every revised key replaced whole by its current revision; late bars added.

    ``bars`` are distinct bars; keys without a revision keep their values and
    a NULL ``revision_id``.
    """
    revised = current.select(*KEY, *[finite_or_null(c).alias(c) for c in PRICE_COLUMNS], "revision_id")
    kept = (bars.join(revised.select(*KEY), KEY, "left_anti")
            .select(*KEY, *PRICE_COLUMNS, F.lit(None).cast("long").alias("revision_id")))
    return kept.unionByName(revised)


def current_bars(spark: SparkSession, folder: str, as_of: datetime | str | None) -> DataFrame:
    bars = distinct_bars(read_named(spark, folder, "ohlc_bars"))
    return merge_revisions(bars, current_revisions(read_named(spark, folder, "bar_revisions"), as_of))


def latest_bar_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Current correction of every revised bar key."""
    return current_revisions(read_named(spark, folder, "bar_revisions")).select(
        *KEY, "revision_id", "revised_at", *PRICE_COLUMNS, "n_revisions")


LATEST_REVISIONS_CTE = """
revs AS (SELECT DISTINCT * FROM bar_revisions{where}),
cur AS (
  SELECT symbol, timeframe, bucket_start AS date_time, revision_id, revised_at,
         CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
         CAST(close AS DOUBLE) AS close,
         count(*) OVER (PARTITION BY symbol, timeframe, bucket_start) AS n_revisions
  FROM revs QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, bucket_start ORDER BY revision_id DESC) = 1
)"""

LATEST_BAR_REVISION_SQL = "WITH " + LATEST_REVISIONS_CTE.format(where="") + "\nSELECT * FROM cur"


def merged_sql_cte(as_of: str) -> str:
    return (DISTINCT_BARS_CTE + "," + LATEST_REVISIONS_CTE.format(
        where=f" WHERE revised_at <= TIMESTAMPTZ '{as_of}+00'") + """,
merged AS (
  SELECT symbol, timeframe, date_time, open, high, low, close, CAST(NULL AS BIGINT) AS revision_id FROM bars b
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.symbol = b.symbol AND c.timeframe = b.timeframe AND c.date_time = b.date_time)
  UNION ALL
  SELECT symbol, timeframe, date_time, open, high, low, close, revision_id FROM cur
)""")


def merge_bar_revisions(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                        out: str | None = None) -> DataFrame:
    """Upsert the corrections published by ``as_of`` into the bar table.

    The merged table is written as a new committed version (an atomic
    replace for readers) and returned, read back.
    """
    root = out or run_dir(spark, "merge_bar_revisions")
    path = write_version(current_bars(spark, folder, as_of).select(*MERGED_COLUMNS), root)
    return spark.read.schema(MERGED_SCHEMA).parquet(path)


MERGE_BAR_REVISIONS_SQL = f"WITH {merged_sql_cte(P.AS_OF.isoformat(sep=' '))}\nSELECT * FROM merged"


def classify_bar_revisions(spark: SparkSession, folder: str, as_of: datetime | str = P.AS_OF,
                           heal: int = P.HEAL_BUCKETS) -> DataFrame:
    """For each correction counted at ``as_of``: is its row rewritten, only the tail, or nothing?"""
    merged = current_bars(spark, folder, as_of).repartition(*SERIES_KEYS)
    ranked = merged.withColumn("__pos", position_from_end())
    revised = ranked.where(F.col("revision_id").isNotNull())
    effect = (F.when(F.col("__pos") <= heal + 1, F.lit("rewritten"))
              .when(F.col("date_time") >= cutoff_column(as_of), F.lit("tail_only"))
              .otherwise(F.lit("ignored")))
    return revised.select(*KEY, "revision_id", effect.alias("effect"))


CLASSIFY_BAR_REVISIONS_SQL = f"""WITH {merged_sql_cte(P.AS_OF.isoformat(sep=' '))},
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY date_time DESC) AS pos FROM merged)
SELECT symbol, timeframe, date_time, revision_id,
  CASE WHEN pos <= 3 THEN 'rewritten'
       WHEN date_time >= make_timestamp(epoch_us(TIMESTAMP '{P.AS_OF.isoformat(sep=" ")}') - epoch_us(TIMESTAMP '{P.AS_OF.isoformat(sep=" ")}') %
            CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END
            - 31 * CASE timeframe WHEN '6h' THEN 21600000000 ELSE 86400000000 END) THEN 'tail_only'
       ELSE 'ignored' END AS effect
FROM ranked WHERE revision_id IS NOT NULL"""
