"""Tables that follow the ride feed batch by batch: current rides, city days and driver days.

Rides are kept in hash buckets of ride_id.  A batch is merged into the buckets
it touches, which also shows what each changed ride was before.  Daily tables
take back that earlier contribution and add the new one, so only the affected
days are rewritten.  Rides and daily tables are committed together.  Merging
keeps the first and the latest version of a ride, so batches may be split,
ordered and repeated in any way, and a run that stopped can be started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstat.functions.cleaning import nan_to_null, standard_city
from hailstat.operators.dedup import RIDE_COLUMNS
from hailstat.session import scratch_path, written_table
from hailstat.sources.part_store import PART, PartStore, Staged
from hailstat.sources.tables import read_table

# Hash buckets of the rides table; a store keeps the number it began with.
BUCKETS = 64

FIRST = ("first_ingested_at", "first_fare_usd")
MONEY = "decimal(24,6)"  # adds up without rounding, so what is taken back leaves nothing behind


def merge_rides(store: PartStore, batch: DataFrame) -> tuple[Staged, DataFrame] | None:
    """Stage the buckets that a batch of the raw feed touches; None if the batch is empty.

    Also returns the changes: each ride whose first or latest version is new,
    with the struct ``was`` of its earlier state (null for a new ride).
    """
    columns = [*RIDE_COLUMNS, *FIRST]
    incoming = batch.select(*RIDE_COLUMNS).withColumn("duration_min", nan_to_null("duration_min"))
    incoming = incoming.withColumns({"first_ingested_at": F.col("ingested_at"), "first_fare_usd": F.col("fare_usd")})
    bucket = F.pmod(F.xxhash64("ride_id"), F.lit(BUCKETS)).cast("int").alias(PART)
    touched = [str(r[0]) for r in incoming.select(bucket).distinct().collect()]
    if not touched:
        return None
    state = F.struct(*columns)
    rows = incoming.select(bucket, "ride_id", state.alias("state"), F.lit(False).alias("stored"))
    known = store.read("rides", touched)
    if known is not None:
        rows = rows.unionByName(known.select(bucket, "ride_id", state.alias("state"), F.lit(True).alias("stored")))
    latest, first = F.col("state")["ingested_at"], F.col("state")["first_ingested_at"]
    # One shuffle of the plain rows: a task gets a whole bucket, merges its rides and writes it.
    merged = rows.repartitionById(BUCKETS, F.col(PART)).groupBy(PART, "ride_id").agg(
        F.max_by("state", latest).alias("now"), F.min_by("state", first).alias("began"),
        F.first(F.when(F.col("stored"), F.col("state")), ignorenulls=True).alias("was"))
    merged = merged.select(PART, *[F.col("now")[c].alias(c) for c in RIDE_COLUMNS], *[F.col("began")[c].alias(c) for c in FIRST], "was")
    changed = F.col("was").isNull() | (F.col("was")["ingested_at"] != F.col("ingested_at")) \
        | (F.col("was")["first_ingested_at"] != F.col("first_ingested_at"))
    merged = merged.select(*columns, changed.alias("changed"), F.when(changed, F.col("was")).alias("was"), PART)
    staged = store.stage("rides", merged, touched, placed=True)
    return staged, store.read_staged(staged, merged).where("changed").select(*columns, "was")


def before_and_after(changes: DataFrame) -> DataFrame:
    """Each changed ride as it was, with ``sign`` -1, and as it is, with 1."""
    columns = [c for c in changes.columns if c != "was"]
    now = changes.select(*columns, F.lit(1).alias("sign"))
    return now.unionByName(changes.where(F.col("was").isNotNull()).select("was.*", F.lit(-1).alias("sign")))


def _days(df: DataFrame, day: str = "day") -> list[str]:
    """The affected days, at most one for each day of the calendar."""
    return [r[0] for r in df.select(F.col(day).cast("string")).distinct().collect() if r[0] is not None]


def _added(known: DataFrame | None, more: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Rows of both tables added up by ``keys``."""
    both = more if known is None else known.select(*more.columns).unionByName(more)
    return both.groupBy(*keys).agg(*[F.sum(c).cast(more.schema[c].dataType).alias(c) for c in sums])


def upsert_current_rides(spark: SparkSession, source: str | DataFrame, target: str) -> DataFrame:
    """Merge a batch of the raw feed into the current-rides table at ``target``; returns the table.

    Only the buckets of the batch's rides get new files.
    """
    store = PartStore(spark, target)
    merged = merge_rides(store, spark.read.parquet(source) if isinstance(source, str) else source)
    if merged is not None:
        store.commit(merged[0])
    return read_current_rides(spark, target)


def read_current_rides(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every ride in the table at ``target``."""
    rides = PartStore(spark, target).read("rides")
    if rides is None:
        raise FileNotFoundError(f"no committed rides under {target}")
    return rides.select(*RIDE_COLUMNS)


EARNINGS = "driver_id long, day date, n_rides long, total_fare double"


def update_driver_days(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge a batch into the rides at ``target`` and bring each driver's daily rides and fares up to date."""
    store = PartStore(spark, target)
    merged = merge_rides(store, batch)
    if merged is None:
        return
    staged, changes = merged
    moved = before_and_after(changes).select(
        "driver_id", F.to_date("pickup_at").alias("day"), F.col("sign").cast("long").alias("n_rides"),
        (F.col("sign") * F.coalesce(F.col("fare_usd"), F.lit(0.0)).cast(MONEY)).cast(MONEY).alias("fare"))
    moved = written_table(_added(None, moved, ["driver_id", "day"], ["n_rides", "fare"]), "moved")
    days = _days(moved)
    totals = _added(store.read("driver_days", days), moved, ["driver_id", "day"], ["n_rides", "fare"])
    totals = totals.where("n_rides > 0").withColumn(PART, F.col("day").cast("string"))
    store.commit(staged, store.stage("driver_days", totals, days))


def read_driver_days(spark: SparkSession, target: str) -> DataFrame:
    """Rides and fares of each driver and day: (driver_id, day, n_rides, total_fare)."""
    totals = PartStore(spark, target).read("driver_days")
    if totals is None:
        return spark.createDataFrame([], EARNINGS)
    return totals.select("driver_id", "day", "n_rides", F.col("fare").cast("double").alias("total_fare"))


CITY_DAYS = ("city string, day date, n_rides long, n_drivers long, n_riders long, first_fare double, net_fare double, "
             "n_corrected long, n_requests long, n_accepted long")
_COUNTS = ["n_rides", "first_fare", "net_fare", "n_corrected", "n_requests", "n_accepted"]


def _ride_counts(rides: DataFrame) -> DataFrame:
    """What each signed ride adds to its city and day."""
    def money(c: str) -> Column:
        return (F.col("sign") * F.coalesce(F.col(c), F.lit(0.0)).cast(MONEY)).cast(MONEY)

    sign, none = F.col("sign").cast("long"), F.lit(0).cast("long")
    corrected = F.when(F.col("first_fare_usd").eqNullSafe(F.col("fare_usd")), none).otherwise(sign)
    return rides.select("city", "day", sign.alias("n_rides"), money("first_fare_usd").alias("first_fare"),
                        money("fare_usd").alias("net_fare"), corrected.alias("n_corrected"),
                        none.alias("n_requests"), none.alias("n_accepted"))


def _people(rides: DataFrame) -> DataFrame:
    """How many rides of a city and day each driver and rider has: (city, day, kind, id, n)."""
    people = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(f"{c}_id").alias("id")) for c in ("driver", "rider")]))
    rows = rides.select("city", "day", F.col("sign").cast("long").alias("n"), people.alias("who"))
    return rows.where(F.col("who")["id"].isNotNull()).select("city", "day", "who.kind", "who.id", "n")


def _new_requests(store: PartStore, batch: DataFrame) -> tuple[Staged, DataFrame] | None:
    """Stage the request ids of the days that a batch touches; also the requests that are new."""
    rows = batch.select("request_id", standard_city("city").alias("city"), F.to_date("requested_at").alias("day"), "accepted")
    rows = rows.where(F.col("city").isNotNull() & F.col("day").isNotNull()).dropDuplicates(["request_id"])
    days = _days(rows)
    if not days:
        return None
    known = store.read("requests", days)
    seen = rows.limit(0).select("request_id") if known is None else known.select("request_id")
    new = written_table(rows.join(seen, "request_id", "left_anti"), "requests")
    ids = new.select("request_id", "day") if known is None else known.select("request_id", "day").unionByName(new.select("request_id", "day"))
    none = F.lit(0).cast("long")
    counts = new.select("city", "day", none.alias("n_rides"), none.cast(MONEY).alias("first_fare"), none.cast(MONEY).alias("net_fare"),
                        none.alias("n_corrected"), F.lit(1).cast("long").alias("n_requests"),
                        F.when(F.col("accepted") == 1, F.lit(1).cast("long")).otherwise(none).alias("n_accepted"))
    return store.stage("requests", ids.withColumn(PART, F.col("day").cast("string")), days), counts


def update_city_days(spark: SparkSession, target: str, rides: DataFrame | None = None,
                     requests: DataFrame | None = None) -> list[str]:
    """Bring the daily table of each city at ``target`` up to date with a batch of raw rides, requests or both.

    Returns the days that were rewritten.  A ride counts for the city and day of
    its latest version; cities are standardized and rows that match none are
    left out.
    """
    store = PartStore(spark, target)
    commits, counts, people = [], [], None
    if rides is not None and (merged := merge_rides(store, rides)) is not None:
        commits.append(merged[0])
        signed = before_and_after(merged[1]).withColumns({"city": standard_city("city"), "day": F.to_date("pickup_at")})
        signed = signed.where(F.col("city").isNotNull() & F.col("day").isNotNull())
        counts.append(_ride_counts(signed))
        people = _people(signed)
    if requests is not None and (found := _new_requests(store, requests)) is not None:
        commits.append(found[0])
        counts.append(found[1])
    if not counts:
        return []
    more = counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
    more = written_table(_added(None, more, ["city", "day"], _COUNTS), "city-days")
    days = _days(more)
    if people is not None:
        people = _added(store.read("people", days), people, ["city", "day", "kind", "id"], ["n"]).where("n > 0")
        people = people.withColumn(PART, F.col("day").cast("string"))
        commits.append(store.stage("people", people, days))
        people = store.read_staged(commits[-1], people)
    else:
        people = store.read("people", days)
    totals = _added(store.read("city_days", days), more, ["city", "day"], _COUNTS).where("n_rides > 0 OR n_requests > 0")
    if people is None:
        distinct = totals.select("city", "day").limit(0).withColumns({f"n_{k}s": F.lit(0).cast("long") for k in ("driver", "rider")})
    else:
        distinct = people.groupBy("city", "day").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}s") for k in ("driver", "rider")])
    totals = totals.join(distinct, ["city", "day"], "left").na.fill(0, ["n_drivers", "n_riders"])
    store.commit(*commits, store.stage("city_days", totals.withColumn(PART, F.col("day").cast("string")), days))
    return days


def read_city_days(spark: SparkSession, target: str) -> DataFrame:
    """One row for each city and day with a ride or request."""
    days = PartStore(spark, target).read("city_days")
    empty = spark.createDataFrame([], CITY_DAYS)
    return empty if days is None else days.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema])


def city_day_metrics_refresh(spark: SparkSession, data_dir: str, target: str | None = None, months: int = 6) -> DataFrame:
    """Rides, fares, refunds and requests of each city and day, from the stored feed taken in arrival order.

    Batches are the rows that arrived within ``months`` months.  Calling this
    again with the same ``target`` takes in what is new and changes nothing else.
    """
    target = target or scratch_path(spark, "city-days")
    rides, requests = read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "ride_requests")

    def period(c: str) -> Column:
        return F.floor((F.year(c) * 12 + F.month(c) - 1) / months)

    found = rides.select(period("ingested_at").alias("p")).union(requests.select(period("requested_at"))).distinct()
    for p in sorted(r["p"] for r in found.where("p IS NOT NULL").collect()):
        update_city_days(spark, target, rides.where(period("ingested_at") == p), requests.where(period("requested_at") == p))
    return read_city_days(spark, target)


CITY_DAY_METRICS_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) AS last_,
                  first_value(fare_usd) OVER (PARTITION BY ride_id ORDER BY ingested_at) AS first_fare_ FROM rides),
names AS (SELECT * FROM (VALUES ('AUSTIN', 'Austin'), ('BOSTON', 'Boston'), ('CHICAGO', 'Chicago'), ('SEATTLE', 'Seattle'),
                                ('SAN FRANCISCO', 'San Francisco'), ('SF', 'San Francisco')) AS t(typed, name)),
r AS (SELECT name AS city, pickup_at::DATE AS day, count(*) AS n_rides, count(DISTINCT driver_id) AS n_drivers,
             count(DISTINCT rider_id) AS n_riders, sum(first_fare_) AS first_fare, sum(fare_usd) AS net_fare,
             count(*) FILTER (first_fare_ <> fare_usd) AS n_corrected
      FROM v JOIN names ON upper(trim(city)) = typed WHERE last_ = 1 GROUP BY 1, 2),
q AS (SELECT name AS city, requested_at::DATE AS day, count(*) AS n_requests, count(*) FILTER (accepted = 1) AS n_accepted
      FROM (SELECT DISTINCT * FROM ride_requests) JOIN names ON upper(trim(city)) = typed GROUP BY 1, 2)
SELECT coalesce(r.city, q.city) AS city, coalesce(r.day, q.day) AS day, coalesce(n_rides, 0)::BIGINT AS n_rides,
       coalesce(n_drivers, 0)::BIGINT AS n_drivers, coalesce(n_riders, 0)::BIGINT AS n_riders,
       coalesce(first_fare, 0)::DOUBLE AS first_fare, coalesce(net_fare, 0)::DOUBLE AS net_fare,
       coalesce(n_corrected, 0)::BIGINT AS n_corrected, coalesce(n_requests, 0)::BIGINT AS n_requests,
       coalesce(n_accepted, 0)::BIGINT AS n_accepted
FROM r FULL JOIN q ON r.city = q.city AND r.day = q.day
"""
