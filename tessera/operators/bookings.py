"""Booking reports over guests, hotels and reservations.

Reservations are the large table; guests and hotels are dimensions. Every report that
counts or sums reservations aggregates them per ``client_id`` or ``hotel_id`` first and
joins the dimension afterwards: the partial (map-side) aggregate collapses hot keys, such
as one hotel holding a large share of all bookings, before anything is shuffled, and the
join then sees one row per key instead of one row per booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import decimal_or_null, iso_date_or_null
from tessera.operators.joins import dimension_join, hot_keys


def typed_reservations(raw: DataFrame) -> DataFrame:
    """Staged reservations with dates as ``date`` and price as ``decimal(10,2)``.

    Text that is not an ISO ``yyyy-MM-dd`` day, or a number fitting the decimal, becomes
    NULL. Rows are kept as given, repeats included.
    """
    return raw.select(
        "reservation_id",
        "client_id",
        "hotel_id",
        iso_date_or_null(F.col("start_date")).alias("start_date"),
        iso_date_or_null(F.col("end_date")).alias("end_date"),
        decimal_or_null(F.col("total_price")).alias("total_price"),
    )


def distinct_guests(guests: DataFrame) -> DataFrame:
    """Guests with repeated rows (a second load of the same file) removed."""
    return guests.select("client_id", "client_name").distinct()


def list_guests(guests: DataFrame) -> DataFrame:
    """Every guest row and column, as stored."""
    return guests.select("client_id", "client_name", "email", "phone")


def hotels_in_city(hotels: DataFrame, city: str = "Paris") -> DataFrame:
    """Hotels whose city equals ``city`` exactly (case and blanks matter)."""
    return hotels.where(F.col("city") == F.lit(city)).select(
        "hotel_id", "hotel_name", "city", "stars"
    )


def reservation_details(
    reservations: DataFrame, guests: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Each reservation with its client and hotel names (inner joins on both keys).

    Guests are distinct whole rows, so a client id with two different guest rows gives
    a row for each pairing. Each dimension is broadcast when its estimated size allows;
    otherwise clients and hotels holding a large share of the bookings are salted
    (``dimension_join``), with the hot sets found on the reservations' key columns, so
    no join puts all of a hot key's bookings in one task.
    """
    typed = typed_reservations(reservations)
    clients = guests.distinct().select("client_id", "client_name")
    with_client = dimension_join(typed, clients, "client_id", hot=hot_keys(reservations, "client_id"))
    return (
        dimension_join(
            with_client, hotels.select("hotel_id", "hotel_name"), "hotel_id", hot=hot_keys(reservations, "hotel_id")
        )
        .select(
            "reservation_id",
            "client_id",
            "client_name",
            "hotel_id",
            "hotel_name",
            "start_date",
            "end_date",
            "total_price",
        )
    )


def reservations_per_client(reservations: DataFrame, guests: DataFrame) -> DataFrame:
    """Reservations per known client, most first; ties by ``client_id``."""
    counts = (
        reservations.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n_reservations"))
    )
    return (
        counts.join(distinct_guests(guests), "client_id")
        .select("client_id", "client_name", "n_reservations")
        .orderBy(F.col("n_reservations").desc(), F.col("client_id").asc())
    )


def clients_over_nights(
    reservations: DataFrame, guests: DataFrame, above: int = 2
) -> DataFrame:
    """Clients whose nights, summed over all their stays, are strictly above ``above``.

    Nights are ``end_date - start_date`` in days; rows with an invalid date add nothing.
    """
    typed = typed_reservations(reservations)
    totals = (
        typed.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.sum(F.datediff("end_date", "start_date")).cast("bigint").alias("total_nights"))
        .where(F.col("total_nights") > F.lit(above))
    )
    return totals.join(distinct_guests(guests), "client_id").select(
        "client_id", "client_name", "total_nights"
    )


def hotels_per_client(
    reservations: DataFrame, guests: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Per client, the distinct names of the hotels booked, sorted and joined by ``,``.

    Distinct (client, hotel) pairs are formed first; the name lookups are dimension
    joins (broadcast within the size limit, salted on hot keys beyond it).
    """
    pairs = (
        reservations.where(F.col("client_id").isNotNull())
        .select("client_id", "hotel_id")
        .distinct()
    )
    names = (
        dimension_join(pairs, hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .select("client_id", "hotel_name")
        .distinct()
    )
    return (
        dimension_join(names, distinct_guests(guests), "client_id")
        .groupBy("client_id", "client_name")
        .agg(F.array_join(F.array_sort(F.collect_set("hotel_name")), ",").alias("hotels"))
    )


def _bookings_per_hotel(reservations: DataFrame) -> DataFrame:
    return reservations.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("n_reservations"))


def repeat_hotel_names(
    reservations: DataFrame, hotels: DataFrame, above: int = 1
) -> DataFrame:
    """Hotel names booked more than ``above`` times; hotels sharing a name count together."""
    return (
        _bookings_per_hotel(reservations)
        .join(hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .groupBy("hotel_name")
        .agg(F.sum("n_reservations").alias("n_reservations"))
        .where(F.col("n_reservations") > F.lit(above))
    )


def hotels_without_reservations(hotels: DataFrame, reservations: DataFrame) -> DataFrame:
    """Names of hotels no reservation points to, one row per hotel."""
    booked = reservations.select("hotel_id").distinct()
    return hotels.join(booked, "hotel_id", "left_anti").select("hotel_name")


def clients_of_top_hotels(
    guests: DataFrame, reservations: DataFrame, hotels: DataFrame, above: int = 4
) -> DataFrame:
    """Distinct guests who booked a hotel with strictly more than ``above`` stars."""
    top = hotels.where(F.col("stars") > F.lit(above)).select("hotel_id")
    clients = reservations.select("client_id", "hotel_id").distinct().join(top, "hotel_id", "left_semi").select("client_id").distinct()
    return (
        guests.join(clients, "client_id", "left_semi")
        .select("client_id", "client_name")
        .distinct()
    )


def _revenue_per_hotel(reservations: DataFrame) -> DataFrame:
    typed = typed_reservations(reservations)
    return typed.groupBy("hotel_id").agg(F.sum("total_price").alias("revenue"))


def revenue_by_hotel(reservations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Exact decimal revenue per hotel, highest first; ties by ``hotel_id``."""
    return (
        _revenue_per_hotel(reservations)
        .join(hotels.select("hotel_id", "hotel_name"), "hotel_id")
        .select("hotel_id", "hotel_name", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("hotel_id").asc())
    )


def revenue_by_city(reservations: DataFrame, hotels: DataFrame) -> DataFrame:
    """Exact decimal revenue per hotel city, highest first; ties by city.

    Cities are compared as stored, so ``paris`` and ``Paris`` are two rows and a NULL
    city is a row of its own.
    """
    return (
        _revenue_per_hotel(reservations)
        .join(hotels.select("hotel_id", "city"), "hotel_id")
        .groupBy("city")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def bucketed_client_counts(reservations_bucketed: DataFrame) -> DataFrame:
    """Reservations per ``client_id``, most first, over a table bucketed on ``client_id``.

    Reading the table through the catalog keeps its bucketing, so the aggregate runs
    within each bucket without a shuffle.
    """
    return (
        reservations_bucketed.groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("n_reservations"))
        .orderBy(F.col("n_reservations").desc(), F.col("client_id").asc_nulls_last())
    )


def reservation_faults(staged: DataFrame, guests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Staged reservations, each once, with ``faults``: every reason against accepting it.

    These are the fields that can't be read (``start_date``, ``end_date``, ``total_price``), a
    ``period`` that ends before it starts, and a ``client`` or ``hotel`` that is not known.
    """
    staged = staged.dropDuplicates(["reservation_id"])
    start, end, price = iso_date_or_null(F.col("start_date")), iso_date_or_null(F.col("end_date")), decimal_or_null(F.col("total_price"))
    checks = {
        "start_date": start.isNull(), "end_date": end.isNull(), "total_price": price.isNull(), "period": end < start,
        "client": F.col("_client").isNull(), "hotel": F.col("_hotel").isNull(),
    }
    for name, table in (("client", guests), ("hotel", hotels)):
        known = table.select(f"{name}_id").distinct().withColumn(f"_{name}", F.lit(True))
        staged = staged.join(known, f"{name}_id", "left")
    faults = F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in checks.items())))
    return staged.withColumn("faults", faults).drop("_client", "_hotel")


def hotel_peak_nights(reservations: DataFrame, hotels: DataFrame) -> DataFrame:
    """For each hotel the nights sold, and the first of its busiest nights with the number of
    stays in it.

    A stay adds one guest on its first night and takes one away on its last day. These changes
    are summed by day before they are added up, so neither a long stay nor a hotel with very
    many takes more than a row for each day.
    """
    stays = typed_reservations(reservations.dropDuplicates(["reservation_id"])).where("end_date > start_date")
    changes = F.array(*(F.struct(F.col(day).alias("night"), F.lit(n).alias("change")) for day, n in (("start_date", 1), ("end_date", -1))))
    days = stays.select("hotel_id", F.datediff("end_date", "start_date").alias("nights"), F.inline(changes))
    # A stay has two changes; its nights count with the first.
    sold = F.sum(F.when(F.col("change") > 0, F.col("nights")).otherwise(0)).alias("sold")
    days = days.groupBy("hotel_id", "night").agg(F.sum("change").alias("change"), sold)
    present = F.sum("change").over(Window.partitionBy("hotel_id").orderBy("night"))
    busiest = F.min(F.struct((-F.col("stays")).alias("less"), "night")).alias("peak")
    peaks = days.withColumn("stays", present).groupBy("hotel_id").agg(F.sum("sold").alias("sold"), busiest)
    none = F.lit(0).cast("long")
    return hotels.select("hotel_id", "hotel_name").join(peaks, "hotel_id", "left").select(
        "hotel_id", "hotel_name", F.coalesce("sold", none).alias("nights_sold"), F.coalesce(-F.col("peak.less"), none).alias("peak_stays"), F.col("peak.night").alias("peak_night")
    )
