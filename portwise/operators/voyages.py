"""Ships and berths over the call fact: hours berths are taken, legs between ports, carrier punctuality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import div_round, pct
from ..sources.warehouse import Warehouse

MICROS_PER_HOUR = 3_600_000_000


def _micros(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def berth_utilisation(wh: Warehouse) -> DataFrame:
    """Berth hours taken per terminal and day against the hours its berths offer, for every calendar day.

    A call is cut at midnight into one row per day that it touches within the calendar, so a wrong
    departure far in the future adds no more rows than the calendar has days.
    """
    first, last = F.lit(wh.calendar_start), F.lit(wh.calendar_end)
    berth, departure = F.col("berth_datetime"), F.col("departure_datetime")
    days = F.sequence(F.greatest(F.to_date(berth), first), F.least(F.to_date(departure), last))
    touching = (departure > berth) & (F.to_date(departure) >= first) & (F.to_date(berth) <= last)
    midnight = F.col("day").cast("timestamp_ntz")
    taken = (
        wh.fact_port_calls.where(touching)
        .select("terminal_key", berth, departure, F.explode(days).alias("day"))
        .groupBy("terminal_key", "day")
        .agg(F.sum(_micros(F.greatest(berth, midnight), F.least(departure, midnight + F.expr("INTERVAL 1 DAY"))))
             .alias("micros"))
    )
    grid = wh.dim_terminal.select("terminal_key", "berths", F.explode(F.sequence(first, last)).alias("day"))
    micros = F.coalesce(F.col("micros"), F.lit(0))
    available = F.col("berths") * 24
    return grid.join(taken, ["terminal_key", "day"], "left").select(
        "terminal_key", "day",
        div_round(micros, F.lit(MICROS_PER_HOUR), 2, precision=14).alias("occupied_hours"),
        available.alias("available_hours"),
        pct(micros, available.cast("long") * MICROS_PER_HOUR, 1, precision=12).alias("utilisation_pct"),
    )


def berth_peaks(wh: Warehouse) -> DataFrame:
    """Most calls at berth at once per terminal and calendar day, since when, and whether berths suffice.

    Calls are cut at midnight, as in ``berth_utilisation``. Ships that come and go at one moment are netted
    before the running count, so one leaving as another berths isn't there with it.
    """
    first, last = F.lit(wh.calendar_start), F.lit(wh.calendar_end)
    berth, departure = F.col("berth_datetime"), F.col("departure_datetime")
    final = F.to_date(departure - F.expr("INTERVAL 1 MICROSECOND"))  # a ship leaving at midnight isn't there that day
    midnight = F.col("day").cast("timestamp_ntz")
    end = midnight + F.expr("INTERVAL 1 DAY")
    changes = F.array(
        F.struct(F.greatest(berth, midnight).alias("moment"), F.lit(1).alias("change")),
        F.struct(F.when(departure < end, departure).alias("moment"), F.lit(-1).alias("change")),
    )
    there = wh.fact_port_calls.where((departure > berth) & (final >= first) & (F.to_date(berth) <= last)).select(
        "terminal_key", berth, departure,
        F.explode(F.sequence(F.greatest(F.to_date(berth), first), F.least(final, last))).alias("day"),
    )
    moments = there.select("terminal_key", "day", F.explode(changes).alias("c")).where("c.moment IS NOT NULL").groupBy(
        "terminal_key", "day", "c.moment").agg(F.sum("c.change").alias("change"))
    upto = Window.partitionBy("terminal_key", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    peaks = moments.withColumn("calls", F.sum("change").over(upto)).groupBy("terminal_key", "day").agg(
        F.max(F.struct("calls", (-F.unix_micros(F.col("moment").cast("timestamp"))).alias("earliest"), "moment")).alias("peak"))
    grid = wh.dim_terminal.select("terminal_key", "berths", F.explode(F.sequence(first, last)).alias("day"))
    calls = F.coalesce(F.col("peak.calls"), F.lit(0))
    return grid.join(peaks, ["terminal_key", "day"], "left").select(
        "terminal_key", "day", calls.alias("peak_calls"), F.col("peak.moment").alias("peak_from"),
        (calls > F.col("berths")).alias("over_berths"),
    )


def carrier_on_time_trend(wh: Warehouse, months: int = 3) -> DataFrame:
    """Share of delayed calls per carrier and month, and over the last ``months`` calendar months.

    Calls are counted per month first, so the running sums cover a few rows per carrier.
    """
    monthly = wh.fact_port_calls.groupBy("carrier_key", "year", "month").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_delayed") == 1).alias("delayed_calls")
    )
    recent = Window.partitionBy("carrier_key").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(1 - months, 0)
    rates = monthly.select(
        "*", F.sum("calls").over(recent).alias("recent"), F.sum("delayed_calls").over(recent).alias("recent_delayed")
    )
    return rates.join(wh.dim_carrier.select("carrier_key", "carrier_name"), "carrier_key").select(
        "carrier_key", "carrier_name", "year", "month", "calls", "delayed_calls",
        pct(F.col("delayed_calls"), F.col("calls"), 1, precision=5).alias("delay_rate_pct"),
        pct(F.col("recent_delayed"), F.col("recent"), 1, precision=5).alias("rolling_delay_rate_pct"),
    )


def voyage_legs(wh: Warehouse) -> DataFrame:
    """Each call with the ship's previous one: the ports it sailed between and its hours at sea.

    Ships are told apart by IMO number, as one ship may have several vessel keys.
    """
    ships = wh.dim_vessel.select("vessel_key", "imo_number")
    previous = Window.partitionBy("imo_number").orderBy("arrival_datetime", "port_call_id")
    before = F.struct("port_call_id", "port_key", "departure_datetime")
    legs = wh.fact_port_calls.join(ships, "vessel_key").withColumn("before", F.lag(before).over(previous))
    return legs.where(F.col("before").isNotNull()).select(
        "port_call_id", "imo_number", F.col("before.port_call_id").alias("previous_call_id"),
        F.col("before.port_key").alias("from_port_key"), F.col("port_key").alias("to_port_key"),
        div_round(_micros(F.col("before.departure_datetime"), F.col("arrival_datetime")), F.lit(MICROS_PER_HOUR), 2,
                  precision=12).alias("sea_hours"),
    )
