"""What the processor really charges: the fee schedule that fits each month's charges best.

A schedule is a rate and a fixed part. The best one has the least mean deviation, each
charge's taken relative to its amount; unlike least squares it is not bent by the few fees
that follow no schedule. The deviation is convex in rate and fixed part: at any schedule tried,
its slope tells which half of the plane can't hold a better one. Each pass over the data tries
a few schedules per month at once, and the half-planes left over shrink to a small polygon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkeep.functions import month_start
from netkeep.operators.attribution import succeeded
from netkeep.sources.storage import stored

PROCESSING_FEE = "processing_fee"
# A fee further than this from the schedule follows another one.
ON_SCHEDULE = 0.10
# How far the deviation found may lie above the least possible one: a share of it, or a plain figure if that is more.
_SHARE, _LEAST = 0.0009, 0.9e-9
_PASSES = 60


def charge_fees(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """(charge_month, amount, fee, n): how many succeeded charges of a month had this amount and total processing fee.

    Copies of an event count once. Charges of nothing, or without a known fee, are left out.
    """
    booked = activity.where((F.col("event_subtype") == PROCESSING_FEE) & F.col("charge_id").isNotNull() & F.col("amount").isNotNull())
    fees = booked.select("balance_transaction_id", "charge_id", "amount").distinct().groupBy("charge_id").agg(F.sum("amount").alias("fee"))
    paid = succeeded(charges).where("charge_amount > 0").select("charge_id", month_start("created_at").alias("charge_month"), "charge_amount")
    pairs = paid.join(fees, "charge_id").groupBy("charge_month", "charge_amount", "fee").agg(F.count("*").alias("n"))
    return pairs.select("charge_month", F.col("charge_amount").cast("double").alias("amount"), F.col("fee").cast("double").alias("fee"), "n")


def _part(corners: list, slope: tuple, most: float) -> list:
    """The corners of the part of a convex polygon in which slope * point is at most a value."""
    over = [slope[0] * x + slope[1] * y - most for x, y in corners]
    part = []
    for i, (x, y) in enumerate(corners):
        if (over[i - 1] > 0) != (over[i] > 0):
            (px, py), t = corners[i - 1], over[i - 1] / (over[i - 1] - over[i])
            part.append((px + t * (x - px), py + t * (y - py)))
        if over[i] <= 0:
            part.append((x, y))
    return part


class _Search:
    """The search for one month's schedule: what has been tried, and where a better one may still lie."""

    def __init__(self, rate: float, fixed: float, widths: tuple):
        self.tried: list = []
        self.best = (float("inf"), rate, fixed)
        self.widths = widths
        self.region = self._box(1)

    def _box(self, times: float) -> list:
        _, r, f = self.best
        w, h = (times * side for side in self.widths)
        return [(r - w, f - h), (r + w, f - h), (r + w, f + h), (r - w, f + h)]

    def candidates(self) -> list:
        """The middle of the region, and points half-way from there to corners all around."""
        n = len(self.region)
        middle = (sum(x for x, _ in self.region) / n, sum(y for _, y in self.region) / n)
        around = [self.region[i * n // min(n, 8)] for i in range(min(n, 8))]
        return [middle, *(((x + middle[0]) / 2, (y + middle[1]) / 2) for x, y in around)]

    def learn(self, tried: list) -> None:
        """tried: (deviation, rate, fixed, slope by rate, slope by fixed part) of each candidate."""
        self.tried += tried
        self.best = min(self.best, *(t[:3] for t in tried))
        # A better schedule may lie outside the first box, so an empty region is sought in wider ones too.
        for times in (1, 1e3, 1e6):
            self.region = self._better(self._box(times))
            if self.region:
                return

    def _better(self, region: list) -> list:
        wanted = self.best[0] - max(_SHARE * self.best[0], _LEAST)
        if wanted < 0:
            return []
        for deviation, r, f, by_rate, by_fixed in reversed(self.tried):
            region = _part(region, (by_rate, by_fixed), wanted - deviation + by_rate * r + by_fixed * f)
            if not region:
                break
        return region


def fit_schedules(points: DataFrame) -> DataFrame:
    """(charge_month, rate, fixed_fee) with the least mean of |fee - rate * amount - fixed_fee| / amount per month.

    points is read once per pass. Only sums per month and schedule tried reach the driver.
    """
    spark = points.sparkSession
    share, inverse = F.col("fee") / F.col("amount"), 1 / F.col("amount")
    starts = points.groupBy("charge_month").agg(
        F.regr_slope(share, inverse).alias("fixed"), F.regr_intercept(share, inverse).alias("rate"), F.avg(share).alias("share"),
        F.max(F.abs(share)).alias("most_share"), F.max(F.abs("fee")).alias("most_fee"),
    ).collect()
    searches = {}
    for s in starts:
        # A month with one amount only has no slope.
        rate, fixed = (s.rate, s.fixed) if s.fixed is not None and s.fixed == s.fixed else (s.share, 0.0)
        searches[s.charge_month] = _Search(rate, fixed, (s.most_share + 1e-6, s.most_fee + 1e-2))
    schema = "charge_month timestamp_ntz, rate double, fixed_fee double"
    left = F.col("fee") - F.col("rate") * F.col("amount") - F.col("fixed_fee")
    for _ in range(_PASSES):
        tries = [(month, *c) for month, search in searches.items() if search.region for c in search.candidates()]
        if not tries:
            break
        sums = points.join(F.broadcast(spark.createDataFrame(tries, schema)), "charge_month").groupBy("charge_month", "rate", "fixed_fee").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.abs(left) / F.col("amount")).alias("deviation"),
            F.sum(-F.col("n") * F.signum(left)).alias("by_rate"), F.sum(-F.col("n") * F.signum(left) / F.col("amount")).alias("by_fixed"),
        )
        found: dict = {}
        for r in sums.collect():
            found.setdefault(r.charge_month, []).append((r.deviation / r.n, r.rate, r.fixed_fee, r.by_rate / r.n, r.by_fixed / r.n))
        for month, tried in found.items():
            searches[month].learn(tried)
    return spark.createDataFrame([(month, *search.best[1:]) for month, search in searches.items()], schema)


def estimate_fee_schedule(charges: DataFrame, activity: DataFrame) -> DataFrame:
    """Per charge month: the rate and fixed part that fit the processing fees best, and the fees that follow neither."""
    points = stored(charge_fees(charges, activity), "charge_fees")
    off = F.col("fee") - (F.col("rate") * F.col("amount") + F.col("fixed_fee"))
    astray = F.abs(off) > ON_SCHEDULE
    return points.join(F.broadcast(fit_schedules(points)), "charge_month").groupBy("charge_month", "rate", "fixed_fee").agg(
        F.sum("n").alias("charge_count"), (F.sum(F.col("n") * F.abs(off) / F.col("amount")) / F.sum("n")).alias("fit_error"),
        F.sum(F.when(astray, F.col("n")).otherwise(0)).alias("off_schedule_count"),
        F.sum(F.when(astray, F.col("n") * off).otherwise(0.0)).alias("off_schedule_amount"),
    ).select("charge_month", "charge_count", "rate", "fixed_fee", "fit_error", "off_schedule_count", "off_schedule_amount")
