"""Forecasts and anomaly flags over the monthly and per-deal history.

Both are built from grouped aggregates: a least-squares trend per region
from five running sums, and robust z-scores from per-group medians and
median absolute deviations (``percentile_approx``), so no group is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import vocab
from tenderlens.functions import measures as M
from tenderlens.functions.partitioning import spread
from tenderlens.operators.enrich import loose_region
from tenderlens.session import checkpoint_dir


def _region_label() -> F.Column:
    return F.coalesce(loose_region(F.col("region")), F.lit(vocab.UNDEFINED_REGION))


def monthly_region_history(deals: DataFrame) -> DataFrame:
    """Tenders and volume per canonical region and month, months without deals
    filled with zeros from each region's first month to the last month of the
    data."""
    d = deals.where(F.col("deal_date").isNotNull()).withColumn("_m", F.trunc("deal_date", "month"))
    per = (d.groupBy(_region_label().alias("region"), "_m")
           .agg(F.count(F.lit(1)).alias("tenders"), F.sum("deal_cost").alias("volume")))
    last = d.agg(F.max("_m").alias("_last"))
    spans = per.groupBy("region").agg(F.min("_m").alias("_first")).crossJoin(F.broadcast(last))
    grid = spans.select("region", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("_m"))
    return (grid.join(per, ["region", "_m"], "left")
            .select("region", F.col("_m").alias("month_start"),
                    F.coalesce("tenders", F.lit(0)).alias("tenders"),
                    F.coalesce("volume", F.lit(0)).cast("decimal(28,2)").alias("volume")))


def forecast_monthly_volume(deals: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast tenders and volume per region for the ``horizon`` months after
    the data ends, from a least-squares linear trend over each region's
    whole history (months without tenders count as zeros); forecasts are floored at 0."""
    h = monthly_region_history(deals)
    t = F.months_between("month_start", F.lit("2000-01-01").cast("date")).cast("double")
    last = h.agg(F.max("month_start").alias("_last"))
    recent = (h.crossJoin(F.broadcast(last))
              .withColumn("t", t)
              .withColumn("y1", F.col("tenders").cast("double"))
              .withColumn("y2", F.col("volume").cast("double")))
    fit = recent.groupBy("region", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum("y1").alias("s1"), F.sum(F.col("t") * F.col("y1")).alias("st1"),
        F.sum("y2").alias("s2"), F.sum(F.col("t") * F.col("y2")).alias("st2"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")

    def slope(sy: str, sty: str) -> F.Column:
        return F.when(den != 0, (F.col("n") * F.col(sty) - F.col("st") * F.col(sy)) / den).otherwise(F.lit(0.0))

    fit = (fit.withColumn("b1", slope("s1", "st1")).withColumn("b2", slope("s2", "st2"))
           .withColumn("a1", (F.col("s1") - F.col("b1") * F.col("st")) / F.col("n"))
           .withColumn("a2", (F.col("s2") - F.col("b2") * F.col("st")) / F.col("n")))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    m = F.add_months("_last", F.col("k"))
    tm = F.months_between(m, F.lit("2000-01-01").cast("date")).cast("double")
    return (ahead.select(
        "region", F.date_format(m, "yyyy-MM").alias("month"), F.col("k").alias("months_ahead"),
        F.greatest(F.lit(0.0), F.col("a1") + F.col("b1") * tm).alias("tenders_forecast"),
        F.greatest(F.lit(0.0), F.col("a2") + F.col("b2") * tm).alias("volume_forecast"),
        F.col("n").alias("history_months"))
        .orderBy("region", "month"))


def work_kind(description: str = "deal_description", stems=vocab.CONSTRUCTION_STEMS) -> F.Column:
    """Kind of work: the first construction stem (in vocabulary order) found
    in the description, else 'other'."""
    low = F.lower(F.coalesce(F.col(description), F.lit("")))
    return F.coalesce(M.first_match([low], [(s, s) for s in stems]), F.lit("other"))


def bidder_band(col: str = "participants_count") -> F.Column:
    p = F.col(col)
    return (F.when(p.isNull(), F.lit("unknown")).when(p <= 1, F.lit("1")).when(p == 2, F.lit("2"))
            .when(p <= 4, F.lit("3-4")).otherwise(F.lit("5+")))


def deal_cost_anomalies(deals: DataFrame, threshold: float = 3.5, accuracy: int = 1_000) -> DataFrame:
    """Contracts whose cost (on a log scale) or discount is far from the usual
    for their kind of work, region and number of bidders.

    Per group the median and the median absolute deviation (MAD) are taken;
    the robust z-score is 0.6745 * (x - median) / MAD. A deal is flagged when
    |z| exceeds ``threshold``; ``group_size`` tells how many deals back it.
    Texts are matched once and the measures written; medians go back to the deals by
    broadcast, as the vocabulary bounds kinds of work, regions and bands of bidders.
    """
    checkpoint_dir(deals.sparkSession)
    base = spread(deals).select(
        "deal_id", "deal_cost", "start_cost", "participants_count",
        work_kind().alias("work_kind"), _region_label().alias("region"), bidder_band().alias("bidders"),
        F.when(F.col("deal_cost") > 0, F.log10(F.col("deal_cost").cast("double"))).alias("x_cost"),
        M.discount().cast("double").alias("x_disc")).checkpoint()
    keys = ["work_kind", "region", "bidders"]
    med = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x_cost", 0.5, accuracy).alias("m_cost"),
        F.percentile_approx("x_disc", 0.5, accuracy).alias("m_disc"))
    dev = base.join(med, keys)
    mad = dev.groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("x_cost") - F.col("m_cost")), 0.5, accuracy).alias("d_cost"),
        F.percentile_approx(F.abs(F.col("x_disc") - F.col("m_disc")), 0.5, accuracy).alias("d_disc"))
    scored = dev.join(mad, keys)

    def z(x: str, m: str, d: str) -> F.Column:
        return F.when(F.col(d) > 0, F.lit(0.6745) * (F.col(x) - F.col(m)) / F.col(d))

    scored = scored.withColumn("cost_z", z("x_cost", "m_cost", "d_cost")).withColumn(
        "discount_z", z("x_disc", "m_disc", "d_disc"))
    cost_flag = F.coalesce(F.abs("cost_z") > threshold, F.lit(False))
    disc_flag = F.coalesce(F.abs("discount_z") > threshold, F.lit(False))
    reason = F.concat_ws("+", F.when(cost_flag, F.lit("cost")), F.when(disc_flag, F.lit("discount")))
    return (scored.where(cost_flag | disc_flag)
            .select("deal_id", "work_kind", "region", "bidders", "participants_count", "deal_cost",
                    M.stored_discount().alias("discount_pct"), F.round("cost_z", 3).alias("cost_z"),
                    F.round("discount_z", 3).alias("discount_z"), F.col("n").alias("group_size"),
                    reason.alias("reason"))
            .orderBy("deal_id"))
