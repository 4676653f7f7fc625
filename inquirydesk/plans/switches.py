"""What the run's switches (skip replies, count forwards) change in the weekly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..rules import UNMAPPED
from ..sources.tables import Mailbox
from . import weekly as W


def switch_impact(mb: Mailbox, classified: DataFrame) -> DataFrame:
    """Inquiries per week and brand under all four settings of the run's switches, and the difference to the normal one.

    Messages are classified once.  Each is then handed to the settings that count it, and both deduplications are done
    anew for each setting.
    """
    settings = F.array(*[F.struct(F.lit(skip).alias("skip_replies"), F.lit(count).alias("count_forwards")) for skip in (True, False) for count in (True, False)])
    counting = F.filter(settings, lambda s: ~F.col("is_chat") & ~(s["skip_replies"] & F.col("is_reply")) & (s["count_forwards"] | ~F.col("is_forward")))
    counted = classified.withColumns({"setting": F.explode(counting), "skipped_reason": F.lit("")})
    counted = counted.withColumns({"skip_replies": F.col("setting.skip_replies"), "count_forwards": F.col("setting.count_forwards")})
    apart = ("week_end", "skip_replies", "count_forwards")
    facts = W.fact_rows(W.detail_rows(counted, apart[1:]), apart).groupBy(*apart, "brand_name").agg(F.count("*").alias("n"))

    brands = F.array(*map(F.lit, dict.fromkeys([*mb.rules.brand_names, UNMAPPED])))
    grid = classified.select("week_end").distinct().withColumn("brand_name", F.explode(brands)).withColumn("setting", F.explode(settings)).select("week_end", "brand_name", "setting.*")
    dense = grid.join(facts, [*apart, "brand_name"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    normal = F.max(F.when(F.col("skip_replies") & F.col("count_forwards"), F.col("n"))).over(Window.partitionBy("week_end", "brand_name"))
    return dense.select(F.date_sub("week_end", 7).alias("week_start"), "brand_name", "skip_replies", "count_forwards", "n", (F.col("n") - normal).alias("difference"))
