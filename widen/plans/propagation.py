"""Evidence on lethality, spread over links to genes without a viability call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widen.functions.sets import norm_text
from widen.session import checkpoint_dir, partitions_kept
from widen.sources.tables import Sources


def spread_lethality_evidence(src: Sources, tolerance: float = 2e-5) -> DataFrame:
    """How likely each linked gene is lethal when lost: ``species``, ``gene_id``, ``called`` and ``score``.

    A called mouse gene scores the share of its calls that are lethal. All others are the weighted mean of their partners
    and of the average of all called genes, which counts like a partner of weight one; a pair weighs its best support.
    That is one linear equation for each gene. Uncalled mouse genes are put into the equations of the human genes,
    which are then solved by conjugate gradients: each step passes the links twice. They are stored once by mouse gene and
    once by human gene, so a step shuffles only sums for each gene. It ends once every equation holds within
    ``tolerance`` of its right side. As no coefficient off the diagonal is positive, every score is then within the same
    share of the exact one."""
    calls = src.raw("combined_adult_viability").where(F.col("category").isNotNull() & F.col("mouse_gene_id").isNotNull())
    value = F.avg((norm_text("category") == "lethal").cast("double"))
    checkpoint_dir(src.spark)
    links = src.raw("ortholog").where("support_count > 0 AND mouse_gene_id IS NOT NULL AND human_gene_id IS NOT NULL").select(
        F.col("mouse_gene_id").alias("m"), F.col("human_gene_id").alias("h"), F.col("support_count").cast("double").alias("w"))
    zero = F.lit(0.0)
    with partitions_kept(src.spark):
        called = calls.groupBy(F.col("mouse_gene_id").alias("cm")).agg(value.alias("value")).checkpoint()
        average = called.agg(F.avg("value")).first()[0]
        prior = F.lit(average).cast("double")
        pairs = links.repartition("m").groupBy("m", "h").agg(F.max("w").alias("w"))
        pairs = pairs.join(called, pairs["m"] == called["cm"], "left").drop("cm").withColumn(
            "m_total", F.sum("w").over(Window.partitionBy("m")) + 1).checkpoint()
        uncalled = pairs.where("value IS NULL").drop("value")
        by_human = uncalled.select("m", "h", "w").repartition("h").sortWithinPartitions("h").checkpoint()
        # Diagonal, right side and start of the human equations, into which the uncalled mouse genes are put.
        through = F.when(F.col("value").isNull(), F.col("w") / F.col("m_total"))
        state = pairs.groupBy("h").agg(
            (F.sum("w") + 1).alias("total"), F.coalesce(F.sum(F.col("w") * through), zero).alias("back"),
            (prior + F.sum(F.coalesce(F.col("w") * F.col("value"), through * prior))).alias("b")).select(
            "h", "total", (F.col("total") - F.col("back")).alias("scale"), "b", prior.alias("x")).checkpoint()

        def partner_sums(column: str) -> DataFrame:
            """For each uncalled mouse gene ``ym``, the weighted sum ``y`` of its partners' values in ``column``."""
            values = state.select(F.col("h").alias("sh"), F.col(column).alias("v"))
            return by_human.join(values, by_human["h"] == values["sh"]).groupBy(F.col("m").alias("ym")).agg(
                F.sum(F.col("w") * F.col("v")).alias("y"))

        def applied(column: str) -> DataFrame:
            """``state`` with ``image``, the left sides of the equations at ``column``."""
            mouse = partner_sums(column)
            back = uncalled.join(mouse, uncalled["m"] == mouse["ym"]).groupBy(F.col("h").alias("bh")).agg(
                F.sum(F.col("w") * F.col("y") / F.col("m_total")).alias("sum"))
            return state.join(back, state["h"] == back["bh"], "left").drop("bh").withColumn(
                "image", F.col("total") * F.col(column) - F.coalesce("sum", zero)).drop("sum")

        if average is not None:
            state = applied("x").withColumn("r", F.col("b") - F.col("image")).withColumn("p", F.col("r") / F.col("scale")).drop("image").checkpoint()
            while True:
                state = applied("p").checkpoint()
                rr, pi, ri, ii, unsolved = state.agg(
                    F.sum(F.col("r") * F.col("r") / F.col("scale")), F.sum(F.col("p") * F.col("image")),
                    F.sum(F.col("r") * F.col("image") / F.col("scale")), F.sum(F.col("image") * F.col("image") / F.col("scale")),
                    F.coalesce(F.max(F.abs("r") > tolerance * F.col("b")), F.lit(False))).first()
                if not unsolved or not pi:
                    break
                step = rr / pi
                turn = max(rr - 2 * step * ri + step * step * ii, 0.0) / rr
                rest = F.col("r") - step * F.col("image")
                state = state.select("h", "total", "scale", "b", (F.col("x") + step * F.col("p")).alias("x"), rest.alias("r"),
                                     (rest / F.col("scale") + turn * F.col("p")).alias("p"))
        mice = pairs.groupBy("m").agg(F.max("value").alias("value"), F.max("m_total").alias("m_total"))
        reached = partner_sums("x")
        mouse = mice.join(reached, mice["m"] == reached["ym"], "left").select(
            F.lit("mouse").alias("species"), F.col("m").alias("gene_id"), F.col("value").isNotNull().alias("called"),
            F.coalesce("value", (prior + F.col("y")) / F.col("m_total")).alias("score"))
        human = state.select(F.lit("human").alias("species"), F.col("h").alias("gene_id"), F.lit(False).alias("called"), F.col("x").alias("score"))
        return mouse.unionByName(human).checkpoint()


def spread_lethality_evidence_query(spark: SparkSession, root: str) -> DataFrame:
    return spread_lethality_evidence(Sources(spark, root))
