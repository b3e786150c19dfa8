"""Lethality classifier: learn whether a mouse gene is lethal from its human partners'
constraint scores and its links, then score every linked mouse gene.

Features are per-gene aggregates computed with joins and partial aggregations
(constraint scores are first reduced to one row per human gene, so the hot human
gene adds one row per link, not one per transcript). Training and scoring use
Spark ML, so both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import norm_text
from widen.operators.joins import split_join
from widen.session import checkpoint_dir
from widen.sources.tables import Sources

TRAIN_PERCENT = 80


def human_constraint(src: Sources) -> DataFrame:
    """One row per human gene with at least one constraint row: summary scores."""
    g = src.raw("gnomad_plof")
    return g.groupBy(F.col("human_gene_id").alias("__h")).agg(
        F.max("pli").alias("h_max_pli"), F.avg("pli").alias("h_avg_pli"),
        F.min("oe_lof").alias("h_min_oe_lof"), F.avg("oe_lof").alias("h_avg_oe_lof"),
        F.min("oe_lof_upper").alias("h_min_oe_lof_upper"), F.min("oe_mis").alias("h_min_oe_mis"),
        F.avg("oe_mis").alias("h_avg_oe_mis"), F.avg("oe_syn").alias("h_avg_oe_syn"),
        F.count(F.lit(1)).alias("h_transcripts"))


def _share(col: str, value: str) -> F.Column:
    return F.avg((F.col(col) == value).cast("double"))


BEST_PARTNER = ["h_max_pli", "h_avg_pli", "h_min_oe_lof", "h_avg_oe_lof", "h_min_oe_lof_upper", "h_avg_oe_mis"]


def gene_features(src: Sources) -> DataFrame:
    """Per mouse gene linked to a human gene with constraint rows: feature columns.

    Besides averages over all partners, the scores of the best partner (flagged best
    for the mouse gene, then highest support, then one-to-one) carry most of the
    signal; ``max_by`` picks it within the same partial aggregation."""
    o = src.raw("ortholog").where(F.col("mouse_gene_id").isNotNull())
    links = split_join(o, human_constraint(src), "human_gene_id", "__h")
    rank = F.struct((F.col("is_max_mouse_to_human") == "max").alias("a"), F.col("support_count").alias("b"),
                    (F.col("category") == "one-to-one").alias("c"), F.col("human_gene_id").alias("d"))
    best = F.max_by(F.struct(*[F.col(c) for c in BEST_PARTNER]), rank)
    flagged = F.col("is_max_mouse_to_human") == "max"
    return links.groupBy("mouse_gene_id").agg(
        best.alias("__best"),
        F.max(F.when(flagged, F.col("h_max_pli"))).alias("flagged_max_pli"),
        F.max(F.when(F.col("category") == "one-to-one", F.col("h_max_pli"))).alias("one_to_one_max_pli"),
        (F.sum(F.col("h_max_pli") * F.col("support_count")) / F.sum("support_count")).alias("support_weighted_pli"),
        F.count(F.lit(1)).alias("links"), F.countDistinct("human_gene_id").alias("partners"),
        F.max("support_count").alias("max_support"), F.avg("support_count").alias("avg_support"),
        _share("category", "one-to-one").alias("share_one_to_one"),
        _share("is_max_mouse_to_human", "max").alias("share_max_m2h"),
        _share("is_max_human_to_mouse", "max").alias("share_max_h2m"),
        F.max("h_max_pli").alias("max_pli"), F.avg("h_avg_pli").alias("avg_pli"),
        F.min("h_min_oe_lof").alias("min_oe_lof"), F.avg("h_avg_oe_lof").alias("avg_oe_lof"),
        F.min("h_min_oe_lof_upper").alias("min_oe_lof_upper"), F.min("h_min_oe_mis").alias("min_oe_mis"),
        F.avg("h_avg_oe_mis").alias("avg_oe_mis"), F.avg("h_avg_oe_syn").alias("avg_oe_syn"),
        F.max("h_transcripts").alias("max_transcripts")
    ).select("*", *[F.col(f"__best.{c}").alias(f"best_{c[2:]}") for c in BEST_PARTNER]).drop("__best")


FEATURES = ["links", "partners", "max_support", "avg_support", "share_one_to_one", "share_max_m2h",
            "share_max_h2m", "max_pli", "avg_pli", "min_oe_lof", "avg_oe_lof", "min_oe_lof_upper", "min_oe_mis",
            "avg_oe_mis", "avg_oe_syn", "max_transcripts", "flagged_max_pli", "one_to_one_max_pli",
            "support_weighted_pli"] + [f"best_{c[2:]}" for c in BEST_PARTNER]


def labels(src: Sources) -> DataFrame:
    """1.0 for genes with any normalised 'lethal' call, 0.0 for genes called but never
    lethal; genes without a non-NULL call have no label."""
    cav = src.raw("combined_adult_viability").where(F.col("category").isNotNull())
    return cav.groupBy(F.col("mouse_gene_id").alias("__g")).agg(
        F.max((norm_text("category") == "lethal").cast("double")).alias("label"))


def in_test(col: str = "mouse_gene_id") -> F.Column:
    """Deterministic 80/20 split by a hash of the gene id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(100)) >= TRAIN_PERCENT


def lethality_classifier(src: Sources, seed: int = 7) -> DataFrame:
    """Train on labelled training genes, then score every linked mouse gene:
    ``mouse_gene_id, score`` (probability of lethal) and ``in_test``."""
    feats = gene_features(src)
    filled = feats.select("mouse_gene_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                             for c in FEATURES])
    data = filled.join(labels(src), filled["mouse_gene_id"] == F.col("__g"), "left").drop("__g") \
        .withColumn("in_test", in_test())
    checkpoint_dir(src.spark)
    data = data.checkpoint()  # read to see the labels, to train and to score
    train = data.where(~F.col("in_test") & F.col("label").isNotNull())
    if train.select("label").distinct().limit(2).count() < 2:
        # nothing to separate: every training gene has the same label (or there are none)
        prior = train.agg(F.avg("label")).collect()[0][0]
        return data.select("mouse_gene_id", F.lit(float(prior if prior is not None else 0.0)).alias("score"),
                           "in_test")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, stepSize=0.2, seed=seed),
    ]).fit(train)
    scored = model.transform(data)
    return scored.select("mouse_gene_id", vector_to_array("probability")[1].alias("score"), "in_test")


def lethality_classifier_query(spark: SparkSession, root: str) -> DataFrame:
    return lethality_classifier(Sources(spark, root))
