"""Mix sources to target weights by Poisson replication.

A source that shall make up ``weight`` of the mixture is repeated ``weight * total / size``
times on average. Every document draws its own number of copies from a Poisson
distribution with that mean, by inverting the distribution at a uniform number hashed
from the document, so the draw needs no state and comes out the same when a task is
repeated. The copies are then dealt to tasks and ordered in them by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widen.llm.staging import stored


#: Larger rates are drawn as the sum of several draws with means up to this one, which has the same distribution.
LARGEST_MEAN = 32


def _uniform(*values: Column) -> Column:
    """A number in (0, 1) from a hash of ``values``."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _source_key(source: str) -> Column:
    """A join key for a source that also tells NULL from every text."""
    return F.struct(F.coalesce(source, F.lit("")).alias("name"), F.col(source).isNull().alias("missing"))


def _poisson_steps(mean: Column) -> Column:
    """The distribution function of Poisson(``mean``) at 0, 1, 2, ... until it passes all
    numbers that :func:`_uniform` can give. Terms are kept as logarithms, so no mean underflows.
    The work grows with the square of ``mean``; :func:`mix_sources` keeps it at :data:`LARGEST_MEAN` or below."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 40).cast("int")
    start = F.struct((-mean).alias("log_term"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def step(acc: Column, k: Column) -> Column:
        log_term = acc["log_term"] + F.log(mean) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["steps"])).otherwise(
        F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                     epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``source``, ``characters``, ``weight`` (share of the mixture) and ``rate`` (mean copies).

    ``weights`` names the wanted shares, in any unit; sources that it does not name get
    none. Without it, a source weighs its size to the power of ``smoothing``: 1 keeps the
    corpus as it is, 0 makes all sources equal. The mixture holds ``epochs`` times the
    characters of the corpus. A NULL source is a source of its own; one without any text
    has rate 0."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double")).alias("characters"))
    wanted = F.pow("characters", F.lit(float(smoothing)))
    if weights is not None:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(wanted)
    sizes = stored(sizes.withColumn("wanted", F.when(F.col("characters") > 0, wanted).otherwise(0.0)), "source-sizes")
    characters, all_wanted = sizes.agg(F.sum("characters"), F.sum("wanted")).first()
    weight = F.col("wanted") / F.lit(all_wanted or 1.0)
    rate = F.coalesce(F.try_divide(weight * F.lit(epochs * (characters or 0.0)), F.col("characters")), F.lit(0.0))
    return sizes.select("source", "characters", weight.alias("weight"), rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, epochs: float = 1.0,
                seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Repeat and shuffle ``docs`` so that each source has its target share of characters.

    Returns the columns of ``docs`` and ``mix_copy`` (0, 1, ... among the copies of a
    row); a column of ``docs`` with that name is replaced. Rows with equal id and text draw
    alike. Rows of sources without a weight, and of sources without any text, are left out.
    An empty table gives an empty one.

    The rates are a stored table with one row per source. Spark broadcasts it if its files
    are small enough for that; beyond, the join shuffles and splits a hot source."""
    rates = repetition_rates(docs, weights, smoothing, epochs, source_col, text_col)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    rates = stored(rates.select(_source_key("source").alias("__source"), draws.alias("__draws"),
                                _poisson_steps(F.col("rate") / draws).alias("__steps")), "rates")

    def copies(row_hash: Column) -> Column:
        """All draws of a row added up; a draw is how many steps of the distribution lie below its number."""
        return F.aggregate(F.sequence(F.lit(1), F.col("__draws")), F.lit(0), lambda total, number: total + F.transform(
            F.array(_uniform(row_hash, number)), lambda u: F.size(F.filter("__steps", lambda s: s <= u)))[0])

    # The transform over one element makes Spark hash each text once, not once for each draw.
    drawn = F.transform(F.array(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))), copies)[0]
    repeated = (docs.drop("mix_copy").withColumn("__source", _source_key(source_col)).join(rates, "__source")
                .withColumn("__copies", drawn).where("__copies > 0")
                .withColumn("mix_copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
                .drop("__source", "__draws", "__steps", "__copies"))
    order = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col), F.col("mix_copy"))
    return (repeated.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
            .drop("__order"))
