"""Find license texts in documents by diagonal voting.

Every pair of neighbouring words of a document is hashed and joined to the places where it stands in a
license template. Place in the document minus place in the template is a diagonal; a copied
passage puts all its pairs on one. Votes are counted per diagonal, diagonals next to each other
are merged (a word added or left out moves a passage by one), and a passage counts if enough different
pairs of the template are in it. A repeated pair can chain many diagonals; a chain longer than a passage can be
is split around its strongest diagonals. Joined pairs are compared as text, so a hash collision cannot vote.
All of it is Spark SQL expressions; one scan reads each text once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from widen.llm.staging import ascii_lower

#: Phrases that make a label wherever they stand.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Common license lines and notices, found also with small changes.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by": ["licensed under cc by 4 0", "licensed under a creative commons attribution 4 0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4 0"],
    "gpl": ["this work is licensed under the gnu general public license version 3"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _template_tables(docs: DataFrame, phrases: dict[str, str], templates: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """Two short tables: the phrases and templates by number, and their pairs of words with their places."""
    texts = [(label, text, True) for label, text in phrases.items()]
    texts += [(label, text, False) for label, several in templates.items() for text in several]
    kinds, pairs = [], []
    for number, (label, text, exact) in enumerate(texts):
        words = text.split()
        if len(words) < 2:
            raise ValueError(f"a phrase needs two words or more: {text!r}")
        kinds.append((number, label, exact, len(words) - 1))
        pairs += [(number, a, b, place) for place, (a, b) in enumerate(zip(words, words[1:]))]
    spark = docs.sparkSession
    return (spark.createDataFrame(kinds, "template int, label string, exact boolean, t_pairs int"),
            spark.createDataFrame(pairs, "template int, t_word string, t_next string, t_place int")
            .withColumn("t_hash", F.xxhash64("t_word", "t_next")))


def _joined(labels: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None,
                  least_cover: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every row of ``docs`` with the licenses that its whole text names.

    ``phrases`` count wherever their words stand one after another; ``templates`` count if at
    least ``least_cover`` of their word pairs, each counted once, lie on one group of neighbouring diagonals. Both are short
    lists given by the caller, so the table of their pairs is broadcast.

    Returns ``id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, else NULL), ``base_labels``, ``labels`` (with those of templates; sorted,
    joined by commas), ``spans`` (label, start, end, cover of each template found) and ``score``
    (1 with a phrase, else the largest cover of any template, 0 to 1). NULL and empty texts have no
    words and no labels. Repeated rows are labelled one by one. An empty table gives no rows."""
    kinds, pairs = _template_tables(docs, PHRASES if phrases is None else phrases,
                                    TEMPLATES if templates is None else templates)
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text_col, F.lit(""))), _BETWEEN_WORDS), "")
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), words.alias("word"))
    following = F.slice("word", 2, F.greatest(F.size("word"), F.lit(1)))
    placed = split.select("row", "id", F.size("word").alias("n_words"), F.posexplode_outer(
        F.arrays_zip("word", following.alias("next"))).alias("place", "pair")).select("row", "id", "n_words", "place", "pair.*")
    same = (F.xxhash64("word", "next") == F.col("t_hash")) & (F.col("word") == F.col("t_word")) & (F.col("next") == F.col("t_next"))
    votes = (placed.join(F.broadcast(pairs), same, "left")
             .groupBy("row", "template", (F.col("place") - F.col("t_place")).alias("diagonal"))
             .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.collect_list("t_place").alias("found"),
                  F.min("place").alias("start"), F.max("place").alias("end"))
             .join(F.broadcast(kinds), "template", "left"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = F.when(F.col("exact") | step.isNull() | (step > 2), 1).otherwise(0)
    chain = Window.partitionBy("row", "template", "passage")
    near = chain.orderBy("diagonal").rangeBetween(-2, 2)
    strength = F.struct(F.size("found"), -F.col("diagonal"))
    too_long = F.max("end").over(chain) - F.min("start").over(chain) > 2 * F.col("t_pairs")
    chained = (votes.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(along))
               .withColumn("split", F.coalesce(too_long, F.lit(False)))
               .withColumn("strongest", strength == F.max(strength).over(near))
               .withColumns({"found": F.when(F.col("split"), F.flatten(F.collect_list("found").over(near))).otherwise(F.col("found")),
                             "start": F.when(F.col("split"), F.min("start").over(near)).otherwise(F.col("start")),
                             "end": F.when(F.col("split"), F.max("end").over(near)).otherwise(F.col("end"))})
               .where(~F.col("split") | F.col("strongest")))
    passages = (chained.groupBy("row", "template", "passage", F.when(F.col("split"), F.col("diagonal")).alias("centre"))
                .agg(*[F.first(c).alias(c) for c in ("id", "n_words", "label", "exact", "t_pairs")],
                     F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("votes"),
                     F.min("start").alias("start"), (F.max("end") + 2).alias("end"))
                .withColumn("cover", F.col("votes") / F.col("t_pairs")))
    phrase = F.col("exact") & (F.col("votes") == F.col("t_pairs"))
    copied = ~F.col("exact") & (F.col("cover") >= least_cover)
    span = F.struct("start", "end", "label", "cover")
    rows = passages.groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_words").cast("long").alias("n_words"),
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(phrase, F.col("label"))).alias("base"), F.collect_list(F.when(copied, span)).alias("spans"),
        F.max(F.when(phrase, 1.0).when(~F.col("exact"), F.col("cover"))).alias("score"))
    found = F.transform("spans", lambda s: s["label"])
    return rows.select("id", "n_words", "n_base", "first_word", "last_word", _joined(F.col("base")).alias("base_labels"),
                       _joined(F.concat("base", found)).alias("labels"), F.array_sort("spans").alias("spans"),
                       F.coalesce("score", F.lit(0.0)).alias("score"))
