"""Themes of free-text feedback: answers that use the same telling words, grouped by clustering.

Every answer becomes a vector of its words, rare words weighing more, and
spherical k-means runs over all of them in parallel. Answers are dealt to the
tasks by their ids, in order, so a rerun finds the same themes whatever the
order in which the rows arrive.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.functions.lookups import STOP_WORDS
from classlens.functions.text import feedback_words
from classlens.session import checkpointed

#: Answers are dealt to a fixed number of groups for each so many, which keeps reruns alike.
GROUP_ANSWERS = 50_000
THEME_COLUMNS = ["answer_id", "theme", "theme_words", "theme_answers", "closeness"]


def telling_words(words: DataFrame, n_words: int, most_share: float) -> list[str]:
    """The words that at least two rows of ``words`` hold, most frequent first, without those that more than ``most_share`` of them have.

    ``n_words`` bounds the list, since it goes to every task.
    """
    rows = words.count()
    held = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    usable = held.where(F.col("count").between(2, max(2, most_share * rows)) & (F.col("count") < rows))
    return [r["word"] for r in usable.orderBy(F.col("count").desc(), "word").limit(n_words).collect()]


def feedback_themes(answers: DataFrame, n_themes: int = 8, n_words: int = 2000, leading: int = 5, most_share: float = 0.5, seed: int = 1) -> DataFrame:
    """One row per non-blank answer: its theme, the theme's leading words and size, and how close it comes to the theme's centre.

    Themes are numbered from 1, largest first. Answers without any telling
    word (only stop words, signs or words that nobody else uses) form theme 0,
    which has no leading words. ``closeness`` is a cosine from 0 to 1.
    """
    raw = answers.where(F.col("answer").isNotNull() & (F.trim("answer") != ""))
    words = checkpointed(raw.select("answer_id", F.array_except(feedback_words(F.col("answer")), F.lit(list(STOP_WORDS))).alias("words")))
    spark = answers.sparkSession
    vocabulary = telling_words(words, n_words, most_share)
    none = words.select("answer_id", F.lit(0).alias("theme"), F.lit("").alias("theme_words"), F.lit(0.0).alias("closeness"))
    if not vocabulary:
        return with_sizes(none)

    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="counts").setBinary(True).transform(words)
    weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(weighted.where(F.arrays_overlap("words", F.lit(vocabulary)))).select("answer_id", "features")
    groups = 1 + words.count() // GROUP_ANSWERS
    vectors = checkpointed(vectors.repartition(groups, "answer_id").sortWithinPartitions("answer_id"))
    model = KMeans(k=n_themes, seed=seed, distanceMeasure="cosine", maxIter=30).fit(vectors)

    centres = model.clusterCenters()
    names = [" ".join(vocabulary[i] for i in sorted(range(len(c)), key=lambda i: (-c[i], i))[:leading] if c[i] > 0) for c in centres]
    found = model.transform(vectors)
    sizes = {r["prediction"]: r["count"] for r in found.groupBy("prediction").count().collect()}
    order = sorted(sizes, key=lambda i: (-sizes[i], names[i]))
    units = [[float(x) for x in c / ((c @ c) ** 0.5 or 1)] for c in centres]
    themes = spark.createDataFrame([(i, place, names[i], units[i]) for place, i in enumerate(order, 1)], "prediction int, theme int, theme_words string, centre array<double>")
    product = F.aggregate(F.zip_with(vector_to_array("features"), "centre", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    themed = found.join(themes, "prediction").select("answer_id", "theme", "theme_words", product.alias("closeness"))
    return with_sizes(themed.unionByName(none.join(vectors, "answer_id", "left_anti")))


def with_sizes(themed: DataFrame) -> DataFrame:
    """Adds theme_answers, the number of answers of each theme."""
    sizes = themed.groupBy("theme").agg(F.count(F.lit(1)).alias("theme_answers"))
    return themed.join(sizes, "theme").select(THEME_COLUMNS)
