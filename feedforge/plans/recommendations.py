"""Movies that the users of the ratings table have not rated yet and would probably like.

A factor model is learned from all ratings by alternating least squares and saved, so that later
ratings can be answered from it without training.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.plans import feeds, ingest
from feedforge.session import checkpoint_root, new_work_dir

PLACES = 10
FACTORS = 10
PENALTY = 0.05
ITERATIONS = 10


def user_ratings(ratings: DataFrame) -> DataFrame:
    """One mean ``rating`` per userid and movieid; ratings without one of the three are left out."""
    known = ratings.select("userid", "movieid", "rating").dropna()
    return known.groupBy("userid", "movieid").agg(F.avg("rating").alias("rating"))


def save_rating_model(rated: DataFrame, path: str) -> None:
    """Learn the factors of all users and movies of ``user_ratings`` and save them at ``path``."""
    spark = rated.sparkSession
    checkpoint_root(spark)  # long lineages are cut there
    als = ALS(userCol="userid", itemCol="movieid", ratingCol="rating", rank=FACTORS, regParam=PENALTY, maxIter=ITERATIONS, seed=1)
    als.setNumBlocks(int(spark.conf.get("spark.sql.shuffle.partitions"))).fit(rated).save(path)


def recommend(rated: DataFrame, path: str, places: int = PLACES) -> DataFrame:
    """The ``places`` best movies that each user of ``rated`` has not rated, by the model saved at ``path``.

    Returns userid, place (from 1), movieid and predicted; ties go to the smaller movieid. Users that the
    model does not know get nothing, and those with fewer unrated movies get them all.
    """
    model = ALSModel.load(path)
    seen = rated.groupBy("userid").agg(F.count("*").alias("seen"))
    most = seen.agg(F.max("seen")).first()[0] or 0
    # A user's best movies may all be rated already, so as many more are asked for as the user has rated.
    # Users with about equally many ratings are asked for together.
    low, parts = 0, []
    while low < most or not parts:
        high = max(places, 4 * low)
        users = seen.filter((F.col("seen") > low) & (F.col("seen") <= high))
        parts.append(model.recommendForUserSubset(users, high + places))
        low = high
    best = reduce(DataFrame.union, parts).select("userid", F.inline("recommendations").alias("movieid", "predicted"))
    unrated = best.join(rated, ["userid", "movieid"], "left_anti").withColumn("predicted", F.col("predicted").cast("double"))
    place = F.row_number().over(Window.partitionBy("userid").orderBy(F.desc("predicted"), "movieid"))
    return unrated.select("userid", place.alias("place"), "movieid", "predicted").filter(F.col("place") <= places)


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user of the ratings table, loaded from the landed rating lines."""
    work = new_work_dir(spark, "recommendations")
    lines = spark.read.parquet(feeds.table_path(data_dir, "rating_lines")).select("line")
    ratings = ingest.load_ratings(spark, lines, "recommendations_" + work.rsplit("-", 1)[-1], work)
    user_ratings(ratings).write.parquet(f"{work}/rated")
    rated = spark.read.parquet(f"{work}/rated")
    save_rating_model(rated, f"{work}/model")
    return recommend(rated, f"{work}/model")
