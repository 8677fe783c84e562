import random

from pyspark.sql import functions as F

from feedforge.plans.recommendations import recommend, save_rating_model, user_ratings

RATINGS = "userid int, movieid int, rating int"


def test_users_get_unrated_movies_of_their_taste(spark, work):
    """Made-up users: those of even id like odd movies, the others even ones."""
    pick = random.Random(5)
    rows = [(u, m, 5 if (u + m) % 2 else 1) for u in range(1000) for m in pick.sample(range(200), 20)]
    rated = user_ratings(spark.createDataFrame(rows, RATINGS))
    save_rating_model(rated, f"{work}/model")
    found = recommend(rated, f"{work}/model").collect()
    assert len({(r.userid, r.movieid) for r in found}) == len(found) == 10_000
    assert not {(r.userid, r.movieid) for r in found} & {r[:2] for r in rows}
    assert sum((r.userid + r.movieid) % 2 for r in found) >= 9_500
    assert 4.3 < sum(r.predicted for r in found) / len(found) < 5.5
    by_place = {(r.userid, r.place): r.predicted for r in found}
    assert all(by_place[u, p] >= by_place[u, p + 1] for u in range(1000) for p in range(1, 10))


def test_users_who_rated_nearly_everything_get_the_rest(spark, work):
    rows = [(1, m, 1 + m % 5) for m in range(60)] + [(2, m, 3) for m in range(55, 63)] + [(3, 5, 4), (3, 5, 2), (4, None, 1), (None, 1, 1)]
    rated = user_ratings(spark.createDataFrame(rows, RATINGS))
    assert rated.filter("userid = 3").first().rating == 3.0
    save_rating_model(rated, f"{work}/model")
    found = recommend(rated, f"{work}/model").groupBy("userid").agg(F.sort_array(F.collect_list("place")), F.collect_set("movieid"))
    found = {r[0]: r[1:] for r in found.collect()}
    assert set(found) == {1, 2, 3} and set(found[1][1]) == {60, 61, 62}
    assert found[2][0] == found[3][0] == list(range(1, 11))
