import math
import random

import pytest

from tessera.operators.kmeans import kmeans_models
from tessera.operators.seeding import choose_seeds
from tessera.plans import jobs
from tessera.sources.tables import read_table


def cost(points, centroids):
    return math.fsum(min((x - a) ** 2 + (y - b) ** 2 for _, a, b in centroids) for x, y in points)


def test_seeds_find_every_clump_however_points_are_split(spark):
    rnd = random.Random(3)
    centres = [(rnd.uniform(0, 1e4), rnd.uniform(0, 1e4)) for _ in range(12)]
    points = [(x + rnd.gauss(0, 5), y + rnd.gauss(0, 5)) for x, y in centres for _ in range(rnd.choice([40, 300]))]
    df = spark.createDataFrame(points + [(None, 1.0), (math.inf, 0.0)], "x double, y double")
    chosen = choose_seeds(df.repartition(7), 12, 1)
    assert [c for c, _, _ in chosen] == list(range(12)) and {c[1:] for c in chosen} <= set(points)
    assert cost(points, chosen) <= 2.5 * cost(points, [(0, *c) for c in centres])
    assert choose_seeds(df.orderBy("y").coalesce(1), 12, 1) == chosen
    assert choose_seeds(df, 12, 2) != chosen


def test_few_coordinates_are_all_chosen(spark):
    df = spark.createDataFrame([(1.0, 2.0)] * 9 + [(0.0, 0.0), (None, None)], "x double, y double")
    assert choose_seeds(df, 5, 42) == [(0, 0.0, 0.0), (1, 1.0, 2.0)]
    assert len(choose_seeds(df, 1, 42)) == 1
    assert choose_seeds(df.limit(0), 3, 42) == []
    with pytest.raises(ValueError):
        choose_seeds(df, 0, 42)


def test_chosen_seeds_cost_little_more_than_finished_clusters(spark, data_root):
    where = f"{data_root}/sf0.01"
    chosen = [tuple(r) for r in jobs.choose_seeds_job(spark, where).collect()]
    assert len({c[1:] for c in chosen}) == 24
    points = jobs._job_points(jobs._coord_lines(spark, where))
    random24 = [(r.ordinal, r.x, r.y) for r in read_table(spark, where, "seed_sets").filter("seed_set = 'random24'").collect()]
    model = kmeans_models(points, {"run": random24}, jobs.MAX_STEPS, jobs.TOLERANCE)[0]
    points = [tuple(r) for r in points.collect()]
    assert cost(points, chosen) <= 2.5 * cost(points, model.centroids)
