"""Test the models against held-out data and synthetic graphs with known structure."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime

import numpy as np
import pytest
from linkrank.models.link_farms import find_link_farms
from linkrank.models.run_times import backtest_run_times
from linkrank.queries import inputs
from linkrank.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, get_data_folder, create_df, create_links_df

OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)


@pytest.fixture
def sample():
    return get_data_folder("sf0.01")


def test_run_time_model_outperforms_median_baseline(spark, sample):
    result = backtest_run_times(inputs.load_timings(spark, sample))
    errors = [
        abs(row.predicted_seconds / row.seconds - 1)
        for row in result.predictions.collect()
    ]
    assert result.model == pytest.approx(np.median(errors), rel=0.05)
    assert result.model < result.baseline / 3


def test_run_time_model_generalizes_to_unseen_configurations(spark):
    training = [
        ("4-a-2", 800.0),
        ("8-a-2", 400.0),
        ("4-b-2", 200.0),
        ("4-a-4", 400.0),
    ] * 3
    invalid = [("4-A-2", 5.0), ("a-2", 5.0), ("4-a-2", 0.0)]
    held_out = [("8-b-4", 1.0), ("8-b-4", 1e6), (f"{'9' * 400}-new_script-0", 1.0)]
    rows = [(i, *timing) for i, timing in enumerate(training + invalid + held_out)]
    timings = create_df(spark, rows, "line_id BIGINT, process STRING, seconds DOUBLE")
    predictions = sorted(backtest_run_times(timings).report().collect())
    first, second, outlier = (row.predicted_seconds for row in predictions)
    assert first == second == pytest.approx(50, rel=0.15)
    assert 0 < outlier < math.inf


@pytest.mark.usefixtures("any_size")
def test_detects_link_farms_without_false_positives(spark):
    # A synthetic graph of legitimate pages with a hub and a small site, plus four injected farms:
    # a star with reciprocal links and one hijacked page, a ring with two targets, a star with
    # camouflage out-links, and a clique.
    rng = random.Random(5)
    organic_links = [
        (page, target)
        for page in range(200)
        for target in [0, *rng.sample(range(200), 4)]
    ]
    organic_links += [(300 + page, page) for page in range(200)]
    site_links = brute_force.symmetrize_edges((page, 600) for page in range(601, 621))
    site_links |= {(page - 600, page) for page in range(601, 621)}
    farms = {1000: range(1001, 1021), 2000: range(2002, 2032), 2001: range(2002, 2032)}
    farms |= {3000: range(3001, 3013)} | {
        t: {*range(4000, 4012)} - {t} for t in range(4000, 4012)
    }
    farm_links = [
        (booster, target) for target, boosters in farms.items() for booster in boosters
    ]
    farm_links += [(1000, booster) for booster in farms[1000]] + [
        (5, 1000),
        (1000, 1000),
    ]
    farm_links += [(page, 2002 + (page + 9) % 30) for page in farms[2000]]
    farm_links += [(page, rng.randrange(200)) for page in farms[3000] for _ in range(3)]
    detected = find_link_farms(
        create_links_df(spark, [*organic_links, *site_links, *farm_links])
    )
    assert_same_rows(
        detected.select("target", "booster", "n_boosters"),
        [
            (target, page, len(boosters))
            for target, boosters in farms.items()
            for page in boosters
        ],
    )


@pytest.mark.usefixtures("any_size")
def test_checks_every_in_link_of_dense_farms(spark):
    # Synthetic farms: a ring whose members link to the next 12, and one with 20 random links each.
    # Page 9000 links to member 100 from outside the farm and is the last of its 13 in-neighbours.
    rng = random.Random(7)
    ring = range(100, 130)
    random_farm = range(1000, 2000)
    links = (
        [(page, 1) for page in ring]
        + [(page, 2) for page in random_farm]
        + [(9000, 100)]
    )
    links += [
        (page, ring[(page + step - 100) % 30]) for page in ring for step in range(1, 13)
    ]
    links += [
        (page, member) for page in random_farm for member in rng.sample(random_farm, 20)
    ]
    assert_same_rows(
        find_link_farms(create_links_df(spark, links)).select(
            "target", "booster", "n_boosters"
        ),
        [(1, page, 29) for page in ring[1:]]
        + [(2, page, 1000) for page in random_farm],
    )
