"""Brute-force reference implementations and holdout accuracy checks for queries that cannot be expressed in SQL.

Each check takes the query's result rows as dictionaries and the input table directory.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, run_sql, select

CHECKS = {}

# Each user's ordered channel path up to their next conversion, and whether the path converted.
PATHS_SQL = """
    SELECT list(channel_name ORDER BY moment, session_id), next_order IS NOT NULL
    FROM (
        SELECT *, (SELECT min(c.moment) FROM all_conversions c WHERE c.user_id = s.user_id AND c.moment > s.moment)
            AS next_order
        FROM all_sessions s WHERE moment IS NOT NULL
    )
    GROUP BY user_id, next_order
"""


def check(function):
    CHECKS[function.__name__] = function
    return function


def _to_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row.values()) for row in rows]


def assign_next_fit_batches(
    sizes: list[int], max_items: int, max_size: int
) -> list[int]:
    """Return each item's batch number under next-fit bin packing, by repeatedly taking the longest prefix that fits."""
    batch_numbers, batch_no = [], 0
    while candidates := sizes[len(batch_numbers) : len(batch_numbers) + max_items]:
        batch_no += 1
        batch_numbers += [batch_no] * int((np.cumsum(candidates) <= max_size).sum())
    return batch_numbers


def _expected_batches(folder: str, max_sessions: int) -> list[tuple]:
    journeys = sorted(
        select(folder, f"SELECT conv_id, n FROM journey_size WHERE n <= {max_sessions}")
    )
    batch_numbers = assign_next_fit_batches(
        [size for _, size in journeys], 100, max_sessions
    )
    return [
        (max_sessions, *journey, batch_no)
        for journey, batch_no in zip(journeys, batch_numbers, strict=True)
    ]


@check
def batch_journeys(rows, folder):
    assert_same_rows(
        _to_tuples(rows),
        _expected_batches(folder, 200) + _expected_batches(folder, 3000),
    )


@check
def encode_requests(rows, folder):
    items_sql = """
        SELECT conv_id, list({
            conversion_id: conv_id, session_id: session_id, 'timestamp': event_date || ' ' || event_time,
            channel_label: channel_name, holder_engagement: holder_engagement, closer_engagement: closer_engagement,
            'conversion': (recency = 1)::INT, impression_interaction: impression_interaction
        } ORDER BY step_no) FROM journey GROUP BY conv_id
    """
    journeys = dict(select(folder, items_sql))
    conv_ids_by_batch = defaultdict(list)
    for _, conv_id, _, batch_no in _expected_batches(folder, 200):
        conv_ids_by_batch[batch_no].append(conv_id)
    assert sorted(row["batch_no"] for row in rows) == sorted(conv_ids_by_batch)
    for row in rows:
        ids = conv_ids_by_batch[row["batch_no"]]
        expected = [item for conv_id in ids for item in journeys[conv_id]]
        assert json.loads(row["payload"]) == {"customer_journeys": expected}
        assert (row["journeys"], row["sessions"], row["first_conversion_id"]) == (
            len(ids),
            len(expected),
            ids[0],
        )


@check
def init_tables(rows, folder):
    expected = []
    for name in ("session_sources", "session_costs", "conversions"):
        table = run_sql(folder, f"FROM {name}")
        for position, field in enumerate(table.schema, start=1):
            data_type = str(field.type).removesuffix("32")
            expected.append(
                (
                    name,
                    field.name,
                    position,
                    data_type,
                    field.name != "cost",
                    position == 1,
                    table.num_rows,
                )
            )
    created_tables = {
        "attribution_customer_journey": ["conv_id", "session_id", "ihc"],
        "channel_reporting": ["channel_name", "date", "cost", "ihc", "ihc_revenue"],
    }
    for name, columns in created_tables.items():
        for position, column in enumerate(columns, start=1):
            expected.append(
                (
                    name,
                    column,
                    position,
                    "string" if position <= 2 else "double",
                    True,
                    position <= 2,
                    0,
                )
            )
    assert_same_rows(_to_tuples(rows), expected)


@check
def markov_removal_attribution(rows, folder):
    paths = select(folder, PATHS_SQL)
    start, success, failure = 0, 1, 2
    states = {
        name: 3 + i
        for i, name in enumerate({name for path, _ in paths for name in path})
    }
    counts = np.zeros((3 + len(states),) * 2)
    for path, converted in paths:
        for transition in pairwise(
            [start, *map(states.get, path), success if converted else failure]
        ):
            counts[transition] += 1

    def conversion_prob_without(state: int) -> float:
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[state] = 0
        return np.linalg.inv(np.eye(len(transition_matrix)) - transition_matrix)[
            start, success
        ]

    base_prob = conversion_prob_without(failure)
    num_conversions = counts[:, success].sum()
    removal_effects = {
        name: 1 - conversion_prob_without(state) / base_prob
        for name, state in states.items()
    }
    expected = [
        (
            name,
            base_prob,
            base_prob * (1 - effect),
            effect,
            num_conversions * effect / sum(removal_effects.values()),
        )
        for name, effect in removal_effects.items()
    ]
    assert_same_rows(_to_tuples(rows), expected)


@check
def budget_reallocation(rows, folder):
    totals_sql = "SELECT channel_name, sum(cost) c, sum(ihc_revenue) r FROM equal_report GROUP BY ALL HAVING c > 0 AND r > 0"
    channels = select(folder, totals_sql)
    cost, revenue = (np.array([channel[i] for channel in channels]) for i in (1, 2))
    low, high = 1e-30, 1e30
    for _ in range(200):
        marginal_return = math.sqrt(low * high)
        spend = np.clip(
            (revenue / (2 * marginal_return)) ** 2 / cost, 0.5 * cost, 1.5 * cost
        )
        low, high = (
            (marginal_return, high)
            if spend.sum() > cost.sum()
            else (low, marginal_return)
        )
    proposals = zip(channels, spend, revenue * np.sqrt(spend / cost), strict=True)
    assert_same_rows(
        _to_tuples(rows), [(*channel, *proposal) for channel, *proposal in proposals]
    )


@check
def approx_conversion_lag_quantiles(rows, folder):
    lags = dict(
        select(
            folder, "SELECT channel_name, list(lag_seconds) FROM journey GROUP BY ALL"
        )
    )
    assert {row["channel_name"]: row["pairs"] for row in rows} == {
        name: len(values) for name, values in lags.items()
    }
    for row in rows:
        for percentile in (50, 90, 99):
            low, high = np.percentile(
                lags[row["channel_name"]],
                [percentile - 0.5, percentile + 0.5],
                method="inverted_cdf",
            )
            assert low <= row[f"p{percentile}_seconds"] <= high


@check
def approx_channel_reach(rows, folder):
    exact_rows = select(
        folder,
        """
        SELECT channel_name, period, count(*), count(DISTINCT user_id)
        FROM all_sessions, unnest([event_date, event_date[:7], 'all']) AS periods (period)
        WHERE real_day IS NOT NULL GROUP BY ALL
        """,
    )
    for actual, expected in zip(
        sorted(_to_tuples(rows)), sorted(exact_rows), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


@check
def approx_audience_overlap(rows, folder):
    users = dict(
        select(
            folder,
            "SELECT channel_name, list(user_id) FROM session_sources GROUP BY ALL",
        )
    )
    assert sorted(row[:2] for row in _to_tuples(rows)) == list(
        combinations(sorted(users), 2)
    )
    for channel_a, channel_b, approx_union, approx_intersection in _to_tuples(rows):
        union = len({*users[channel_a], *users[channel_b]})
        intersection = len(set(users[channel_a]) & set(users[channel_b]))
        assert 0 <= approx_intersection <= approx_union
        assert max(
            abs(approx_union - union), abs(approx_intersection - intersection)
        ) <= max(2, 0.05 * union)


@check
def approx_heavy_users(rows, folder):
    sessions = select(folder, "SELECT channel_name, user_id FROM session_sources")
    user_counts = Counter(sessions)
    channel_counts = Counter(channel for channel, _ in sessions)
    heavy_hitters = {
        pair
        for pair, count in user_counts.items()
        if count >= 0.01 * channel_counts[pair[0]]
    }
    assert heavy_hitters <= {row[:2] for row in _to_tuples(rows)}
    for channel, user, estimate, channel_sessions in _to_tuples(rows):
        assert channel_sessions == channel_counts[channel]
        assert (
            abs(estimate - user_counts[channel, user])
            <= 0.005 * channel_sessions
            <= user_counts[channel, user]
        )


@check
def sample_whole_users(rows, folder):
    users = select(
        folder,
        """
        SELECT user_id, count(session_id), count(conv_id), coalesce(sum(cost), 0), coalesce(sum(revenue), 0)
        FROM (FROM all_sessions UNION ALL BY NAME FROM conversions) GROUP BY ALL
        """,
    )
    sampled_ids = {row["user_id"] for row in rows}
    assert abs(len(sampled_ids) - len(users) / 10) <= 1.5 * math.sqrt(len(users))
    assert_same_rows(
        _to_tuples(rows), [user for user in users if user[0] in sampled_ids]
    )


@check
def logistic_attribution(rows, folder):
    users = select(
        folder,
        """
        SELECT list(DISTINCT channel_name), bought IS NOT NULL
        FROM all_sessions
        LEFT JOIN (SELECT user_id, min(moment + lag_seconds) AS bought FROM journey GROUP BY ALL) USING (user_id)
        WHERE moment < coalesce(bought, moment + 1)
        GROUP BY user_id, bought
        """,
    )
    if not users:
        assert not rows
        return
    channels = sorted({name for user_channels, _ in users for name in user_channels})
    features = np.array(
        [
            [name in user_channels for name in channels] + [True]
            for user_channels, _ in users
        ],
        dtype=float,
    )
    labels = np.array([converted for _, converted in users], dtype=float)
    l2_penalty = np.diag([0.002] * len(channels) + [0])
    coefficients = np.zeros(len(channels) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = (
            features.T @ (probs - labels) / len(users) + l2_penalty @ coefficients
        )
        hessian = (features.T * probs * (1 - probs)) @ features / len(
            users
        ) + l2_penalty
        coefficients -= np.linalg.solve(hessian, gradient)

    odds_ratios = dict(zip(channels, np.exp(coefficients[:-1]), strict=True))
    credit = {name: np.zeros(2) for name in channels}
    for names, revenue in select(
        folder,
        "SELECT list(channel_name), revenue FROM journey GROUP BY conv_id, revenue",
    ):
        total_weight = sum(odds_ratios[name] for name in names)
        for name, touches in Counter(names).items():
            credit[name] += (
                np.array([1, revenue]) * touches * odds_ratios[name] / total_weight
            )
    assert_same_rows(
        _to_tuples(rows),
        [(name, odds_ratios[name], *credit[name]) for name in channels],
        tolerance=1e-6,
    )


@check
def media_mix_regression(rows, folder):
    daily_revenue = select(
        folder,
        """
        SELECT real_day, coalesce(sum(revenue), 0)
        FROM (FROM all_sessions UNION ALL BY NAME FROM all_conversions) WHERE real_day IS NOT NULL GROUP BY ALL
        """,
    )
    spend = defaultdict(Counter)
    costs_sql = "SELECT channel_name, real_day, cost FROM all_sessions WHERE real_day IS NOT NULL AND cost <> 0"
    for name, day, cost in select(folder, costs_sql):
        spend[name][day] += cost
    if not spend:
        assert not rows
        return
    design = np.array(
        [
            [daily_spend[day] for daily_spend in spend.values()] + [1]
            for day, _ in daily_revenue
        ]
    )
    l2_penalty = np.diag([1.0] * len(spend) + [0])
    *slopes, intercept = np.linalg.solve(
        design.T @ design + l2_penalty,
        design.T @ [revenue for _, revenue in daily_revenue],
    )
    channel_slopes = zip(spend, slopes, strict=True)
    expected = [
        (name, spend[name].total(), slope, intercept, len(daily_revenue))
        for name, slope in channel_slopes
    ]
    assert_same_rows(_to_tuples(rows), expected, 1e-7)


@check
def learn_stored_weights(rows, folder):
    weights_sql = """
        SELECT conv_id, session_id, ihc FROM attribution_customer_journey
        JOIN all_sessions s USING (session_id) JOIN all_conversions c USING (conv_id)
        WHERE s.moment + c.moment IS NOT NULL AND conv_date {} '2025-02-15'
    """
    assert_same_rows(
        [row[:3] for row in _to_tuples(rows)], select(folder, weights_sql.format(">="))
    )
    if not rows:
        return
    result = pd.DataFrame(rows)
    journeys = result.groupby("conv_id")["predicted_ihc"]
    assert (result["predicted_ihc"] >= 0).all()
    assert np.allclose(journeys.sum(), 1, rtol=0, atol=1e-6)
    if min(len(rows), len(select(folder, weights_sql.format("<")))) >= 1000:
        equal_split_error = (
            (result["ihc"] - 1 / journeys.transform("size")).abs().mean()
        )
        assert (
            result["ihc"] - result["predicted_ihc"]
        ).abs().mean() <= 0.8 * equal_split_error


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@check
def conversion_propensity(rows, folder):
    labels_sql = """
        SELECT session_id, session_id IN (SELECT session_id FROM journey WHERE lag_seconds <= 604800), channel_name
        FROM all_sessions WHERE moment IS NOT NULL AND event_date {}
    """
    train_df, test_df = (
        pd.DataFrame(
            select(folder, labels_sql.format(date_filter)),
            columns=["session_id", "converted", "channel"],
        )
        for date_filter in ("< '2025-02-22'", ">= '2025-03-01'")
    )
    assert_same_rows(
        [row[:2] for row in _to_tuples(rows)],
        test_df[["session_id", "converted"]].to_numpy(),
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if min(len(train_df), len(test_df)) >= 5000:
        predicted = test_df["session_id"].map(
            {row["session_id"]: row["probability"] for row in rows}
        )
        channel_rates = test_df["channel"].map(
            train_df.groupby("channel")["converted"].mean()
        )
        labels = test_df["converted"]
        baseline = channel_rates.fillna(train_df["converted"].mean())
        assert compute_roc_auc(predicted, labels) > compute_roc_auc(baseline, labels)
        assert abs(predicted.mean() - labels.mean()) <= 0.1


@check
def forecast_channel_spend(rows, folder):
    expected = select(
        folder,
        """
        SELECT channel_name, day::DATE::VARCHAR, sum(if(real_day = day, cost, 0)),
            sum(if(DATE '2025-03-18' - real_day BETWEEN 1 AND 28, cost, 0)) / 28,
            count(*) FILTER (real_day < DATE '2025-03-18') AS earlier_sessions
        FROM all_sessions, generate_series(DATE '2025-03-18', DATE '2025-03-31', INTERVAL 1 DAY) AS days (day)
        GROUP BY channel_name, day HAVING earlier_sessions > 0
        """,
    )
    assert_same_rows(
        [row[:3] for row in _to_tuples(rows)], [row[:3] for row in expected]
    )
    assert all(row["forecast"] >= 0 for row in rows)
    if sum(row[4] for row in expected) / 14 >= 10_000:
        recent_mean_error = sum(abs(cost - mean) for _, _, cost, mean, _ in expected)
        assert (
            sum(abs(row["cost"] - row["forecast"]) for row in rows) <= recent_mean_error
        )


@check
def journey_segments(rows, folder):
    assert_same_rows(
        [row[:2] for row in _to_tuples(rows)],
        select(folder, "SELECT conv_id, n FROM journey_size"),
    )
    if not rows:
        return
    result = pd.DataFrame(rows).set_index("conv_id")
    long_df = pd.DataFrame(
        select(folder, "SELECT conv_id, channel_name, touches / n FROM journey_channel")
    )
    shares = long_df.pivot(index=0, columns=1, values=2).fillna(0).loc[result.index]
    num_distinct_vectors = len(shares.drop_duplicates())
    assert set(result["segment"]) == set(range(min(5, num_distinct_vectors)))
    assert (
        len(shares.assign(segment=result["segment"]).drop_duplicates())
        == num_distinct_vectors
    )

    centroids = shares.groupby(result["segment"]).mean().to_numpy()
    distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result["segment"]]
    assert np.allclose(result["distance"], assigned_distances, rtol=0, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.85 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@check
def channel_incrementality(rows, folder):
    outcomes = defaultdict(list)
    histories_sql = """
        SELECT list(channel_name), (SELECT count(moment) FROM all_conversions c WHERE c.user_id = s.user_id)
        FROM all_sessions s WHERE moment IS NOT NULL GROUP BY user_id
    """
    for channels, orders in select(folder, histories_sql):
        outcomes[frozenset(channels)].append(orders)
    rates = {
        channels: np.mean(order_counts) for channels, order_counts in outcomes.items()
    }
    incremental_orders = Counter()
    for channels, order_counts in outcomes.items():
        for name in channels:
            incremental_orders[name] += len(order_counts) * (
                rates[channels] - rates.get(channels - {name}, rates[channels])
            )
    assert_same_rows(
        [(row["channel_name"], row["incremental_orders"]) for row in rows],
        incremental_orders.items(),
    )
    assert all(
        row["incremental_low"] <= row["incremental_orders"] <= row["incremental_high"]
        for row in rows
    )
