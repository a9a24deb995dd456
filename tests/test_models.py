"""Tests for models on held-out trips, checked against simple baselines and NumPy least squares."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests import awkward
from tests.builders import make_silver_df, trip, write_csv
from tests.comparison import assert_same_frames, assert_same_rows, collect_rows
from tripmill.models import demand_forecast, duration, fare, least_squares
from tripmill.models.demand_forecast import RobustWeights
from tripmill.models.regression import FeatureLimits
from tripmill.operators.gold import hourly_demand
from tripmill.queries import dataset
from tripmill.streaming.scoring import fare_scores_table, score_landing_files

TEST_START_DATE = date(2023, 3, 1)
TRAIN_TEST_DATES = date(2022, 12, 1), TEST_START_DATE, date(2023, 4, 1)

EDGE_CASE_TRIPS = [
    trip(pickup_borough=None, dropoff_borough=None, trip_id=None),
    trip(pickup_borough="Never Seen"),
    trip(minutes=1, trip_distance=1e-9),
    trip(
        minutes=240, trip_distance=math.inf, fare_amount=math.inf, passenger_count=208
    ),
]


def columns(df, *names) -> np.ndarray:
    return np.array(collect_rows(df.select(*names)), dtype=float).T


@pytest.fixture
def split(spark, sample_dir):
    return dataset.trips(spark, sample_dir, end=TEST_START_DATE), dataset.trips(
        spark, sample_dir, TEST_START_DATE
    )


def test_fare_model_predicts_holdout_fares_and_reports_metrics(split, tmp_path):
    evaluation = fare.train_and_test(*split, str(tmp_path))
    actual, predicted = columns(evaluation.predictions, "target_fare", "predicted_fare")
    r2 = 1 - np.mean((predicted - actual) ** 2) / actual.var()
    assert r2 > 0.96
    mae = np.abs(predicted - actual).mean()
    assert_same_rows(collect_rows(evaluation.errors), [(split[1].count(), r2, mae)])


def test_fare_model_is_robust_to_valid_training_outliers(spark, split, tmp_path):
    outliers = [
        trip(f"2023-02-04 {hour}:00:00", fare_amount=1e6) for hour in (11, 17, 22)
    ]
    outliers += [
        trip(f"2023-02-06 {hour}:00:00", trip_distance=1e6) for hour in (11, 17, 22)
    ]
    train_df, test_df = split
    evaluation = fare.train_and_test(
        train_df.union(make_silver_df(spark, outliers)), test_df, str(tmp_path)
    )
    assert evaluation.errors.first().r2 > 0.96


def test_duration_model_outperforms_linear_distance_baseline(split, tmp_path):
    evaluation = duration.train_and_test(*split, str(tmp_path))
    filtered_dfs = (
        df.filter("trip_duration_minutes BETWEEN 1 AND 240") for df in split
    )
    train_data, test_data = (
        columns(df, "trip_distance", "trip_duration_minutes") for df in filtered_dfs
    )
    baseline_mae = np.abs(
        np.polyval(np.polyfit(*train_data, 1), test_data[0]) - test_data[1]
    ).mean()
    actual, predicted = columns(
        evaluation.predictions, "actual_minutes", "predicted_minutes"
    )
    mae = np.abs(predicted - actual).mean()
    assert len(actual) == len(test_data[0]) and mae < 0.6 * baseline_mae

    trip_counts, group_maes = columns(evaluation.errors, "trip_count", "mae")
    assert len(trip_counts) > 8 and np.average(
        group_maes, weights=trip_counts
    ) == pytest.approx(mae)


@pytest.mark.parametrize("model, lowest", [(fare, 0), (duration, 1)])
@pytest.mark.parametrize(
    "training", [[trip()], awkward.generate_trips() + EDGE_CASE_TRIPS]
)
def test_predictions_are_finite_for_edge_case_trips(
    spark, tmp_path, model, lowest, training
):
    train_test_dfs = make_silver_df(spark, training), make_silver_df(
        spark, EDGE_CASE_TRIPS
    )
    evaluation = model.train_and_test(*train_test_dfs, str(tmp_path))
    predicted = [row[-1] for row in evaluation.predictions.collect()]
    assert len(predicted) == len(EDGE_CASE_TRIPS)
    assert all(lowest <= value < math.inf for value in predicted)


@pytest.mark.parametrize(
    "model, hidden",
    [
        (
            fare,
            {
                "fare_amount": 99.0,
                "tip_amount": 9.0,
                "total_amount": 120.0,
                "rate_code": "2",
            },
        ),
        (
            duration,
            {"minutes": 99, "fare_amount": 99.0, "tolls_amount": 9.0, "vendor_id": "2"},
        ),
    ],
)
def test_excluded_columns_do_not_leak_into_predictions(spark, tmp_path, model, hidden):
    train_test_dfs = make_silver_df(spark, awkward.generate_trips()), make_silver_df(
        spark, [trip(), trip(**hidden)]
    )
    first_row, second_row = model.train_and_test(
        *train_test_dfs, str(tmp_path)
    ).predictions.collect()
    assert first_row[-1] == second_row[-1]


@pytest.mark.parametrize("model", [fare, duration])
def test_empty_training_set_returns_no_predictions(spark, tmp_path, model):
    train_test_dfs = make_silver_df(spark, []), make_silver_df(spark, [trip()])
    assert model.train_and_test(*train_test_dfs, str(tmp_path)).predictions.isEmpty()


def test_stream_scores_each_valid_trip_once_and_matches_batch_predictions(
    spark, landing, tmp_path
):
    paths = [str(tmp_path / name) for name in ("model", "scores", "checkpoint")]
    model = fare.train_fare_model(
        make_silver_df(spark, awkward.generate_trips()), paths[0]
    )
    batches = [
        EDGE_CASE_TRIPS[:3],
        [trip(), trip(), trip(fare_amount=0.0)],
        [trip("2002-01-01 10:00:00")],
    ]
    for batch_index, rows in enumerate(batches):
        write_csv(landing / f"{batch_index}.csv", rows)
        if batch_index:
            score_landing_files(spark, str(landing), *paths, files_per_batch=1)

    trips_df = make_silver_df(spark, sum(batches, []))
    scores_df = fare_scores_table(spark, paths[1]).read()
    assert_same_frames(scores_df, fare.predict_fares(model, trips_df))
    assert_same_frames(
        scores_df, fare.predict_fares(PipelineModel.load(paths[0]), trips_df)
    )


def test_demand_forecast_outperforms_seasonal_naive_baseline(
    spark, sample_dir, tmp_path
):
    hourly_df = dataset.hourly(spark, sample_dir)
    evaluation = demand_forecast.train_and_test(
        hourly_df, *TRAIN_TEST_DATES, str(tmp_path)
    )
    actual, predicted, baseline = columns(
        evaluation.predictions, "actual_trips", "predicted_trips", "repeated_trips"
    )
    assert (
        len(actual) == 31 * 24 * hourly_df.select("pickup_borough").distinct().count()
    )
    rmses = [
        math.sqrt(np.mean((forecast - actual) ** 2))
        for forecast in (predicted, baseline)
    ]
    assert predicted.min() >= 0 and rmses[0] < 0.8 * rmses[1]
    assert_same_rows(collect_rows(evaluation.errors), [rmses])


@pytest.mark.parametrize(
    "day", ["2022-12-01", "2023-01-17", "2023-02-26", "2023-03-10"]
)
def test_forecast_is_robust_to_spike_of_duplicate_trips(spark, sample_dir, day):
    spike_df = hourly_demand(make_silver_df(spark, [trip(f"{day} 11:00:00")] * 9000))
    hourly_df = dataset.hourly(spark, sample_dir)
    peak_without_spike, peak_with_spike = (
        columns(
            demand_forecast.forecast_demand(df, *TRAIN_TEST_DATES), "predicted_trips"
        ).max()
        for df in (hourly_df, hourly_df.union(spike_df))
    )
    assert peak_with_spike == pytest.approx(peak_without_spike, rel=0.1)


def make_weekly_seasonal_trips() -> list[dict]:
    days = [TRAIN_TEST_DATES[0] + timedelta(days=offset) for offset in range(121)]
    return [trip(f"{day} 11:00:00") for day in days for _ in range(day.weekday())]


def run_forecast(spark, rows):
    return demand_forecast.forecast_demand(
        hourly_demand(make_silver_df(spark, rows)), *TRAIN_TEST_DATES
    )


def test_weekly_seasonal_demand_is_forecast_exactly(spark):
    forecast_df = run_forecast(spark, make_weekly_seasonal_trips())
    actual, predicted = columns(forecast_df, "actual_trips", "predicted_trips")
    assert actual.any() and (actual == predicted).all()


def test_forecast_uses_full_demand_history(spark):
    baseline_trips = [
        trip(f"{TRAIN_TEST_DATES[0] + timedelta(days=day)} 11:00:00")
        for day in range(0, 121, 2)
    ]
    december_trips = [trip(f"2022-12-{day:02} 05:00:00") for day in range(1, 20)] * 3
    forecast_df = run_forecast(spark, baseline_trips + december_trips).filter(
        "pickup_date > DATE '2023-03-20'"
    )
    hourly_means_df = forecast_df.groupBy("pickup_hour").avg("predicted_trips")
    mean_by_hour = dict(collect_rows(hourly_means_df))
    assert mean_by_hour[5] > mean_by_hour[6] == 0


def test_spike_inflates_ordinary_least_squares_but_not_robust_forecast(spark):
    rows = make_weekly_seasonal_trips() + [trip("2023-02-25 11:00:00")] * 270
    hourly_df = hourly_demand(make_silver_df(spark, rows))
    robust_peak, ols_peak = (
        columns(
            demand_forecast.forecast_demand(hourly_df, *TRAIN_TEST_DATES, weights),
            "predicted_trips",
        ).max()
        for weights in (RobustWeights(), RobustWeights(margin=math.inf))
    )
    assert robust_peak == pytest.approx(6, abs=0.5) and ols_peak > robust_peak + 1


def test_feature_limits_are_configurable_and_do_not_clip_target_fare(spark, tmp_path):
    rows = [
        trip(trip_distance=float(miles), fare_amount=40.0 * miles)
        for miles in range(1, 60)
    ]
    train_test_dfs = make_silver_df(spark, rows), make_silver_df(spark, rows[-1:])

    def train_and_predict(model_name: str, **options) -> float:
        evaluation = fare.train_and_test(
            *train_test_dfs, str(tmp_path / model_name), **options
        )
        return evaluation.predictions.first().predicted_fare

    assert train_and_predict("usual") == pytest.approx(40 * 59, rel=0.01)
    assert train_and_predict("short", limits=FeatureLimits(max_miles=10)) < 40 * 40


def test_future_trips_do_not_leak_into_forecast(spark):
    rows = make_weekly_seasonal_trips()[::2] + make_weekly_seasonal_trips()[::5]
    future_rows = [
        trip("2023-03-15 11:00:00"),
        trip("2023-03-15 05:00:00", pickup_borough="New"),
    ] * 30
    before_df, after_df = (
        run_forecast(spark, trips)
        .filter("pickup_borough = 'Midharbor' AND pickup_date <= DATE '2023-03-15'")
        .drop("actual_trips")
        for trips in (rows, rows + future_rows)
    )
    assert_same_frames(after_df, before_df)


def reference_ablation(trips_df) -> list[tuple]:
    data = np.array(
        [
            (
                row.pickup_day % 3,
                row.fare_amount,
                1,
                row.trip_distance,
                min(row.trip_distance / row.trip_duration_minutes, 1),
                row.time_of_day.endswith("rush"),
                row.pickup_borough is not None
                and row.pickup_borough == row.dropoff_borough,
            )
            for row in trips_df.collect()
        ]
    )
    results = []
    for num_features in (1, 2, 3, 4):
        for fold in (0, 1, 2):
            test_mask = data[:, 0] == fold
            fares = data[:, 1]
            design_matrix = data[:, 2 : 3 + num_features]
            rmse = r2 = None
            if (
                test_mask.any()
                and not test_mask.all()
                and np.linalg.matrix_rank(design_matrix[~test_mask]) > num_features
            ):
                coefficients = np.linalg.lstsq(
                    design_matrix[~test_mask], fares[~test_mask]
                )[0]
                rmse = math.sqrt(
                    np.mean(
                        (design_matrix[test_mask] @ coefficients - fares[test_mask])
                        ** 2
                    )
                )
                r2 = (
                    float(1 - rmse**2 / fares[test_mask].var())
                    if np.ptp(fares[test_mask])
                    else None
                )
            results.append((num_features, fold, int(test_mask.sum()), rmse, r2))
    return results


@pytest.mark.parametrize(
    "subset",
    [
        "true",
        "time_of_day = 'daytime'",
        "trip_duration_minutes = 240",
        "trip_distance = 29.99",
        "pickup_day % 3 > 0",
        "pickup_day % 3 = 1",
        "pickup_day % 3 > 0 OR fare_amount = 10.1",
    ],
)
def test_ablation_matches_numpy_reference(spark, awkward_dir, subset):
    trips_df = dataset.trips(spark, awkward_dir).filter(subset)
    result_df = least_squares.fare_feature_ablation(trips_df)
    assert_same_rows(
        collect_rows(result_df), reference_ablation(trips_df), tolerance=1e-8
    )


def test_tariffs_are_recovered_unless_data_is_collinear_or_insufficient(spark):
    def make_priced_trip(vendor_id: str, miles: float, minutes: float) -> dict:
        price = 3 + 2.5 * miles + 0.4 * minutes
        return trip(
            minutes=minutes, vendor_id=vendor_id, trip_distance=miles, fare_amount=price
        )

    rows = [make_priced_trip("sound", 1.0 + n, 5 + n * 7 % 11) for n in range(20)]
    rows += [make_priced_trip("few", 1.0 + n, 5 + n * 7 % 11) for n in range(19)]
    rows += [make_priced_trip("one route", 3.3, 5 + n) for n in range(30)]
    rows += [make_priced_trip("one speed", 1.0 + n, 3 + 3 * n) for n in range(30)]
    assert_same_rows(
        collect_rows(least_squares.vendor_tariffs(make_silver_df(spark, rows))),
        [
            ("sound", 20, 3.0, 2.5, 0.4, 0.0),
            ("few", 19, None, None, None, None),
            ("one route", 30, None, None, None, None),
            ("one speed", 30, None, None, None, None),
        ],
        tolerance=1e-6,
    )
