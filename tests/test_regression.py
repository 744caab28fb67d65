"""Check the regression jobs against brute-force NumPy reference implementations on row-level data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, expr, lit

from smeltwork.operators import regression
from smeltwork.plans.regression import diagnostics, predictions, queries
from smeltwork.plans.tabular.records import (
    FEATURES,
    IDENTIFIED_FEATURES,
    TRUE_COEFFICIENTS,
    bronze_to_gold,
)
from smeltwork.sources.tables import read_table
from tests import samples
from tests.compare import assert_same_frames, rows

TERMS = ["intercept", *IDENTIFIED_FEATURES]


@pytest.fixture(params=["given", "tiny", "odd"])
def folder(request, data_dir, tiny_dir, odd_dir):
    return {"given": data_dir, "tiny": tiny_dir, "odd": odd_dir}[request.param]


def read_encoded_records(folder):
    records = pd.read_parquet(f"{folder}/person_records.parquet")
    flags = {
        f"edu_{level.lower()}": records.edu == level for level in ("MSc", "Ba", "PhD")
    }
    return records.assign(**flags, sex_m=records.sex == "M", intercept=1)


@pytest.fixture
def gold(folder):
    return read_encoded_records(folder).dropna().query("10 <= height <= 90")


def design_matrix(df, features=IDENTIFIED_FEATURES):
    return df[["intercept", *features]].to_numpy(float)


def rank(matrix):
    scaled = matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1)
    return np.linalg.matrix_rank(scaled, tol=1e-10) if len(matrix) else 0


def solve_least_squares(matrix, target):
    scales = np.maximum(np.linalg.norm(matrix, axis=0), 1)
    return np.linalg.lstsq(matrix / scales, np.asarray(target), rcond=1e-10)[0] / scales


def unique_solution(df):
    return (
        solve_least_squares(design_matrix(df), df.y)
        if rank(design_matrix(df)) == len(TERMS)
        else np.full(len(TERMS), np.nan)
    )


def assert_close(actual, expected, tolerance=1e-7):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), tolerance, 1e-9
    )


def test_ols_fits_line_to_four_points(spark):
    points = spark.createDataFrame(
        [(1, 0.0, 1.0), (1, 1.0, 3.0), (1, 2.0, 4.0), (1, 3.0, 8.0)], ["t", "x", "y"]
    )
    models = regression.add_training_mse(regression.grouped_ols(points, ["t"], "y"))
    assert tuple(models.first().coefficients) == pytest.approx((0.7, 2.2))
    assert rows(regression.add_residual_variance(models, 1), "mse", "var_estimate") == [
        (0.45, 0.6)
    ]
    assert rows(
        regression.add_residual_variance(models, col("rank")), "var_estimate"
    ) == [(0.9,)]

    collinear = regression.grouped_ols(
        points.withColumns({"copy": col("x") * 3, "constant": lit(0.1)}), ["t"], "y"
    )
    assert rows(
        regression.add_training_mse(collinear), "rank", "mse", "coefficients.copy"
    ) == [(2, 0.45, None)]


def test_ols_mse_matches_mllib(spark, data_dir):
    dataset = bronze_to_gold(
        read_table(spark, data_dir, "person_records"), keep=["t"]
    ).where("t = 7")
    vectors = regression.assemble_features(dataset, "y", ["t"]).withColumn(
        "features", array_to_vector("features")
    )
    expected = (
        LinearRegression(labelCol="y", maxIter=200)
        .fit(vectors)
        .summary.meanSquaredError
    )
    model = regression.grouped_ols(dataset.repartition(5), ["t"], "y").first()
    assert model.sse / model.n == pytest.approx(expected, rel=1e-7)


def test_residual_variance_rounds_half_to_even(spark):
    models = spark.createDataFrame(
        [(11, 0.0001), (11, 0.0003), (9, 0.0)], "n long, mse double"
    )
    assert rows(regression.add_residual_variance(models, 9), "var_estimate") == [
        (None,),
        (0.0006,),
        (0.0016,),
    ]


def test_ols_drops_collinear_features_in_order(spark, folder, gold):
    actual = (
        queries.dataset_ols_coefficients(spark, folder)
        .toPandas()
        .set_index(["t", "term"])
    )
    assert len(actual) == 10 * gold.t.nunique()
    for t, dataset in gold.groupby("t"):
        independent_features = []
        for feature in FEATURES:
            if (
                rank(design_matrix(dataset, [*independent_features, feature]))
                == len(independent_features) + 2
            ):
                independent_features.append(feature)
        model = actual.loc[t].dropna()
        assert list(model.index) == ["intercept", *independent_features]
        assert set(zip(model.n_gold, model.n_terms)) == {
            (len(dataset), len(independent_features) + 1)
        }
        assert_close(
            model.coefficient,
            solve_least_squares(
                design_matrix(dataset, independent_features), dataset.y
            ),
        )


def test_pooled_fit_weights_rows_by_dataset(spark, folder, gold):
    actual = (
        queries.pooled_weighted_fit(spark, folder)
        .toPandas()
        .set_index("term")
        .loc[TERMS]
    )
    noise_std = np.sqrt(gold.t.to_numpy())
    weighted = design_matrix(gold) / noise_std[:, None]
    assert_close(actual.coefficient, solve_least_squares(weighted, gold.y / noise_std))
    assert_close(
        actual.std_error, np.sqrt(np.linalg.inv(weighted.T @ weighted).diagonal())
    )
    assert set(actual.n_gold) == {len(gold)}


@pytest.mark.parametrize("n_rows", [0, 40])
def test_pooled_fit_is_null_when_rank_deficient(spark, tmp_path, n_rows):
    female_only_dir = samples.write_tables(
        tmp_path,
        person_records=[samples.make_measurement(i, sex="F") for i in range(n_rows)],
    )
    assert rows(queries.pooled_weighted_fit(spark, female_only_dir)) == [
        (term, None, None, n_rows) for term in sorted(TERMS)
    ]


def test_coefficient_recovery_uses_classical_standard_errors(spark, folder, gold):
    actual = (
        queries.coefficient_recovery(spark, folder).toPandas().set_index(["t", "term"])
    )
    true_coefficients = np.array([TRUE_COEFFICIENTS[term] for term in TERMS])
    expected_datasets = 0
    for t, dataset in gold.groupby("t"):
        matrix = design_matrix(dataset)
        estimate = unique_solution(dataset)
        sse = np.square(matrix @ estimate - dataset.y.to_numpy()).sum()
        if sse >= 1e-6:
            std_errors = np.sqrt(
                np.linalg.inv(matrix.T @ matrix).diagonal() * sse / (len(dataset) - 9)
            )
            covered = np.abs(estimate - true_coefficients) <= 1.96 * std_errors
            assert_close(
                actual.loc[t].loc[TERMS],
                np.column_stack([estimate, std_errors, true_coefficients, covered]),
            )
            expected_datasets += 1
    assert len(actual) == 9 * expected_datasets


def test_lasso_satisfies_kkt_conditions(spark, folder, gold):
    actual = (
        queries.lasso_fit(spark, folder)
        .toPandas()
        .set_index(["penalty_exp", "term"])
        .coefficient
    )
    matrix = design_matrix(gold)
    for exponent in (-3, 1, 3):
        coefficients = actual[exponent][TERMS].to_numpy()
        neg_gradient = matrix.T @ (gold.y - matrix @ coefficients) / len(gold)
        penalty = 2.0**exponent * matrix.std(axis=0)
        active = coefficients != 0
        assert_close(neg_gradient[active], (penalty * np.sign(coefficients))[active])
        assert (np.abs(neg_gradient[~active]) <= penalty[~active]).all()
    assert (actual[3] == 0).sum() > (actual[-3] == 0).sum()


def assert_minimizes_huber_loss(actual, folder):
    complete = (
        read_encoded_records(folder)
        .dropna()
        .groupby("t")
        .filter(lambda dataset: len(dataset) > 20)
    )
    actual = actual.toPandas().set_index("t")
    assert actual.n_rows.to_dict() == complete.t.value_counts().to_dict()
    for t, dataset in complete.groupby("t"):
        matrix = design_matrix(dataset, FEATURES)
        target = dataset.y.to_numpy()
        threshold = 1.345 * np.sqrt(t)
        sqrt_weights = np.ones(len(dataset))
        for _ in range(400):
            irls_coefficients = solve_least_squares(
                matrix * sqrt_weights[:, None], target * sqrt_weights
            )
            sqrt_weights = np.sqrt(
                threshold
                / np.maximum(np.abs(target - matrix @ irls_coefficients), threshold)
            )
        for model in (
            irls_coefficients,
            np.r_[actual.intercept[t], actual.coefficients[t]],
        ):
            abs_error = np.abs(target - matrix @ model)
            loss = np.where(
                abs_error <= threshold,
                abs_error**2 / 2,
                threshold * (abs_error - threshold / 2),
            ).mean()
            assert_close(actual.mean_loss[t], loss, 1e-9)


def test_huber_fit_minimizes_loss(spark, folder):
    assert_minimizes_huber_loss(queries.huber_fit(spark, folder), folder)


def test_huber_fit_minimizes_loss_when_datasets_exceed_task_limit(
    spark, odd_dir, beyond_limits
):
    assert_minimizes_huber_loss(queries.huber_fit(spark, odd_dir), odd_dir)


def assert_converged_variances(actual, gold):
    train = gold.groupby("t").filter(lambda dataset: len(dataset) > 10)
    matrix = design_matrix(train, FEATURES)
    variances = pd.Series(1.0, np.unique(train.t))
    for _ in range(200):
        noise_std = np.sqrt(variances[train.t].to_numpy())
        residuals = train.y - matrix @ solve_least_squares(
            matrix / noise_std[:, None], train.y / noise_std
        )
        previous = variances
        variances = (residuals**2).groupby(train.t).mean().clip(lower=1e-6)
        if ((variances - previous).abs() <= 1e-6 * previous).all():
            break
    assert_close(
        rows(actual),
        np.column_stack([variances.index, train.groupby("t").size(), variances]),
        1e-6,
    )


def test_reweighted_fit_converges_to_reference_variances(spark, folder, gold):
    assert_converged_variances(queries.reweighted_fit(spark, folder), gold)


def test_reweighted_fit_converges_when_datasets_exceed_memory_limit(
    spark, data_dir, beyond_limits
):
    gold = read_encoded_records(data_dir).dropna().query("10 <= height <= 90")
    assert_converged_variances(queries.reweighted_fit(spark, data_dir), gold)


def test_backtest_trains_on_earlier_periods_only(spark, folder, gold):
    expected = []
    for t, dataset in gold.groupby("t"):
        train = gold[gold.t < t]
        errors = design_matrix(dataset) @ unique_solution(train) - dataset.y.to_numpy()
        expected.append(
            (
                t,
                len(train),
                len(dataset),
                np.sqrt(np.mean(errors**2)),
                np.abs(errors).mean(),
                errors.mean(),
            )
        )
    assert_close(rows(queries.next_period_backtest(spark, folder)), expected)


def ridge_errors(train, test, penalty):
    features = train[list(FEATURES)].astype(float)
    non_constant = features.columns[features.nunique() > 1]
    means = features[non_constant].mean()
    stds = features[non_constant].std(ddof=0)
    x_train, x_test = (
        ((split[non_constant] - means) / stds).to_numpy(float)
        for split in (train, test)
    )
    gram = x_train.T @ x_train / len(train) + penalty * np.eye(len(non_constant))
    slopes = np.linalg.solve(gram, x_train.T @ (train.y - train.y.mean()) / len(train))
    return x_test @ slopes + train.y.mean() - test.y


def test_cross_validation_refits_every_fold(spark, folder, gold):
    expected = []
    for t, dataset in (
        gold.groupby("t").filter(lambda dataset: len(dataset) > 20).groupby("t")
    ):
        folds = [
            (dataset.drop(fold.index), fold)
            for _, fold in dataset.groupby(dataset.record_id % 5)
        ]
        for exponent in range(-4, 1):
            errors = pd.concat(
                ridge_errors(train, test, 10.0**exponent) for train, test in folds
            )
            expected.append((t, exponent, np.mean(errors**2)))
    actual = (
        queries.cross_validated_ridge(spark, folder)
        .toPandas()
        .sort_values(["t", "penalty_exp"])
    )
    assert_close(actual[["t", "penalty_exp", "cv_mse"]], expected)
    assert list(actual[actual.is_best].cv_mse) == list(actual.groupby("t").cv_mse.min())


def test_missing_targets_are_predicted_by_per_dataset_model(spark, folder, gold):
    unlabeled = (
        read_encoded_records(folder)
        .query("y.isna() and 10 <= height <= 90")
        .drop(columns="y")
        .dropna()
    )
    expected = [
        (record_id, t, (gold.t == t).sum(), predicted)
        for t, dataset in unlabeled.groupby("t")
        for record_id, predicted in zip(
            dataset.record_id,
            design_matrix(dataset) @ unique_solution(gold[gold.t == t]),
        )
    ]
    assert_close(rows(queries.predict_missing_target(spark, folder)), sorted(expected))


def test_bootstrap_interval_agrees_with_numpy_resampling(spark, data_dir):
    gold = read_encoded_records(data_dir).dropna().query("10 <= height <= 90")
    actual = queries.bootstrap_mse_interval(spark, data_dir).toPandas().set_index("t")
    assert actual.n_gold.to_dict() == {
        t: n for t, n in gold.t.value_counts().items() if n > 30
    }
    rng = np.random.default_rng(0)
    for t, interval in actual.iterrows():
        matrix, target = (
            design_matrix(gold[gold.t == t], FEATURES),
            gold[gold.t == t].y.to_numpy(),
        )
        indices = rng.integers(len(target), size=(3000, len(target)))
        errors = [
            np.mean(
                (matrix[i] @ solve_least_squares(matrix[i], target[i]) - target[i]) ** 2
            )
            for i in indices
        ]
        lower_min, lower_max, upper_min, upper_max = np.percentile(
            errors, [0.05, 12, 88, 99.95]
        )
        assert (
            lower_min <= interval.mse_low <= lower_max
            and upper_min <= interval.mse_high <= upper_max
        )


def test_bootstrap_is_independent_of_partitioning(spark, odd_dir):
    gold = bronze_to_gold(read_table(spark, odd_dir, "person_records"))
    assert_same_frames(
        diagnostics.bootstrap_error_intervals(gold.repartition(7)),
        diagnostics.bootstrap_error_intervals(gold),
    )


def test_nonlinear_model_has_comparable_mse_on_linear_data(spark, folder, gold):
    actual = (
        queries.nonlinear_model_check(spark, folder).toPandas().sort_values("record_id")
    )
    held_out = gold[gold.record_id % 5 == 0].sort_values("record_id")
    assert list(actual.record_id) == list(held_out.record_id)
    assert_close(
        actual.linear_y,
        design_matrix(held_out) @ unique_solution(gold.drop(held_out.index)),
    )
    linear_mse, nonlinear_mse = (
        np.mean((actual[name] - actual.y) ** 2) for name in ("linear_y", "nonlinear_y")
    )
    assert nonlinear_mse <= linear_mse + 0.2 * actual.y.var(ddof=0)


def test_nonlinear_model_fits_quadratic_data_without_target_leakage(spark, capsys):
    linear_df = bronze_to_gold(
        samples.make_dataframe(
            spark, "person_records", [samples.make_measurement(i) for i in range(1500)]
        )
    )
    quadratic_df = linear_df.withColumn(
        "y", expr("y + pow(age - 40, 2) / 20 + sex_m * weight / 5")
    )
    actual = predictions.compare_with_quadratic(quadratic_df)
    linear_mse, nonlinear_mse = actual.selectExpr(
        "avg(pow(linear_y - y, 2))", "avg(pow(nonlinear_y - y, 2))"
    ).first()
    assert nonlinear_mse < 1.5 < 50 < linear_mse
    assert (
        f"linear {linear_mse:.4f}, nonlinear {nonlinear_mse:.4f}"
        in capsys.readouterr().out
    )

    perturbed_df = quadratic_df.withColumn("y", expr("if(record_id % 5 = 0, -y, y)"))
    assert_same_frames(
        predictions.compare_with_quadratic(perturbed_df).drop("y"), actual.drop("y")
    )


def test_predictions_are_null_without_training_rows(spark):
    only_held_out = bronze_to_gold(
        samples.make_dataframe(
            spark, "person_records", [samples.make_measurement(5, y=1.0)]
        )
    )
    assert rows(predictions.compare_with_quadratic(only_held_out)) == [
        (5, 1.0, None, None)
    ]
