"""Tests that model evaluation and scoring jobs match the training jobs and NumPy."""

import math
from functools import partial

import pytest

from tallyhouse.models.trees import TreeModel
from tallyhouse.plans import cancellation, rent, repurchase
from tallyhouse.plans.file_chain import rank_customers_from_files
from tallyhouse.session import run_concurrently
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.streaming.jobs import stream_cancellation_risk
from tests.support import auc, write_tables
from tests.workbook_builder import workbook


def run_jobs(spark, data_dir, *jobs):
    def run(job):
        return job(spark, data_dir).toPandas()

    return run_concurrently(spark, *(partial(run, job) for job in jobs))


def compute_classifier_metrics(scored, label_col, score_col):
    test = scored[scored.is_test]
    outcomes = [(1, 1), (0, 1), (1, 0), (0, 0)]
    tp, fp, fn, tn = (
        ((test[label_col] == a) & (test.prediction == p)).sum() for a, p in outcomes
    )
    ratios = [
        (tp + tn, len(test)),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    metrics = [numerator / max(denominator, 1) for numerator, denominator in ratios]
    split_sizes = len(scored) - len(test), len(test)
    return [
        *split_sizes,
        tp,
        fp,
        fn,
        tn,
        *metrics,
        auc(test[label_col], test[score_col]),
    ]


def test_repurchase_jobs(spark, odd_dir):
    jobs = repurchase.repurchase_model_metrics, repurchase.score_repurchase_propensity
    scored, metrics, ranked = run_jobs(
        spark, odd_dir, repurchase.train_repurchase_model, *jobs
    )
    sort_cols = ["propensity", "customer_id", "sheet_row"]
    test = scored[scored.is_test].sort_values(sort_cols, ascending=[False, True, True])
    top_decile = test.is_active[: len(test) // 10]
    expected = [
        *compute_classifier_metrics(scored, "is_active", "propensity"),
        len(top_decile),
        top_decile.mean(),
    ]
    assert list(metrics.iloc[0]) == pytest.approx(expected, nan_ok=True)
    assert sorted(ranked.propensity) == pytest.approx(sorted(scored.propensity))


def test_cancellation_jobs(spark, odd_dir):
    jobs = cancellation.cancellation_model_metrics, stream_cancellation_risk
    scored, metrics, risks = run_jobs(
        spark, odd_dir, cancellation.train_cancellation_model, *jobs
    )
    expected = compute_classifier_metrics(scored, "is_cancelled", "probability")
    assert list(metrics.iloc[0]) == pytest.approx(expected)
    assert sorted(risks.probability) == pytest.approx(sorted(scored.probability))


def test_rent_jobs(spark, odd_dir):
    jobs = rent.train_rent_model, rent.rent_model_metrics, rent.quote_rent_requests
    scored, metrics, quotes = run_jobs(spark, odd_dir, *jobs)
    test = scored[scored.is_test]
    error = test.predicted_rent - test.rent_amount
    mse = (error**2).mean()
    expected = abs(error).mean(), mse, 1 - mse / test.rent_amount.var(ddof=0)
    assert list(metrics.iloc[0]) == pytest.approx(
        [len(scored) - len(test), len(test), *expected]
    )
    assert list(quotes.predicted_rent.notna()) == list(quotes.is_valid)


def test_ranks_every_row_from_raw_files_with_duplicate_and_missing_ids(spark, tmp_path):
    # Synthetic customers: even IDs are active, and only the undeclared column predicts the label.
    ids = [*range(60), *[7] * 12, *[""] * 9]
    records = [f"{n};Name;{n != '' and n % 2 == 0:d};x{n}" for n in ids]
    orders = [
        f"{n},{n},{'01/01/2024' if n % 2 else '01/06/2024'},APP,10" for n in range(60)
    ]
    header = "id;name;app.visits;frequency"
    lines = {
        ("a", "customers"): [header, "1;too;many;fields;here", *records[:40]],
        ("b", "customers"): [header, *records[40:]],
        ("c", "orders"): ["id,customer,createdAt,salesChannel,totalAmount", *orders],
    }
    files = [
        {"file_name": n, "dataset": d, "content": "\n".join(c)}
        for (n, d), c in lines.items()
    ]
    sheet = workbook([["id", "stars", "mixed"], [7, 1, 1], [7, 2, 2], [None, 3, "x"]])
    input_dir = write_tables(
        tmp_path,
        export_files=files,
        workbook_files=[{"file_name": "w", "content": sheet}],
    )
    output = OutputFolder(spark, tmp_path / "output")
    ranked = rank_customers_from_files(spark, input_dir, output.root).toPandas()

    assert (
        len(ranked) == len(ids) + 13 == len(ranked.drop_duplicates(ranked.columns[:4]))
    )
    assert set(ranked.query("customer_file == 'a'").customer_record) == set(
        range(1, 41)
    )
    assert ranked.is_test.sum() == math.ceil(len(ranked) / 4)
    assert list(ranked.prediction) == list(ranked.is_active)
    assert list(ranked.propensity_rank) == list(ranked.propensity.rank(ascending=False))
    features = TreeModel.load(spark, output.path(repurchase.MODEL)).input_names
    extra_features = {name for name in features if name.startswith("extra_")}
    assert (len(features), extra_features) == (
        14,
        {"extra_customer_app.visits", "extra_sheet_stars"},
    )
    contacts = output.read_table("top_contacts").toPandas()
    assert sorted(contacts.propensity) == pytest.approx(sorted(ranked.propensity)[-10:])
