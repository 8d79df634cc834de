"""Resuming the customer pipeline after a failure, and the downstream jobs that read its outputs."""

import math

import pytest

from tallyhouse.errors import InputError
from tallyhouse.plans import (
    customers_sql,
    loyalty,
    loyalty_sql,
    repurchase,
    training_set,
)
from tallyhouse.plans.refresh import (
    STAGES,
    get_completed_stages,
    refresh_customer_analytics,
)
from tallyhouse.sources.outputs import OutputFolder
from tests.support import assert_same_rows, auc, collect_rows, run_sql

KEY_COLUMNS = ["customer_id", "sheet_row"]


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return OutputFolder(spark, tmp_path_factory.mktemp("chain"))


@pytest.fixture(scope="module", autouse=True)
def summary(spark, sample_dir, output):
    """Fail the pipeline's third stage, then resume with the first two patched to fail if rerun."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(repurchase, "store_repurchase_model", stop)
        refresh_customer_analytics(spark, sample_dir, output.root)
    assert get_completed_stages(output) == ("load", "features")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "build_training_set", stop)
        patch.setattr(loyalty, "store_customer_features", stop)
        return collect_rows(refresh_customer_analytics(spark, sample_dir, output.root))


@pytest.fixture(scope="module")
def features(sample_dir):
    return run_sql(loyalty_sql.FEATURE_TABLE, sample_dir).to_pandas()


@pytest.fixture(scope="module")
def holdout(output, summary, features):
    return (
        output.read_table("repurchase_holdout")
        .toPandas()
        .merge(features, validate="1:1")
    )


def test_resumed_run_summarizes_all_customers(summary, holdout, output):
    expected = [
        (
            name,
            len(rows),
            int(rows.is_active.sum()),
            int(rows.target.sum()),
            rows.propensity.mean(),
        )
        for name, rows in holdout.groupby("loyalty_segment")
    ]
    assert_same_rows(summary, expected)
    assert get_completed_stages(output) == STAGES


def test_saved_feature_table_preserves_training_set_columns(output, features):
    assert set(output.read_table("customer_features").columns) == set(features.columns)
    assert output.read_report("customer_features_shape") == {
        "rows": len(features),
        "columns": 40,
    }


def test_forest_holdout_auc_is_comparable_to_frequency_baseline(
    holdout, features, output
):
    test = holdout[holdout.is_test]
    assert (len(holdout), len(test)) == (len(features), math.ceil(len(features) / 4))
    assert (
        auc(test.is_active, test.propensity)
        >= auc(test.is_active, test.frequency) - 0.12
    )

    top_decile = test.sort_values(
        ["propensity", *KEY_COLUMNS], ascending=[False, True, True]
    )[: len(test) // 10]
    [decile_report] = output.read_report("repurchase_top_decile")
    assert decile_report["top_rate"] == pytest.approx(top_decile.is_active.mean())


def test_saved_model_reproduces_original_scores(spark, sample_dir, output, holdout):
    scores = repurchase.score_repurchase_propensity(
        spark, sample_dir, output.root
    ).toPandas()
    joined = scores.merge(
        holdout, on=KEY_COLUMNS, suffixes=("", "_before"), validate="1:1"
    )
    assert len(joined) == len(holdout)
    assert list(joined.propensity) == pytest.approx(
        list(joined.propensity_before), rel=1e-12
    )
    assert list(scores.propensity_rank) == list(scores.propensity.rank(ascending=False))


def test_contact_list_contains_highest_propensity_customers(
    spark, sample_dir, output, holdout
):
    phones = dict(collect_rows(run_sql(customers_sql.FORMATTED_PHONES, sample_dir)))
    top_customers = holdout.sort_values(
        ["propensity", *KEY_COLUMNS], ascending=[False, True, True]
    )[:7]
    contacts = repurchase.top_repurchase_contacts(
        spark, sample_dir, output.root, count=7
    )
    assert_same_rows(
        contacts.drop("sheet_row", "propensity"),
        [
            (
                position,
                c.customer_id,
                int(c.total_orders),
                c.name_x,
                phones[c.customer_id],
                c.email,
            )
            for position, c in enumerate(top_customers.itertuples(), start=1)
        ],
    )


def test_rerunning_stage_invalidates_downstream_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(InputError, match="no finished training_set"):
        refresh_customer_analytics(spark, odd_dir, tmp_path, stage="features")
    for stage in ("load", "features"):
        refresh_customer_analytics(spark, odd_dir, tmp_path, stage=stage)
    assert get_completed_stages(output) == ("load", "features")

    monkeypatch.setattr(training_set, "build_training_set", stop)
    with pytest.raises(SimulatedFailure):
        refresh_customer_analytics(spark, odd_dir, tmp_path, restart=True)
    assert get_completed_stages(output) == ()
