"""Laws of split and masking jobs on the small tables with nulls, repeated rows and reused ids."""

import os

import pandas as pd
import pytest

from foldwise import spec
from foldwise.operators.splits import round_half_even
from foldwise.plans import folds, masking


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


def test_stratified_folds_balance(spark, odd_dir):
    out = folds.stratified_folds(spark, odd_dir).toPandas()
    assert not out.duplicated(["seed", "id"]).any()
    for _, g in out.groupby(["seed", spec.LABEL]):
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1


def test_holdout_counts(spark, odd_dir):
    out = folds.holdout_split(spark, odd_dir).toPandas()
    for _, g in out.groupby("fold"):
        n = len(g)
        h = min(max(1, round_half_even(0.1 * n)), n - 2)
        assert g.holdout.sum() == h


def test_augment_copy_counts_and_sources(spark, odd_dir):
    copies = masking.augment_fold(spark, odd_dir).toPandas()
    train = masking.augmented_training_set(spark, odd_dir).toPandas()
    originals = train[train.copy_id.isna()]
    for f, g in copies.groupby("fold"):
        n = (originals.fold == f).sum()
        assert len(g) == round_half_even(0.2 * n)
        assert sorted(g.copy_id) == list(range(len(g)))
    weights = train[train.copy_id.notna()].groupby("fold").weight.sum()
    for f, w in weights.items():
        n = (originals.fold == f).sum()
        c = (copies.fold == f).sum()
        assert w == pytest.approx(c * n / (n + c))


def test_cell_masks_hide_observed_cells(spark, odd_dir):
    masks = masking.cell_masks(spark, odd_dir).toPandas()
    train = pd.read_parquet(os.path.join(odd_dir, "phone_train.parquet"))
    observed = train.drop_duplicates("id").set_index("id")[spec.CORE5].notna()
    assert masks.n_hidden.between(1, 3).all()
    for row in masks.head(200).itertuples():
        for i, bit in enumerate(row.hidden):
            if bit == "1":
                assert observed.loc[row.id].iloc[i]
