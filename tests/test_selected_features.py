"""Every modelling row gets its values of the three top-ranked features."""

from __future__ import annotations

from tabular_prep.plans import training


def test_selected_values_stand_at_the_same_positions_in_every_row(spark, sf0001):
    rows = training.chi_square_selected_features(spark, sf0001).collect()
    plain = training.feature_assembly(spark, sf0001).collect()
    assert sorted((r.features, r.Edu_group1) for r in rows) == sorted(map(tuple, plain))
    width = len(rows[0].features)
    places = [[p for p in range(width) if all(r.features[p] == r.selectedFeatures[i] for r in rows)] for i in range(3)]
    assert all(places) and places[0][0] < places[1][-1] < places[2][-1]
