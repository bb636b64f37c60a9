"""Settings presets. Jobs default to a full run (rank 128, up to 10,000 trees); the quick presets take a minute."""

from dataclasses import replace

from scoreloom.experiment import ExperimentSettings
from scoreloom.operators.boosting import BoostingSettings
from scoreloom.operators.factorization import NmfSettings
from scoreloom.operators.folds import FoldScheme
from scoreloom.operators.views import VIEWS
from scoreloom.preprocessing import FeatureSettings

# Embedding features only, excluding the franchise view. Each fold holds out all rows of some users.
_CATALOGUE_VIEWS = tuple(view for view in VIEWS if view != "franchise")
EMBEDDING_ONLY_EXPERIMENT = ExperimentSettings(
    features=FeatureSettings(plain=False, views=_CATALOGUE_VIEWS),
    scheme=FoldScheme(overlapping=True),
    boosting=BoostingSettings(
        feature_fraction=0.7, min_leaf_rows=20, max_bins=255, max_rounds=20_000
    ),
)

QUICK_NMF = NmfSettings(rank=8, tolerance=3e-3)
QUICK_FEATURES = FeatureSettings(nmf=QUICK_NMF)
_SMALL_TREES = BoostingSettings(
    learning_rate=0.5, max_depth=4, max_bins=32, feature_fraction=0.5
)
QUICK_BOOSTING = replace(_SMALL_TREES, max_rounds=10, patience=5)
QUICK_EXPERIMENT = ExperimentSettings(features=QUICK_FEATURES, boosting=QUICK_BOOSTING)
SMOKE_EXPERIMENT = ExperimentSettings(
    features=QUICK_FEATURES, boosting=BoostingSettings(max_bins=32), debug=True
)
QUICK_EMBEDDING_ONLY_EXPERIMENT = ExperimentSettings(
    features=FeatureSettings(plain=False, views=_CATALOGUE_VIEWS, nmf=QUICK_NMF),
    scheme=FoldScheme(overlapping=True),
    boosting=QUICK_BOOSTING,
)

# The high learning rate triggers early stopping quickly for every candidate, so max_rounds doesn't affect the ranking.
QUICK_TUNING = replace(
    _SMALL_TREES, learning_rate=1.0, max_depth=6, max_rounds=10_000, patience=1
)
QUICK_TUNING_GRID = {"min_leaf_rows": (10, 30, 100)}
QUICK_TUNING_SCHEME = FoldScheme(n_folds=2, overlapping=True)
