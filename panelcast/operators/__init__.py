"""DataFrame operators: history resolution, folds, features, statistics, metrics."""
