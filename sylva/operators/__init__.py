"""DataFrame operators: samples, scaling, splits, ranking, models, neighbours."""
