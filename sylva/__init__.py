"""sylva: multiclass classification of forest-cover survey tables on Spark.

The library reads survey deliveries (typed Parquet tables, raw CSV lines and the
derived labeled / LIBSVM / indexed text formats), prepares feature vectors
(assembly, min-max scaling, equal-width binning, seeded and ordered splits),
trains and applies naive Bayes, decision-tree and random-forest models, runs
exact distributed k-nearest-neighbour joins (brute force and pruned through
spatial cells), and reports holdout accuracy.  Every step is a DataFrame
transformation planned by Catalyst; Python runs inside tasks only in
vectorised kernels, such as the kNN tiles and the votes of cut forests.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
