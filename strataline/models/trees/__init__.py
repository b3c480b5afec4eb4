"""Tree ensembles trained from histograms that Spark sums across the cluster.

MLlib has no multiclass boosting, random thresholds, minimum split size or out-of-bag votes, and it takes a full
pass for every level of a deep tree. Its thresholds also come from a sample that depends on the partitioning.

`forest` and `boosting` hold the settings and the fitted models. `binning` prepares the rows, `growth` runs the Spark
jobs that grow a forest by the rules in `splits`, `nodes` and `waves` store it, and `voting` and `shapley` apply it.
"""
