"""Feature preprocessing. Statistics are fitted on the training set and can then be applied to any dataset."""
