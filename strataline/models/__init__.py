"""Training, scoring, selecting and explaining models on Spark."""
