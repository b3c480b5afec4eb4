"""DataFrame operators that avoid shuffling an entire well, class or column into a single task."""
