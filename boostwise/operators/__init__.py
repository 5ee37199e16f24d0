"""DataFrame operators: preparation, splits, split search, learners, boosting, scoring and metrics."""
