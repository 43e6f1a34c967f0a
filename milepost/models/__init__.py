"""Statistical and machine learning models built on the reports, as opposed to rule-based logic."""
