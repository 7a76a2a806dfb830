"""panelmart: public-health panel pipeline on Spark.

Raw district malaria indicators, facility counts and mortality estimates are
staged (names repaired, labels parsed, measures typed), rolled up to a
state-year panel, aligned with facility capacity and turned into rankings,
trends, reports and data-quality checks. Every step is a DataFrame
transformation, so Catalyst plans the whole chain and the work runs on the
executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
