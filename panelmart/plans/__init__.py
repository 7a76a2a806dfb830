"""Models, reports, audits and checks composed from DataFrame operations."""
