"""Feature preparation and regression models, fitted and applied by Spark jobs."""
