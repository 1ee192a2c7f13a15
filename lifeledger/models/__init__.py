"""Statistical models fitted on bounded-size summaries of records aggregated in Spark."""
