"""DataFrame operators: reshaping, joins and aggregates shared by the jobs."""
