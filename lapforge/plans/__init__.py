"""The racing model: landing specs, silver and gold models, reports, jobs."""
