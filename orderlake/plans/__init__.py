"""Plans: the warehouse graph, its nightly build and ready-to-run report jobs."""
